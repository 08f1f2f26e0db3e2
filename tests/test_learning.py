"""Test that the models beat simple baselines on held-out data and handle minimal training data."""

import numpy as np
import pytest

from starsouk.learning import queries
from tests.odd_rows import rows_with_values
from tests.support import collect_sorted_rows, run_reference_sql, write_feeds

MODELS = {
    queries.return_risk_model: "p_return",
    queries.delivery_delay_model: "predicted_days",
    queries.category_demand_forecast: "forecast_units",
    queries.customer_segment_clusters: "segment_no",
    queries.product_recommendations: "score",
    queries.catalog_price_estimates: "estimated_price",
}


def test_return_risk_model_has_no_target_leakage(spark, tmp_path):
    def predict_return_risk(dir_name, *statuses):
        train_rows = [{"statut": "retournee", "id_produit": "P2"}] * 3 + [{}] * 5
        holdout_rows = [
            {**row, "date_commande": "2026-03-01"}
            for row in rows_with_values("statut", *statuses)
        ]
        scored_df = queries.return_risk_model(
            spark,
            write_feeds(tmp_path / dir_name, raw_orders=train_rows + holdout_rows),
        )
        return dict(collect_sorted_rows(scored_df, "id_commande", "p_return"))

    swapped_predictions = predict_return_risk("b", "retournee", "livree")
    assert predict_return_risk("a", "livree", "retournee") == pytest.approx(
        swapped_predictions
    )


def test_segments_have_low_inertia_and_are_numbered_by_spend(spark, large_dir):
    result = queries.customer_segment_clusters(spark, large_dir).toArrow()
    columns = result.column_names[:-1]
    expected = run_reference_sql(large_dir, "customer_rfm_scores")
    assert collect_sorted_rows(result, *columns) == collect_sorted_rows(
        expected, *columns
    )

    customers_pdf = result.to_pandas().set_index("id_client").astype(float)
    features = np.log1p(customers_pdf.drop(columns="segment_no"))
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(customers_pdf.segment_no).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    labels = customers_pdf.segment_no.to_numpy(int) - 1
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert customers_pdf.groupby("segment_no").monetary.mean().is_monotonic_increasing
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.36 * (features.to_numpy() ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_edge_case_rows_get_finite_predictions(spark, odd_dir, model):
    predictions = np.array(
        collect_sorted_rows(model(spark, odd_dir), MODELS[model]), dtype=float
    )
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions >= 0).all()
    )


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_models_handle_empty_training_data(spark, tmp_path, model):
    source_dir = write_feeds(
        tmp_path,
        raw_orders=[{"date_commande": "2026-06-01", "date_livraison": "2026-06-02"}],
        raw_products=rows_with_values("prix_catalogue", None),
    )
    expected = {
        "p_return": [(0.0,)],
        "predicted_days": [(0.0,)],
        "estimated_price": [(None,)],
    }
    assert collect_sorted_rows(model(spark, source_dir), MODELS[model]) == expected.get(
        MODELS[model], []
    )
