"""Linear models on categorical features, with residual effects for high-cardinality keys."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, expr

from starsouk.functions.measures import or_zero
from starsouk.operators.skew import broadcast_or_salted_join
from starsouk.storage.scratch import materialize, scratch_path

log = logging.getLogger(__name__)

HASH_BUCKETS_PER_VALUE = 32
MAX_ITERATIONS = 1000
AGGREGATION_FAN_IN = 16

# Ridge penalty as a pseudo-count: a value seen in this many rows has its effect shrunk by half.
PRIOR_ROWS = 1.0


def fit_linear(
    estimator_cls: type[Estimator],
    train_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str] = (),
    **estimator_params: object,
) -> PipelineModel | None:
    """Fit an L2-regularized model using ``label`` and ``weight``; return None for empty input.

    Categorical features are hashed, so no vocabulary is collected or broadcast, and null or unseen
    values have no effect. Every task holds the coefficients, so use :func:`with_key_effects` for
    keys whose cardinality grows with the data, such as brands. Training runs to convergence, and
    logs a warning if it has not converged after :data:`MAX_ITERATIONS`.
    """
    stats = train_df.agg(
        F.sum("weight"), sum(map(approx_count_distinct, categorical_cols))
    ).first()
    total_weight, cardinality = stats
    if not total_weight:
        return None
    hasher = FeatureHasher(
        numFeatures=HASH_BUCKETS_PER_VALUE
        << (cardinality + len(numeric_cols)).bit_length(),
        inputCols=[*categorical_cols, *numeric_cols],
        categoricalCols=list(categorical_cols),
        outputCol="features",
    )
    parallelism = train_df.sparkSession.sparkContext.defaultParallelism
    estimator = estimator_cls(
        weightCol="weight",
        regParam=PRIOR_ROWS / total_weight,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        aggregationDepth=max(2, math.ceil(math.log(parallelism, AGGREGATION_FAN_IN))),
        **estimator_params,
    )
    model = Pipeline(stages=[hasher, estimator]).fit(train_df.coalesce(parallelism))
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "%s did not converge in %d iterations",
            estimator_cls.__name__,
            MAX_ITERATIONS,
        )
    return model


def with_key_effects(
    model: PipelineModel, train_df: DataFrame, df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Score ``df`` with a regression and add each key's mean training residual to ``prediction``.

    The effects are joined from a table, so they scale to any key cardinality. They are
    regularized like the model's coefficients, and are zero for null or unseen keys.
    """
    effect = expr(
        f"sum(weight * (label - prediction)) / (sum(weight) + {PRIOR_ROWS}) AS _effect"
    )
    effects_df = materialize(model.transform(train_df).groupBy(key).agg(effect))
    scored_df = model.transform(
        broadcast_or_salted_join(df, effects_df, key, row_id=row_id)
    )
    return scored_df.withColumn(
        "prediction", col("prediction") + or_zero("_effect")
    ).drop("_effect")


def stored(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """Save a model to the shared scratch directory and reload it to drop its training summary.

    A freshly fitted classifier serializes its training summary, which references the session, into
    every scoring task. That fails in a session that has observed metrics.
    """
    path = scratch_path(spark, "model")
    model.save(path)
    return PipelineModel.load(path)
