"""Test non-obvious cleaning rules on handwritten cases. All people and addresses are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from starsouk.cleaning import customers, orders
from starsouk.cleaning.cities import Gazetteer
from starsouk.cleaning.products import clean_products
from starsouk.cleaning.queries import customer_identity_clusters
from starsouk.definitions import render_definition
from starsouk.model.fact import get_accepted_orders
from starsouk.operators import joins, numbering
from starsouk.sources import feeds
from starsouk.sources.locations import Sources
from tests.odd_rows import rows_with_values
from tests.support import (
    assert_same_rows,
    make_feed_df,
    compute_connected_components,
    open_duckdb,
    collect_sorted_rows,
)

RUN_DATE = date(2026, 4, 30)


def test_order_is_rejected_when_first_occurrence_is_invalid(spark):
    duplicate_rows = [
        {"id_commande": "A", "quantite": "-1"},
        {"id_commande": "A", "quantite": "2"},
    ]
    raw_df = make_feed_df(spark, feeds.ORDERS, duplicate_rows)
    assert get_accepted_orders(raw_df).isEmpty()
    assert collect_sorted_rows(
        orders.validate_orders(raw_df), "line_no", "reason", "first_line_no"
    ) == [
        (1, "bad_quantity", 1),
        (2, "duplicate", 1),
    ]


def test_amount_is_rounded_half_even_from_unrounded_measures(spark):
    rows = [
        *rows_with_values("prix_unitaire", "0.125", "0.135"),
        *rows_with_values("quantite", "0.4", "2.5"),
    ]
    fact_df = get_accepted_orders(make_feed_df(spark, feeds.ORDERS, rows))
    assert collect_sorted_rows(
        fact_df, "line_no", "quantite", "prix_unitaire", "montant_ligne"
    ) == [
        (1, 1, Decimal("0.13"), Decimal("0.12")),
        (2, 1, Decimal("0.14"), Decimal("0.14")),
        (3, 0, Decimal(10), Decimal(4)),
        (4, 3, Decimal(10), Decimal(25)),
    ]


@pytest.mark.parametrize("known", [False, True])
def test_detects_duplicates_for_skewed_order_id(spark, known):
    rows = [{"id_commande": None} if n % 3 == 2 else {} for n in range(15_000)]
    existing_ids_df = spark.createDataFrame(
        [("",)] if known else [], "id_commande string"
    )
    validated_df = orders.validate_orders(
        make_feed_df(spark, feeds.ORDERS, rows), existing_ids_df
    )
    duplicates = validated_df.filter("reason = 'duplicate'").groupBy(
        "id_commande", "first_line_no"
    )
    assert collect_sorted_rows(duplicates.count()) == [
        ("", None, 5000) if known else ("", 3, 4999)
    ]


def test_age_is_rounded_and_limited_to_120_years(spark):
    ages = {-1: None, 0: 0, 182: 0, 183: 1, 43_830: 120, 43_831: None}
    rows = rows_with_values(
        "date_naissance", *[str(RUN_DATE - timedelta(days)) for days in ages]
    )
    validated_df = customers.validate_fields(
        make_feed_df(spark, feeds.CUSTOMERS, rows), RUN_DATE
    )
    assert collect_sorted_rows(validated_df, "line_no", "age", "birth_implausible") == [
        (n, age, age is None) for n, age in enumerate(ages.values(), start=1)
    ]


def test_deduplication_keeps_latest_signup_and_merges_blank_emails(spark, gazetteer):
    rows = [
        {"email": "a@shop.example", "date_inscription": "2022-01-01"},
        {
            "email": " A@SHOP.EXAMPLE",
            "prenom": "",
            "nom": "el-idrissi",
            "ville": "ailleurs",
        },
        {"email": "a@shop.example", "date_inscription": None},
        {"email": "", "nom": None},
        *rows_with_values("email", " ", None),
    ]
    raw_df = make_feed_df(spark, feeds.CUSTOMERS, rows)
    cleaned_df = customers.clean_customers(raw_df, gazetteer, RUN_DATE)
    assert collect_sorted_rows(
        cleaned_df, "line_no", "email", "nom_complet", "region_admin"
    ) == [
        (2, " A@SHOP.EXAMPLE", " El-Idrissi", "Autre Maroc"),
        (4, "", "Prenom Inconnu", "Region 1"),
    ]


def test_descriptive_product_columns_are_optional(spark):
    raw_df = make_feed_df(
        spark,
        feeds.PRODUCTS,
        rows_with_values("prix_catalogue", None, "0", "-1", "5000"),
    )
    cleaned_df = clean_products(raw_df.drop("marque", "origine_pays"))
    assert collect_sorted_rows(
        cleaned_df, "line_no", "prix_manquant", "tranche_prix"
    ) == [
        (1, 1, "Non renseigné"),
        (2, 0, "Non renseigné"),
        (3, 0, None),
        (4, 0, "> 5000 MAD"),
    ]


def test_built_in_variants_apply_when_variant_feed_is_missing(spark, tmp_path):
    cities_df = make_feed_df(
        spark, feeds.CITIES, rows_with_values("nom_ville_standard", "Casablanca", "Fès")
    )
    gazetteer = Gazetteer(cities_df, Sources(spark, tmp_path).open(feeds.CITY_VARIANTS))
    rows = rows_with_values("ville_livraison", " CASA ", "Fez", "tnja", "", "  ")
    resolved_df = gazetteer.locate(
        make_feed_df(spark, feeds.ORDERS, rows), "ville_livraison"
    )
    assert collect_sorted_rows(
        resolved_df, "line_no", "ville_livraison", "id_region"
    ) == [
        (1, "Casablanca", 1),
        (2, "Fès", 2),
        (3, "Tnja", -1),
        (4, "Inconnue", -1),
        (5, "", -1),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_gazetteer_results_match_with_and_without_broadcast(
    spark, odd_dir, monkeypatch
):
    def resolve_cities():
        sources = Sources(spark, odd_dir)
        return Gazetteer.of(sources).locate(
            sources.open(feeds.ORDERS), "ville_livraison"
        )

    broadcast_result_df = resolve_cities()
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(numbering, "SHORT_LIST_ROWS", 2)
    assert_same_rows(resolve_cities(), broadcast_result_df)


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_identity_clusters_match_pairwise_reference(spark, request, data):
    feeds_dir = request.getfixturevalue(data)
    cursor = open_duckdb(feeds_dir).execute(
        "SELECT line_no, id_client, email, email_valide, nom, prenom, checked.date_naissance FROM "
        f"raw_customers JOIN ({render_definition('validate_customer_fields')}) checked USING (line_no)"
    )
    ids, match_keys = {}, {}
    for (
        line_no,
        id_client,
        email,
        email_valid,
        last_name,
        first_name,
        birth_date,
    ) in cursor.fetchall():
        email, last_name, first_name = (
            (text or "").strip().lower() for text in (email, last_name, first_name)
        )
        candidates = [
            ("id", id_client),
            ("email", email, email_valid),
            ("name", last_name, first_name, birth_date),
        ]
        ids[line_no], match_keys[line_no] = id_client, set(filter(all, candidates))

    roots = compute_connected_components(
        (a, b)
        for a in match_keys
        for b in match_keys
        if a == b or match_keys[a] & match_keys[b]
    )
    cluster_ids = list(roots.values())
    expected = [
        (line, ids[line], root, cluster_ids.count(root)) for line, root in roots.items()
    ]
    assert max(size for *_, size in expected) > 3
    assert collect_sorted_rows(customer_identity_clusters(spark, feeds_dir)) == sorted(
        expected
    )
