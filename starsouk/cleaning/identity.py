"""Customer identity resolution: cluster rows for the same person, even across different emails."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    to_json,
    when,
)

from starsouk.cleaning.customers import validate_fields
from starsouk.functions.text import fold
from starsouk.operators.components import connected_components
from starsouk.operators.skew import find_hot_keys, with_group_totals
from starsouk.storage.scratch import materialize


def _extract_match_keys(validated_df: DataFrame) -> DataFrame:
    """Return a ``(line_no, mark)`` row per valid match key: id, email, or name and birth date."""
    last_name = fold("nom")
    first_name = fold("prenom")
    name_birth_key = to_json(
        array(last_name, first_name, col("date_naissance").cast("string"))
    )
    match_keys = array(
        when(col("id_client") != "", concat(lit("id:"), "id_client")),
        when(col("email_valide"), concat(lit("email:"), "email_norm")),
        when(
            (last_name != "") & (first_name != "") & isnotnull("date_naissance"),
            name_birth_key,
        ),
    )
    return validated_df.select("line_no", explode(match_keys).alias("mark")).filter(
        "mark IS NOT NULL"
    )


def identity_clusters(raw_df: DataFrame, run_date: date) -> DataFrame:
    """Label each row with its cluster id (the lowest ``line_no``) and cluster size.

    Rows are linked transitively by a shared id, valid email, or name and birth date. Each row
    has an edge only to the first row with the same match key, so the edge count grows linearly
    rather than quadratically with the number of rows sharing a key.
    """
    match_keys_df = materialize(_extract_match_keys(validate_fields(raw_df, run_date)))
    edges_df = with_group_totals(
        match_keys_df, "mark", {"first": F.min("line_no")}, row_id="line_no"
    )
    components_df = connected_components(edges_df, "line_no", "first").toDF(
        "line_no", "cluster_id"
    )
    clustered_df = (
        raw_df.select("line_no", "id_client")
        .join(components_df, "line_no", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "line_no"))
    )
    return with_group_totals(
        clustered_df,
        "cluster_id",
        {"cluster_size": count("*")},
        row_id="line_no",
        hot=find_hot_keys(components_df, "cluster_id"),
    )
