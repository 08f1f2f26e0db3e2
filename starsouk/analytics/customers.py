"""Customer reports: segments, relocations, demographics, retention and activity.

Orders are always pre-aggregated to one row per customer, or per customer and day or month, before
a join or window. This limits skew: a high-volume account has at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    trunc,
    when,
)

from starsouk import schema
from starsouk.functions.dates import calendar_months_between
from starsouk.functions.measures import MONEY_TOTAL_TYPE, sum_money, safe_divide, total
from starsouk.model.star import StarSchema
from starsouk.operators.frames import alias_columns
from starsouk.operators.joins import as_of_join
from starsouk.operators.numbering import with_running_total
from starsouk.storage.scratch import materialize

SCORE_LEVELS = 5
ACTIVITY_SPANS = (1, 7, 30)
REVENUE_SPAN = 30


def sales_by_customer_version(star: StarSchema) -> DataFrame:
    """Aggregate monthly sales by customer segment and home city as of the order date.

    Orders that predate a customer's first version are attributed to that version.
    """
    daily_sales = (
        star.dated(star.orders)
        .groupBy("id_client", "date_complete", "annee", "mois")
        .agg(count("*").alias("orders"), F.sum("montant_ligne").alias("revenue"))
    )
    valid_from = when(col("version") > 1, col("date_debut_validite"))
    versions = star.customer_history.filter("id_client != ''").select(
        "id_client", valid_from.alias("since"), "segment", "ville"
    )
    return (
        as_of_join(
            daily_sales, versions, "id_client", at="date_complete", since="since"
        )
        .fillna({"segment": schema.UNKNOWN, "ville": schema.UNKNOWN_PLACE})
        .groupBy("annee", "mois", "segment", "ville")
        .agg(
            F.sum("orders").alias("nb_commandes"),
            count_distinct("id_client").alias("nb_clients_actifs"),
            sum_money("revenue").alias("chiffre_affaires"),
        )
    )


def customer_region_moves(star: StarSchema) -> DataFrame:
    """Count home city changes per month by origin and destination region."""
    history_window = Window.partitionBy("id_client").orderBy("date_debut_validite")
    previous = lag(struct("ville", "region_admin", "segment")).over(history_window)
    return (
        star.customer_history.withColumn("previous", previous)
        .filter("ville != previous.ville")
        .groupBy(
            trunc("date_debut_validite", "month").alias("move_month"),
            col("previous.region_admin").alias("from_region"),
            col("region_admin").alias("to_region"),
        )
        .agg(
            count("*").alias("n_moves"),
            count_distinct("id_client").alias("n_customers"),
            count_if(col("segment") != col("previous.segment")).alias(
                "n_with_new_segment"
            ),
        )
    )


def sales_by_demographics(star: StarSchema) -> DataFrame:
    """Aggregate customers, buyers and orders by gender, age decade and acquisition channel."""
    customer_sales = star.orders.groupBy("id_client").agg(
        count("*").alias("orders"),
        F.sum("montant_ligne").alias("revenue"),
        F.sum("a_retour").alias("returns"),
    )
    return (
        star.accounts.join(customer_sales, "id_client", "left")
        .groupBy(
            "sexe", expr("age - age % 10").alias("age_decade"), "canal_acquisition"
        )
        .agg(
            count("*").alias("nb_clients"),
            count("orders").alias("nb_clients_actifs"),
            total("orders").alias("nb_commandes"),
            sum_money("revenue").alias("chiffre_affaires"),
            total("returns").alias("nb_retours"),
            safe_divide(F.sum("revenue"), F.sum("orders")).alias("panier_moyen"),
        )
    )


def buying_behaviour(star: StarSchema, run_date: date) -> DataFrame:
    """Compute RFM metrics per identified customer from delivered orders up to ``run_date``."""
    is_eligible = (col("statut_commande") == schema.DELIVERED) & (
        col("date_complete") <= run_date
    )
    return (
        star.dated(star.orders)
        .filter(is_eligible & (col("id_client") != ""))
        .groupBy("id_client")
        .agg(
            datediff(lit(run_date), F.max("date_complete")).alias("recency_days"),
            count("*").alias("frequency"),
            sum_money("montant_ligne").alias("monetary"),
        )
    )


def _quantile_score_columns(
    df: DataFrame, measures: Mapping[str, Column]
) -> dict[str, Column]:
    """Build a 1-based quantile score per measure from the share of rows with a strictly lower value.

    Only the lower bound of each score is collected to the driver, so the input rows are never
    sorted or joined.
    """
    values = df.select(*alias_columns(measures)).unpivot(
        [], list(measures), "score", "value"
    )
    ranked = with_running_total(
        values.groupBy("score", "value").count(), ["score", "value"], "count"
    )
    # Every measure counts each row once, so each covers an equal range of the running total.
    bucket_expr = (
        f"(running_total - count) * {SCORE_LEVELS * len(measures)} div grand_total"
    )
    lower_bounds = (
        ranked.groupBy(
            "score", expr(f"int({bucket_expr} % {SCORE_LEVELS}) + 1").alias("level")
        )
        .agg(F.min("value"))
        .collect()
    )
    score_cases: dict[str, list[Column]] = {name: [] for name in measures}
    for name, score, lower_bound in sorted(lower_bounds, reverse=True):
        score_cases[name].append(when(measures[name] >= lower_bound, score))
    return {
        name: coalesce(*cases_desc, lit(1)) for name, cases_desc in score_cases.items()
    }


def customer_rfm_scores(star: StarSchema, run_date: date) -> DataFrame:
    """Add exact quintile scores to :func:`buying_behaviour`. Ties get the same score."""
    rfm_metrics = materialize(buying_behaviour(star, run_date))
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    return rfm_metrics.withColumns(_quantile_score_columns(rfm_metrics, measures))


def cohort_retention(star: StarSchema) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that orders in each month since sign-up."""
    cohort_members = materialize(
        star.accounts.filter("date_inscription IS NOT NULL").select(
            "id_client", trunc("date_inscription", "month").alias("cohort_month")
        )
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    activity = (
        star.dated(star.orders)
        .groupBy("id_client", trunc("date_complete", "month").alias("order_month"))
        .agg(F.sum("montant_ligne").alias("revenue"))
        .join(cohort_members, "id_client")
        .filter("order_month >= cohort_month")
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "order_month").alias(
                "month_offset"
            ),
        )
        .agg(
            count("*").alias("nb_clients_actifs"),
            sum_money("revenue").alias("chiffre_affaires"),
        )
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "nb_clients_actifs",
        safe_divide(col("nb_clients_actifs"), col("cohort_size")).alias("retention"),
        "chiffre_affaires",
    )


def rolling_active_customers(star: StarSchema) -> DataFrame:
    """Compute exact 1-, 7- and 30-day active customers and 30-day revenue for each day.

    The result runs from the first order date to the last. A customer is active from an order date
    until the window expires or they order again. A customer's intervals never overlap, so the
    distinct count is a running sum of +1 at each start and -1 at each end.
    """
    day = col("date_complete")
    next_order_date = lead(day).over(Window.partitionBy("id_client").orderBy(day))
    daily_activity = (
        star.dated(star.orders)
        .groupBy("id_client", day)
        .agg(F.sum("montant_ligne").alias("revenue"))
        .withColumn(
            "gap", least(datediff(next_order_date, day), lit(max(ACTIVITY_SPANS)))
        )
        .groupBy(day, "gap")
        .agg(count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    )
    revenue_col = f"revenue_{REVENUE_SPAN}d"
    metric_specs = {
        **{f"active_{n}d": ("customers", least("gap", lit(n))) for n in ACTIVITY_SPANS},
        revenue_col: ("revenue", lit(REVENUE_SPAN)),
    }
    delta_events = [
        struct(lit(name).alias("series"), event_date.alias("at"), delta.alias("step"))
        for name, (value_col, duration) in metric_specs.items()
        for event_date, delta in (
            (day, col(value_col)),
            (date_add(day, duration), -col(value_col)),
        )
    ]
    daily_deltas = (
        daily_activity.select(inline(array(*delta_events)))
        .groupBy(col("at").alias("date_complete"))
        .agg(
            *[total("step", col("series") == name).alias(name) for name in metric_specs]
        )
    )

    # Unpartitioned windows are safe here because there is only one row per calendar day.
    running_window = Window.orderBy(day)
    global_window = Window.partitionBy()
    types = {**dict.fromkeys(metric_specs, "bigint"), revenue_col: MONEY_TOTAL_TYPE}
    order_date = when(col("active_1d") > 0, day)
    in_date_range = day.between(
        F.min(order_date).over(global_window), F.max(order_date).over(global_window)
    )
    return (
        star.calendar.join(daily_deltas, "date_complete", "left")
        .select(
            day,
            *[
                F.sum(name).over(running_window).cast(types[name]).alias(name)
                for name in types
            ],
        )
        .withColumn("is_trading", in_date_range)
        .filter("is_trading")
        .drop("is_trading")
    )
