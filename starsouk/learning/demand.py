"""Daily demand forecasting per category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    unix_date,
    when,
)

from starsouk.functions.measures import or_zero, safe_divide
from starsouk.model.star import StarSchema
from starsouk.operators.joins import broadcast_if_small
from starsouk.storage.scratch import materialize

# Sample weight for days with at least half the median daily volume.
FULL_WEIGHT = 1_000_000


def _expected_volume(calendar: DataFrame, past_sales: DataFrame) -> DataFrame:
    """Estimate store-wide baseline units for each calendar day, excluding sales events.

    A linear trend fitted to non-Ramadan days is scaled by a weekday factor, then by the median
    actual-to-expected ratio of the season (Ramadan or not). The median excludes spikes from sales
    events. All days with sales are used, but those far below the median volume, such as days with
    only a few misdated orders, are downweighted. The windows hold only one row per calendar day.
    """
    units = col("units")
    weight = col("weight")
    global_window = Window.partitionBy()

    def non_ramadan_mean(value: Column, window: WindowSpec = global_window) -> Column:
        sample_weight = when(
            value.isNotNull() & (col("est_ramadan") == 0), weight.cast("double")
        )
        return safe_divide(
            F.sum(sample_weight * value).over(window), F.sum(sample_weight).over(window)
        )

    def scale_expected(factor: Column) -> Column:
        return col("expected") * coalesce(factor, lit(1.0))

    # Weight the median by units so that days with almost no sales do not pull it down.
    median_units = percentile(units, 0.5, or_zero(units)).over(global_window)
    volume_ratio = when(
        units.isNotNull(), least(2 * safe_divide(units, median_units), lit(1.0))
    )
    epoch_day = unix_date("date_complete")
    elapsed = col("elapsed")
    slope = or_zero(
        safe_divide(
            non_ramadan_mean(elapsed * units), non_ramadan_mean(elapsed * elapsed)
        )
    )
    actual_to_expected = safe_divide(units, col("expected"))
    seasonal_factor = percentile(actual_to_expected, 0.5, or_zero(weight)).over(
        Window.partitionBy("est_ramadan")
    )
    daily_totals = past_sales.groupBy("date_complete").agg(F.sum(units).alias("units"))
    return (
        calendar.join(daily_totals, "date_complete", "left")
        .withColumn("weight", ceil(FULL_WEIGHT * volume_ratio**3))
        .withColumn("elapsed", epoch_day - non_ramadan_mean(epoch_day))
        .withColumn(
            "expected", greatest(non_ramadan_mean(units) + slope * elapsed, lit(0.0))
        )
        .withColumn(
            "expected",
            scale_expected(
                non_ramadan_mean(actual_to_expected, Window.partitionBy("jour_semaine"))
            ),
        )
        .withColumn("expected", scale_expected(seasonal_factor))
        .select("date_complete", "est_ramadan", "expected")
    )


def demand_forecast(star: StarSchema, cutoff: date, horizon_days: int) -> DataFrame:
    """Return daily forecast and actual units per category for ``horizon_days`` after ``cutoff``.

    The store-wide baseline is allocated by each category's historical share, with a separate share
    for Ramadan, when the category mix changes. Orders after ``cutoff`` are used only for actuals.
    """
    day = col("date_complete")
    sales = materialize(
        star.dated(star.orders)
        .groupBy("id_produit", day, "est_ramadan")
        .agg(F.sum("quantite").alias("units"))
        .join(star.products.filter("categorie != ''"), "id_produit")
        .groupBy("categorie", day, "est_ramadan")
        .agg(F.sum("units").alias("units"))
    )
    past_sales = sales.filter(day <= cutoff)

    is_ramadan = col("est_ramadan") == 1
    seasonal_aggs = [
        or_zero(F.sum(when(condition, col("units")))).alias(name)
        for name, condition in (("ramadan", is_ramadan), ("ordinary", ~is_ramadan))
    ]
    store_totals = past_sales.agg(*seasonal_aggs).first()
    category_share = coalesce(
        when(is_ramadan, safe_divide(col("ramadan"), lit(store_totals.ramadan))),
        safe_divide(col("ordinary"), lit(store_totals.ordinary)),
        lit(0.0),
    )
    forecast_dates = sequence(
        lit(cutoff + timedelta(1)), lit(cutoff + timedelta(horizon_days))
    )
    baseline = broadcast_if_small(
        _expected_volume(star.calendar, past_sales), star.calendar
    )
    return (
        past_sales.groupBy("categorie")
        .agg(*seasonal_aggs)
        .withColumn("date_complete", explode(forecast_dates))
        .join(baseline, "date_complete")
        .join(sales.drop("est_ramadan"), ["categorie", "date_complete"], "left")
        .select(
            "categorie",
            day,
            or_zero("units").alias("actual_units"),
            (category_share * col("expected")).alias("forecast_units"),
        )
    )
