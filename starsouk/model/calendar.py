"""The date dimension."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    expr,
    lit,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

from starsouk.functions.dates import date_key
from starsouk.schema import DIM_DATE, IN_CALENDAR
from starsouk.settings import DEFAULTS, Calendar
from starsouk.storage.warehouse import Warehouse


def build_date_dimension(
    spark: SparkSession, calendar: Calendar = DEFAULTS.calendar
) -> DataFrame:
    """Build one row per day (bounds inclusive) with English names, ISO weeks and Monday as 1."""
    start = calendar.start
    end = calendar.end
    ramadan = calendar.ramadan
    day = col("date_complete")
    days = spark.range(0, (end - start).days + 1, numPartitions=1).select(
        date_add(lit(start), col("id").cast("int")).alias("date_complete")
    )
    attributes = {
        "id_temps": date_key(day),
        "jour": dayofmonth(day),
        "mois": month(day),
        "nom_mois": date_format(day, "MMMM"),
        "trimestre": quarter(day),
        "annee": year(day),
        "semaine": weekofyear(day),
        "jour_semaine": weekday(day) + 1,
        "nom_jour": date_format(day, "EEEE"),
        "est_weekend": weekday(day) >= 5,
        "est_ramadan": reduce(
            or_, (day.between(*period) for period in ramadan), lit(False)
        ),
    }
    return DIM_DATE.conform(days.withColumns(attributes))


def get_calendar(warehouse: Warehouse) -> DataFrame:
    """Return the warehouse's date dimension, or the default one if it has none."""
    table_exists = warehouse.exists(DIM_DATE)
    return (
        warehouse.read(DIM_DATE)
        if table_exists
        else build_date_dimension(warehouse.spark)
    )


def is_in_calendar(dim_date: DataFrame) -> Column:
    """Return a predicate that ``id_temps`` is within the date dimension's range, inclusive."""
    return col("id_temps").between(
        *dim_date.agg(F.min("id_temps"), F.max("id_temps")).first()
    )


def is_in_warehouse_calendar(warehouse: Warehouse) -> Column:
    """Apply :func:`is_in_calendar` to :func:`get_calendar`; the default needs no Spark job."""
    return (
        is_in_calendar(warehouse.read(DIM_DATE))
        if warehouse.exists(DIM_DATE)
        else expr(IN_CALENDAR)
    )
