"""Standardize free-text city names and resolve their regions and region keys."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    flatten,
    isnull,
    length,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from starsouk.functions.numbers import parse_integer
from starsouk.functions.text import fold, or_blank, tidy
from starsouk.operators.frames import union_all
from starsouk.operators.numbering import number_rows_by_position
from starsouk.operators.skew import broadcast_or_salted_join
from starsouk.schema import (
    DIM_REGION,
    UNKNOWN_PLACE,
    UNKNOWN_REGION,
    UNKNOWN_REGION_KEY,
)
from starsouk.sources import feeds
from starsouk.sources.locations import Sources

_NGRAM_LENGTH = 3


def _char_ngrams(text: Column) -> Column:
    positions = sequence(lit(1), length(text) + 1)
    lengths = range(_NGRAM_LENGTH + 1)
    ngrams = transform(
        positions, lambda pos: array(*[substring(text, pos, n) for n in lengths])
    )
    return array_distinct(flatten(ngrams))


class Gazetteer:
    """Lookups over the city and spelling-variant reference tables that preserve row counts.

    Lookup size depends only on these two tables, and the lookups are broadcast while the tables
    are small. Otherwise, skewed city keys are salted using the input's first column.
    """

    def __init__(self, cities: DataFrame, variants: DataFrame) -> None:
        self.cities = cities
        self.variants = variants

    @classmethod
    def of(cls, sources: Sources) -> Gazetteer:
        """Build a gazetteer from a run's source feeds."""
        return cls(sources.open(feeds.CITIES), sources.open(feeds.CITY_VARIANTS))

    @cached_property
    def aliases(self) -> DataFrame:
        """One ``(alias, nom_ville_standard, origin)`` row per lower-cased name, code or variant.

        A variant matches every city whose name contains its base name. Duplicate aliases are
        resolved by preferring variants, then later source lines, then codes over names.
        """
        cities = self.cities.selectExpr(
            "line_no AS city_line",
            "nom_ville_standard",
            "lower(nom_ville_standard) AS name",
            "lower(code_ville) AS code",
        )
        canonical_aliases = cities.unpivot(
            ["city_line", "nom_ville_standard"], ["name", "code"], "origin", "alias"
        )
        # A name containing the base name also contains its prefix, so use that as an equi-join key.
        variants = self.variants.selectExpr(
            "line_no AS variant_line",
            "variante AS alias",
            "'variant' AS origin",
            "base_ville",
            f"left(base_ville, {_NGRAM_LENGTH}) AS gram",
        )
        variant_aliases = (
            cities.withColumn("gram", explode(_char_ngrams(col("name"))))
            .join(variants, "gram")
            .filter("contains(name, base_ville)")
        )
        priority = struct("variant_line", "city_line", col("origin") == "code")
        return (
            union_all([canonical_aliases, variant_aliases])
            .groupBy("alias")
            .agg(
                max_by(struct("nom_ville_standard", "origin"), priority).alias("winner")
            )
            .select("alias", "winner.*")
        )

    @cached_property
    def regions(self) -> DataFrame:
        """The geography dimension."""
        return build_region_dimension(self.cities)

    def harmonize(
        self, df: DataFrame, city_col: str, outcome: str | None = None
    ) -> DataFrame:
        """Standardize raw city names. Unmatched names are trimmed and title-cased.

        ``outcome`` names an optional match status column: ``blank``, ``matched`` or ``unmatched``.
        """
        lookup = self.aliases.selectExpr(
            "alias AS _alias", "nom_ville_standard AS _city"
        )
        keyed_df = df.withColumn("_alias", fold(city_col))
        reference_data = union_all([self.cities, self.variants])
        is_blank = or_blank(city_col) == ""
        city_name = when(is_blank, UNKNOWN_PLACE).otherwise(
            coalesce("_city", tidy(city_col))
        )
        columns = {city_col: city_name}
        if outcome:
            columns[outcome] = (
                when(is_blank, "blank")
                .when(isnull("_city"), "unmatched")
                .otherwise("matched")
            )
        return (
            broadcast_or_salted_join(
                keyed_df,
                lookup,
                "_alias",
                row_id=df.columns[0],
                sized_by=reference_data,
            )
            .withColumns(columns)
            .drop("_alias", "_city")
        )

    def locate(self, df: DataFrame, city_col: str) -> DataFrame:
        """Standardize a city column and add its ``id_region``, ``region_admin`` and ``zone_geo``.

        If a name is duplicated in the city reference table, its first row is used.
        """
        lookup = city_lookup_by_name(self.regions).withColumnRenamed(
            "nom_ville_standard", city_col
        )
        unknown_defaults = {
            "id_region": UNKNOWN_REGION_KEY,
            "region_admin": UNKNOWN_REGION,
            "zone_geo": UNKNOWN_PLACE,
        }
        standardized = self.harmonize(df, city_col)
        joined = broadcast_or_salted_join(
            standardized, lookup, city_col, row_id=df.columns[0], sized_by=self.cities
        )
        return joined.fillna(unknown_defaults)


def city_lookup_by_name(regions: DataFrame) -> DataFrame:
    """Return the region key, region and zone from the first row for each standard city name."""
    return regions.groupBy("nom_ville_standard").agg(
        F.min("id_region").alias("id_region"),
        min_by("region_admin", "id_region").alias("region_admin"),
        min_by("zone_geo", "id_region").alias("zone_geo"),
    )


def build_region_dimension(cities: DataFrame) -> DataFrame:
    """Return one row per city, numbered in file order. Unparseable populations and postcodes are 0."""
    numbered = number_rows_by_position(cities, "line_no", "id_region")
    return numbered.withColumns(
        {
            "id_region": col("id_region").cast("int"),
            "population": parse_integer(col("population"), default=0),
            "code_postal": parse_integer(col("code_postal"), default=0),
        }
    ).select(*DIM_REGION.columns)
