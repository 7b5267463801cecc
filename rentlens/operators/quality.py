"""Data-quality reports over the indicator panel.

They count what the silver parsing rules reject, where published annual
figures disagree with their quarters, which quarters are present, and how
much each indicator covers. Each is one map-side combined aggregation; the
catalog of indicators is a small fixed table and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.parsing import (
    has_fraction,
    integer_part,
    is_annual,
    is_number_text,
    is_quarter,
)

SERIES = ["indicator_id", "area", "sub_area"]


def with_catalog(rows: DataFrame, indicators: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``measure``, ``grain`` and ``title`` of each row's indicator."""
    catalog = F.broadcast(indicators.select("indicator_id", "measure", "grain", "title"))
    return rows.join(catalog, "indicator_id", how)


def count_if(cond):
    """Number of rows where ``cond`` holds."""
    return F.count(F.when(cond, F.lit(1)))


def parse_audit(rows: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per indicator, the cells failing the silver parsing rules.

    Counts NULL and unparseable years, odd quarter codes, NULL values,
    values failing the parse of their measure (decimal for 'amount', integer
    part for 'quantity'), and counts written with a fraction. Indicators
    missing from the catalog are checked with the decimal parse.
    """
    r = with_catalog(rows, indicators, "left")
    quantity = F.col("measure") == "quantity"
    year, value, quarter = F.col("year"), F.col("value"), F.col("quarter")
    return r.groupBy("indicator_id").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(year.isNull()).alias("null_year"),
        count_if(year.isNotNull() & ~is_number_text(year)).alias("bad_year"),
        count_if(quarter.isNull() | ~quarter.isin("-1", "1", "2", "3", "4")).alias("odd_quarter"),
        count_if(value.isNull()).alias("null_value"),
        count_if(value.isNotNull() & ~is_number_text(value)).alias("bad_value"),
        count_if(quantity & has_fraction(value)).alias("fractional_count"),
    )


def annual_quarter_conflicts(snapshot: DataFrame, indicators: DataFrame) -> DataFrame:
    """Years where a published annual count differs from the sum of its quarters."""
    r = with_catalog(snapshot, indicators).where(F.col("measure") == "quantity")
    typed = r.select(
        *SERIES,
        integer_part("year").alias("year"),
        integer_part("value", "bigint").alias("v"),
        is_annual("quarter").alias("annual"),
        is_quarter("quarter").alias("in_quarter"),
    ).where(F.col("year").isNotNull())
    g = typed.groupBy(*SERIES, "year").agg(
        F.max(F.when(F.col("annual"), F.col("v"))).alias("published"),
        F.sum(F.when(F.col("in_quarter"), F.col("v"))).cast("bigint").alias("quarter_sum"),
        F.count(F.when(F.col("in_quarter"), F.lit(1))).alias("n_quarter_rows"),
    )
    return g.where(
        F.col("published").isNotNull()
        & F.col("quarter_sum").isNotNull()
        & (F.col("published") != F.col("quarter_sum"))
    ).select(*SERIES, "year", "published", "quarter_sum", "n_quarter_rows",
             (F.col("published") - F.col("quarter_sum")).alias("diff"))


def quarter_completeness(snapshot: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per quarterly series and year: the quarters present and whether an annual figure exists.

    At most four distinct quarters are gathered per group.
    """
    r = with_catalog(snapshot, indicators).where(F.col("grain") == "quarterly")
    typed = r.select(
        *SERIES,
        integer_part("year").alias("year"),
        F.when(is_quarter("quarter"), F.col("quarter").cast("int")).alias("q"),
        F.coalesce(is_annual("quarter"), F.lit(False)).alias("annual"),
    ).where(F.col("year").isNotNull())
    g = typed.groupBy(*SERIES, "year").agg(
        F.array_sort(F.collect_set("q")).alias("quarters"),
        F.max(F.col("annual")).alias("has_annual"),
    )
    return g.select(
        *SERIES,
        "year",
        "quarters",
        F.size("quarters").cast("int").alias("n_quarters"),
        "has_annual",
        (F.size("quarters") == 4).alias("complete"),
    )


def indicator_coverage(snapshot: DataFrame, indicators: DataFrame) -> DataFrame:
    """How many geographies and years each indicator covers, and its annual share.

    Geographies are counted exactly: rows are first reduced to one per
    (indicator, geography) by a map-side combined aggregation.
    """
    per_geo = snapshot.groupBy("indicator_id", "area", "sub_area").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(integer_part("year")).alias("_first"),
        F.max(integer_part("year")).alias("_last"),
        F.count(F.when(is_annual("quarter"), F.lit(1))).alias("_annual"),
    )
    per_ind = per_geo.groupBy("indicator_id").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.sum("_rows").alias("n_rows"),
        F.min("_first").alias("first_year"),
        F.max("_last").alias("last_year"),
        F.sum("_annual").alias("_annual"),
    )
    titles = F.broadcast(indicators.select("indicator_id", "title"))
    return per_ind.join(titles, "indicator_id", "left").select(
        "indicator_id",
        "title",
        "n_series",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "first_year",
        "last_year",
        (F.col("_annual") / F.col("n_rows")).alias("annual_share"),
    )
