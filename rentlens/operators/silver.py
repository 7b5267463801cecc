"""Silver layer: typed yearly series per geography.

Silver turns the all-string bronze panels into typed series keyed by
``(area, sub_area, year)`` and reconciles annual figures with quarterly ones.
Every geography is handled in the same job; the reference city is one slice.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.parsing import QUARTERS, decimal_value, integer_part, is_annual, is_quarter

GEOGRAPHY = ["area", "sub_area"]


def annual_rent(bronze_rents: DataFrame) -> DataFrame:
    """Published annual rent rows, typed; no fallback to quarters, no dedup.

    ``year`` is the integer part of the trimmed text, ``amount`` the decimal
    value; anything unparseable becomes NULL.
    """
    return bronze_rents.where(is_annual("quarter")).select(
        "area",
        "sub_area",
        integer_part("year").alias("year"),
        decimal_value("amount").alias("amount"),
    )


def _typed_homes(bronze_homes: DataFrame) -> DataFrame:
    return bronze_homes.select(
        "area",
        "sub_area",
        "quarter",
        integer_part("year").alias("year"),
        integer_part("quantity", "bigint").alias("quantity"),
    )


def annual_homes(bronze_homes: DataFrame) -> DataFrame:
    """Published annual counts united with per-year sums of quarter rows,
    exact duplicates removed.

    A year keeps two rows when the published figure differs from (or is NULL
    beside) the sum of its quarters. Any non-NULL quarter code other than
    '-1' counts as a quarter; rows with a NULL quarter vanish. The sum is
    combined map-side, so a large geography never lands in one task.
    """
    typed = _typed_homes(bronze_homes)
    published = typed.where(is_annual("quarter")).select(*GEOGRAPHY, "year", "quantity")
    summed = (
        typed.where(F.col("quarter").isNotNull() & ~is_annual("quarter"))
        .groupBy(*GEOGRAPHY, "year")
        .agg(F.sum("quantity").alias("quantity"))
    )
    return published.unionByName(summed).distinct()


def annual_homes_prefer_published(bronze_homes: DataFrame) -> DataFrame:
    """One figure per geography and year: the published annual count, else
    the sum of that year's quarters.

    ``source`` says which one was used ('quarters' also when that sum is NULL).
    """
    typed = _typed_homes(bronze_homes).where(F.col("quarter").isNotNull())
    annual = is_annual("quarter")
    grouped = typed.groupBy(*GEOGRAPHY, "year").agg(
        F.max(F.when(annual, F.col("quantity"))).alias("published"),
        F.sum(F.when(~annual, F.col("quantity"))).alias("quarter_sum"),
    )
    has_published = F.col("published").isNotNull()
    return grouped.select(
        *GEOGRAPHY,
        "year",
        F.when(has_published, F.col("published")).otherwise(F.col("quarter_sum")).alias("quantity"),
        F.when(has_published, F.lit("published")).otherwise(F.lit("quarters")).alias("source"),
    )


def unfinished_years(snapshot: DataFrame) -> DataFrame:
    """The full-year count to expect of every series whose latest year has only some quarters.

    The quarters so far are scaled by the share that the same quarters had in the series' earlier
    complete years. The latest year is left out when it is complete or has a published annual
    count. The estimate is NULL without an earlier complete year, or where that share is 0.
    """
    series = ["indicator_id", *GEOGRAPHY]
    typed = snapshot.select(*series, "quarter", integer_part("year").alias("year"), integer_part("value", "bigint").alias("count"))
    years = typed.where(F.col("year").isNotNull() & F.col("count").isNotNull()).groupBy(*series, "year").agg(
        *(F.max(F.when(F.col("quarter") == q, F.col("count"))).alias(f"q{q}") for q in QUARTERS),
        F.coalesce(F.bool_or(is_annual("quarter")), F.lit(False)).alias("published"),
    )
    counts = [F.col(f"q{q}") for q in QUARTERS]
    started = F.coalesce(*counts).isNotNull()
    complete = reduce(lambda found, c: found & c.isNotNull(), counts, F.lit(True))
    # A latest year that is kept isn't complete, so every complete year of its series is an earlier one.
    # Single numbers, unlike a struct of the latest year, are grouped without sorting all years first.
    per_series = years.where(started).groupBy(*series).agg(
        F.max("year").alias("year"),
        *(F.max_by(c, "year").alias(c) for c in (*(f"q{q}" for q in QUARTERS), "published")),
        *(F.sum(F.when(complete, c)).alias(f"usual{q}") for q, c in zip(QUARTERS, counts, strict=True)),
    )
    latest = per_series.where(~F.col("published") & ~complete)

    usual = [F.col(f"usual{q}") for q in QUARTERS]
    so_far = reduce(add, (F.coalesce(c, F.lit(0)) for c in counts))
    same_quarters = reduce(add, (F.when(c.isNotNull(), u).otherwise(0) for c, u in zip(counts, usual, strict=True)))
    all_quarters = reduce(add, usual)
    present = F.array_compact(F.array(*(F.when(c.isNotNull(), int(q)) for q, c in zip(QUARTERS, counts, strict=True))))
    shared = latest.select(
        *series, "year", present.alias("quarters"), so_far.alias("so_far"),
        F.when(all_quarters != 0, same_quarters / all_quarters).alias("usual_share"),
    )
    return shared.withColumn("estimate", F.when(F.col("usual_share") != 0, F.col("so_far") / F.col("usual_share")))


def consumer_index(bronze_ci: DataFrame) -> DataFrame:
    """Monthly rates, one per (year, month), from the newest fetch carrying the month.

    Fetch windows drift and overlap, and their last months are revised; the
    newest fetch (greatest ``fetched_at``, ties to the larger id) wins even
    when its value is NULL. One map-side combined aggregation.
    """
    newest = F.max(F.struct("fetched_at", "fetch_id", "value")).alias("_newest")
    return bronze_ci.groupBy("year", "month").agg(newest).select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("_newest.value").cast("double").alias("value"),
    )


def annual_series(snapshot: DataFrame, indicators: DataFrame) -> DataFrame:
    """One annual figure per indicator, geography and year, for every catalog indicator.

    A published annual value wins (mean for 'amount' measures, largest for
    'quantity'); otherwise the quarter rows are combined (mean for 'amount',
    sum for 'quantity'). Groups with neither give no row. The catalog is a
    small fixed table and is broadcast; the measure is attached after the
    aggregation so that the aggregation buffers are all fixed-width and the
    aggregate runs as a hash aggregate.
    """
    catalog = F.broadcast(indicators.select("indicator_id", "measure"))
    typed = snapshot.join(catalog.select("indicator_id"), "indicator_id", "left_semi").select(
        "indicator_id",
        *GEOGRAPHY,
        integer_part("year").alias("year"),
        decimal_value("value").alias("v"),
        is_annual("quarter").alias("annual"),
        is_quarter("quarter").alias("in_quarter"),
    ).where(F.col("year").isNotNull())
    g = typed.groupBy("indicator_id", *GEOGRAPHY, "year").agg(
        F.avg(F.when(F.col("annual"), F.col("v"))).alias("pub_mean"),
        F.max(F.when(F.col("annual"), F.col("v"))).alias("pub_max"),
        F.avg(F.when(F.col("in_quarter"), F.col("v"))).alias("q_mean"),
        F.sum(F.when(F.col("in_quarter"), F.col("v"))).alias("q_sum"),
    ).join(catalog, "indicator_id")
    is_amount = F.col("measure") == F.lit("amount")
    published = F.when(is_amount, F.col("pub_mean")).otherwise(F.col("pub_max"))
    quarters = F.when(is_amount, F.col("q_mean")).otherwise(F.col("q_sum"))
    return g.select(
        "indicator_id",
        *GEOGRAPHY,
        "year",
        F.coalesce(published, quarters).alias("value"),
        F.when(published.isNotNull(), F.lit("published"))
        .when(quarters.isNotNull(), F.lit("quarters"))
        .alias("source"),
    ).where(F.col("value").isNotNull())


def indicator_values(series: DataFrame, indicator_id: int, name: str = "value") -> DataFrame:
    """One indicator's annual values as ``(area, sub_area, year, <name>)``."""
    return series.where(F.col("indicator_id") == F.lit(indicator_id)).select(
        *GEOGRAPHY, "year", F.col("value").alias(name)
    )
