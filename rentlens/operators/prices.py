"""Consumer-price series: merging fetch windows, revisions and a compounded index.

Every price fetch returns the latest 384 months, so windows of successive
fetches drift and overlap, and their last months are revised. Each month is
resolved to its newest fetch with one map-side combined aggregation; series
tables are then tiny (series x months) and bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def merged_months(price_records: DataFrame) -> DataFrame:
    """One row per (series, year, month): value and type of the newest fetch carrying it.

    Newest = greatest ``fetched_at``, ties to the larger ``fetch_id``. Within
    that fetch the largest value wins, NULL lowest.
    """
    newest = F.max(
        F.struct(
            "fetched_at",
            "fetch_id",
            F.col("valor").isNotNull().alias("has_value"),
            "valor",
            "fk_tipodato",
        )
    ).alias("_n")
    return price_records.groupBy("series", "anyo", "fk_periodo").agg(newest).select(
        "series",
        F.col("anyo").alias("year"),
        F.col("fk_periodo").alias("month"),
        F.col("_n.valor").alias("value"),
        F.col("_n.fk_tipodato").alias("type"),
        F.col("_n.fetch_id").alias("fetch_id"),
        F.col("_n.fetched_at").alias("fetched_at"),
    )


def annual_summary(months: DataFrame) -> DataFrame:
    """Per series and year: months with a value, their mean, and the December value."""
    return months.groupBy("series", F.col("year").cast("int").alias("year")).agg(
        F.count("value").cast("int").alias("months"),
        F.avg("value").alias("mean_rate"),
        F.max(F.when(F.col("month") == 12, F.col("value"))).alias("december"),
    )


def revisions(price_records: DataFrame) -> DataFrame:
    """Every change of a month's value between successive fetches of its series.

    NULL differs from any number. One shuffle by series month serves both
    the per-fetch aggregate and the window, which runs over one row per
    (series month, fetch), i.e. over the fetches of one series.
    """
    per_fetch = price_records.repartition("series", "anyo", "fk_periodo").groupBy(
        "series", "anyo", "fk_periodo", "fetch_id", "fetched_at"
    ).agg(
        F.max("valor").alias("value"), F.max("fk_tipodato").alias("type")
    )
    w = Window.partitionBy("series", "anyo", "fk_periodo").orderBy("fetched_at", "fetch_id")
    paired = per_fetch.select(
        "series",
        F.col("anyo").alias("year"),
        F.col("fk_periodo").alias("month"),
        F.lag("fetch_id").over(w).alias("old_fetch_id"),
        F.col("fetch_id").alias("new_fetch_id"),
        F.lag("value").over(w).alias("old_value"),
        F.col("value").alias("new_value"),
        F.lag("type").over(w).alias("old_type"),
        F.col("type").alias("new_type"),
    )
    return paired.where(F.col("old_fetch_id").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("new_value")))


def _month_text(month_number):
    year = F.floor(month_number / 12).cast("int")
    month = (month_number - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def window_coverage(price_records: DataFrame) -> DataFrame:
    """Each fetch's month window per series: bounds, distinct months, gaps, repeats, NULLs."""
    m = F.col("anyo") * 12 + F.col("fk_periodo") - 1
    g = price_records.groupBy("fetch_id", "series").agg(
        F.min(m).alias("_first"),
        F.max(m).alias("_last"),
        F.count_distinct(m).alias("months"),
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("valor").isNull(), F.lit(1))).alias("null_values"),
    )
    return g.select(
        "fetch_id",
        "series",
        _month_text(F.col("_first")).alias("first_month"),
        _month_text(F.col("_last")).alias("last_month"),
        F.col("months").cast("bigint").alias("months"),
        (F.col("_last") - F.col("_first") + 1 - F.col("months")).cast("bigint").alias("missing"),
        (F.col("_rows") - F.col("months")).cast("bigint").alias("repeated"),
        F.col("null_values").cast("bigint").alias("null_values"),
    )


def december_rates(months: DataFrame) -> DataFrame:
    """The December value of each series and year (NULL kept when NULL there)."""
    return months.where(F.col("month") == 12).select("series", F.col("year").cast("int").alias("year"), "value")


def cumulative_index(december: DataFrame, base_year: int = 2005) -> DataFrame:
    """A compounded price level from December annual rates, ``base_year`` = 100.

    The index runs from the base year through the last year of the unbroken
    run of non-NULL December values that starts there. A rank window keeps
    exactly that run (years whose offset from the base equals their rank),
    and the product of growth factors is a running sum of logarithms.
    """
    present = december.where((F.col("year") >= base_year) & F.col("value").isNotNull())
    w = Window.partitionBy("series").orderBy("year")
    run = present.withColumn("_rank", F.row_number().over(w)).where(
        F.col("year") - F.lit(base_year) == F.col("_rank") - 1
    )
    growth = F.when(F.col("year") == base_year, F.lit(0.0)).otherwise(F.log1p(F.col("value") / F.lit(100.0)))
    cw = Window.partitionBy("series").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return run.select(
        "series",
        "year",
        (F.lit(100.0) * F.exp(F.sum(growth).over(cw))).alias("index"),
    )
