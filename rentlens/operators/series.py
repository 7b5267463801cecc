"""Analytics over yearly series keyed by geography.

Inputs are annual tables with one or a few rows per (area, sub_area, year),
so each geography carries at most a few dozen years: a bound set by the
calendar, not by data volume. Windows partitioned by geography therefore stay
small however many geographies there are, and everything is expressed with
built-in functions (windows, sequences, higher-order array functions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentlens.functions.keys import null_safe_join
from rentlens.functions.stats import complete_pairs, pearson

GEOGRAPHY = ["area", "sub_area"]


def yearly_mean_rent(rent: DataFrame) -> DataFrame:
    """One rent per (area, sub_area, year): the mean of its non-NULL amounts.

    NULL years and years without any amount are dropped.
    """
    return (
        rent.where(F.col("year").isNotNull())
        .groupBy(*GEOGRAPHY, "year")
        .agg(F.avg("amount").alias("amount"))
        .where(F.col("amount").isNotNull())
    )


def growth_yoy(yearly: DataFrame) -> DataFrame:
    """Year-over-year percentage change against exactly the previous calendar year.

    ``prev_year`` and ``growth_pct`` are NULL when year - 1 is absent or its
    amount is 0; the change never reaches back over a gap.
    """
    w = Window.partitionBy(*GEOGRAPHY).orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_amount = F.lag("amount").over(w)
    ok = (prev_year == F.col("year") - 1) & (prev_amount != 0)
    return yearly.select(
        *GEOGRAPHY,
        "year",
        "amount",
        F.when(ok, F.col("year") - 1).alias("prev_year"),
        F.when(ok, F.lit(100.0) * (F.col("amount") / prev_amount - 1)).alias("growth_pct"),
    )


def interpolate_missing_years(values: DataFrame) -> DataFrame:
    """Fill the years missing between present years by straight-line interpolation.

    Each present year is paired with the next present year of its geography
    (a window over the geography's years); a gap generates its missing years
    with ``sequence``. Nothing is extrapolated past the first or last year.
    """
    w = Window.partitionBy(*GEOGRAPHY).orderBy("year")
    with_next = values.select(
        *GEOGRAPHY,
        "year",
        "value",
        F.lead("year").over(w).alias("next_year"),
        F.lead("value").over(w).alias("next_value"),
    )
    present = with_next.select(*GEOGRAPHY, "year", "value", F.lit(False).alias("imputed"))
    gaps = with_next.where(F.col("next_year") > F.col("year") + 1)
    filled = gaps.select(
        *GEOGRAPHY,
        F.explode(F.sequence(F.col("year") + 1, F.col("next_year") - 1)).alias("y"),
        "year",
        "value",
        "next_year",
        "next_value",
    ).select(
        *GEOGRAPHY,
        F.col("y").alias("year"),
        (
            F.col("value")
            + (F.col("next_value") - F.col("value"))
            * (F.col("y") - F.col("year")).cast("double")
            / (F.col("next_year") - F.col("year")).cast("double")
        ).alias("value"),
        F.lit(True).alias("imputed"),
    )
    return present.unionByName(filled)


def exponential_smoothing(values: DataFrame, alpha: float = 0.5) -> DataFrame:
    """Exponentially smoothed level per geography over its present years.

    smoothed(first) = value; smoothed = alpha * value + (1 - alpha) * previous
    smoothed. The recursion runs JVM-side with ``aggregate`` over the
    geography's year-sorted values (bounded by the number of calendar years).
    """
    per_geo = values.groupBy(*GEOGRAPHY).agg(
        F.array_sort(F.collect_list(F.struct("year", "value"))).alias("points")
    )
    a = F.lit(float(alpha))
    start = F.struct(
        F.lit(None).cast("double").alias("level"),
        F.array().cast("array<struct<year:int,value:double,smoothed:double>>").alias("out"),
    )

    def step(acc, p):
        level = F.when(acc["level"].isNull(), p["value"]).otherwise(a * p["value"] + (F.lit(1.0) - a) * acc["level"])
        return F.struct(
            level.alias("level"),
            F.array_append(
                acc["out"],
                F.struct(p["year"].alias("year"), p["value"].alias("value"), level.alias("smoothed")),
            ).alias("out"),
        )

    smoothed = per_geo.select(*GEOGRAPHY, F.aggregate("points", start, step)["out"].alias("out"))
    return smoothed.select(*GEOGRAPHY, F.inline("out"))


def trailing_mean(values: DataFrame, years: int = 3) -> DataFrame:
    """Mean of the present values of the ``years`` calendar years ending at each year."""
    w = Window.partitionBy(*GEOGRAPHY).orderBy("year").rangeBetween(-(years - 1), 0)
    return values.select(
        *GEOGRAPHY,
        "year",
        "value",
        F.avg("value").over(w).alias(f"mean_{years}y"),
        F.count("value").over(w).cast("int").alias("n_years"),
    )


def linear_trend_forecast(values: DataFrame, latest: int = 10, min_years: int = 3) -> DataFrame:
    """Least-squares line over each geography's ``latest`` present years and
    the forecast for the year after the last one."""
    w = Window.partitionBy(*GEOGRAPHY).orderBy(F.col("year").desc())
    recent = values.where(F.col("value").isNotNull()).withColumn("_rank", F.row_number().over(w)).where(
        F.col("_rank") <= latest
    )
    fit = recent.groupBy(*GEOGRAPHY).agg(
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.regr_slope("value", "year").alias("slope"),
        F.regr_intercept("value", "year").alias("intercept"),
        F.max("year").alias("last_year"),
    ).where(F.col("n_years") >= min_years)
    return fit.select(
        *GEOGRAPHY,
        "n_years",
        "slope",
        (F.col("last_year") + 1).alias("forecast_year"),
        (F.col("intercept") + F.col("slope") * (F.col("last_year") + 1)).alias("forecast"),
    )


def year_gaps(series: DataFrame, keys: list[str]) -> DataFrame:
    """The calendar years missing inside each series between its first and last year."""
    w = Window.partitionBy(*keys).orderBy("year")
    with_next = series.select(*keys, "year", F.lead("year").over(w).alias("next_year"))
    gaps = with_next.where(F.col("next_year") > F.col("year") + 1)
    return gaps.select(
        *keys,
        F.explode(F.sequence(F.col("year") + 1, F.col("next_year") - 1)).alias("missing_year"),
        F.col("year").alias("prev_year"),
        "next_year",
    )


def robust_outliers(series: DataFrame, keys: list[str], threshold: float = 3.5) -> DataFrame:
    """Values far from their series' median by the modified z-score.

    score = 0.6745 * (value - median) / MAD, MAD being the median absolute
    deviation. Series with MAD 0 flag nothing. Medians are exact, computed
    per series (a few dozen yearly values).
    """
    w = Window.partitionBy(*keys)
    with_median = series.withColumn("median", F.median("value").over(w))
    with_mad = with_median.withColumn("_mad", F.median(F.abs(F.col("value") - F.col("median"))).over(w))
    scored = with_mad.where(F.col("_mad") > 0).withColumn(
        "score", F.lit(0.6745) * (F.col("value") - F.col("median")) / F.col("_mad")
    )
    return scored.where(F.abs(F.col("score")) > threshold).select(*keys, "year", "value", "median", "score")


def lagged_correlation(x: DataFrame, y: DataFrame, lags: list[int], first_year: int) -> DataFrame:
    """Pearson's r of x in year t - k with y in year t, per geography and lag k.

    The x side is replicated once per lag (a fixed, small factor) and meets
    y in an equi-join on (geography, t).
    """
    shifted = x.select(
        *GEOGRAPHY,
        F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag"),
        "year",
        F.col("value").alias("x"),
    ).select(*GEOGRAPHY, "lag", (F.col("year") + F.col("lag")).alias("year"), "x")
    yy = y.where(F.col("year") >= first_year).select(*GEOGRAPHY, "year", F.col("value").alias("y"))
    pairs = null_safe_join(shifted, yy, [*GEOGRAPHY, "year"])
    return pairs.groupBy(*GEOGRAPHY, F.col("lag").cast("int").alias("lag")).agg(
        complete_pairs("x", "y").alias("n_pairs"), pearson("x", "y").alias("pearson_r")
    ).where(F.col("n_pairs") > 0)


def ratio_of(a: DataFrame, b: DataFrame, a_name: str, b_name: str, ratio_name: str, scale: float = 1.0) -> DataFrame:
    """Join two yearly value tables on geography and year and divide them.

    ``ratio = scale * a / b``, NULL when b is 0.
    """
    left = a.select(*GEOGRAPHY, "year", F.col("value").alias(a_name))
    right = b.select(*GEOGRAPHY, "year", F.col("value").alias(b_name))
    joined = null_safe_join(left, right, [*GEOGRAPHY, "year"])
    return joined.withColumn(
        ratio_name,
        F.when(F.col(b_name) != 0, F.lit(scale) * F.col(a_name) / F.col(b_name)),
    )


def top_k_per_year(values: DataFrame, k: int = 10) -> DataFrame:
    """The k highest values of each year, ties at the boundary kept.

    ``rank`` = 1 + the number of strictly higher values that year. The filter
    on a rank window lets Spark cut each partition to its own top k before
    the shuffle (window group limit), so only a few rows per year move.
    """
    w = Window.partitionBy("year").orderBy(F.col("value").desc())
    ranked = values.where(F.col("value").isNotNull()).withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)
