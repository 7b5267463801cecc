"""Gold layer: the answers to the three questions, for every geography.

1. Is the city building more or fewer homes?  ``started_vs_finished``,
   ``before_after_average``.
2. Does house building correlate with rent?  ``rent_trend``,
   ``supply_rent_correlation`` (and the literal positional variant).
3. Does rent follow inflation?  ``year_end_inflation``,
   ``inflation_adjusted_rent``.

Every table stays a DataFrame; nothing is collected. Groups, joins and windows
are keyed by geography, so no step runs in a single partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentlens.functions.keys import null_safe_condition, null_safe_join
from rentlens.functions.stats import complete_pairs, pearson

GEOGRAPHY = ["area", "sub_area"]
PIVOT_YEAR = 2007  # the financial-crisis pivot
FIRST_YEAR = 2005  # first year compared with rents
YEAR_END_MONTH = 12  # the month whose annual rate stands for the year


def started_vs_finished(started: DataFrame, finished: DataFrame) -> DataFrame:
    """Homes started beside homes finished per geography and year, with the gap.

    Each side first takes its largest count per year (a year may carry both a
    published figure and a differing quarter sum), then the sides meet in a
    full outer join so years present on one side only survive.
    """
    keys = [*GEOGRAPHY, "year"]
    s = started.where(F.col("year").isNotNull()).groupBy(*keys).agg(F.max("quantity").alias("started"))
    f = finished.where(F.col("year").isNotNull()).groupBy(*keys).agg(F.max("quantity").alias("finished"))
    joined = s.join(f, on=null_safe_condition(s, f, keys), how="full")
    return joined.select(
        *[F.coalesce(s[k], f[k]).alias(k) for k in keys],
        s["started"],
        f["finished"],
        (s["started"] - f["finished"]).alias("gap"),
    )


def before_after_average(finished: DataFrame, pivot: int = PIVOT_YEAR) -> DataFrame:
    """Mean homes finished strictly before and strictly after ``pivot``, in one pass.

    Every row counts (a year with two rows counts twice); the pivot year and
    NULL years are in neither mean; an empty side is NULL.
    """
    year = F.col("year")
    return finished.groupBy(*GEOGRAPHY).agg(
        F.avg(F.when(year < pivot, F.col("quantity"))).alias("avg_before"),
        F.avg(F.when(year > pivot, F.col("quantity"))).alias("avg_after"),
    )


def rent_trend(rent: DataFrame) -> DataFrame:
    """Annual rent by year, the table behind the rent line chart."""
    return rent.select(*GEOGRAPHY, "year", "amount")


def supply_rent_correlation(finished: DataFrame, rent: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Pearson's r between homes finished and rent, pairing rows by year.

    Pairs are all combinations of a homes row and a rent row of the same
    geography and year (from ``first_year``), both measures non-NULL. Both
    inputs hold a handful of rows per geography and year, so the join cannot
    fan out. r is NULL when either side does not vary.
    """
    keys = [*GEOGRAPHY, "year"]
    h = finished.where((F.col("year") >= first_year) & F.col("quantity").isNotNull())
    r = rent.where((F.col("year") >= first_year) & F.col("amount").isNotNull())
    pairs = h.join(r, on=keys, how="inner")
    return pairs.groupBy(*GEOGRAPHY).agg(
        complete_pairs("quantity", "amount").alias("n_pairs"),
        pearson("quantity", "amount").alias("pearson_r"),
    )


def positional_supply_rent_correlation(finished: DataFrame, rent: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """The literal pairing: the i-th homes row with the i-th rent row.

    Homes rows are filtered to ``first_year`` on, rent rows are not; each
    side is numbered in year order (then value), as the stored series are
    sorted, and the rows with equal numbers form the pairs. Numbering uses a
    window per geography over its yearly rows, which is small.
    """
    wh = Window.partitionBy(*GEOGRAPHY).orderBy(F.col("year").asc_nulls_first(), F.col("quantity").asc_nulls_first())
    wr = Window.partitionBy(*GEOGRAPHY).orderBy(F.col("year").asc_nulls_first(), F.col("amount").asc_nulls_first())
    h = finished.where(F.col("year") >= first_year).select(*GEOGRAPHY, "quantity", F.row_number().over(wh).alias("position"))
    r = rent.select(*GEOGRAPHY, "amount", F.row_number().over(wr).alias("position"))
    pairs = h.join(r, on=[*GEOGRAPHY, "position"], how="inner")
    return pairs.groupBy(*GEOGRAPHY).agg(
        complete_pairs("quantity", "amount").alias("n_pairs"),
        pearson("quantity", "amount").alias("pearson_r"),
    ).where(F.col("n_pairs") > 0)


def year_end_inflation(cpi: DataFrame, month: int = YEAR_END_MONTH, first_year: int = FIRST_YEAR) -> DataFrame:
    """The ``month`` rate of each year from ``first_year`` on."""
    return cpi.where((F.col("month") == month) & (F.col("year") >= first_year)).select("year", "month", "value")


def inflation_adjusted_rent(rent: DataFrame, cpi: DataFrame, month: int = YEAR_END_MONTH) -> DataFrame:
    """Each year's rent beside the previous matched year's rent grown by this
    year's year-end rate: ``lag(amount) * (1 + rate / 100)``.

    Rent rows meet the year-end rates in an inner join on year, so a year
    with no rate drops out and the next year reaches further back. The step
    is never compounded. The rates have at most one row per calendar year, a
    bound independent of data volume, so they are broadcast. The window is
    partitioned by geography over its yearly rows.
    """
    rates = F.broadcast(cpi.where(F.col("month") == month).select("year", F.col("value").alias("_rate")))
    matched = rent.join(rates, on="year", how="inner")
    w = Window.partitionBy(*GEOGRAPHY).orderBy(F.col("year"), F.col("amount").asc_nulls_first())
    return matched.select(
        *GEOGRAPHY,
        "year",
        "amount",
        (F.lag("amount").over(w) * (F.lit(1.0) + F.col("_rate") / F.lit(100.0))).alias("adjusted_price"),
    )


def share_above_inflation(rent: DataFrame, cpi: DataFrame, month: int = YEAR_END_MONTH) -> DataFrame:
    """Per geography, how many years' rent exceeded the previous matched year's rent grown by inflation.

    A matched year has a year-end row, if only with a NULL rate. It is compared when its rent,
    its rate and the previous matched year's rent are known.
    """
    yearly = rent.where(F.col("year").isNotNull()).groupBy(*GEOGRAPHY, "year").agg(F.avg("amount").alias("rent"))
    rates = F.broadcast(cpi.where(F.col("month") == month).select("year", F.col("value").alias("rate")))
    before = F.lag("rent").over(Window.partitionBy(*GEOGRAPHY).orderBy("year"))
    above = yearly.join(rates, "year").select(*GEOGRAPHY, (F.col("rent") > before * (1 + F.col("rate") / 100)).alias("above"))
    counted = above.groupBy(*GEOGRAPHY).agg(F.count("above").alias("years"), F.count_if("above").alias("years_above"))
    return counted.where("years > 0").withColumn("share_above", F.col("years_above") / F.col("years"))


def answers(finished: DataFrame, rent: DataFrame, cpi: DataFrame) -> DataFrame:
    """More or fewer homes, homes against rent, and rent against inflation, for every geography.

    A NULL area is a geography level of its own, also when homes meet rents.
    """
    none = "\x00"  # stands for a NULL area, which plain joins would not match
    finished, rent = (df.withColumn("area", F.coalesce("area", F.lit(none))) for df in (finished, rent))
    every = finished.select(*GEOGRAPHY).unionByName(rent.select(*GEOGRAPHY)).distinct()
    before, after = F.col("avg_before"), F.col("avg_after")
    building = F.when(after > before, "more").when(after < before, "fewer").when(after == before, "same")
    joined = (
        every.join(before_after_average(finished), GEOGRAPHY, "left")
        .join(supply_rent_correlation(finished, rent), GEOGRAPHY, "left")
        .join(share_above_inflation(rent, cpi), GEOGRAPHY, "left")
    )
    return joined.select(
        F.when(F.col("area") != none, F.col("area")).alias("area"), "sub_area", "avg_before", "avg_after", building.alias("building"),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) if c != "homes_rent_r" else F.col("pearson_r").alias(c)
          for c in ("n_pairs", "homes_rent_r", "years", "years_above")),
        "share_above",
    )


def changed_years(old: DataFrame, new: DataFrame, measure: str) -> DataFrame:
    """Per geography, the number of years whose largest ``measure`` differs between two series."""
    sides = old.select(*GEOGRAPHY, "year", F.col(measure).alias("old")).unionByName(
        new.select(*GEOGRAPHY, "year", F.col(measure).alias("new")), allowMissingColumns=True
    )
    years = sides.where(F.col("year").isNotNull()).groupBy(*GEOGRAPHY, "year").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return years.where(~F.col("old").eqNullSafe(F.col("new"))).groupBy(*GEOGRAPHY).agg(F.count(F.lit(1)).alias("years"))


def answer_changes(old: tuple[DataFrame, DataFrame, DataFrame], new: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """The answers of every geography before and after, and how many yearly figures behind them moved.

    ``old`` and ``new`` hold homes finished, rents and the consumer index. A geography that only
    one of them knows has NULL answers on the other side.
    """
    parts = [
        answers(*series).select(*GEOGRAPHY, *(F.col(c).alias(f"{side}_{c}") for c in ("building", "homes_rent_r", "share_above")))
        for side, series in (("old", old), ("new", new))
    ]
    parts.append(changed_years(old[1], new[1], "amount").withColumnRenamed("years", "rents_changed"))
    parts.append(changed_years(old[0], new[0], "quantity").withColumnRenamed("years", "homes_changed"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    answered = [f"{side}_{c}" for c in ("building", "homes_rent_r", "share_above") for side in ("old", "new")]
    return rows.groupBy(*GEOGRAPHY).agg(
        *(F.max(c).alias(c) for c in answered),
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("rents_changed", "homes_changed")),
    )


def housing_shortfall(households: DataFrame, finished: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """New households less homes finished, per year and summed up since ``first_year``."""
    keys = [*GEOGRAPHY, "year"]
    last = households.select(*GEOGRAPHY, (F.col("year") + 1).alias("year"), F.col("value").alias("last"))
    grown = null_safe_join(households.select(*keys, F.col("value").alias("now")), last, keys)
    rows = null_safe_join(grown, finished.select(*keys, F.col("value").alias("homes_finished")), keys)
    new = F.col("now") - F.col("last")
    rows = rows.where(F.col("year") >= first_year).select(
        *keys, new.alias("new_households"), "homes_finished", (new - F.col("homes_finished")).alias("shortfall")
    )
    return rows.withColumn("total_shortfall", F.sum("shortfall").over(Window.partitionBy(*GEOGRAPHY).orderBy("year")))
