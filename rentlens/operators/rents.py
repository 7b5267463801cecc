"""What moves rents: factors, the effect of an intervention, and forecasts a year ahead.

All inputs are annual series with one value per geography and year, so a window over one
series holds a few dozen rows at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentlens.functions.keys import null_safe_join
from rentlens.functions.stats import complete_pairs, ols_slope, pearson

GEOGRAPHY = ["area", "sub_area"]


def factor_screening(annual: DataFrame, indicators: DataFrame, rent_indicator: int, first_year: int = 2005) -> DataFrame:
    """How the yearly growth of every other indicator moves with rent growth, per geography.

    A growth needs the value of exactly the year before, other than 0. ``pearson_r`` is NULL
    where either side's growths are all equal.
    """
    series = Window.partitionBy("indicator_id", *GEOGRAPHY).orderBy("year")
    last = F.when(F.lag("year").over(series) == F.col("year") - 1, F.lag("value").over(series))
    growth = annual.select("indicator_id", *GEOGRAPHY, "year", (F.col("value") / F.when(last != 0, last) - 1).alias("growth"))
    growth = growth.where(F.col("growth").isNotNull() & (F.col("year") >= first_year))
    rent = growth.where(F.col("indicator_id") == rent_indicator).select(*GEOGRAPHY, "year", F.col("growth").alias("rent_growth"))
    pairs = null_safe_join(growth.where(F.col("indicator_id") != rent_indicator), rent, [*GEOGRAPHY, "year"])
    screened = pairs.groupBy(*GEOGRAPHY, "indicator_id").agg(
        complete_pairs("growth", "rent_growth").alias("n_years"), pearson("growth", "rent_growth").alias("pearson_r")
    )
    return screened.join(indicators.select("indicator_id", "title"), "indicator_id").select(
        *GEOGRAPHY, "indicator_id", "title", "n_years", "pearson_r"
    )


def neighbourhood_trends(rents: DataFrame, geographies: DataFrame) -> DataFrame:
    """How each neighbourhood's rent moves against that of its municipality.

    The ratio of the two rents is taken for every year that has both. ``trend`` is its least-squares
    slope: above 0 the neighbourhood grows dearer than its municipality. It is NULL for a single year.
    """
    parents = geographies.select("sub_area", F.col("parent_sub_area").alias("municipality"))
    local = rents.where(F.col("area") == "107").select("sub_area", "year", "value").join(parents, "sub_area")
    municipal = rents.where(F.col("area") == "105").select(F.col("sub_area").alias("municipality"), "year", F.col("value").alias("around"))
    ratios = local.join(municipal.where("around != 0"), ["municipality", "year"]).withColumn("ratio", F.col("value") / F.col("around"))
    return ratios.groupBy("sub_area", "municipality").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("ratio", "year").alias("first_ratio"),
        F.max_by("ratio", "year").alias("last_ratio"),
        ols_slope("ratio", "year").alias("trend"),
    )


def intervention_effect(municipal_rents: DataFrame, geographies: DataFrame, pivot: int = 2020, span: int = 3) -> DataFrame:
    """Each municipality's change of mean rent around ``pivot``, beside the others of its region.

    The means cover the ``span`` years before and after the pivot year. The mean change of the
    others comes from the region's sum less the municipality's own change, so no region is
    gathered in one task.
    """
    year = F.col("year")
    sides = municipal_rents.groupBy("sub_area").agg(
        F.avg(F.when(year.between(pivot - span, pivot - 1), F.col("value"))).alias("before"),
        F.avg(F.when(year.between(pivot + 1, pivot + span), F.col("value"))).alias("after"),
    ).where("before is not null and after is not null")
    change = 100 * (F.col("after") / F.when(F.col("before") != 0, F.col("before")) - 1)
    regions = geographies.select("sub_area", F.col("parent_sub_area").alias("region"))
    changes = sides.withColumn("change_pct", change).join(regions, "sub_area", "left")
    totals = changes.where("region is not null").groupBy("region").agg(
        F.count("change_pct").alias("n"), F.sum("change_pct").alias("total")
    )
    own = F.col("change_pct").isNotNull().cast("bigint")
    peers = F.coalesce(F.col("n") - own, F.lit(0).cast("bigint"))
    others = F.when(F.col("peers") > 0, (F.col("total") - F.coalesce("change_pct", F.lit(0.0))) / F.col("peers"))
    return changes.join(totals, "region", "left").withColumn("peers", peers).withColumn("peer_change_pct", others).select(
        "sub_area", "region", "before", "after", "change_pct", "peers", "peer_change_pct",
        (F.col("change_pct") - F.col("peer_change_pct")).alias("effect"),
    )


#: What a forecast knows of a geography: its rents up to four years back against last year's,
#: whether they exist, and last December's inflation.
LAGS = (1, 2, 3)
FEATURES = [*(f"back_{k}" for k in LAGS), *(f"known_{k}" for k in LAGS), "inflation"]


def forecast_examples(rents: DataFrame, december: DataFrame) -> DataFrame:
    """One row per geography and year whose previous year has a rent and a December rate.

    ``target`` is the logarithm of the year's rent over the previous one, NULL where unknown;
    ratios are cut at a factor of two so that misprints don't steer the fit.
    """
    series = Window.partitionBy(*GEOGRAPHY).orderBy("year")

    def at(step: int) -> F.Column:
        return F.max("value").over(series.rangeBetween(step, step))

    def ratio(value: F.Column) -> F.Column:
        usable = (value > 0) & (F.col("last") > 0)
        limit = F.log(F.lit(2.0))
        return F.when(usable, F.greatest(-limit, F.least(limit, F.log(value / F.col("last")))))

    rows = rents.select(
        *GEOGRAPHY, "year", F.col("value").alias("last"), at(1).alias("actual"), *(at(-k).alias(f"rent_{k}") for k in LAGS)
    )
    rates = december.where("value is not null").select("year", (F.col("value") / 100).alias("inflation"))
    back = [F.coalesce(ratio(F.col(f"rent_{k}")), F.lit(0.0)).alias(f"back_{k}") for k in LAGS]
    known = [ratio(F.col(f"rent_{k}")).isNotNull().cast("double").alias(f"known_{k}") for k in LAGS]
    return rows.join(rates, "year").select(
        *GEOGRAPHY, (F.col("year") + 1).alias("year"), "actual", (F.col("last") * (1 + F.col("inflation"))).alias("baseline"),
        "last", ratio(F.col("actual")).alias("target"), *back, *known, "inflation",
    )


def rent_forecasts(examples: DataFrame, first_year: int = 2019, last_year: int = 2024) -> DataFrame:
    """Forecasts of each year's rents by a linear model fitted to all earlier years alone.

    Without an earlier example, and for rents of 0 or below, the forecast is last year's rent
    grown by inflation.
    """
    examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    examples = examples.select(*GEOGRAPHY, "year", "actual", "baseline", "last", "target", "features").checkpoint()
    model = LinearRegression(labelCol="target", predictionCol="growth", regParam=1e-4, solver="normal")
    parts = []
    for year in range(first_year, last_year + 1):
        known = examples.where((F.col("year") < year) & F.col("target").isNotNull())
        wanted = examples.where(F.col("year") == year)
        growth = wanted.withColumn("growth", F.lit(None).cast("double")) if known.isEmpty() else model.fit(known).transform(wanted)
        predicted = F.coalesce(F.when(F.col("last") > 0, F.col("last") * F.exp("growth")), F.col("baseline"))
        parts.append(growth.select(*GEOGRAPHY, "year", "actual", "baseline", predicted.alias("predicted")))
    return reduce(DataFrame.unionByName, parts)
