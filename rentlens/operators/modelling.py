"""Models over the annual series: regression, clustering, breaks, reconciliation.

Fits are built from algebraic aggregates (counts, means, co-moments) that
Spark combines map-side, or from Spark ML estimators that train on
distributed vectors; nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentlens.functions.keys import null_safe_join

GEOGRAPHY = ["area", "sub_area"]


def two_regressor_ols(obs: DataFrame, y: str, x1: str, x2: str, names: tuple[str, str, str]) -> DataFrame:
    """Ordinary least squares of y on (1, x1, x2) over all rows of ``obs``.

    One aggregation yields the means and population co-moments; the normal
    equations of the centred problem are solved with column arithmetic. One
    row per term (estimate, n). No rows when n < 3 or x1 and x2 are
    collinear (the fit is not unique).
    """
    m = obs.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("my"),
        F.avg(x1).alias("m1"),
        F.avg(x2).alias("m2"),
        F.var_pop(x1).alias("v11"),
        F.var_pop(x2).alias("v22"),
        F.covar_pop(x1, x2).alias("v12"),
        F.covar_pop(x1, y).alias("v1y"),
        F.covar_pop(x2, y).alias("v2y"),
    )
    det = F.col("v11") * F.col("v22") - F.col("v12") * F.col("v12")
    scale = F.col("v11") * F.col("v22")
    b1 = (F.col("v1y") * F.col("v22") - F.col("v2y") * F.col("v12")) / det
    b2 = (F.col("v2y") * F.col("v11") - F.col("v1y") * F.col("v12")) / det
    solved = m.where((F.col("n") >= 3) & (det > F.lit(1e-12) * scale)).select(
        "n", "my", "m1", "m2", b1.alias("b1"), b2.alias("b2")
    )
    b0 = F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")
    terms = F.array(
        F.struct(F.lit(names[0]).alias("term"), b0.alias("estimate")),
        F.struct(F.lit(names[1]).alias("term"), F.col("b1").alias("estimate")),
        F.struct(F.lit(names[2]).alias("term"), F.col("b2").alias("estimate")),
    )
    return solved.select(F.inline(terms), "n")


def rent_drivers(growth: DataFrame, finished: DataFrame, december: DataFrame, first_year: int = 2005) -> DataFrame:
    """Rent growth regressed on the previous year's homes finished and December inflation.

    ``growth`` has (area, sub_area, year, growth_pct); ``finished`` has
    (area, sub_area, year, value); ``december`` has (year, value) with one
    row per year, a calendar-bounded table that is broadcast.
    """
    g = growth.where((F.col("year") >= first_year) & F.col("growth_pct").isNotNull()).select(
        *GEOGRAPHY, "year", "growth_pct"
    )
    prev = finished.select(*GEOGRAPHY, (F.col("year") + 1).alias("year"), F.col("value").alias("finished_prev"))
    obs = null_safe_join(g, prev, [*GEOGRAPHY, "year"]).join(
        F.broadcast(december.select("year", F.col("value").alias("inflation"))), "year"
    )
    obs = obs.where(F.col("finished_prev").isNotNull() & F.col("inflation").isNotNull())
    return two_regressor_ols(
        obs, "growth_pct", "finished_prev", "inflation", ("intercept", "finished_prev_year", "inflation_december")
    )


def rent_trajectories(values: DataFrame, min_changes: int = 3) -> DataFrame:
    """Per geography, the vector of its yearly log-changes of rent over all years of the data.

    A year in which a geography has no change takes the mean change of all geographies
    in that year, so an incomplete series neither drops out nor stands apart.
    ``changes`` is NULL for geographies with fewer than ``min_changes`` of their own.
    """
    by_year = Window.partitionBy(*GEOGRAPHY).orderBy("year")
    logs = values.where(F.col("year").isNotNull() & (F.col("value") > 0)).withColumn("log", F.log("value"))
    step = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.col("log") - F.lag("log").over(by_year))
    steps = logs.withColumn("step", step)
    # One row per calendar year.
    means = steps.groupBy("year").agg(F.avg("step").alias("mean")).where("mean is not null").orderBy("year").collect()
    per_geo = steps.groupBy(*GEOGRAPHY).agg(
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.count("step").alias("n_changes"),
        F.avg("step").alias("mean_change"),
        F.map_from_entries(F.collect_list(F.when(F.col("step").isNotNull(), F.struct("year", "step")))).alias("own"),
    )
    filled = [F.coalesce(F.try_element_at("own", F.lit(r.year)), F.lit(r.mean)) for r in means]
    changes = F.array(*filled).cast("array<double>")
    return per_geo.select(
        *GEOGRAPHY, "n_years", "mean_change", F.when(F.col("n_changes") >= min_changes, changes).alias("changes")
    )


def cluster_trajectories(trajectories: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """K-means clusters of rent trajectories (Spark ML, k-means|| initialisation).

    Geographies in one cluster share the shape of their yearly rent changes; those
    without enough changes come out with a NULL cluster. ``mean_growth_pct`` is the
    geography's average yearly change.
    """
    growth = (F.lit(100.0) * (F.exp("mean_change") - 1)).alias("mean_growth_pct")
    short = trajectories.where("changes is null").select(*GEOGRAPHY, F.lit(None).cast("int").alias("cluster"), "n_years", growth)
    data = trajectories.where("changes is not null").withColumn("features", array_to_vector("changes"))
    if data.isEmpty():
        return short
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    return model.transform(data).select(*GEOGRAPHY, F.col("cluster").cast("int").alias("cluster"), "n_years", growth).unionByName(short)


def structural_breaks(series: DataFrame, keys: list[str], min_points: int = 3, origin: int = 2000) -> DataFrame:
    """The year where each series' linear trend changes most.

    For every candidate year b, a line is fitted to the years up to b and
    another to the years from b on; the break is the b with the largest
    absolute slope change, each side having at least ``min_points`` years.
    Prefix and suffix sums come from running windows over the series' years
    (a few dozen rows per series).
    """
    x = (F.col("year") - F.lit(origin)).cast("double")
    base = series.where(F.col("value").isNotNull()).select(*keys, "year", "value", x.alias("x"))

    def running(order):
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return [
            F.count(F.lit(1)).over(w),
            F.sum("x").over(w),
            F.sum("value").over(w),
            F.sum(F.col("x") * F.col("x")).over(w),
            F.sum(F.col("x") * F.col("value")).over(w),
        ]

    def slope(n, sx, sy, sxx, sxy):
        d = n * sxx - sx * sx
        return F.when(d > 0, (n * sxy - sx * sy) / d)

    pre = running(F.col("year").asc())
    post = running(F.col("year").desc())
    fitted = base.select(
        *keys,
        "year",
        pre[0].alias("n_before"),
        post[0].alias("n_after"),
        slope(*pre).alias("slope_before"),
        slope(*post).alias("slope_after"),
    ).where((F.col("n_before") >= min_points) & (F.col("n_after") >= min_points))
    change = F.col("slope_after") - F.col("slope_before")
    best = fitted.where(change.isNotNull()).groupBy(*keys).agg(
        F.max(
            F.struct(
                F.abs(change).alias("size"),
                (-F.col("year")).alias("_earliest"),
                F.col("year").alias("break_year"),
                "slope_before",
                "slope_after",
                (F.col("n_before") + F.col("n_after") - 1).alias("n_years"),
            )
        ).alias("b")
    )
    return best.select(
        *keys,
        F.col("b.break_year").alias("break_year"),
        F.col("b.slope_before").alias("slope_before"),
        F.col("b.slope_after").alias("slope_after"),
        (F.col("b.slope_after") - F.col("b.slope_before")).alias("slope_change"),
        F.col("b.n_years").cast("int").alias("n_years"),
    )


def membership(geographies: DataFrame) -> DataFrame:
    """(area, sub_area) of each geography beside those of the one it belongs to."""
    parents = geographies.select(F.col("area").alias("parent_area"), F.col("sub_area").alias("parent_sub_area"))
    return geographies.join(parents, "parent_sub_area").select("area", "sub_area", "parent_area", "parent_sub_area")


def proportional_reconciliation(children: DataFrame, parents: DataFrame, membership: DataFrame) -> DataFrame:
    """Scale child values so they add up to their parent's total, per indicator and year.

    ``children`` and ``parents`` hold (indicator_id, area, sub_area, year,
    value); ``membership`` maps (area, sub_area) of a child to
    (parent_area, parent_sub_area). Every child comes out: it keeps its value when it
    has no parent or the parent no total that year, and takes an equal share of the
    total when the children's sum is 0.
    """
    keys = ["indicator_id", "parent_area", "parent_sub_area", "year"]
    c = children.join(membership, ["area", "sub_area"], "left")
    sums = c.where("parent_sub_area is not null").groupBy(*keys).agg(
        F.sum("value").alias("children_sum"), F.count(F.lit(1)).alias("n_children")
    )
    totals = sums.join(
        parents.select(
            "indicator_id",
            F.col("area").alias("parent_area"),
            F.col("sub_area").alias("parent_sub_area"),
            "year",
            F.col("value").alias("parent_total"),
        ),
        keys,
        "left",
    )
    share = (
        F.when(F.col("parent_total").isNull(), F.col("value"))
        .when(F.col("children_sum") == 0, F.col("parent_total") / F.col("n_children"))
        .otherwise(F.col("value") * (F.col("parent_total") / F.col("children_sum")))
    )
    return c.join(totals, keys, "left").select(
        "indicator_id",
        "area",
        "sub_area",
        "year",
        "value",
        "parent_area",
        "parent_sub_area",
        "parent_total",
        "children_sum",
        share.alias("reconciled"),
    )


def rollup_gaps(values: DataFrame, geographies: DataFrame) -> DataFrame:
    """Each geography's count beside the sum of those directly below it, per indicator and year.

    A row needs a count of its own and one from a child at least; ``children`` counts the
    registered ones, ``reporting`` those with a value that year.
    """
    known = values.join(geographies.select("area", "sub_area", "parent_sub_area"), ["area", "sub_area"])
    below = known.where("parent_sub_area is not null").groupBy(
        "indicator_id", F.col("parent_sub_area").alias("sub_area"), "year"
    ).agg(F.count(F.lit(1)).alias("reporting"), F.sum("value").alias("children_sum"))
    size = geographies.where("parent_sub_area is not null").groupBy(F.col("parent_sub_area").alias("sub_area")).agg(
        F.count(F.lit(1)).alias("children")
    )
    return known.drop("parent_sub_area").join(below, ["indicator_id", "sub_area", "year"]).join(size, "sub_area").select(
        "indicator_id", "area", "sub_area", "year", F.col("value").alias("published"), "children", "reporting",
        "children_sum", (F.col("value") - F.col("children_sum")).alias("gap"),
    )
