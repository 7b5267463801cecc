"""Approximate and sampled views of the panel.

Sketches here are mergeable: each task builds a small summary of its rows and
Spark merges the summaries after the shuffle, so the cost does not depend on
how rows are spread over groups, and one huge group never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["indicator_id", "area", "sub_area", "year", "quarter"]


def _cell_key(cols: list[str]):
    """A struct of the cell columns plus NULL markers, so NULLs count as values
    and never collide with text."""
    return F.struct(*[F.col(c) for c in cols], *[F.col(c).isNull().alias(f"_{c}_null") for c in cols])


def approx_distinct_cells(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per indicator: exact row count and a HyperLogLog++ estimate of distinct cells.

    With ``rsd`` 0.01 the standard error is about 1%, well inside 5%.
    """
    return rows.groupBy("indicator_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(_cell_key(["area", "sub_area", "year", "quarter"]), rsd).alias("cells"),
    )


def heavy_geographies(rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Geographies holding at least ``min_share`` of all rows.

    Counts are exact: per-geography counts are combined map-side into one
    small partial count per task and geography before the shuffle, so the
    estimate's error is zero, below any required bound. The total is a
    scalar subquery evaluated once.
    """
    counts = rows.groupBy("area", "sub_area").agg(F.count(F.lit(1)).alias("rows"))
    total = rows.select(F.count(F.lit(1))).scalar()
    shared = counts.withColumn("share", F.col("rows") / total)
    return shared.where(F.col("share") >= min_share).select("area", "sub_area", "rows", "share")


def stratified_sample(population: DataFrame, fraction: float = 0.01, seed: int = 7,
                      key: list[str] = CELL) -> DataFrame:
    """Each row kept independently with probability ``fraction``, reproducibly.

    The draw is a hash of the seed and the row's key mapped to [0, 1), not a
    per-partition random stream, so the same seed and input give the same
    sample however the data is partitioned or ordered. Inclusion is
    independent per row and therefore per indicator (stratum).
    """
    h = F.xxhash64(F.lit(int(seed)), _cell_key(key))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
    return population.where(u < F.lit(float(fraction)))


def approx_quantiles(values: DataFrame, by: list[str], column: str, quantiles: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles of ``column`` per group.

    ``percentile_approx`` returns actual values of the group whose rank error
    is at most n / accuracy.
    """
    return values.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.percentile_approx(column, q, accuracy).alias(name) for name, q in quantiles.items()],
    )
