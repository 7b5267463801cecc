"""Laws: results do not depend on partitioning or input order, and the
all-geography answer restricted to the reference city equals the answer
computed on that city's rows alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from rentlens.operators import bronze, gold, silver, snapshot
from rowcompare import close, spark_rows



def city():
    return (F.col("area") == "105") & (F.col("sub_area") == "8019")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def gold_answers(panel, price_records):
    snap = snapshot.latest_series_snapshot(panel)
    rent = silver.annual_rent(bronze.bronze_rents(snap))
    finished = silver.annual_homes(bronze.bronze_homes(snap, bronze.HOMES_FINISHED_INDICATOR))
    cpi = silver.consumer_index(bronze.bronze_consumer_index(price_records))
    return {
        "adjusted": gold.inflation_adjusted_rent(rent, cpi),
        "correlation": gold.supply_rent_correlation(finished, rent),
        "before_after": gold.before_after_average(finished),
    }


def test_partitioning_does_not_change_results(spark, odd):
    panel = spark.read.parquet(f"{odd}/indicator_rows.parquet")
    prices = spark.read.parquet(f"{odd}/price_records.parquet")
    a = gold_answers(panel, prices)
    b = gold_answers(panel.repartition(13, "value").sortWithinPartitions(F.rand(5)), prices.repartition(3))
    for name in a:
        ok, message = close(spark_rows(a[name]), spark_rows(b[name]), rel=1e-12)
        assert ok, f"{name}: {message}"


def test_city_slice_equals_city_alone(spark, small):
    panel = spark.read.parquet(f"{small}/indicator_rows.parquet")
    prices = spark.read.parquet(f"{small}/price_records.parquet")
    everywhere = gold_answers(panel, prices)
    alone = gold_answers(panel.where(city()), prices)
    for name in everywhere:
        ok, message = close(spark_rows(everywhere[name].where(city())), spark_rows(alone[name]), rel=1e-12)
        assert ok, f"{name}: {message}"


def test_snapshot_takes_one_fetch_per_series(spark, odd):
    snap = snapshot.latest_series_snapshot(spark.read.parquet(f"{odd}/indicator_rows.parquet"))
    per_series = snap.groupBy("indicator_id", "area", "sub_area").agg(F.count_distinct("fetch_id").alias("n"))
    assert per_series.where(F.col("n") != 1).count() == 0


def test_panel_as_of_never_loses_cells(spark, odd):
    rows = spark.read.parquet(f"{odd}/indicator_rows.parquet")
    early = snapshot.panel_as_of(rows, "2023-01-01 00:00:00+00:00")
    late = snapshot.panel_as_of(rows, "2024-01-01 00:00:00+00:00")
    key = snapshot.CELL
    missing = early.select(*key).join(late.select(*key), on=[early[k].eqNullSafe(late[k]) for k in key], how="left_anti")
    assert missing.count() == 0
    final = snapshot.panel_as_of(rows, "2100-01-01 00:00:00+00:00")
    assert rows_of(final) == rows_of(snapshot.newest_cells(rows))


def test_snapshot_is_exact_where_marks_coincide(spark, monkeypatch):
    monkeypatch.setattr(snapshot, "MARK_ROWS", 1)  # all fetches share 4,096 bits
    rows = spark.range(3000).select(
        F.explode(F.array(*[F.lit(k) for k in (1, 2, 2)])).alias("turn"), F.lit(7).alias("indicator_id"),
        F.when(F.col("id") % 3 > 0, "105").alias("area"), F.col("id").cast("string").alias("sub_area"), (F.col("id") % 50).alias("n"),
    ).select(
        (F.col("turn") * 100 + F.col("n")).alias("fetch_id"), "indicator_id", "area", "sub_area",
        F.timestamp_seconds(F.when(F.col("n") < 25, F.col("turn")).otherwise(-F.col("turn"))).alias("fetched_at"), "turn",
    )
    found = rows_of(snapshot.latest_series_snapshot(rows))
    assert found == rows_of(rows.where(F.col("turn") == F.when(F.col("fetch_id") % 100 < 25, 2).otherwise(1)))
    assert len(found) == 4500
