"""Approximate answers checked against brute-force counts on the same tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rentlens import jobs
from rentlens.operators import sketches, snapshot


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_cells_within_five_percent(spark, root):
    rows = spark.read.parquet(f"{root}/indicator_rows.parquet")
    exact = {
        r.indicator_id: (r.rows, r.cells)
        for r in rows.groupBy("indicator_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("area", "sub_area", "year", "quarter")).alias("cells"),
        ).collect()
    }
    got = {r.indicator_id: (r.rows, r.cells) for r in jobs.approx_distinct_cells(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, (n, cells) in exact.items():
        assert got[k][0] == n
        assert abs(got[k][1] - cells) <= 0.05 * cells


def test_heavy_geographies(spark, root):
    rows = spark.read.parquet(f"{root}/indicator_rows.parquet")
    total = rows.count()
    counts = {(r.area, r.sub_area): r.n for r in rows.groupBy("area", "sub_area").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {(r.area, r.sub_area): r for r in jobs.heavy_geographies(spark, root).collect()}
    for geo, n in counts.items():
        if n >= 0.01 * total:
            assert geo in got
        if geo in got:
            assert n >= 0.009 * total
            assert abs(got[geo].rows - n) <= 0.001 * total
            assert got[geo].share == pytest.approx(got[geo].rows / total)


def _rank_ok(values, picked, q):
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == picked]
    return any(abs(r - target) <= tol for r in ranks)


def test_rent_quantiles_ranks(spark, root):
    series = jobs.annual_series_all_indicators(spark, root)
    municipal = series.where((F.col("indicator_id") == 1660) & (F.col("area") == "105"))
    by_year = {}
    for r in municipal.select("year", "value").collect():
        by_year.setdefault(r.year, []).append(r.value)
    got = jobs.approx_rent_quantiles(spark, root).collect()
    assert {r.year for r in got} == set(by_year)
    for r in got:
        values = by_year[r.year]
        assert r.n == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p90, 0.9)


def test_latency_quantile_ranks(spark, root):
    from rentlens.functions.parsing import seconds_between, utc_wall_clock

    reqs = spark.read.parquet(f"{root}/fetches.parquet").dropDuplicates(["fetch_id"])
    ok = reqs.where((F.col("http_status") == 200) & F.col("received_at").isNotNull())
    grouped = {}
    for r in ok.select("source", F.date_format(utc_wall_clock("requested_at"), "yyyy-MM").alias("m"),
                       seconds_between("requested_at", "received_at").alias("s")).collect():
        grouped.setdefault((r.source, r.m), []).append(r.s)
    got = jobs.approx_fetch_latency_quantiles(spark, root).collect()
    assert {(r.source, r.month) for r in got} == set(grouped)
    for r in got:
        values = grouped[(r.source, r.month)]
        assert r.n == len(values)
        assert _rank_ok(values, r.p50_s, 0.5) and _rank_ok(values, r.p99_s, 0.99)


def test_sample_is_reproducible_and_sized(spark, root):
    cells = snapshot.newest_cells(spark.read.parquet(f"{root}/indicator_rows.parquet"))
    a = sketches.stratified_sample(cells, 0.01, seed=11)
    b = sketches.stratified_sample(cells.repartition(7), 0.01, seed=11)
    key = ["indicator_id", "area", "sub_area", "year", "quarter"]
    rows_a = sorted((tuple(r) for r in a.select(*key).collect()), key=repr)
    rows_b = sorted((tuple(r) for r in b.select(*key).collect()), key=repr)
    assert rows_a == rows_b
    sizes = {r.indicator_id: r.n for r in cells.groupBy("indicator_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = {r.indicator_id: r.n for r in a.groupBy("indicator_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for ind, n in sizes.items():
        k = drawn.get(ind, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    other = sorted((tuple(r) for r in sketches.stratified_sample(cells, 0.01, seed=12).select(*key).collect()), key=repr)
    assert other != rows_a
