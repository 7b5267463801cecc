"""Models without reference SQL, checked against brute-force computations on
small tables built here (including NULL areas, repeated years and gaps).

The series are synthetic, made up for the test.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens.operators import gold, modelling

GEO = "area string, sub_area string, year int, value double"


def brute_breaks(points, min_points=3):
    pts = sorted(points)
    best = None
    for b in [y for y, _ in pts]:
        left = [(y - 2000, v) for y, v in pts if y <= b]
        right = [(y - 2000, v) for y, v in pts if y >= b]
        if len(left) < min_points or len(right) < min_points:
            continue
        sl = np.polyfit([x for x, _ in left], [v for _, v in left], 1)[0]
        sr = np.polyfit([x for x, _ in right], [v for _, v in right], 1)[0]
        change = abs(sr - sl)
        if best is None or change > best[0] + 1e-9:
            best = (change, b, sl, sr)
    return best


def test_structural_breaks_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows, series = [], {}
    for k, (area, pivot) in enumerate([("105", 2007), (None, 2012), ("107", 1999)]):
        years = [y for y in range(1990, 2024) if (y + k) % 7 != 0]  # gaps inside the series
        for y in years:
            v = 100 + 5 * (y - 1990) - (12 if y > pivot else 0) * (y - pivot) + float(rng.normal(0, 0.5))
            rows.append((area, "8019", y, v))
            series.setdefault(area, []).append((y, v))
    rows.append(("105", "9999", 2000, None))  # a series with no values
    df = spark.createDataFrame(rows, GEO)
    got = {r.area: r for r in modelling.structural_breaks(df, ["area", "sub_area"]).collect()}
    assert set(got) == set(series)
    for area, pts in series.items():
        change, year, sl, sr = brute_breaks(pts)
        assert got[area].break_year == year
        assert got[area].slope_before == pytest.approx(sl, rel=1e-6)
        assert got[area].slope_after == pytest.approx(sr, rel=1e-6)


def test_trajectory_clusters_separate_distinct_shapes(spark):
    rows = []
    for i in range(6):
        for y in range(2005, 2016):
            steady = 500 * (1.03 ** (y - 2005)) * (1 + i / 1000)
            boom = 500 * (1.10 ** min(y - 2005, 4)) * (0.9 ** max(y - 2009, 0)) * (1 + i / 1000)
            rows.append(("105", f"s{i}", y, steady))
            rows.append(("105", f"b{i}", y, boom))
    rows = [r for r in rows if r[:3] != ("105", "s2", 2011)]  # a gap changes nothing
    rows.append(("105", "short", 2010, 700.0))  # no change to go by
    df = spark.createDataFrame(rows, GEO)
    traj = modelling.rent_trajectories(df)
    out = {r.sub_area: r for r in modelling.cluster_trajectories(traj, k=2, seed=5).collect()}
    assert len(out) == 13 and out["short"].cluster is None
    steady = {out[f"s{i}"].cluster for i in range(6)}
    boom = {out[f"b{i}"].cluster for i in range(6)}
    assert len(steady) == 1 and len(boom) == 1 and steady != boom
    assert out["s0"].mean_growth_pct == pytest.approx(3.0, abs=1e-6)


def test_reconciliation_adds_up_to_parent(spark):
    values = spark.createDataFrame([
        (1330, "104", "R1", 2020, 100.0),
        (1330, "105", "M1", 2020, 30.0), (1330, "105", "M2", 2020, 50.0),
        (1330, "105", "M3", 2021, 0.0),  # children sum to zero: equal shares
        (1330, "104", "R1", 2021, 10.0),
        (1330, "105", "M4", 2020, 7.0),  # no parent known
    ], "indicator_id int, area string, sub_area string, year int, value double")
    membership = spark.createDataFrame([
        ("105", "M1", "104", "R1"), ("105", "M2", "104", "R1"), ("105", "M3", "104", "R1"),
    ], "area string, sub_area string, parent_area string, parent_sub_area string")
    out = {(r.sub_area, r.year): r.reconciled for r in modelling.proportional_reconciliation(
        values.where(F.col("area") == "105"), values, membership).collect()}
    assert out[("M1", 2020)] + out[("M2", 2020)] == pytest.approx(100.0)
    assert out[("M1", 2020)] == pytest.approx(37.5)
    assert out[("M3", 2021)] == 10.0
    assert out[("M4", 2020)] == 7.0


def test_positional_correlation_pairs_by_row_number(spark):
    homes = spark.createDataFrame([
        ("105", "8019", 2004, 999), ("105", "8019", 2005, 10), ("105", "8019", 2006, 20),
        ("105", "8019", 2008, 15), ("105", "8019", 2008, 40),
    ], "area string, sub_area string, year int, quantity bigint")
    rent = spark.createDataFrame([
        ("105", "8019", 2003, 500.0), ("105", "8019", 2005, 520.0), ("105", "8019", 2006, 510.0),
        ("105", "8019", 2007, 560.0), ("105", "8019", 2009, None),
    ], "area string, sub_area string, year int, amount double")
    r = gold.positional_supply_rent_correlation(homes, rent).first()
    x = [10, 20, 15, 40]
    y = [500.0, 520.0, 510.0, 560.0]
    assert r.n_pairs == 4
    assert r.pearson_r == pytest.approx(float(np.corrcoef(x, y)[0, 1]), rel=1e-9)


def test_regression_recovers_known_coefficients(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(200):
        x1, x2 = float(rng.uniform(0, 100)), float(rng.uniform(-2, 8))
        rows.append((x1, x2, 1.5 + 0.02 * x1 + 0.8 * x2))
    df = spark.createDataFrame(rows, "x1 double, x2 double, y double")
    out = {r.term: r for r in modelling.two_regressor_ols(df, "y", "x1", "x2", ("b0", "b1", "b2")).collect()}
    assert out["b0"].estimate == pytest.approx(1.5, abs=1e-9)
    assert out["b1"].estimate == pytest.approx(0.02, abs=1e-9)
    assert out["b2"].estimate == pytest.approx(0.8, abs=1e-9)
    assert out["b0"].n == 200
    collinear = spark.createDataFrame([(float(i), 2.0 * i, float(i)) for i in range(10)], "x1 double, x2 double, y double")
    assert modelling.two_regressor_ols(collinear, "y", "x1", "x2", ("b0", "b1", "b2")).count() == 0
    assert math.isfinite(out["b1"].estimate)


def test_reconciliation_on_landed_tables(spark, odd):
    from rentlens import jobs

    out = jobs.hierarchical_reconciliation(spark, odd)
    counts = jobs.annual_series_all_indicators(spark, odd).join(
        spark.read.parquet(f"{odd}/indicators.parquet").where("measure = 'quantity'"), "indicator_id", "left_semi"
    )
    assert out.count() == counts.where("area in ('105', '107')").count()
    assert out.where("area = '105' and sub_area = '8019'").count() > 0
    groups = out.where(F.col("parent_total").isNotNull()).groupBy(
        "indicator_id", "parent_area", "parent_sub_area", "year"
    ).agg(F.sum("reconciled").alias("s"), F.first("parent_total").alias("t"))
    bad = groups.where(F.abs(F.col("s") - F.col("t")) > 1e-6 * F.abs(F.col("t")) + 1e-9).count()
    assert groups.count() > 0 and bad == 0


def test_gold_answers_agree_with_component_tables(spark, small):
    from rentlens import jobs

    answers = jobs.gold_build(spark, small)
    corr = {(r.area, r.sub_area): r.pearson_r for r in jobs.gold_supply_rent_correlation(spark, small).collect()}
    before_after = {(r.area, r.sub_area): r for r in jobs.gold_before_after_average(spark, small).collect()}
    for r in answers.collect():
        key = (r.area, r.sub_area)
        if key in corr:
            assert r.supply_rent_r == pytest.approx(corr[key], nan_ok=True) or (r.supply_rent_r is None and corr[key] is None)
        if key in before_after and r.avg_before is not None and r.avg_after is not None:
            expected = "more" if r.avg_after > r.avg_before else "fewer" if r.avg_after < r.avg_before else "same"
            assert r.building == expected
