"""Hand-sized inputs covering the reconciliation and inflation traps of the layers.

All figures below are made up for the test.
"""

from __future__ import annotations

import pytest

from rentlens.operators import gold, silver

KEYS = ("105", "8019")


def panel(spark, rows, measure):
    return spark.createDataFrame(rows, f"area string, sub_area string, year string, quarter string, {measure} string")


@pytest.fixture()
def raw_rents(spark):
    return panel(spark, [
        ("105", "8019", "2005", "-1", "600"), ("105", "8019", "2006", "-1", "660"),
        ("105", "8019", "2007", "-1", "700"), ("105", "8019", "2008", "-1", "720"),
        ("105", "8019", "2010", "-1", "750"),
        ("105", "8019", "2009", "-1", "n/a"),  # unparseable amount
        ("105", "8019", "2006", "1", "650"),  # quarterly row
        ("107", "8019", "2006", "-1", "999"),  # same code, other level
        ("105", "8101", "2006", "-1", "500"),  # other city
    ], "amount")


@pytest.fixture()
def raw_finished(spark):
    return panel(spark, [
        ("105", "8019", "2005", "-1", "100"),
        ("105", "8019", "2006", "1", "20"), ("105", "8019", "2006", "2", "30"),
        ("105", "8019", "2006", "3", "30"), ("105", "8019", "2006", "4", "40"),
        ("105", "8019", "2007", "-1", "80"),
        ("105", "8019", "2007", "1", "50"), ("105", "8019", "2007", "2", "30"),
        ("105", "8019", "2008", "-1", "60"),
        ("105", "8019", "2008", "1", "25"), ("105", "8019", "2008", "2", "30"),
        ("105", "8019", "2009", None, "7"),
        ("105", "8019", "2010", "1", "15.0"), ("105", "8019", "2010", "2", "n/a"),
    ], "quantity")


@pytest.fixture()
def raw_started(spark):
    return panel(spark, [("105", "8019", "2004", "-1", "90"), ("105", "8019", "2005", "-1", "130")], "quantity")


@pytest.fixture()
def cpi(spark):
    rows = [(2004, 12, 3.0), (2005, 12, 4.0), (2006, 11, 9.9), (2006, 12, 2.5), (2007, 11, 3.0),
            (2008, 12, -1.0), (2009, 12, 1.0), (2010, 12, 2.0)]
    return spark.createDataFrame(rows, "year int, month int, value double")


def city(df):
    return df.where((df.area == KEYS[0]) & (df.sub_area == KEYS[1]))


def test_annual_rent(raw_rents):
    rows = sorted((r.year, r.amount) for r in city(silver.annual_rent(raw_rents)).collect())
    assert rows == [(2005, 600.0), (2006, 660.0), (2007, 700.0), (2008, 720.0), (2009, None), (2010, 750.0)]


def test_homes_reconciliation_keeps_conflicts(raw_finished):
    rows = sorted((r.year, r.quantity) for r in city(silver.annual_homes(raw_finished)).collect())
    assert rows == [(2005, 100), (2006, 120), (2007, 80), (2008, 55), (2008, 60), (2010, 15)]


def test_prefer_published(raw_finished):
    rows = sorted((r.year, r.quantity, r.source)
                  for r in city(silver.annual_homes_prefer_published(raw_finished)).collect())
    assert rows == [(2005, 100, "published"), (2006, 120, "quarters"), (2007, 80, "published"),
                    (2008, 60, "published"), (2010, 15, "quarters")]


def test_started_vs_finished(raw_started, raw_finished):
    out = gold.started_vs_finished(silver.annual_homes(raw_started), silver.annual_homes(raw_finished))
    rows = sorted((r.year, r.started, r.finished, r.gap) for r in city(out).collect())
    assert rows == [(2004, 90, None, None), (2005, 130, 100, 30), (2006, None, 120, None),
                    (2007, None, 80, None), (2008, None, 60, None), (2010, None, 15, None)]


def test_before_after_average(raw_finished):
    r = city(gold.before_after_average(silver.annual_homes(raw_finished))).first()
    assert r.avg_before == pytest.approx(110.0)
    assert r.avg_after == pytest.approx(130 / 3)


def test_supply_rent_correlation(raw_finished, raw_rents):
    r = city(gold.supply_rent_correlation(silver.annual_homes(raw_finished), silver.annual_rent(raw_rents))).first()
    assert r.n_pairs == 6
    assert r.pearson_r == pytest.approx(-0.820908, abs=1e-6)


def test_year_end_inflation(cpi):
    rows = [tuple(r) for r in gold.year_end_inflation(cpi).orderBy("year").collect()]
    assert rows == [(2005, 12, 4.0), (2006, 12, 2.5), (2008, 12, -1.0), (2009, 12, 1.0), (2010, 12, 2.0)]


def test_inflation_adjusted_rent_is_one_step(raw_rents, cpi):
    out = city(gold.inflation_adjusted_rent(silver.annual_rent(raw_rents), cpi))
    rows = {r.year: (r.amount, r.adjusted_price) for r in out.collect()}
    assert set(rows) == {2005, 2006, 2008, 2009, 2010}
    assert rows[2005] == (600.0, None)
    assert rows[2006][1] == pytest.approx(615.0)
    assert rows[2008][1] == pytest.approx(653.4)  # reaches back to 2006: 2007 has no December rate
    assert rows[2009] == (None, pytest.approx(727.2))
    assert rows[2010] == (750.0, None)


def test_correlation_null_for_constant_side(spark):
    homes = spark.createDataFrame([("105", "8019", 2005, 10), ("105", "8019", 2006, 10)],
                                  "area string, sub_area string, year int, quantity bigint")
    rent = spark.createDataFrame([("105", "8019", 2005, 1.0), ("105", "8019", 2006, 2.0)],
                                 "area string, sub_area string, year int, amount double")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            r = gold.supply_rent_correlation(homes, rent).first()
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
        assert r.n_pairs == 2 and r.pearson_r is None
