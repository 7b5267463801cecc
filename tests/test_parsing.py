"""Parsing rules for text cells, with ANSI mode on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentlens.functions.parsing import decimal_value, has_fraction, integer_part

CASES = [
    # (text, integer part, decimal value)
    ("12", 12, 12.0),
    (" 12 ", 12, 12.0),
    ("2020.0", 2020, 2020.0),
    ("15.7", 15, 15.7),
    ("-3", -3, -3.0),
    ("+4", 4, 4.0),
    ("", None, None),
    ("n/a", None, None),
    ("..", None, None),
    ("-", None, None),
    ("NaN", None, None),
    ("12,5", None, None),
    ("1e3", None, None),
    (".5", None, None),
    ("3000000000", None, 3000000000.0),
    (None, None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_and_decimal_parse(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in CASES], "t string")
        rows = df.select("t", integer_part("t").alias("i"), decimal_value("t").alias("d")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    got = {r.t: (r.i, r.d) for r in rows}
    for text, want_int, want_dec in CASES:
        assert got[text] == (want_int, want_dec), text


def test_fraction_flag(spark):
    df = spark.createDataFrame([("15.0",), ("15",), ("x.5",), (None,)], "t string")
    flags = [r[0] for r in df.select(has_fraction("t")).collect()]
    assert flags == [True, False, False, None]


def test_integer_part_as_bigint(spark):
    df = spark.createDataFrame([("3000000000",)], "t string")
    assert df.select(integer_part("t", "bigint")).first()[0] == 3000000000
    assert df.select(F.col("t").try_cast("int")).first()[0] is None
