"""Every query that has reference SQL returns the rows DuckDB computes from it."""

from __future__ import annotations

import re

import pytest

from rentlens import jobs
from rentlens.operators import sql as reference_sql
from rowcompare import close, duck_rows, duckdb_over, spark_rows

NAMES = reference_sql.exact()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    got = spark_rows(getattr(jobs, name)(spark, root))
    want = duck_rows(duckdb_over(root), reference_sql.load(name))
    ok, message = close(got, want)
    assert ok, f"{name} on {folder}: {message}"


NUMBER = re.compile(r"^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?$")


def _by_value(rows):
    def norm(v):
        if isinstance(v, str) and NUMBER.match(v):
            return float(v)
        if isinstance(v, tuple):
            return tuple(norm(x) for x in v)
        return v

    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
