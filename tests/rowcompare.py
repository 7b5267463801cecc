"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

LANDING_TABLES = ["indicators", "fetches", "geographies", "indicator_rows", "landed_docs", "price_records"]


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = pd.Timestamp(v)
    if isinstance(v, datetime.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return v.tz_convert("UTC").isoformat()
    if isinstance(v, np.generic):
        return _norm(v.item())
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return _rows(df.toPandas())


def duck_rows(con, sql: str) -> list[tuple]:
    return _rows(con.execute(sql).df())


def close(a: list[tuple], b: list[tuple], rel: float = 1e-6) -> tuple[bool, str]:
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        if len(ra) != len(rb):
            return False, f"row {i} widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (int, float)) or isinstance(y, float) and isinstance(x, (int, float)):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6):
                    return False, f"row {i}: {ra} vs {rb}"
            elif x != y:
                return False, f"row {i}: {ra} vs {rb}"
    return True, ""
