"""Joins on keys where NULL is a value of its own.

A geography with a NULL ``area`` is still a geography, so key matching treats
NULL as equal to NULL. Spark plans a null-safe equality as an ordinary
equi-join (hash or sort-merge) on the key and a null marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]):
    """``left.k <=> right.k`` for every key, combined with AND."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the key columns appear once.

    Keys are renamed on both sides first, so joining two tables derived from
    the same input is never ambiguous. For outer joins a key takes whichever
    side has it.
    """
    l2 = left.withColumnsRenamed({k: f"_l_{k}" for k in keys})
    r2 = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = None
    for k in keys:
        c = F.col(f"_l_{k}").eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    joined = l2.join(r2, cond, how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        keep = [F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys]
    else:
        keep = [F.col(f"_l_{k}").alias(k) for k in keys]
    rest = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*keep, *rest)
