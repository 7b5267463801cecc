"""Geography code lists: canonical names and labelled panels.

Indicator documents carry code lists (level -> code -> name). Names of one
code vary between documents in spacing, case and accent composition; the
canonical name is the spelling most documents use within the most common
normal form. Counting happens per (level, code, raw name) before any Python
runs, so the normalisation UDF only sees distinct spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentlens.functions.text import name_forms


def canonical_names(entries: DataFrame) -> DataFrame:
    """One row per (level, code) with a non-NULL name: the canonical spelling,
    the number of raw spellings and of distinct normal forms.

    ``entries`` holds (fetch_id, level, code, name); a document names a code once.
    """
    raw = (
        entries.where(F.col("name").isNotNull())
        .groupBy("level", "code", "name")
        .agg(F.count(F.lit(1)).alias("docs"))
    )
    forms = raw.select("level", "code", "name", "docs", *name_forms("name"))
    by_spelling = forms.groupBy("level", "code", "normal", "spelling").agg(
        F.sum("docs").alias("spelling_docs"), F.count(F.lit(1)).alias("raw_names")
    )
    of_code = Window.partitionBy("level", "code")
    by_normal = by_spelling.withColumns({
        "normal_docs": F.sum("spelling_docs").over(Window.partitionBy("level", "code", "normal")),
        "n_spellings": F.sum("raw_names").over(of_code).cast("int"),
        "n_names": F.size(F.collect_set("normal").over(of_code)),
    })
    w = Window.partitionBy("level", "code").orderBy(
        F.col("normal_docs").desc(), F.col("normal"), F.col("spelling_docs").desc(), F.col("spelling")
    )
    return by_normal.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "level", "code", F.col("spelling").alias("name"), "n_spellings", "n_names"
    )


def level_codes(entries: DataFrame, level: str) -> DataFrame:
    """Distinct (code, name) pairs of one level, names exactly as written."""
    return entries.where(F.col("level") == level).select("code", "name").distinct()


def attach_names(panel: DataFrame, names: DataFrame, level_col: str | None = "area", level: str | None = None) -> DataFrame:
    """Left join canonical names onto a panel by level and code (= sub_area).

    ``names`` has one row per (level, code), so the join never multiplies rows.
    """
    n = names.select(F.col("level").alias("_level"), F.col("code").alias("_code"), F.col("name"))
    level_expr = F.col(level_col) if level_col is not None else F.lit(level)
    cond = (n["_level"] == level_expr) & (n["_code"] == F.col("sub_area"))
    return panel.join(n, cond, "left").drop("_level", "_code")
