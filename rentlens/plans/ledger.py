"""Merging landed documents into the stored panel, with a report of what each one brought.

Documents are merged in the order of their fetches, so what a document meets in the panel is
the cell's stored value or that of the document just before it. One window over a cell's
documents therefore tells what every one of them did; they need not be merged one by one.

The report is stored before the panel. After a stop between the two, the next run finds the
same documents unmerged, compares them with the same panel and keeps the rows already reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentlens.functions.parsing import plain_number
from rentlens.operators.snapshot import CELL, PANEL_COLUMNS, newest_cells
from rentlens.plans.layers import document_panel_rows
from rentlens.plans.merge import NewestTable
from rentlens.sources.landing import Landing
from rentlens.sources.storage import path_exists, shared_scratch


def merged_cells(panel: DataFrame, document_rows: DataFrame) -> DataFrame:
    """What each document does to every cell it brings: ``added``, ``changed``, ``unchanged`` or ``stale``.

    ``panel`` holds one row per cell; ``document_rows`` holds the documents' rows, of which the
    greatest text counts where a document repeats a cell. ``is_last`` marks the newest document
    of a cell. Both inputs are shuffled once, together.
    """
    columns = [*CELL, "fetched_at", "fetch_id", "value"]
    rows = panel.select(*columns, F.lit(False).alias("is_document")).unionByName(
        document_rows.select(*columns, F.lit(True).alias("is_document"))
    )
    # Grouped in the order of the window below, so rows are sorted once.
    fetches = ["fetched_at", "fetch_id", "is_document"]
    brought = rows.repartition(*CELL[:-1]).groupBy(*CELL, *fetches).agg(F.max("value").alias("value"))
    cell = Window.partitionBy(*CELL)
    in_order = cell.orderBy(*fetches)
    fetch = F.struct("fetched_at", "fetch_id")
    met = brought.select(
        *columns,
        "is_document",
        # The panel then holds what came just before: its stored value or the last document's.
        F.lag(F.struct("value")).over(in_order).alias("found"),
        F.max(F.when(~F.col("is_document"), fetch)).over(cell).alias("stored"),
        F.max(F.when(F.col("is_document"), fetch)).over(cell).alias("last"),
    ).where("is_document")
    equal = F.col("value").eqNullSafe(F.col("found.value")) | F.coalesce(
        plain_number("value") == plain_number(F.col("found.value")), F.lit(False)
    )
    outcome = (
        F.when(F.col("stored") > fetch, "stale")
        .when(F.col("found").isNull(), "added")
        .when(equal, "unchanged")
        .otherwise("changed")
    )
    return met.select(*columns, outcome.alias("outcome"), F.col("last").eqNullSafe(fetch).alias("is_last"))


def merge_report(merged: DataFrame) -> DataFrame:
    """Cells that each document adds, changes, confirms or brings too late, from :func:`merged_cells`."""
    counts = [F.count_if(F.col("outcome") == name).alias(name) for name in ("added", "changed", "unchanged", "stale")]
    return merged.groupBy("fetch_id", "indicator_id", F.col("fetched_at").alias("received_at")).agg(
        F.count(F.lit(1)).alias("cells"), *counts
    )


def merge_documents(spark: SparkSession, land: Landing, storage: str) -> DataFrame:
    """Merge the landed documents not yet merged below ``storage``; returns the whole report.

    A new storage begins with the landed panel rows.
    """
    shared_scratch(spark)
    table = NewestTable(spark, f"{storage}/state/panel", newest_cells)
    report = f"{storage}/state/merge_report"
    if not path_exists(spark, table.ledger_path):
        table.upsert(land.indicator_rows.select(*PANEL_COLUMNS))
    landed = table.unmerged(land.landed_docs)
    merged = merged_cells(table.read(), document_panel_rows(landed)).checkpoint()
    new = merge_report(merged)
    if path_exists(spark, report):
        reported = spark.read.schema(new.schema).parquet(report)
        new = new.join(reported, "fetch_id", "left_anti").select(*new.columns).checkpoint()
    new.write.mode("append").parquet(report)
    newest = merged.where("is_last").select(*CELL, "value", "fetch_id", "fetched_at")
    table.upsert(newest, seen=landed, resolved=True)
    return spark.read.schema(new.schema).parquet(report)
