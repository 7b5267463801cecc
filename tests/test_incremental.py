"""Upserts and streams: order, batch split, replay and restart never change the result."""

from __future__ import annotations

import os
import time
from pathlib import Path

from pyspark.sql import functions as F

from rentlens.operators import snapshot
from rentlens.operators.fetchlog import distinct_requests, hourly_outcomes
from rentlens.plans.ingest import ingest_documents
from rentlens.streaming.cells import CELL_TABLE_COLUMNS, maintain_latest_cells
from rentlens.streaming.documents import ingest_document_stream
from rentlens.streaming.monitor import monitor_fetch_stream


def rows_of(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _split_files(spark, df, folder, n):
    """Write ``df`` as ``n`` files appended one write at a time; returns the written parts."""
    part = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    parts = [df.where(part == i) for i in range(n)]
    return parts


def test_latest_cells_stream_with_restart(spark, odd, scratch):
    rows = spark.read.parquet(f"{odd}/indicator_rows.parquet")
    parts = _split_files(spark, rows, f"{scratch}/in", 4)
    # Newer fetches land first, older ones after: older rows must never win.
    parts[0].union(parts[1]).where(F.col("fetched_at") >= F.lit("2023-06-01").cast("timestamp")) \
        .repartition(2).write.mode("append").parquet(f"{scratch}/in")
    maintain_latest_cells(spark, f"{scratch}/in", f"{scratch}/out", max_files_per_trigger=1)
    rest = parts[0].union(parts[1]).where(F.col("fetched_at") < F.lit("2023-06-01").cast("timestamp")) \
        .union(parts[2]).union(parts[3]).union(parts[3])
    rest.repartition(3).write.mode("append").parquet(f"{scratch}/in")
    table = maintain_latest_cells(spark, f"{scratch}/in", f"{scratch}/out", max_files_per_trigger=1)
    assert rows_of(table.read(), CELL_TABLE_COLUMNS) == rows_of(snapshot.newest_cells(rows), CELL_TABLE_COLUMNS)


def test_document_stream_counts_each_fetch_once(spark, small, scratch):
    docs = spark.read.parquet(f"{small}/landed_docs.parquet")
    docs.repartition(3).write.mode("append").parquet(f"{scratch}/docs")
    ingest_document_stream(spark, f"{scratch}/docs", f"{scratch}/out", max_files_per_trigger=1)
    docs.sample(fraction=0.5, seed=3).write.mode("append").parquet(f"{scratch}/docs")  # landed again later
    streamed = ingest_document_stream(spark, f"{scratch}/docs", f"{scratch}/out", max_files_per_trigger=1)
    batch = ingest_documents(docs, f"{scratch}/batch")
    cols = ["fetch_id", "indicator_id", "area", "sub_area", "year", "quarter", "value", "position"]
    assert rows_of(streamed.panel(), cols) == rows_of(batch.panel(spark), cols)


def test_fetch_monitor_counts_late_and_repeated_lines(spark, odd, scratch):
    log = spark.read.parquet(f"{odd}/fetches.parquet")
    newest_first = log.orderBy(F.col("requested_at").desc())
    newest_first.limit(100).write.mode("append").parquet(f"{scratch}/log")
    monitor_fetch_stream(spark, f"{scratch}/log", f"{scratch}/out")
    before = set(Path(f"{scratch}/log").iterdir())
    log.write.mode("append").parquet(f"{scratch}/log")  # everything again, older lines late
    for file in set(Path(f"{scratch}/log").iterdir()) - before:  # and in files that look old
        os.utime(file, (time.time() - 30 * 86400,) * 2)
    monitor = monitor_fetch_stream(spark, f"{scratch}/log", f"{scratch}/out")
    cols = ["window_start", "outcome", "requests", "retries", "late"]
    assert rows_of(monitor.report(), cols) == rows_of(hourly_outcomes(distinct_requests(log)), cols)
