"""Hourly request counts from the API request log read as a stream.

Late log lines must still be counted, however late they arrive, so windows
are never closed by a watermark. Instead of keeping every window in
streaming state, each micro-batch stores its partial counts under its batch
id, and the report sums the partials. A log line written twice is counted
once: a batch drops fetch ids seen by earlier batch ids (a stored ledger) and
collapses repeats inside itself. Replaying a batch rewrites only its own
partitions, so a restart never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.fetchlog import hourly_outcomes
from rentlens.sources.storage import path_exists, shared_scratch
from rentlens.streaming.runner import file_stream, run_to_completion


class FetchMonitor:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/state/fetch_monitor_{name}"

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path(name))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        seen = self.path("seen")
        fresh = batch.dropDuplicates(["fetch_id"])
        if path_exists(self.spark, seen):
            earlier = self.spark.read.parquet(seen).where(F.col("batch_id") < batch_id).select("fetch_id")
            fresh = fresh.join(earlier.distinct(), "fetch_id", "left_anti")
        fresh = fresh.checkpoint(eager=True)
        self._write(hourly_outcomes(fresh), "partials", batch_id)
        self._write(fresh.select("fetch_id"), "seen", batch_id)

    def report(self) -> DataFrame:
        """Requests, retries and late answers per hour window and outcome."""
        partials = self.spark.read.parquet(self.path("partials"))
        return partials.groupBy("window_start", "outcome").agg(
            F.sum("requests").cast("bigint").alias("requests"),
            F.sum("retries").cast("bigint").alias("retries"),
            F.sum("late").cast("bigint").alias("late"),
        )


def monitor_fetch_stream(spark: SparkSession, fetches_path: str, root: str,
                         max_files_per_trigger: int | None = None) -> FetchMonitor:
    """Stream the request log under ``fetches_path`` into hourly counts under ``root``."""
    shared_scratch(spark)
    monitor = FetchMonitor(spark, root)
    stream = file_stream(spark, fetches_path, max_files_per_trigger)
    run_to_completion(stream, monitor.process, f"{root}/checkpoints/fetch_monitor", "fetch_monitor")
    return monitor
