"""Streaming ingestion of landed documents into the bronze panel.

Each micro-batch is parsed and flattened like the batch ingestion, then
written under its batch id (``batch_id=<n>`` partitions, replaced on replay):

* ``panel``: five-cell rows of indicator documents not ingested before;
* ``quarantine_documents`` and ``quarantine_rows``: what cannot be used;
* ``ingested``: the fetch ids this batch ingested.

A document landed twice is ingested once even when its copies arrive in
different batches: the batch drops fetch ids recorded by earlier batch ids,
and copies inside one batch collapse on (fetch_id, position). Because a
replayed batch rewrites its own partitions and only looks at earlier ones,
a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.sources import documents
from rentlens.sources.storage import path_exists, shared_scratch
from rentlens.streaming.runner import file_stream, run_to_completion


class DocumentIngest:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/bronze/stream_{name}"

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path(name))
        )

    def _earlier_ids(self, batch_id: int) -> DataFrame | None:
        p = self.path("ingested")
        if not path_exists(self.spark, p):
            return None
        return self.spark.read.parquet(p).where(F.col("batch_id") < batch_id).select("fetch_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        earlier = self._earlier_ids(batch_id)
        if earlier is not None:
            batch = batch.join(earlier.distinct(), "fetch_id", "left_anti")
        classified = documents.classify(documents.parse(batch, in_place=False)).checkpoint(eager=True)
        self.store(classified, batch_id)
        self._write(classified.select("fetch_id").distinct(), "ingested", batch_id)

    def store(self, classified: DataFrame, batch_id: int) -> None:
        """Store what the batch's new documents hold."""
        elements = documents.positional_elements(classified)
        self._write(documents.panel_rows(elements), "panel", batch_id)
        self._write(documents.malformed_rows(elements), "quarantine_rows", batch_id)
        self._write(documents.unreadable_documents(classified), "quarantine_documents", batch_id)

    def panel(self) -> DataFrame:
        return self.spark.read.parquet(self.path("panel"))

    def quarantine_documents(self) -> DataFrame:
        return self.spark.read.parquet(self.path("quarantine_documents"))


def ingest_document_stream(spark: SparkSession, docs_path: str, root: str,
                           max_files_per_trigger: int | None = None) -> DocumentIngest:
    """Stream the landed documents under ``docs_path`` into the bronze panel under ``root``."""
    shared_scratch(spark)
    ingest = DocumentIngest(spark, root)
    stream = file_stream(spark, docs_path, max_files_per_trigger)
    run_to_completion(stream, ingest.process, f"{root}/checkpoints/documents", "document_ingest")
    return ingest
