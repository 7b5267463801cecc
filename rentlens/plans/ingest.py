"""Bronze ingestion of landed documents into stored tables.

One pass over the landed bodies writes three datasets below a storage root:

* ``bronze/document_panel``: five-cell rows of indicator documents as text;
* ``bronze/quarantine_documents``: documents that yield no rows, with a reason;
* ``bronze/quarantine_rows``: elements of ``valors`` without exactly five cells;
* ``bronze/price_documents``: records of price documents.

Every write replaces its dataset, so a rerun on the same input leaves
identical tables. The parsed documents are checkpointed to the shared
checkpoint folder first, so the four writes reuse one parse and a lost
executor recomputes from the checkpoint rather than from the raw bodies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rentlens.sources import documents
from rentlens.sources.storage import overwrite_dataset, read_dataset, shared_scratch


@dataclass(frozen=True)
class IngestResult:
    root: str

    def panel(self, spark) -> DataFrame:
        return read_dataset(spark, self.root, "bronze", "document_panel")

    def quarantine_documents(self, spark) -> DataFrame:
        return read_dataset(spark, self.root, "bronze", "quarantine_documents")

    def quarantine_rows(self, spark) -> DataFrame:
        return read_dataset(spark, self.root, "bronze", "quarantine_rows")

    def price_documents(self, spark) -> DataFrame:
        return read_dataset(spark, self.root, "bronze", "price_documents")


def ingest_documents(landed_docs: DataFrame, root: str) -> IngestResult:
    """Validate and flatten landed documents into the bronze datasets under ``root``."""
    spark = landed_docs.sparkSession
    shared_scratch(spark)
    classified = documents.classify(documents.parse(landed_docs)).checkpoint(eager=True)
    elements = documents.positional_elements(classified)
    overwrite_dataset(documents.panel_rows(elements), root, "bronze", "document_panel")
    overwrite_dataset(documents.malformed_rows(elements), root, "bronze", "quarantine_rows")
    overwrite_dataset(documents.unreadable_documents(classified), root, "bronze", "quarantine_documents")
    overwrite_dataset(documents.price_records(classified), root, "bronze", "price_documents")
    return IngestResult(root)
