"""Keeping the answers to the three questions current while documents land.

What had landed before the stream began is cut once to the series behind the answers. Each
micro-batch adds the rows of its new documents and stores the answers anew. An indicator document
changes only the geographies it carries, so only those are computed again; the national inflation
rates enter every answer, so a document with them has all computed again.

Rows are stored per batch id and replaced on replay, and answers are always computed from the
stored rows, so a restart neither loses nor repeats a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.keys import null_safe_join
from rentlens.operators import bronze, gold, snapshot
from rentlens.plans import layers
from rentlens.sources.landing import Landing
from rentlens.sources.storage import current_version, dataset_path, overwrite_dataset, read_dataset, shared_scratch
from rentlens.streaming.documents import DocumentIngest
from rentlens.streaming.runner import file_stream, run_to_completion


def _of_answers(panel: DataFrame, prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that the answers depend on."""
    wanted = F.col("indicator_id").isin(bronze.RENT_INDICATOR, bronze.HOMES_FINISHED_INDICATOR)
    return (
        panel.where(wanted).select(*layers.PANEL_COLUMNS),
        prices.where(F.col("series") == bronze.NATIONAL_HEADLINE_SERIES).select(*layers.PRICE_COLUMNS),
    )


class AnswerStream(DocumentIngest):
    """The stored answers below ``root`` and the rows they are drawn from."""

    def begin(self, land: Landing) -> None:
        """Start from the panel rows and price records landed so far; does nothing after a restart."""
        if current_version(self.spark, dataset_path(self.root, "gold", "answers")) is not None:
            return
        panel, prices = _of_answers(land.indicator_rows, land.price_records)
        # Older fetches of a series can't come back: only its newest one, or a newer document, counts.
        overwrite_dataset(snapshot.latest_series_snapshot(panel), self.root, "bronze", "answer_panel")
        overwrite_dataset(prices, self.root, "bronze", "answer_prices")
        self._replace_answers(self._rows("panel"), self._rows("prices"))

    def _streamed(self, name: str) -> DataFrame:
        """Rows that the stream has added to the landed ones."""
        schema = read_dataset(self.spark, self.root, "bronze", f"answer_{name}").schema
        return self.spark.read.schema(schema.add("batch_id", "integer")).parquet(self.path(name))

    def _rows(self, name: str, streamed: bool = False) -> DataFrame:
        landed = read_dataset(self.spark, self.root, "bronze", f"answer_{name}")
        return landed.unionByName(self._streamed(name).drop("batch_id")) if streamed else landed

    def _replace_answers(self, panel: DataFrame, prices: DataFrame, kept: DataFrame | None = None) -> None:
        found = gold.answers(*layers.answer_series(panel, prices))
        overwrite_dataset(found if kept is None else found.unionByName(kept), self.root, "gold", "answers")

    def store(self, classified: DataFrame, batch_id: int) -> None:
        panel, prices = _of_answers(
            layers.document_panel_rows(classified, classified), layers.document_price_rows(classified, classified)
        )
        self._write(panel, "panel", batch_id)
        self._write(prices, "prices", batch_id)
        of_batch = F.col("batch_id") == batch_id
        panel, prices, kept = self._rows("panel", streamed=True), self._rows("prices", streamed=True), None
        if self._streamed("prices").where(of_batch).isEmpty():
            touched = self._streamed("panel").where(of_batch).select(*gold.GEOGRAPHY).distinct()
            panel = null_safe_join(panel, touched, gold.GEOGRAPHY, "left_semi")
            kept = null_safe_join(self.answers(), touched, gold.GEOGRAPHY, "left_anti")
        self._replace_answers(panel, prices, kept)

    def answers(self) -> DataFrame:
        return read_dataset(self.spark, self.root, "gold", "answers")


def maintain_answers(land: Landing, root: str, max_files_per_trigger: int | None = None) -> AnswerStream:
    """Stream the landed documents into the answers stored below ``root``."""
    shared_scratch(land.spark)
    stream = AnswerStream(land.spark, root)
    stream.begin(land)
    docs = file_stream(land.spark, land.path("landed_docs"), max_files_per_trigger)
    run_to_completion(docs, stream.process, f"{stream.root}/checkpoints/answers", "answers")
    return stream
