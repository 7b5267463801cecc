"""Keeping the newest value of every panel cell current from a stream of fetched rows.

Each micro-batch is merged into a stored table (see
:class:`rentlens.plans.merge.NewestTable`). Rows of an older fetch arriving
after a newer one never replace it, because the merge resolves newest-wins
over old and new rows together. Streaming state lives in the stored table
and the checkpoint, not in executor memory, so it survives restarts and does
not grow with the number of cells held in RAM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators.snapshot import CELL, newest_cells
from rentlens.plans.merge import NewestTable
from rentlens.sources.storage import shared_scratch
from rentlens.streaming.runner import file_stream, run_to_completion

CELL_TABLE_COLUMNS = [*CELL, "value", "fetch_id", "fetched_at"]


def latest_cells_table(spark: SparkSession, root: str) -> NewestTable:
    return NewestTable(spark, f"{root}/state/latest_cells", newest_cells, ledger=False)


def maintain_latest_cells(spark: SparkSession, rows_path: str, root: str,
                          max_files_per_trigger: int | None = None) -> NewestTable:
    """Stream the panel rows under ``rows_path`` into the newest-cells table under ``root``."""
    shared_scratch(spark)
    table = latest_cells_table(spark, root)

    def process(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.select(*CELL, "value", "fetch_id", "fetched_at"))

    stream = file_stream(spark, rows_path, max_files_per_trigger)
    run_to_completion(stream, process, f"{root}/checkpoints/latest_cells", "latest_cells")
    return table
