"""Access to the landing zone: the raw tables as they arrive.

The landing zone is a directory holding one Parquet dataset per table,
``<root>/<table>.parquet``. Reads are lazy and columnar: Catalyst prunes the
columns each query uses and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The tables of the landing zone and what each holds.
TABLES = {
    "indicators": "catalog of indicators: id, title, unit, measure, grain, topic",
    "geographies": "register of geographies: code, level, and the geography each belongs to",
    "fetches": "API request log: one line per request (lines may repeat)",
    "indicator_rows": "positional rows of landed indicator extracts, all cells as text",
    "landed_docs": "raw response bodies (JSON documents or error pages)",
    "price_records": "consumer-price records of landed price series",
}


@dataclass(frozen=True)
class Landing:
    """The landing tables under one root directory."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def indicators(self) -> DataFrame:
        return self.table("indicators")

    @property
    def geographies(self) -> DataFrame:
        return self.table("geographies")

    @property
    def fetches(self) -> DataFrame:
        return self.table("fetches")

    @property
    def indicator_rows(self) -> DataFrame:
        return self.table("indicator_rows")

    @property
    def landed_docs(self) -> DataFrame:
        return self.table("landed_docs")

    @property
    def price_records(self) -> DataFrame:
        return self.table("price_records")
