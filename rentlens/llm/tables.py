"""Reading corpus tables and storing intermediate ones on the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlens.sources.storage import fresh_root


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the session's shared folder and read it back.

    The stored copy is what later steps read, so a lost executor costs only its
    running tasks and no step is computed twice.
    """
    spark = df.sparkSession
    path = fresh_root(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(StructType.fromJson(df.schema.jsonValue())).parquet(path)


def fold(doc_id: str, folds: int) -> F.Column:
    """CRC-32 of the id written as text, modulo ``folds``: decides which rows are held out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % F.lit(folds)


def sampled(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` random rows of ``df``, or all if it has no more."""
    count = df.select(F.lit(1)).count()
    return df.sample(rows / count, seed=0) if count > rows else df


def picked(docs: DataFrame, ids: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of ``docs`` at most whose ``doc_id`` is among ``ids``, with the other columns of ``ids``.

    Ids may repeat on either side, also very often; null ids match nothing.
    """
    some = ids.distinct().orderBy(F.xxhash64("doc_id"), *ids.columns).limit(rows)
    return sampled(docs.join(F.broadcast(some), "doc_id"), rows)
