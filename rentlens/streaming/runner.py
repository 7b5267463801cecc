"""Running file-source streams to completion with exactly-once batch handling.

Streams read landed Parquet files (new files are new input) and process each
micro-batch with ``foreachBatch``. The checkpoint location records which files
each batch id covered, so after a stop the stream resumes with the next
unprocessed files. A batch that was running when the stop happened is replayed
with the same id and the same files; every batch writer here is idempotent
for a replayed batch, which makes the end result exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(p).isDirectory())


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files of a landed table, with their stored schema.

    ``path`` is a directory of files (new files are new input) or a single
    file; a single file is watched through its folder with a name filter.
    """
    schema = spark.read.parquet(path).schema
    # Files count however old they are; by default a stream skips those over a week older than the newest.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or "/")


def run_to_completion(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                      name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {name or ''} failed: {error}")
