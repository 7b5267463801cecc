"""Stored datasets of the bronze, silver and gold layers.

Each dataset is a folder ``<root>/<layer>/<name>`` of versions. A write adds a version and
names it complete last, with one small marker file; readers take the newest complete version.
So a write that stops halfway leaves the dataset as it was, a job may replace what it reads,
and queries that began earlier go on with the version they opened. Older versions stay until
the owner of the storage removes them (:func:`superseded_versions` lists them).

Where a job needs scratch storage it takes it from the session's
``spark.checkpoint.dir`` (a shared folder on a cluster), never from a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold")
COMPLETE = "complete-"  # a marker's name: this and the version


def dataset_path(root: str, layer: str, name: str) -> str:
    if layer not in LAYERS and layer != "state":
        raise ValueError(f"unknown layer {layer!r}")
    return f"{root.rstrip('/')}/{layer}/{name}"


def _file_system(spark: SparkSession, path: str) -> tuple:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``, sorted; none when it doesn't exist."""
    fs, hpath = _file_system(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file that isn't there yet."""
    fs, marker = _file_system(spark, path)
    fs.create(marker, False).close()


def complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the complete versions below ``folder``, oldest first."""
    names = file_names(spark, folder)
    return [f"{folder}/{name.removeprefix(COMPLETE)}" for name in names if name.startswith(COMPLETE)]


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete version below ``folder``; None before the first."""
    return next(reversed(complete_versions(spark, folder)), None)


def superseded_versions(spark: SparkSession, folder: str) -> list[str]:
    """Paths of complete versions that a newer one replaced."""
    return complete_versions(spark, folder)[:-1]


def next_version(spark: SparkSession, folder: str) -> str:
    """An unused path for the version after the current one."""
    current = current_version(spark, folder)
    number = int(current.rpartition("/")[2].split("-")[1]) + 1 if current else 1
    return f"{folder}/version-{number:08d}-{uuid.uuid4().hex[:8]}"


def complete_version(spark: SparkSession, version: str) -> None:
    """Make a written version the current one."""
    folder, _, name = version.rpartition("/")
    create_marker(spark, f"{folder}/{COMPLETE}{name}")


def read_dataset(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Scan the current version of a stored dataset."""
    folder = dataset_path(root, layer, name)
    version = current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"no complete dataset in {folder}")
    return spark.read.parquet(version)


def overwrite_dataset(df: DataFrame, root: str, layer: str, name: str, partition_by: list[str] | None = None) -> str:
    """Replace a stored dataset with ``df``, which may read the dataset itself; returns the new version's path."""
    spark = df.sparkSession
    version = next_version(spark, dataset_path(root, layer, name))
    df.write.parquet(version, partitionBy=partition_by)
    complete_version(spark, version)
    return version


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when anything exists at ``path``.

    Datasets written with dynamic partition overwrite carry no ``_SUCCESS``
    marker; their partitions only appear once committed, so existence of the
    folder is the test for them.
    """
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def shared_scratch(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one (a test or a laptop run) gets a
    fresh temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder the executors can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rentlens-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_root(spark: SparkSession, purpose: str) -> str:
    """A new, unused storage root below the shared scratch folder."""
    return f"{shared_scratch(spark)}/{purpose}/{uuid.uuid4().hex}"
