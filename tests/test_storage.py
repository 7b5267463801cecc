"""Stored datasets: replaced whole or not at all, and rebuilt when a landed file changes."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from rentlens.sources import storage


def ids(spark, root):
    return sorted(r.id for r in storage.read_dataset(spark, root, "silver", "numbers").collect())


def test_a_write_that_stops_leaves_the_dataset_as_it_was(spark, scratch):
    with pytest.raises(FileNotFoundError):
        storage.read_dataset(spark, scratch, "silver", "numbers")
    storage.overwrite_dataset(spark.range(5), scratch, "silver", "numbers")
    broken = spark.range(0, 1000, 1, 4).select(F.when(F.col("id") == 900, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made up"):
        storage.overwrite_dataset(broken, scratch, "silver", "numbers")
    assert ids(spark, scratch) == [0, 1, 2, 3, 4]
    # All files are there, but the stop came before the version was named complete.
    spark.range(9).write.parquet(storage.next_version(spark, storage.dataset_path(scratch, "silver", "numbers")))
    assert ids(spark, scratch) == [0, 1, 2, 3, 4]


def test_a_dataset_can_be_replaced_by_what_is_read_from_it(spark, scratch):
    storage.overwrite_dataset(spark.range(5), scratch, "silver", "numbers")
    opened = storage.read_dataset(spark, scratch, "silver", "numbers")
    for _ in range(11):
        longer = storage.read_dataset(spark, scratch, "silver", "numbers").select((F.col("id") + 1).alias("id"))
        storage.overwrite_dataset(longer, scratch, "silver", "numbers")
    assert ids(spark, scratch) == [11, 12, 13, 14, 15]
    assert opened.count() == 5
    assert len(storage.superseded_versions(spark, storage.dataset_path(scratch, "silver", "numbers"))) == 11
