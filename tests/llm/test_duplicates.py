"""Exact duplicates against a plain grouping of whole texts."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from rentlens.llm import duplicates

TEXTS = [None, "", " ", "\n\t ", "a b", "a  b", "a\nb", " a b", "a b ", "A b", "a\xa0b", "é\x0b\x0cü", "é ü", "x" * 5000, "x" * 4999, "a\x1cb", "\x00"]


def plain(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    found = defaultdict(list)
    for doc_id, text in rows:
        found[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in found.items():
        keep = min(ids, key=lambda i: (i is None, i or 0))
        kept = [k == ids.index(keep) for k in range(len(ids))]
        out += [(i, keep, len(ids), k, sha256(text.encode()).hexdigest()) for i, k in zip(ids, kept, strict=True)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("bucket_bytes", [32_000_000, 50])
def test_groups_match_a_plain_grouping(spark, bucket_bytes):
    rng = random.Random(5)
    rows = [(i, rng.choice(TEXTS)) for i in rng.sample(range(-500, 500), 150)]
    rows += [(1000 + i, f"single {i}") for i in range(50)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, size int").repartition(5)
    assert sorted(map(tuple, duplicates.groups(docs, bucket_bytes).collect()), key=repr) == plain(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(3, "a b"), (3, "a b"), (3, "c"), (4, "a\tb"), (None, "a b"), (None, "d"), (None, "d"), (None, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, duplicates.groups(docs).collect()), key=repr) == plain(rows)
    assert duplicates.groups(docs.limit(0)).collect() == []


def test_different_texts_under_one_key_are_told_apart():
    chains = duplicates.Chains()
    for doc_id, text in enumerate([b"a", b"b", b"a", b"b", b"c"]):
        chains.add(7, duplicates.Group(text, doc_id, 1, 1))
    assert [(g.text, g.keep_id, g.size) for _, g in chains.rows()] == [(b"a", 0, 2), (b"b", 1, 2), (b"c", 4, 1)]


def test_only_overfull_buckets_are_split():
    weights = np.array([9, 0, 1, 1, 1, 1, 1, 1])
    assert duplicates.split(weights, 10).tolist() == [0, 0, 1, 1, 2, 2, 2, 2]
    assert duplicates.split(weights, 100).tolist() == [0] * 8
    assert duplicates.split(weights, 0).tolist() == [0, 1, 2, 3, 4, 5, 6, 7]
