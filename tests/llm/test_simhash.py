"""SimHash fingerprints and groups against plain computations."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rentlens.llm import simhash, tables, words
from rentlens.llm.components import _stars

TEXTS = [
    "The cat  sat\ton the mat, and THE dog\x0b sat too.",
    None, "", "  \n ", "one", "one two", "Ähnlich ÄHNLICH gleich \x00 nul", "x" * 70 + " " + "y" * 40 + " z",
    " ".join(str(i % 7) for i in range(2000)),
    "a b c", "A  B\nC ",
]


def brute(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_computation():
    assert simhash.fingerprints(pa.array(TEXTS)).tolist() == [brute(t) for t in TEXTS]
    assert simhash.fingerprints(pa.array([None, ""], pa.string())).tolist() == [0, 0]
    sliced = pa.array(["skip", *TEXTS]).slice(1)
    assert simhash.fingerprints(sliced).tolist() == [brute(t) for t in TEXTS]


def test_slice_hashes_match_the_library():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 400, dtype=np.uint8)
    starts = rng.integers(0, 300, 500)
    lengths = rng.integers(0, 90, 500)
    want = [xxhash.xxh64_intdigest(data[a : a + n].tobytes(), 42) for a, n in zip(starts, lengths, strict=True)]
    assert words.xxh64(data, starts, lengths).tolist() == want


def grouped(fps: dict[int, int]) -> dict[int, int]:
    """Smallest id reachable over fingerprints within three bits, pair by pair."""
    group = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("dense", [512, 2])
def test_links_connect_what_all_pairs_connect(spark, dense):
    rng = random.Random(3)
    fps = set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)):
        fps |= {centre}
        for _ in range(25):
            changed = centre
            for b in rng.sample(range(64), rng.randint(1, 6)):
                changed ^= 1 << b
            fps.add(changed)
    nodes = dict(enumerate(sorted(fps)))
    signed = [(int(np.uint64(f).astype(np.int64)), i) for i, f in nodes.items()]
    found = simhash.links(spark.createDataFrame(signed, "fp long, node long"), dense=dense)
    assert all((nodes[r.a] ^ nodes[r.b]).bit_count() <= 3 for r in found.collect())
    got = {i: i for i in nodes} | {r.node: r.component for r in simhash.components(found).collect()}
    assert got == grouped(nodes)


def test_groups_of_odd_documents(spark):
    rows = [(i, t, "x") for i, t in enumerate([*TEXTS, *TEXTS])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.groups(docs).collect()}
    fps = {i: brute(t) for i, t, _ in rows}
    assert got == {i: (fps[i], g) for i, g in grouped(fps).items()}
    kept = simhash.deduplicated(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, g in grouped(fps).items() if i == g}
    assert simhash.groups(docs.limit(0)).collect() == []


def test_repeated_rows_and_missing_ids(spark):
    rows = [(3, "a b c d e", 1), (3, "a b c d e", 1), (4, "A b c d e", 2), (5, "v w x y z", 3), (None, "k l m n o", 4), (6, None, 5), (6, None, 5), (7, "", 6)]
    kept = simhash.deduplicated(spark.createDataFrame(rows, "doc_id long, text string, n long"))
    assert sorted((r.doc_id or 0, r.text, r.n) for r in kept.collect()) == [(0, "k l m n o", 4), (3, "a b c d e", 1), (5, "v w x y z", 3), (6, None, 5)]


def test_tables_that_grow_with_the_texts_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, f"text number {i} of a few") for i in range(20)], "doc_id long, text string")
    fps = tables.store(simhash.with_fingerprints(docs).withColumnRenamed("doc_id", "node"), "test-fingerprints")
    edges = tables.store(spark.createDataFrame([(2, 1), (3, 2)], "a long, b long"), "test-edges")
    for frame in (simhash.links(fps), simhash.groups(docs), _stars(edges)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert "BroadcastHashJoin" not in plan


def test_many_copies_are_not_broadcast_by_id(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"text number {i // 2} of a few") for i in range(20)], "doc_id long, text string")
    want = sorted(simhash.deduplicated(docs).collect())
    monkeypatch.setattr(simhash, "BROADCAST_IDS", 0)
    kept = simhash.deduplicated(docs)
    assert "BroadcastHashJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(kept.collect()) == want
