"""The manifest against trees built one hash at a time."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rentlens.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, extra int"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars) -> str:
    told = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return h(*told)


def climbed(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of some nodes, and each one's neighbours on the way there."""
    steps, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for a in range(0, len(nodes), 8):
            run = nodes[a : a + 8]
            for slot in range(len(run)):
                for k in members[a + slot]:
                    steps[k].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            above.append(h(*run))
            joined.append([k for own in members[a : a + 8] for k in own])
        nodes, members = above, joined
    return nodes[0], steps


def expected(rows, found) -> dict:
    """Leaf, subroot, root, proof, root folded from the found text, and the verdict, by id."""
    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    below = {lang: climbed([leaf(*r) for r in trees[lang]]) for lang in order}
    root, above = climbed([below[lang][0] for lang in order])
    out = {}
    for lang, further in zip(order, above, strict=True):
        for row, steps in zip(trees[lang], below[lang][1], strict=True):
            folded = leaf(row[0], found(row[0], row[1]), *row[2:])
            for left, right in [*steps, *further]:
                folded = h(left, folded, right)
            proof = h(*(side for step in [*steps, *further] for side in step))
            out[row[0]] = (leaf(*row), below[lang][0], root, proof, folded, folded == root)
    return out


def result(df) -> dict:
    return {r.doc_id: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("langs", [["en"], ["en", None, "", "é", "z", "Z"], [f"l{n}" for n in range(11)]])
def test_trees_match_a_plain_build(spark, langs):
    rng = random.Random(len(langs))
    # Neighbouring, negative and far-apart ids; texts with capitals are changed for every other id.
    ids = [*range(70), *(rng.getrandbits(64) - 2**63 for _ in range(40)), -(2**63), 2**63 - 1]
    rows = [(i, rng.choice(["Some Text", "ß É", "", None, "lower"]), rng.choice(langs), rng.choice(["web", None]), rng.choice([3, None])) for i in ids]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    want = expected(rows, lambda i, text: text.lower() if text and i % 2 == 0 else text)
    assert result(manifest.manifest(docs, found)) == want
    assert len({v[-1] for v in want.values()}) == 2


@pytest.mark.parametrize("n", [1, 8, 9, 65])
def test_small_trees(spark, n):
    rows = [(i * 5, f"T{i}", "en", "s", i) for i in range(n)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    assert result(manifest.manifest(docs)) == expected(rows, lambda i, text: text)


def test_repeated_rows_shared_and_missing_ids(spark):
    row = (7, "a", "en", "s", 1)
    rows = [row, row, (7, "b", "en", "s", 1), (8, "c", "en", "s", 1), (None, "d", "en", "s", 1), (None, "e", "en", "s", 1), (None, "e", "en", "s", 1)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = manifest.manifest(docs, F.when(F.col("text") == "b", "B").otherwise(F.col("text"))).collect()
    assert len(got) == len(rows)
    assert sorted((r.leaf, r.verified) for r in got) == sorted((leaf(*r), r[1] != "b") for r in rows)
    shared = h(*sorted([leaf(*row), leaf(*rows[2])]))
    unknown = {leaf(*rows[4]), leaf(*rows[5])}
    assert {r.root for r in got} <= {h(a, b, shared, leaf(*rows[3])) for a in unknown for b in unknown - {a}}
    assert manifest.manifest(docs.limit(0)).collect() == []
