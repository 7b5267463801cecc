"""Planted benchmark copies are found, and alignments match a plain computation."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from rentlens.llm import decontamination


def plain_score(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(len(a)):
        for j in range(len(b)):
            table[i + 1, j + 1] = max(0, table[i, j] + (1 if a[i] == b[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
    return table.max()


def test_alignment_matches_a_plain_computation():
    rng = np.random.default_rng(2)
    item, windows = rng.integers(0, 4, 12).astype(np.uint64), rng.integers(0, 4, (40, 20)).astype(np.uint64)
    score, _ = decontamination.align(item, windows)
    assert score.tolist() == [plain_score(item, w) for w in windows]


def test_copies_are_found_and_clean_texts_left(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    some = lambda n: rng.choices(vocabulary, k=n)
    items = [some(n) for n in (12, 30, 45, 60)] + [["too", "short"], []]
    rows, want = [], set()
    for doc in range(120):
        text = some(rng.choice([0, 3, 80, 700]))
        if doc % 3 == 0:
            k = doc // 3 % 4
            copy = list(items[k])
            for at in range(9, len(copy), 12):  # edits: a changed, a missing, an added word
                copy[at : at + 1] = [["changed"], [], [copy[at], "added"]][rng.randrange(3)]
            if doc % 2:
                copy = [w.upper() + "!!" for w in copy]
            where = rng.randint(0, len(text))
            text[where:where] = copy
            want.add((doc, k))
        rows.append((doc, " ".join(text) if doc != 119 else None, 1.0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, similarity double")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None)], "item_id long, text string")
    found = decontamination.leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    kept = decontamination.without_leaks(docs, bench)
    assert {r.doc_id for r in kept.collect()} == set(range(120)) - {d for d, _ in want}
    assert sorted(kept.columns) == sorted(docs.columns)
    assert decontamination.leaks(docs.limit(0), bench).collect() == []
    assert decontamination.leaks(docs, bench.limit(0)).collect() == []


@pytest.mark.parametrize("every", [5, 6, 7, 8])
def test_copies_with_an_edit_every_few_words_are_found(spark, every):
    items = [[f"i{k}w{n}" for n in range(size)] for k, size in enumerate((10, 24, 40, 60))]
    copies = [[f"new{n}" if n % every == every - 1 else w for n, w in enumerate(item)] for item in items]
    docs = spark.createDataFrame([(k, " ".join(["before", *c, "after"])) for k, c in enumerate(copies)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.leaks(docs, bench).collect()) == [(k, k) for k in range(4)]


def test_every_text_that_scores_enough_is_found():
    rng = random.Random(3)
    for size in [5, 6, 8, 10, 11, 15, 30] * 60:
        item = [f"w{n}" for n in range(size)]
        text = list(item)
        for _ in range(rng.randint(1, size // 2)):  # changed, missing and added words anywhere
            at = rng.randrange(len(text))
            text[at : at + 1] = [["x"], [], ["x", text[at]]][rng.choice([0, 1, 2, 2, 2])]
            text = text or ["x"]
        score = plain_score(item, text)
        seeds = decontamination.Items.of([1], [" ".join(item)])
        found = decontamination._matches(seeds, pa.array([" ".join(text)]), decontamination.MIN_SCORE)
        assert max((f[2] for f in found), default=0) == (score / size if score >= decontamination.MIN_SCORE * size else 0), text


def test_documents_are_judged_by_their_text_not_their_id(spark):
    item = " ".join(f"w{n}" for n in range(20))
    rows = [(None, item), (None, "clean text"), (5, f"before {item} after"), (5, "other clean text"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = decontamination.without_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[1], rows[3], rows[4]], key=repr)


@pytest.mark.parametrize("every", [5, 6, 7, 8])
def test_stock_phrases_are_no_seeds_and_edited_copies_are_still_found(every):
    opening = "read the passage and choose the best answer".split()
    items = [opening + [f"i{k}w{n}" for n in range(40)] for k in range(50)]
    texts = [" ".join(opening)] * 300  # made-up texts that hold the opening alone
    texts += [" ".join(f"new{n}" if n % every == every - 1 else w for n, w in enumerate(item)) for item in items]
    seeds = decontamination.Items.of(list(range(50)), [" ".join(i) for i in items])
    column = pa.array(texts)
    counts = np.bincount(seeds.hits(column)[3], minlength=len(seeds.runs))[np.searchsorted(seeds.runs, seeds.runs)]
    rare = seeds.rare(counts)
    assert len(seeds.runs) - len(rare.runs) == 50 * (len(opening) - 2)
    assert rare.hits(pa.array(texts[:300]))[2].size == 0
    found = {(row - 300, item) for row, item, *_ in decontamination._matches(rare, column, decontamination.MIN_SCORE)}
    assert found == {(k, k) for k in range(50)}
