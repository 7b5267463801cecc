"""The trie against plain counts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlens.llm import ngrams

TRAIN = ["the cat sat", "The cat ran\non", None, "", "a", "the dog sat on the cat", "x " * 300]
TEXTS = [*TRAIN, "unknown words here", "the unknown cat", "cat the cat sat", "THE CAT"]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 5000), min_size=1, max_size=200))
def test_rising_sequences_come_back(values):
    values = np.sort(np.array(values))
    assert ngrams.Rising.of(values)[np.arange(len(values))].tolist() == values.tolist()


def split(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("part_bytes", [64_000_000, 40])
def test_scores_match_plain_counts(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(ngrams, "PART_BYTES", part_bytes)
    monkeypatch.setattr(ngrams, "KEPT", 3)
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, score int")
    count = Counter()
    for text in TRAIN:
        own = split(text)
        count.update(tuple(own[i : i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1))
    vocabulary, seen = (f(v for g, v in count.items() if len(g) == 1) for f in (lambda x: len(list(x)), sum))

    def stored(gram):
        """The count of a single word, and of others the nearest one that the trie can hold."""
        if len(gram) == 1 or not count[gram]:
            return count[gram]
        return min(ngrams.FREQUENCIES, key=lambda f: abs(f - count[gram]))

    def chance(gram, count=count.__getitem__):
        if len(gram) == 1:
            return (count(gram) + 1) / (seen + vocabulary + 1)
        smoothing = ngrams.SMOOTHING[len(gram) - 2]
        return min((count(gram) + smoothing * chance(gram[1:], count)) / (count(gram[:-1]) + smoothing), 1)

    everything = [(w,) for (w, *more) in count if not more]
    for context in ((), ("the",), ("the", "cat"), ("the", "unknown")):  # known words and an unknown one share all chances
        assert sum(chance((*context, *w)) for w in [*everything, ("never seen",)]) == pytest.approx(1)
    trie = ngrams.build(docs.where(f"doc_id < {len(TRAIN)}"))
    got = ngrams.scored(docs, trie).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        own = split(TEXTS[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum((w,) in count for w in own), seen)
        assert r.base_score == pytest.approx(sum(math.log10(chance((w,))) for w in own))
        model = sum(math.log10(chance(tuple(own[max(0, i - 2) : i + 1]), stored)) for i in range(len(own)))
        assert r.score == pytest.approx(model)
    empty = docs.limit(0)
    assert ngrams.scored(empty, ngrams.build(empty)).collect() == []
    assert all(r.n_known == 0 for r in ngrams.scored(docs, ngrams.build(empty)).collect())


def test_successors_of_a_frequent_word_are_spread_over_all_parts():
    trie = ngrams.Trie("unused", parts=16)
    hashes = np.random.default_rng(2).integers(0, 2**63, 64_000).astype(np.uint64)
    hashes[::2] = 7  # every other word is the same
    pairs, _ = ngrams.grams(hashes, np.array([0, len(hashes)]))[1]
    after_frequent = pairs[::2]
    sizes = np.bincount(trie.part_of(after_frequent), minlength=16)
    assert sizes.max() < 1.2 * np.median(sizes)


def test_copies_of_remote_files_go_with_their_mapping(monkeypatch, tmp_path):
    from pyarrow import fs

    from rentlens.llm import arrays

    arrays.save(str(tmp_path / "a.npy"), np.arange(10))
    remote = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(arrays, "_open", lambda path: (remote, path))
    monkeypatch.setattr(arrays.tempfile, "tempdir", str(tmp_path / "copies"))
    (tmp_path / "copies").mkdir()
    assert arrays.load("a.npy").tolist() == list(range(10))
    assert list((tmp_path / "copies").iterdir()) == []
