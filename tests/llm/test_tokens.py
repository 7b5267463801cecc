"""Token counts and packing against the tokenizer library on whole texts."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rentlens.llm import packing, tokens

TEXTS = [
    None, "", " ", "\n", "  \n\n  ", "Hello world", " Hello  world \n", "don't DON'T it's x's 'll", "a\tb\r\n c\x0b d  ",
    "wide space here 　 end", "special <|endoftext|> inside  <|endoftext|>\nand <|ENDOFTEXT|>", "<|startoftext|>",
    "é.ü!É×÷* “quoted.” ...” —dash-", "word***!! &&& %%%x ###.\n\n\nnew", "12,345.67 3rd x2 2x", "日本語 テキスト。 é ́x",
    "\x1c \x1f\x85 a\x85b", "tail space   ", "A" * 3000, "the cat " * 2500, "ΣΑΣ σας ΟΔΟΣ", "_a_ a_b -a- (b) [c]{d}~e",
]


@pytest.fixture(scope="module")
def rows(data_dir):
    import pyarrow.parquet as pq

    table = pq.read_table(f"{data_dir}/sf0.001/documents.parquet", columns=["text"])
    return list(enumerate(TEXTS + table.column("text").to_pylist()))


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_counts_match_the_library(spark, rows):
    docs = spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in tokens.token_counts(docs, tokens.specification("byte_bpe_50k.json")).collect()}
    want = library("byte_bpe_50k.json")
    for i, text in rows:
        n = len(want.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 512), text
    assert tokens.token_counts(docs.limit(0), tokens.specification("byte_bpe_50k.json")).collect() == []


def check(found, rows, capacity):
    """Every id in one piece, sequences gapless, and no padding beyond powers of two."""
    want, ids = library("word_bpe_49k.json"), {}
    for i, text in rows:
        ids[i] = [*want.encode(text or "", add_special_tokens=False).ids, 2]
    covered, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        own = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert len(own) == r.length and r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(own.tobytes())
        covered[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans, total in [*((covered[i], len(x)) for i, x in ids.items()), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == total if total is not None else at == capacity or at < capacity and at & (at - 1) == 0


@pytest.mark.parametrize("capacity", [4096, 64])
def test_packing_loses_no_token(spark, rows, capacity):
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, length int")
    check(packing.packed(docs, tokens.specification("word_bpe_49k.json"), capacity).collect(), rows, capacity)


@pytest.mark.parametrize("text", ["漢字仮名交文章" * 5_200, "0123456789abcdef" * 11_000])
def test_one_long_line_without_spaces(spark, text):
    """Over 65,535 tokens in one piece."""
    docs = spark.createDataFrame([(0, text), (1, "a b")], "doc_id long, text string")
    counted = {r.doc_id: r.n_tokens for r in tokens.token_counts(docs, tokens.specification("byte_bpe_50k.json")).collect()}
    assert counted[0] == len(library("byte_bpe_50k.json").encode(text, add_special_tokens=False).ids) > 0xFFFF
    found = packing.packed(docs, tokens.specification("word_bpe_49k.json")).collect()
    assert max(r.doc_tokens for r in found) > 0xFFFF
    check(found, [(0, text), (1, "a b")], 4096)


def test_packing_without_ids_and_with_shared_ids(spark):
    texts = [f"w{n} " * (n % 7 + 3) for n in range(40)]
    large = 2**60 + 1
    ids = [None if n % 2 else large for n in range(40)]
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
    found = packing.packed(docs, tokens.specification("word_bpe_49k.json"), 16).collect()
    want = [[*library("word_bpe_49k.json").encode(t, add_special_tokens=False).ids, 2] for t in texts]
    for doc_id in (None, large):
        own = [w for i, w in zip(ids, want, strict=True) if i == doc_id]
        rows = [r for r in found if r.doc_id == doc_id]
        assert sum(r.length for r in rows) == sum(map(len, own))
        crcs = {(len(w), r.start, r.length, zlib.crc32(np.array(w[r.start : r.start + r.length], "<u4").tobytes())) for r in rows for w in own}
        assert all((r.doc_tokens, r.start, r.length, r.ids_crc32) in crcs for r in rows)
    places = sorted((r.sequence_id, r.offset, r.length) for r in found)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(places, places[1:], strict=False))


def test_packing_repeated_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a b c")] * 3, "doc_id long, text string")
    found = packing.packed(docs, tokens.specification("word_bpe_49k.json"), 8).collect()
    assert sum(r.length for r in found) == 12
    assert packing.packed(docs.limit(0), tokens.specification("word_bpe_49k.json")).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 4), max_size=6), st.integers(0, 60))
def test_closest_set_is_the_best_subset(counts, room):
    sums = {0}
    for length, n in counts.items():
        sums = {s + length * k for s in sums for k in range(n + 1)}
    chosen = packing.closest_set(counts, room)
    assert all(n <= counts[length] for length, n in chosen.items())
    assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)
