"""Token counts and token ids of whole texts, encoding every distinct piece once per worker.

Texts are cut at spaces, where the tokenizers' own patterns never let a token continue,
and the pieces are told apart by their 64-bit hashes. A counting run first looks a piece up
in a small broadcast table of frequent pieces, then in the worker's cache; only pieces new to
the worker are encoded. No piece is ever shuffled: which ones are frequent is learned from a
sample of the texts, and affects the speed alone.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import tables, words

#: Entries of the broadcast table of frequent pieces, and the texts they are learned from.
FREQUENT = 1 << 15
SAMPLE_ROWS = 5_000
#: Pieces and token ids a worker remembers.
REMEMBERED = 1 << 22
REMEMBERED_IDS = 1 << 25

_SLOTS = 4 * FREQUENT
# White space outside ASCII, where texts can't be cut at ASCII white space alone.
_WIDE_SPACE = "[\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
_LETTER = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])
_MARK = np.array([b < 127 and chr(b) in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~" for b in range(256)])


def specification(name: str, folder: str | None = None) -> str:
    """The text of tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Encoder:
    """A tokenizer that remembers, in flat arrays, the token ids of pieces it has seen."""

    _of_worker: dict[int, Encoder] = {}

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.begins = np.zeros(0, np.uint32)  # where a piece's ids start in ``ids``
        self.sizes = np.zeros(0, np.uint32)
        self.ids = np.zeros(0, np.uint32)

    @classmethod
    def shared(cls, spec: str) -> Encoder:
        """The worker's encoder for this specification, kept between tasks."""
        key = hash(spec)
        if key not in cls._of_worker:
            cls._of_worker[key] = cls(spec)
        return cls._of_worker[key]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def entries(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Positions in ``begins`` and ``sizes`` of distinct pieces, given with ascending hashes."""
        if len(self.hashes) + len(hashes) > REMEMBERED or len(self.ids) > REMEMBERED_IDS:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        old = at < len(self.hashes)
        new[old] = self.hashes[at[old]] != hashes[old]
        if new.any():
            raw = data.tobytes()
            spans = list(zip(starts[new].tolist(), lengths[new].tolist(), strict=True))
            begins, sizes, ids = [], [], []
            for lot in range(0, len(spans), 10_000):
                found = self.encode([raw[a : a + n].decode() for a, n in spans[lot : lot + 10_000]])
                sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
                ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
            sizes = np.concatenate(sizes)
            begins = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate([self.ids, *ids])
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.begins = np.insert(self.begins, at[new], begins)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            at = np.searchsorted(self.hashes, hashes)
        return at


def _letter_cuts(data: np.ndarray) -> np.ndarray:
    """Borders between Latin letters and ASCII punctuation but apostrophes: tokens never cross them."""
    letter, mark = _LETTER[data], _MARK[data]
    accented = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letter[:-1] |= accented
    letter[1:] |= accented
    cuts = np.zeros(len(data), bool)
    cuts[1:] = letter[:-1] & mark[1:] | mark[:-1] & letter[1:]
    return cuts


def bare_pieces(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts, lengths and texts of the pieces of a tokenizer that drops white space, in order."""
    raw, offsets = words.text_bytes(column)
    data = np.concatenate([raw, np.full(8, 32, np.uint8)])
    starts, ends = words.borders(words.IN_WORD[data[: len(raw) + 1]], offsets, _letter_cuts(data)[: len(raw) + 1])
    return data, starts, ends - starts, np.searchsorted(offsets, starts, side="right") - 1


def spaced_pieces(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts, lengths and texts of the pieces of a tokenizer that keeps white space, in any order.

    A word takes one space before it; of the remaining white space, the last character
    before a word stands alone and the rest is one piece.
    """
    data, starts, lengths, text = bare_pieces(column)
    _, offsets = words.text_bytes(column)
    ends = starts + lengths
    gap = offsets[text]
    gap[1:] = np.maximum(gap[1:], ends[:-1])
    spaced = (starts > gap) & (data[starts - 1] == 32)
    alone = (starts > gap) & ~spaced
    head = starts - gap >= 2
    last = offsets[:-1].copy()  # white space after the last word of each text
    np.maximum.at(last, text, ends)
    tail = np.flatnonzero(offsets[1:] > last)
    begin = np.concatenate([starts - spaced, gap[head], starts[alone] - 1, last[tail]])
    end = np.concatenate([ends, starts[head] - 1, starts[alone], offsets[1:][tail]])
    return data, begin, end - begin, np.concatenate([text, text[head], text[alone], tail])


def uncut(column: pa.Array, special: list[str], spaced: bool) -> np.ndarray:
    """Rows to encode in one piece: texts with special strings or, for ``spaced``, wide white space."""
    pattern = "|".join([*map(re.escape, special), *([_WIDE_SPACE] if spaced else [])])
    return pc.fill_null(pc.match_substring_regex(column, pattern), False).to_numpy(zero_copy_only=False)


def frequent_pieces(docs: DataFrame, limit: int = FREQUENT, rows: int = SAMPLE_ROWS) -> list[str]:
    """The ``limit`` most frequent pieces in a sample of about ``rows`` texts, without a shuffle.

    Each slice of the sample reports its most frequent short pieces, and the driver adds them up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            data, starts, lengths, _ = spaced_pieces(part.column("text"))
            short = np.flatnonzero(lengths <= 64)
            starts, lengths = starts[short], lengths[short]
            _, first, n = np.unique(words.xxh64(data, starts, lengths), return_index=True, return_counts=True)
            top = np.argsort(-n, kind="stable")[: limit // 8]
            raw = data.tobytes()
            pieces = [raw[a : a + m].decode() for a, m in zip(starts[first[top]].tolist(), lengths[first[top]].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.string()), pa.array(n[top], pa.int64())], ["piece", "n"])

    fraction = min(1.0, rows / max(docs.count(), 1))
    counted = docs.select(F.col("text").cast("string")).sample(fraction, seed=0).mapInArrow(count, "piece string, n long").toArrow()
    total = counted.group_by("piece").aggregate([("n", "sum")]).sort_by([("n_sum", "descending"), ("piece", "ascending")])
    return total.column("piece").slice(0, limit).to_pylist()


def token_counts(docs: DataFrame, spec: str, max_tokens: int = 512) -> DataFrame:
    """``doc_id``, UTF-8 bytes, tokens, and whether they exceed ``max_tokens``, for every whole text.

    ``spec`` is the text of a byte-level tokenizer file. Null texts count as empty; repeated
    rows are counted each; an empty table gives an empty result; other columns are ignored.
    """
    encoder = Encoder(spec)
    frequent = frequent_pieces(docs)
    raw = [p.encode() for p in frequent]
    lengths = np.array([len(p) for p in raw], dtype=np.int64)
    hashes = words.xxh64(np.frombuffer(b"".join(raw) + bytes(8), np.uint8), np.cumsum(lengths) - lengths, lengths)
    # One slot per piece, chosen by its hash; of pieces that share a slot the most frequent stays.
    slots = (hashes % np.uint64(_SLOTS)).astype(np.int64)[::-1]
    table = np.zeros(_SLOTS, dtype=[("piece", "u8"), ("tokens", "u2")])
    table["piece"][slots] = hashes[::-1]
    table["tokens"][slots] = [len(ids) for ids in encoder.encode(frequent)][::-1]
    shared = docs.sparkSession.sparkContext.broadcast((spec, table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, table = shared.value
        encoder = Encoder.shared(spec)
        for part in words.slices(batches):
            column = part.column("text")
            data, starts, lengths, text = spaced_pieces(column)
            hashes = words.xxh64(data, starts, lengths)
            entry = table[(hashes % np.uint64(_SLOTS)).astype(np.int64)]
            tokens = entry["tokens"].astype(np.int64)
            whole = uncut(column, encoder.special, spaced=True)
            missing = np.flatnonzero((entry["piece"] != hashes) & ~whole[text])
            new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at = missing[first]
            known = encoder.entries(new, data, starts[at], lengths[at])
            tokens[missing] = encoder.sizes[known][which]
            total = np.bincount(text, tokens, minlength=len(column)).astype(np.int64)
            if whole.any():
                rows = np.flatnonzero(whole)
                texts = [column[i].as_py() for i in rows.tolist()]
                total[rows] = [len(ids) for ids in encoder.encode(texts)]
            size = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), size, pa.array(total)], ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents under the byte-level vocabulary of 50,000 tokens."""
    return token_counts(tables.read(spark, root, "documents"), specification("byte_bpe_50k.json"))
