"""Splitting and hashing the words of whole Arrow text columns with numpy.

A text column is one long byte buffer. Word borders, lower-casing and hashes are
computed over that buffer at once, so no Python object is made per word. Words are
runs of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text handled at once; longer single texts are taken whole.
SLICE_BYTES = 4_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
)


@dataclass
class Words:
    """The lower-cased words of some texts, each followed by one space in ``data``."""

    data: np.ndarray  # uint8, padded with eight spare bytes
    starts: np.ndarray  # int64, first byte of each word
    lengths: np.ndarray  # int64, bytes of each word
    bounds: np.ndarray  # int64, words of text i are bounds[i]:bounds[i + 1]

    def spans(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and text bounds of all runs of ``n`` consecutive words within one text."""
        counts = np.diff(self.bounds)
        runs = np.maximum(counts - n + 1, 0)
        bounds = np.concatenate([[0], np.cumsum(runs)])
        first = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], runs)
        starts = self.starts[first]
        last = first + (n - 1)
        return starts, self.starts[last] + self.lengths[last] - starts, bounds


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts hold about SLICE_BYTES."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:], strict=False):
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, nulls as empty texts, and each text's offsets in them."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def borders(inside: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of bytes; ``inside`` marks them and has one closing False.

    A run never continues over the border between two texts, nor over a position in ``cuts``.
    """
    fresh = np.zeros(len(inside), dtype=bool)
    fresh[offsets] = True
    if cuts is not None:
        fresh |= cuts
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | fresh[1:]
    ends = inside[:-1] & (~inside[1:] | fresh[1:])
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def split(column: pa.Array, word_bytes: np.ndarray = IN_WORD) -> Words:
    """Lower-case A-Z and find the words, runs of ``word_bytes``, of every text of a string column."""
    raw, offsets = text_bytes(column)
    inside = np.zeros(len(raw) + 1, dtype=bool)
    inside[:-1] = word_bytes[raw]
    first, ends = borders(inside, offsets)
    lengths = ends - first
    after = np.cumsum(lengths + 1)
    data = np.full((int(after[-1]) if len(after) else 0) + 8, 32, dtype=np.uint8)
    letters = np.ones(len(data), dtype=bool)
    letters[after - 1] = False
    letters[-8:] = False
    data[letters] = _LOWER[raw[inside[:-1]]]
    return Words(data, after - lengths - 1, lengths, np.searchsorted(first, offsets))


def _rotate(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def xxh64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many byte slices of ``data``, which must have eight spare bytes at its end.

    Slices of one length below 32 bytes are hashed together; longer ones singly.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    if not len(starts):
        return out
    eight = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    order = np.argsort(np.minimum(lengths, 32).astype(np.uint8), kind="stable")
    edges = np.searchsorted(np.minimum(lengths, 32)[order], np.arange(34))
    for size in range(32):
        chosen = order[edges[size] : edges[size + 1]]
        for lot in range(0, len(chosen), 1 << 15):
            rows = chosen[lot : lot + (1 << 15)]
            at = starts[rows]
            h = np.full(len(rows), (seed + int(_P5) + size) % 2**64, dtype=np.uint64)
            done = 0
            while done + 8 <= size:
                h ^= _rotate(eight[at + done] * _P2, 31) * _P1
                h = _rotate(h, 27) * _P1 + _P4
                done += 8
            if done < size:
                rest = eight[at + done]
                if done + 4 <= size:
                    h ^= (rest & np.uint64(0xFFFFFFFF)) * _P1
                    h = _rotate(h, 23) * _P2 + _P3
                    rest = rest >> np.uint64(32)
                    done += 4
                while done < size:
                    h ^= (rest & np.uint64(0xFF)) * _P5
                    h = _rotate(h, 11) * _P1
                    rest = rest >> np.uint64(8)
                    done += 1
            h ^= h >> np.uint64(33)
            h *= _P2
            h ^= h >> np.uint64(29)
            h *= _P3
            h ^= h >> np.uint64(32)
            out[rows] = h
    long = order[edges[32] :]
    if len(long):
        view = memoryview(data)
        pairs = zip(starts[long].tolist(), lengths[long].tolist(), strict=True)
        out[long] = [xxhash.xxh64_intdigest(view[a : a + n], seed) for a, n in pairs]
    return out
