"""Language-model scores from an n-gram trie in Elias-Fano form.

Level n of the trie holds the n-grams of the training texts with their quantised frequencies. An
n-gram's key joins 16 bits of its context, the words before the last one, with 32 bits of the
n-gram itself, so keys in order list each context's successors together. Where a context's range
of successors begins is a rising sequence, kept in Elias-Fano form at about two bits an entry;
a successor is searched within the range of its context.

All levels are cut into parts by the hash of the key. Each part holds its share of every context's
successors, so frequent contexts burden no part more than others, and is built by one task alone
as one file on the shared folder. Scoring tasks map the parts that their texts need into memory,
so only the pages they touch are read.

Probabilities are put together when a text is scored: each level's frequencies are smoothed by
those of the level below.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import arrays, tables, words
from rentlens.sources.storage import fresh_root

#: Longest n-grams.
ORDER = 3
#: Occurrences that the level below counts for, after one word and after two.
SMOOTHING = (300.0, 3.0)
#: The frequencies that pairs and longer n-grams can have in the trie, told by one byte: exact up
#: to 40, then in steps of 15 %.
FREQUENCIES = np.concatenate([np.arange(1, 41), np.geomspace(40, 1e15, 217)[1:]])
#: Bytes of training text for each part of the trie.
PART_BYTES = 16_000_000
#: Entries a counting task gathers before it passes them on.
GATHERED = 1_500_000
#: Parts that a worker keeps mapped.
KEPT = 500

_END = np.uint64(0x5EED0F0E2D0F7E87)  # stands for the end of a text
_HIGH = np.uint64(0xFFFFFFFF00000000)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Rising:
    """A non-decreasing sequence of integers in Elias-Fano form.

    Low bits are stored as they are, high bits as a bit row with one set bit per entry, in
    which the i-th set bit is looked up through counts per 64 bits.
    """

    FIELDS = ("low", "high", "ranks", "width")

    def __init__(self, low: np.ndarray, high: np.ndarray, ranks: np.ndarray, width: np.ndarray):
        self.low, self.high, self.ranks, self.width = low, high, ranks, width

    @classmethod
    def of(cls, values: np.ndarray) -> Rising:
        values = values.astype(np.uint64)
        width = max(0, int(values[-1] // len(values)).bit_length() - 1)
        low = ((values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
        places = (values >> np.uint64(width)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros((places[-1] // 64 + 1) * 64, np.uint8)
        bits[places] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
        packed = np.concatenate([np.packbits(low.ravel(), bitorder="little"), np.zeros(8, np.uint8)])
        return cls(packed, high, ranks, np.array([width]))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        width = int(self.width[0])
        block = np.searchsorted(self.ranks, at, side="right") - 1
        left = (at - self.ranks[block]).astype(np.int64)  # set bits to pass within the block
        bits, place = self.high[block].copy(), np.zeros(len(at), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.int64)
            further = left >= below
            left -= np.where(further, below, 0)
            place += np.where(further, step, 0)
            bits = np.where(further, bits >> np.uint64(step), bits)
        value = block * 64 + place - at
        if not width:
            return value
        window = np.ndarray(len(self.low) - 7, "<u8", buffer=self.low, strides=(1,))
        first = at * width
        low = (window[first >> 3] >> (first & 7).astype(np.uint64)) & np.uint64((1 << width) - 1)
        return value << width | low.astype(np.int64)


def find(begins: Rising, entries: np.ndarray, context: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of ``wanted`` among the ascending ``entries`` of its context, or -1."""
    low, high = begins[context], begins[context + 1]
    end = high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) >> 1
        smaller = entries[middle] < wanted[open_]
        low[open_] = np.where(smaller, middle + 1, low[open_])
        high[open_] = np.where(smaller, high[open_], middle)
    found = low < end
    found[found] = entries[low[found]] == wanted[found]
    return np.where(found, low, -1)


class Level:
    """Keys of one level within a part, and how often each occurred."""

    TYPES = ("u1", "u8", "i8", "i8", "i8", "u4", "u1")

    def __init__(self, fields: list[np.ndarray]):
        *begins, buckets, self.entries, self.frequencies = fields
        self.begins, self.buckets = Rising(*begins), int(buckets[0])

    @staticmethod
    def fields(keys: np.ndarray, counts: np.ndarray, exact: bool) -> list[np.ndarray]:
        """What is stored for distinct keys: counts as they are, or the bytes of the nearest FREQUENCIES."""
        buckets = 1 + len(keys) // 4
        bucket = Level.bucket(keys, buckets)
        order = np.lexsort((keys.astype(np.uint32), bucket))
        begins = Rising.of(np.searchsorted(bucket[order], np.arange(buckets + 1)))
        counts = counts[order].astype(np.uint64)
        if not exact:
            counts = np.searchsorted((FREQUENCIES[1:] + FREQUENCIES[:-1]) / 2, counts).astype(np.uint8)
        return [*(getattr(begins, f) for f in Rising.FIELDS), np.array([buckets]), keys[order].astype(np.uint32), counts]

    @staticmethod
    def bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
        """The range of successors that holds a key: one or a few neighbouring contexts."""
        return (keys >> np.uint64(32)).astype(np.int64) * buckets >> 16

    def counts(self, keys: np.ndarray, exact: bool) -> np.ndarray:
        at = find(self.begins, self.entries, self.bucket(keys, self.buckets), keys.astype(np.uint32))
        out = np.zeros(len(keys))
        if exact:
            out[at >= 0] = self.frequencies.view(np.uint64)[at[at >= 0]]
        else:
            out[at >= 0] = FREQUENCIES[self.frequencies[at[at >= 0]]]
        return out


@dataclass
class Trie:
    """Where the trie's parts are, and what is known of all of them."""

    root: str
    parts: int
    written: np.ndarray | None = None  # for each part whether it has entries
    vocabulary: int = 0
    total: int = 0

    def __post_init__(self) -> None:
        self._open: OrderedDict[int, list[Level]] = OrderedDict()

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": OrderedDict()}

    def write(self, part: int, levels: list[list[np.ndarray]]) -> None:
        """Store a part as one file: where each field begins, then all fields on borders of 8 bytes."""
        raw = [np.ascontiguousarray(field).view(np.uint8) for fields in levels for field in fields]
        begins = 8 * (2 * len(raw)) + np.cumsum([0, *(-(-len(r) // 8) * 8 for r in raw[:-1])])
        out = np.zeros(int(begins[-1]) + len(raw[-1]), np.uint8)
        out[: 16 * len(raw)] = np.stack([begins, [len(r) for r in raw]], axis=1).astype(np.int64).ravel().view(np.uint8)
        for begin, field in zip(begins, raw, strict=True):
            out[begin : begin + len(field)] = field
        arrays.save(f"{self.root}/{part}.npy", out)

    def levels(self, part: int) -> list[Level]:
        """The mapped levels of a part; the part unused for longest is closed for it."""
        if part not in self._open:
            if len(self._open) >= KEPT:
                self._open.popitem(last=False)
            raw, width = arrays.load(f"{self.root}/{part}.npy"), len(Level.TYPES)
            places = raw[: 16 * width * ORDER].view(np.int64).reshape(-1, 2).tolist()
            fields = [raw[a : a + n].view(Level.TYPES[k % width]) for k, (a, n) in enumerate(places)]
            self._open[part] = [Level(fields[k : k + width]) for k in range(0, len(fields), width)]
        self._open.move_to_end(part)
        return self._open[part]

    def part_of(self, keys: np.ndarray) -> np.ndarray:
        """The part of each 64-bit hash; see ``grams``."""
        return (keys * _MIX >> np.uint64(32)).astype(np.int64) * self.parts >> 32

    def counts(self, keys: list[np.ndarray]) -> list[np.ndarray]:
        """How often each level's keys occurred; every part that holds some is visited once."""
        found = [np.zeros(len(k)) for k in keys]
        owners = [self.part_of(k) for k in keys]
        orders = [np.argsort(o, kind="stable") for o in owners]
        owners = [o[order] for o, order in zip(owners, orders, strict=True)]
        for part in np.unique(np.concatenate(owners)).tolist():
            if self.written[part]:
                for n, level in enumerate(self.levels(part)):
                    a, b = np.searchsorted(owners[n], [part, part + 1])
                    rows = orders[n][a:b]
                    found[n][rows] = level.counts(short(keys[n][rows]), exact=n == 0)
        return found


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of every text, each text closed by an end token, and the texts' bounds."""
    found = words.split(column)
    hashes = np.insert(words.xxh64(found.data, found.starts, found.lengths), found.bounds[1:], _END)
    return hashes, found.bounds + np.arange(len(found.bounds))


def short(keys: np.ndarray) -> np.ndarray:
    """The 48 bits of a key that tell it apart within its part."""
    return (keys >> np.uint64(48) << np.uint64(32)) | keys & np.uint64(0xFFFFFFFF)


def _bytes(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of all values, first bytes first, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _values(data: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((sum(map(len, data)) // width, 8), np.uint8)
    at = 0
    for some in data:
        n = len(some) // width
        out[at : at + n, :width] = np.frombuffer(some, np.uint8).reshape(width, n).T
        at += n
    return out.view("<u8").ravel()


def grams(hashes: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level the keys of all n-grams within a text, and the positions of their last words."""
    out, whole = [(hashes, np.arange(len(hashes)))], hashes
    within = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    for n in range(1, ORDER):
        context = np.concatenate([whole[:1], whole[:-1]])
        whole = (context * _MIX ^ hashes) * _MIX
        whole ^= whole >> np.uint64(29)
        last = np.flatnonzero(within >= n)
        out.append((((context & _HIGH) | (whole >> np.uint64(32)))[last], last))
    return out


def _counted(docs: DataFrame, trie: Trie) -> DataFrame:
    """Counts of the n-grams of all levels, summed within each task and bundled by part."""

    def bundles(level: int, keys: list[np.ndarray], counts: list[np.ndarray]) -> Iterator[tuple[int, int, bytes, bytes]]:
        key, which = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(which, np.concatenate(counts)).astype(np.uint32)
        owner = trie.part_of(key)
        order = np.argsort(owner, kind="stable")
        some, edges = np.unique(owner[order], return_index=True)
        for part, rows in zip(some.tolist(), np.split(order, edges[1:]), strict=True):
            yield part, level, _bytes(short(key[rows]), 6), _bytes(n[rows], 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(ORDER)]

        def passed_on() -> Iterator[pa.RecordBatch]:
            for level, parts in enumerate(gathered):
                if parts:
                    columns = zip(*bundles(level, *map(list, zip(*parts, strict=True))), strict=True)
                    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["part", "level", "keys", "counts"])
                parts.clear()

        for piece in words.slices(batches):
            for parts, (keys, _) in zip(gathered, grams(*tokens(piece.column("text"))), strict=True):
                if len(keys):
                    parts.append(np.unique(keys, return_counts=True))
            if sum(len(keys) for parts in gathered for keys, _ in parts) > GATHERED:
                yield from passed_on()
        yield from passed_on()

    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "part int, level int, keys binary, counts binary")
    return found.repartition(trie.parts, "part")


def build(docs: DataFrame) -> Trie:
    """Count all n-grams of the texts and store them as a trie."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    trie = Trie(fresh_root(spark, "ngrams"), 1 + size // PART_BYTES)

    def write(group: pd.DataFrame) -> pd.DataFrame:
        part, levels, known = int(group["part"].iloc[0]), [], (0, 0)
        for level in range(ORDER):
            rows = group[group["level"] == level]
            keys, which = np.unique(_values(rows["keys"], 6), return_inverse=True)
            counts = np.bincount(which, _values(rows["counts"], 4), len(keys))
            if level == 0:
                known = len(keys), int(counts.sum())
            levels.append(Level.fields(keys, counts, exact=level == 0))
        trie.write(part, levels)
        return pd.DataFrame({"part": [part], "words": [known[0]], "total": [known[1]]})

    parts = _counted(docs, trie).groupBy("part").applyInPandas(write, "part int, words long, total long").collect()
    trie.written = np.zeros(trie.parts, bool)
    trie.written[[r.part for r in parts]] = True
    trie.vocabulary, trie.total = sum(r.words for r in parts), sum(r.total for r in parts)
    return trie


def _probabilities(trie: Trie, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token its count, its probability alone, and that after the words before it."""
    levels = grams(hashes, bounds)
    distinct = [np.unique(keys, return_inverse=True) for keys, _ in levels]
    found = trie.counts([keys for keys, _ in distinct])
    counts = [np.zeros(len(hashes)) for _ in levels]
    for own, known, (_, which), (_, last) in zip(counts, found, distinct, levels, strict=True):
        own[last] = known[which]
    alone = (counts[0] + 1) / (trie.total + trie.vocabulary + 1)
    chance = alone.copy()
    for n, (_, last) in enumerate(levels[1:], start=1):
        # Every word has one after it, if only the end, so a context occurs as often as all its successors.
        smoothing = SMOOTHING[n - 1]
        after = (counts[n][last] + smoothing * chance[last]) / (counts[n - 1][last - 1] + smoothing)
        chance[last] = np.minimum(after, 1.0)  # frequencies are rounded
    return counts[0], alone, chance


def scored(docs: DataFrame, trie: Trie) -> DataFrame:
    """Scores of every whole text: tokens, known tokens, and log10 probabilities.

    ``base_score`` counts words alone with add-one smoothing, ``score`` is that of the n-gram
    model. Null and empty texts consist of the end token; repeated rows are scored each; an
    empty table gives an empty result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trie)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            hashes, bounds = tokens(part.column("text"))
            counts, alone, chance = _probabilities(shared.value, hashes, bounds)
            known, base, model = (np.add.reduceat(v, bounds[:-1]) for v in ((counts > 0).astype(np.int64), np.log10(alone), np.log10(chance)))
            columns = [pa.array(c) for c in (np.diff(bounds), known, base, model)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return found.select("doc_id", "n_tokens", "n_known", F.lit(trie.total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents, learned from six of seven folds."""
    docs = tables.read(spark, root, "documents")
    held_out = tables.fold("doc_id", 7) == 2
    result = scored(docs, build(docs.where(~held_out)))
    return result.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
