"""Exact duplicates by an extendible-hash index that compares the texts themselves.

Texts are equal if they are so after each run of white space became one space. A first pass keeps a
64-bit key of each text; only texts whose key occurs again are moved at all. They are dealt by the
upper bits of their key through a directory: it starts with one bucket and doubles until none holds
more text than a task can keep. One task owns a bucket. It chains texts under one key, compares their
bytes, and writes what it found to the shared folder, where the documents look up their group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import tables, words

#: Bytes of different texts in a bucket, and in what a task gathers before it passes them on.
BUCKET_BYTES = 32_000_000
#: Upper bits of a key that the directory tells apart at most: a million buckets.
MOST_DEPTH = 20
#: Bits of the map of repeated keys at most (16 MB). A fuller map only lets more single texts through.
MOST_BITS = 1 << 27

_ENTRY = "bucket int, key long, text binary, keep_id long, ties long, size long"


def normalised(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts with single spaces for white space, padded by eight, and each text's start and length."""
    raw, offsets = words.text_bytes(column)
    space = ~words.IN_WORD[raw]
    again = np.zeros(len(raw) + 1, bool)
    again[1:-1] = space[1:] & space[:-1]
    again[offsets] = False
    kept = ~again[:-1]
    edges = np.concatenate([[0], np.cumsum(kept)])[offsets]
    data = np.concatenate([np.where(space, np.uint8(32), raw)[kept], np.zeros(8, np.uint8)])
    return data, edges[:-1], np.diff(edges)


def keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The key of every text."""
    return words.xxh64(data, starts, lengths).view(np.int64)


@dataclass
class Group:
    """Equal texts: the smallest id, how many rows have it, and how many rows there are."""

    text: bytes
    keep_id: int | None
    ties: int
    size: int


class Chains:
    """Groups of equal texts under their keys; different texts under one key are chained."""

    def __init__(self) -> None:
        self.groups: dict[int, list[Group]] = {}
        self.bytes = 0

    def add(self, key: int, new: Group) -> None:
        chain = self.groups.setdefault(key, [])
        for old in chain:
            if old.text == new.text:
                order = [(g.keep_id is None, g.keep_id or 0) for g in (old, new)]
                if order[1] < order[0]:
                    old.keep_id, old.ties = new.keep_id, new.ties
                elif order[1] == order[0]:
                    old.ties += new.ties
                old.size += new.size
                return
        chain.append(new)
        self.bytes += len(new.text)

    def rows(self) -> Iterator[tuple[int, Group]]:
        """Take out all groups with their keys."""
        taken, self.groups, self.bytes = self.groups, {}, 0
        return ((key, group) for key, chain in taken.items() for group in chain)


def split(weights: np.ndarray, most: int) -> np.ndarray:
    """The bucket of each directory slot: halves of overfull buckets, down to single slots."""
    sums = np.concatenate([[0], np.cumsum(weights)])
    begins, open_ = [], [(0, len(weights))]
    while open_:
        low, high = open_.pop()
        if high - low > 1 and sums[high] - sums[low] > most:
            middle = (low + high) // 2
            open_ += [(middle, high), (low, middle)]
        else:
            begins.append(low)
    return np.searchsorted(begins, np.arange(len(weights)), side="right").astype(np.int32) - 1


def _directory(repeated: DataFrame, bucket_bytes: int) -> np.ndarray:
    """Buckets by the upper bits of a key; more bits are told apart until no slot is overfull."""
    depth = 5
    while True:
        slot = F.shiftrightunsigned("key", 64 - depth).alias("slot")
        rows = repeated.groupBy(slot).agg(F.sum("n_bytes").alias("n")).collect()
        weights = np.zeros(1 << depth, np.int64)
        weights[[r.slot for r in rows]] = [r.n for r in rows]
        if weights.max() <= bucket_bytes or depth == MOST_DEPTH:
            return split(weights, bucket_bytes)
        depth += 5


def _key_map(repeated: DataFrame) -> np.ndarray:
    """A row of bits, as bytes, in which those of all repeated keys are set: about one in sixteen."""
    size = 1 << min(max(16 * repeated.count(), 1 << 15).bit_length(), MOST_BITS.bit_length() - 1)
    place = F.col("key").bitwiseAND(F.lit(size - 1))
    rows = repeated.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits"))
    bits = np.zeros((size >> 15, 1 << 12), np.uint8)
    for r in rows.collect():
        bits[r.part] = np.frombuffer(r.bits, np.uint8)
    return bits.ravel()


def _batch(rows: list[tuple[int, int, Group]]) -> pa.RecordBatch:
    columns = [[b for b, _, _ in rows], [k for _, k, _ in rows], *([getattr(g, n) for _, _, g in rows] for n in ("text", "keep_id", "ties", "size"))]
    kinds = (pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", "key", "text", "keep_id", "ties", "size"])


def _index(docs: DataFrame, repeated: DataFrame, bucket_bytes: int) -> DataFrame:
    """Groups of equal texts with over one row: ``digest``, ``keep_id``, ``ties`` and ``size``."""
    shared = docs.sparkSession.sparkContext.broadcast((_key_map(repeated), _directory(repeated, bucket_bytes)))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, directory = shared.value
        chains, shift = Chains(), np.uint64(65 - len(directory).bit_length())

        def passed_on() -> pa.RecordBatch:
            rows = list(chains.rows())
            slots = np.array([k for k, _ in rows], np.int64).view(np.uint64) >> shift
            return _batch([(b, *row) for b, row in zip(directory[slots.astype(np.int64)].tolist(), rows, strict=True)])

        for part in words.slices(batches):
            data, starts, lengths = normalised(part.column("text"))
            own = keys(data, starts, lengths)
            place = own & (8 * len(bits) - 1)
            rows = np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)
            ids = part.column("doc_id").take(pa.array(rows)).to_pylist()
            for doc_id, key, a, n in zip(ids, own[rows].tolist(), starts[rows].tolist(), lengths[rows].tolist(), strict=True):
                chains.add(key, Group(data[a : a + n].tobytes(), doc_id, 1, 1))
            if chains.bytes > bucket_bytes:
                yield passed_on()
        yield passed_on()

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chains, bucket = Chains(), None

        def written() -> pa.RecordBatch:
            groups = [g for _, g in chains.rows() if g.size > 1]
            digests = pa.array([hashlib.sha256(g.text).digest() for g in groups], pa.binary())
            return pa.RecordBatch.from_arrays([digests, *(pa.array([getattr(g, n) for g in groups], pa.int64()) for n in ("keep_id", "ties", "size"))], ["digest", "keep_id", "ties", "size"])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("bucket", "key", "text", "keep_id", "ties", "size")]
            for of, key, *group in zip(*columns, strict=True):
                if of != bucket:
                    yield written()
                    bucket = of
                chains.add(key, Group(*group))
        yield written()

    entries = docs.mapInArrow(gather, _ENTRY)
    buckets = int(shared.value[1][-1]) + 1
    dealt = entries.repartition(buckets, "bucket").sortWithinPartitions("bucket")
    return tables.store(dealt.mapInArrow(own, "digest binary, keep_id long, ties long, size long"), "duplicates-index")


def groups(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every document with the one that stays of its equals, their number and the SHA-256 of its text.

    Texts are compared with single spaces for runs of ASCII white space; null counts as empty. The
    row with the smallest ``doc_id`` stays, rows without id come last, and of rows that share
    that id one stays. An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            data, starts, lengths = normalised(part.column("text"))
            view = memoryview(data)
            digests = [hashlib.sha256(view[a : a + n]).digest() for a, n in zip(starts.tolist(), lengths.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(keys(data, starts, lengths)), pa.array(digests, pa.binary()), pa.array(lengths)], ["doc_id", "key", "digest", "n_bytes"]
            )

    rows = texts.mapInArrow(digest, "doc_id long, key long, digest binary, n_bytes long")
    rows = tables.store(rows.withColumn("row", F.monotonically_increasing_id()), "duplicates-rows")
    # A key can't be split, so a very frequent one counts as half a bucket.
    weight = F.least(F.sum("n_bytes"), F.lit(bucket_bytes // 2)).alias("n_bytes")
    repeated = rows.groupBy("key").agg(F.count("*").alias("n"), weight).where("n > 1").drop("n")
    index = _index(texts, tables.store(repeated, "duplicates-keys"), bucket_bytes)
    found = rows.join(index, "digest", "left")
    kept = F.col("size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))
    tied = index.where("ties > 1").select("digest", F.col("keep_id").alias("tied_id"))
    if not tied.isEmpty():
        first = rows.join(tied, "digest").where(F.col("doc_id").eqNullSafe(F.col("tied_id"))).groupBy("digest").agg(F.min("row").alias("first"))
        found = found.join(first, "digest", "left")
        kept = kept & F.coalesce(F.col("row") == F.col("first"), F.lit(True))
    return found.select(
        "doc_id", F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"), kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return groups(tables.read(spark, root, "documents"))
