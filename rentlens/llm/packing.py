"""Packing tokenized documents into training sequences of equal length, without padding.

Every document is cut into full sequences and one rest. Only how many rests there are of
each length matters for planning, so the plan works on a table of at most ``capacity`` rows,
however many documents there are: for the longest rest, a bitset subset-sum over the
remaining lengths finds the set of rests that fills a sequence closest to capacity, and the
set is used as often as the counts allow. Lengths that no set completes are laid end to
end and cut where sequences end.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm import tables, words
from rentlens.llm.tokens import Encoder, bare_pieces, specification, uncut

#: Rows up to which the table of cut documents is broadcast (about 30 bytes each).
BROADCAST_ROWS = 200_000

_PIECES = "key long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_ids(encoder: Encoder, column: pa.Array, end_id: int) -> Iterator[np.ndarray]:
    """The ids of every text, each followed by ``end_id``."""
    data, starts, lengths, text = bare_pieces(column)
    hashes, first, which = np.unique(words.xxh64(data, starts, lengths), return_index=True, return_inverse=True)
    entries = encoder.entries(hashes, data, starts[first], lengths[first])[which]
    sizes = encoder.sizes[entries].astype(np.int64)
    after = np.cumsum(sizes)
    ids = encoder.ids[np.repeat(encoder.begins[entries] - (after - sizes), sizes) + np.arange(sizes.sum())]
    bounds = np.concatenate([[0], after])[np.searchsorted(text, np.arange(len(column) + 1))]
    whole = uncut(column, encoder.special, spaced=False)
    end = np.array([end_id], np.uint32)
    for row in range(len(column)):
        own = ids[bounds[row] : bounds[row + 1]]
        if whole[row]:
            own = np.array(encoder.encode([column[row].as_py()])[0], np.uint32)
        yield np.concatenate([own, end])


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def pieces(docs: DataFrame, spec: str, capacity: int, end_id: int) -> DataFrame:
    """Each document, with its ``key``, cut into pieces of ``capacity`` tokens and one rest."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.shared(shared.value)
        for part in words.slices(batches):
            rows = [
                (key, doc_id, start, min(capacity, len(ids) - start), _crc(ids[start : start + capacity]), len(ids))
                for key, doc_id, ids in zip(part.column("key").to_pylist(), part.column("doc_id").to_pylist(), token_ids(encoder, part.column("text"), end_id), strict=True)
                for start in range(0, len(ids), capacity)
            ]
            names = ["key", "doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    return docs.mapInArrow(run, _PIECES)


def closest_set(counts: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, with their numbers, whose sum comes closest to ``room`` without exceeding it.

    Bit s of a bitset says whether some chosen lengths sum to s. Counts are split into powers
    of two, so one shift adds each of them; the bitsets before each shift lead back to the set.
    """
    reach, steps = 1, []
    full = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= (reach << (length * times)) & full
            left, times = left - times, times * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            chosen[length] = chosen.get(length, 0) + times
    return chosen


@dataclass
class Plan:
    """Where the rank-th piece of a length goes.

    From rank ``rank`` on, pieces of ``length`` fill ``each`` places per sequence, beginning
    at ``offset`` of ``sequence``. ``spread`` holds the first position of each length that is
    laid end to end instead; ``ends`` are the ends of the sequences after the last full one.
    """

    table: np.ndarray
    spread: dict[int, tuple[int, int]]
    sequences: int
    full: int
    ends: np.ndarray

    @property
    def cuts(self) -> int:
        return self.full + len(self.ends)


def plan(counts: dict[int, int], capacity: int) -> Plan:
    """Fill sequences with whole pieces; what no set completes is laid end to end."""
    left, used = dict(counts), dict.fromkeys(counts, 0)
    table, spread, sequence, laid = [], {}, 0, 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = closest_set({n: c for n, c in rest.items() if c}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        if sum(n * c for n, c in chosen.items()) < capacity:
            spread[longest] = (used[longest], laid)
            laid += longest * left.pop(longest)
            continue
        times, offset = min(left[n] // c for n, c in chosen.items()), 0
        for n, c in chosen.items():
            table.append((n, used[n], sequence, c, offset))
            offset += n * c
            used[n] += c * times
            left[n] -= c * times
            if not left[n]:
                del left[n]
        sequence += times
    # The end of the row is cut into powers of two, which need no padding.
    tail = laid % capacity
    ends = np.cumsum([1 << b for b in reversed(range(tail.bit_length())) if tail >> b & 1], dtype=np.int64)
    fields = np.dtype([(n, "i8") for n in ("length", "rank", "sequence", "each", "offset")])
    return Plan(np.sort(np.array(table, fields), order=["length", "rank"]), spread, sequence, laid // capacity, ends)


def place(rows: pd.DataFrame, plan: Plan, capacity: int) -> pd.DataFrame:
    """Give pieces with a ``rank`` among those of their length a sequence and an offset.

    Pieces cut at the end of a sequence come out in parts, without checksum.
    """
    length, rank = rows["length"].to_numpy(), rows["rank"].to_numpy()
    after = {n: first for n, (first, _) in plan.spread.items()}
    loose = np.array([r >= after.get(n, r + 1) for n, r in zip(length.tolist(), rank.tolist(), strict=True)], bool)
    whole = rows[~loose].copy()
    if len(whole):
        key = plan.table["length"] << 44 | plan.table["rank"]
        entry = plan.table[np.searchsorted(key, length[~loose] << 44 | rank[~loose], side="right") - 1]
        turn, place_in = np.divmod(rank[~loose] - entry["rank"], entry["each"])
        whole["sequence_id"], whole["offset"] = entry["sequence"] + turn, entry["offset"] + place_in * entry["length"]
    parts = []
    for row in rows[loose].itertuples(index=False):
        first, base = plan.spread[row.length]
        at, start, left = base + (row.rank - first) * row.length, row.start, row.length
        while left:
            number, offset, room = at // capacity, at % capacity, capacity - at % capacity
            if number == plan.full:
                step = int(np.searchsorted(plan.ends, offset, side="right"))
                room = int(plan.ends[step]) - offset
                number, offset = number + step, offset - (int(plan.ends[step - 1]) if step else 0)
            size = min(left, room)
            crc = row.ids_crc32 if size == row.length else None
            parts.append((row.key, row.doc_id, start, size, crc, row.doc_tokens, plan.sequences + number, offset))
            at, start, left = at + size, start + size, left - size
    names = ["key", "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    parts = pd.DataFrame(parts, columns=names).astype({"ids_crc32": "Int64"})
    return pd.concat([whole[names].astype({"ids_crc32": "Int64"}), parts]) if len(whole) else parts


def ranked(cut: DataFrame, rows: int) -> DataFrame:
    """Number the pieces of each length from 0.

    A length may hold most rows, so each is dealt into about sqrt(rows) lots that are
    numbered apart and then shifted by the sizes of the lots before them.
    """
    lots = math.isqrt(rows) + 1
    dealt = cut.withColumn("lot", F.pmod(F.xxhash64("key", "start"), F.lit(lots)))
    sizes = dealt.groupBy("length", "lot").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "lot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "lot").orderBy("key", "start"))
    return dealt.withColumn("own", own).join(sizes, ["length", "lot"]).withColumn("rank", F.col("before") + F.col("own") - 1)


def _checksums(docs: DataFrame, parts: DataFrame, spec: str, end_id: int, few: bool) -> DataFrame:
    """CRC-32 of the token ids of given parts of documents."""
    wanted = parts.groupBy("key").agg(F.collect_set(F.struct("start", "length")).alias("parts"))
    texts = docs.select("key", "text").join(F.broadcast(wanted) if few else wanted, "key")
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.shared(shared.value)
        for part in words.slices(batches):
            found = zip(part.column("key").to_pylist(), part.column("parts").to_pylist(), token_ids(encoder, part.column("text"), end_id), strict=True)
            rows = [(i, p["start"], p["length"], _crc(ids[p["start"] : p["start"] + p["length"]])) for i, own, ids in found for p in own]
            names = ["key", "start", "length", "crc"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    return texts.mapInArrow(run, "key long, start long, length long, crc long").distinct()


def packed(docs: DataFrame, spec: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """All documents as pieces with their place in a training sequence.

    A row says which ids of which document (``start``, ``length``, and their CRC-32 as
    little-endian unsigned 32-bit numbers) stand where (``sequence_id``, ``offset``). Null and
    empty texts consist of the end id alone; repeated rows are packed each; an empty table
    gives an empty result; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Ids may be missing or stand for several texts; rows that share a key hold the same tokens.
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    cut = tables.store(pieces(docs, spec, capacity, end_id), "packing-pieces")
    counts = {r.length: r.n for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    made = plan(counts, capacity)
    shared = docs.sparkSession.sparkContext.broadcast(made)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            yield place(rows, shared.value, capacity)

    # As numbers, ids beside missing ones would pass through pandas as floats and be rounded.
    placed = ranked(cut, sum(counts.values())).select("key", F.col("doc_id").cast("string"), "start", "length", "ids_crc32", "doc_tokens", "rank")
    placed = placed.mapInPandas(run, _PIECES.replace("doc_id long", "doc_id string") + ", sequence_id long, offset long")
    placed = placed.withColumn("doc_id", F.col("doc_id").cast("long"))
    if not made.spread:
        return placed.drop("key")
    placed = tables.store(placed, "packing-placed")
    crcs = _checksums(docs, placed.where("ids_crc32 is null"), spec, end_id, few=made.cuts <= BROADCAST_ROWS)
    done = placed.where("ids_crc32 is null").drop("ids_crc32").join(crcs, ["key", "start", "length"])
    return placed.where("ids_crc32 is not null").unionByName(done.withColumnRenamed("crc", "ids_crc32")).drop("key")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed(tables.read(spark, root, "documents"), specification("word_bpe_49k.json"))
