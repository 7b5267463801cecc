"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A fingerprint holds one bit per bit position of the hashes of a text's word shingles:
1 where over half of the hashes have it set. Two fingerprints within ``MAX_BITS``
bits agree in one 32-bit half up to a single bit, so each half is a table key: a
fingerprint looks up its own half and the halves with one of its set bits cleared (the
small Hamming ball; the other direction is found from the other side), and every match
is verified over all 64 bits.

Tables with a row per fingerprint or document are merge-joined. Their stored copies are small
enough for Spark to broadcast them, but not for the driver to gather and index them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import tables, words
from rentlens.llm.components import components

MAX_BITS = 3
#: Fingerprints under one key up to which all lookups are verified singly.
DENSE = 512
#: Ids up to which they are sent to the texts, not the texts shuffled to them.
BROADCAST_IDS = 500_000

_BITS = [1 << b for b in range(32)]

# For a byte, eight lanes of eight bits that each hold one of its bits.
_LANES = (((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.uint8)).view("<u8")[:, 0]


def fingerprints(column: pa.Array, shingle: int = 3) -> np.ndarray:
    """The unsigned 64-bit fingerprint of every text; zero for texts without words."""
    found = words.split(column)
    starts, lengths, bounds = found.spans(shingle)
    hashes = words.xxh64(found.data, starts, lengths)
    counts = np.diff(bounds)
    out = np.zeros(len(counts), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        # A lane counts to 255, so runs of at most 255 hashes are summed first.
        runs = -(-counts[full] // 255)
        of_run = np.concatenate([[0], np.cumsum(runs)])
        within = np.arange(of_run[-1]) - np.repeat(of_run[:-1], runs)
        edges = np.repeat(bounds[full], runs) + within * 255
        parts = hashes.view(np.uint8).reshape(-1, 8)
        sums = np.stack([np.add.reduceat(_LANES[parts[:, k]], edges) for k in range(8)], axis=1)
        sums = np.add.reduceat(sums.view(np.uint8).reshape(-1, 64), of_run[:-1], axis=0, dtype=np.int64)
        bits = sums * 2 > counts[full][:, None]
        out[full] = np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]
    of_text = np.diff(found.bounds)
    short = np.flatnonzero((of_text > 0) & (of_text < shingle))  # the whole sequence is the one shingle
    if len(short):
        first, last = found.bounds[short], found.bounds[short + 1] - 1
        begin = found.starts[first]
        out[short] = words.xxh64(found.data, begin, found.starts[last] + found.lengths[last] - begin)
    return out


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Columns ``doc_id`` and ``fp`` (the fingerprint's bits as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            fps = fingerprints(part.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(fps)], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fp long")


def _halves(fps: DataFrame) -> DataFrame:
    """Two rows per fingerprint, each with one half as key (``side``, ``half``) and the ``other``."""
    low, high = F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fp", 32)
    sides = F.array(
        F.struct(F.lit(0).alias("side"), low.alias("half"), high.alias("other")),
        F.struct(F.lit(1).alias("side"), high.alias("half"), low.alias("other")),
    )
    return fps.select("fp", "node", F.inline(sides))


def _lookups(halves: DataFrame) -> DataFrame:
    """Every key a fingerprint looks up: its halves as they are, and with one set bit cleared."""
    single = F.filter(F.lit([0, *_BITS]), lambda m: F.col("half").bitwiseAND(m) == m)
    rows = halves.select("fp", "node", "side", "half", "other", F.explode(single).alias("mask"))
    return rows.withColumns({"half": F.col("half").bitwiseXOR(F.col("mask")), "cleared": F.col("mask") != 0}).drop("mask")


def _dense_links(rows: DataFrame) -> DataFrame:
    """Links that connect fingerprints under crowded keys, without pairing them.

    Rows share one half, exactly or up to a cleared bit. For a centre c in the other half,
    uncleared rows within one bit of c and those within two bits are at most three bits apart,
    and so are cleared and uncleared rows within one bit. Any two rows that should be linked
    have such a centre, so joining each row to the smallest uncleared row next to each centre
    gives the same groups. A row makes at most 529 centres, however crowded its key is.
    """
    pairs = [a | b for a, b in combinations(_BITS, 2)]
    centres = F.when(F.col("cleared"), F.lit([0, *_BITS])).otherwise(F.lit([0, *_BITS, *pairs]))
    rows = rows.select("node", "side", "half", "other", "cleared", F.explode(centres).alias("mask")).select(
        "node", "side", "half", F.col("other").bitwiseXOR(F.col("mask")).alias("centre"),
        (~F.col("cleared") & (F.bit_count("mask") <= 1)).alias("hub"),
    )
    hubs = rows.where("hub").groupBy("side", "half", "centre").agg(F.min("node").alias("b"))
    return rows.join(hubs.hint("merge"), ["side", "half", "centre"]).select(F.col("node").alias("a"), "b").where("a != b").distinct()


def links(fps: DataFrame, dense: int = DENSE) -> DataFrame:
    """Links (a, b) that connect the nodes of distinct fingerprints (``fp``, ``node``) within MAX_BITS bits.

    They join the same groups as all pairs within the distance would; crowded keys are
    connected through shared centres instead of pair by pair.
    """
    halves = _halves(fps)
    crowded = halves.groupBy("side", "half").agg(F.count("*").alias("n")).where(F.col("n") > dense).drop("n")
    crowded = tables.store(crowded, "simhash-crowded")
    probes = _lookups(halves)
    home = halves.select("side", "half", F.col("fp").alias("fp_b"), F.col("node").alias("node_b"))
    some = not crowded.isEmpty()
    if some:
        home = home.join(crowded, ["side", "half"], "left_anti")
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("fp_b"))) <= MAX_BITS
    pairs = (
        probes.join(home.hint("merge"), ["side", "half"])
        .where((F.col("cleared") | (F.col("fp") < F.col("fp_b"))) & near)
        .select(F.col("node").alias("a"), F.col("node_b").alias("b"))
    )
    return pairs.unionByName(_dense_links(probes.join(crowded, ["side", "half"]))) if some else pairs


def groups(docs: DataFrame, shingle: int = 3, dense: int = DENSE) -> DataFrame:
    """Every document with its fingerprint (16 hexadecimal digits) and group.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints at most
    three bits apart. Null and empty texts have fingerprint zero and are linked like any
    other. An empty table gives an empty result; other columns are ignored.
    """
    stored = tables.store(with_fingerprints(docs, shingle), "simhash")
    distinct = tables.store(stored.groupBy("fp").agg(F.min("doc_id").alias("node")), "simhash-distinct")
    merged = components(links(distinct, dense=dense))
    of_fp = distinct.join(merged.hint("merge"), "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return stored.join(of_fp.hint("merge"), "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def deduplicated(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One document of every group, the one with its smallest id; all columns kept.

    Of rows that repeat both id and text one stays. Different texts under one id stay or go
    together. Documents without id can't be told apart from others and all stay.
    """
    found = groups(docs.select("doc_id", "text"), shingle)
    ids = found.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("first"), F.count("*").alias("n"))
    ids = tables.store(ids.where("not first or n > 1"), "simhash-copies")
    if ids.count() > BROADCAST_IDS:
        ids = ids.hint("merge")
    kept = docs.join(ids, "doc_id", "left_anti")
    repeated = ids.where("first")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return groups(tables.read(spark, root, "documents"))
