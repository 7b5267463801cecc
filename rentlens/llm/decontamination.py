"""Finding benchmark items in training texts, also as edited copies.

Runs of up to three words that a text shares with an item are seeds. How often every run occurs is
counted over the whole corpus, and an item leaves out its commonest ones: stock phrases, which many
texts and items share, would have them all compared. Runs are so short, and so few are left out,
that copies keep a seed however their edits are spread. Around each seed the text is aligned with
the item by the Smith-Waterman method, which forgives changed, missing and added words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import tables, words

#: Words of a seed, fewer where a short item needs it.
RUN = 3
#: Items of fewer words match nothing.
MIN_WORDS = 5
#: Share of an item's words the alignment must win: a right word counts 1, an edit -1.
#: At 0.6, four of five words agree.
MIN_SCORE = 0.6
#: Share of its runs that an item leaves out at most, and how many times more comparisons than the
#: item's median run such a run must cause. Items of fewer words keep all runs.
COMMON_SHARE = 0.25
COMMON_TIMES = 4
COMMON_WORDS = 20
#: Bytes of benchmark text searched for at once, which bounds what is broadcast.
BLOCK_BYTES = 8_000_000

# Letters, digits and everything outside ASCII: case, punctuation and markup don't hide a copy.
_LETTERS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and each text's bounds in them."""
    found = words.split(column, _LETTERS)
    return words.xxh64(found.data, found.starts, found.lengths), found.bounds


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` consecutive words, by the position of its first."""
    n = max(len(hashes) - length + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = (out ^ hashes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def most_edits(words: int, min_score: float) -> int:
    """How many edits a copy of an item of ``words`` words may hold."""
    return int((1 - min_score) * words + 1e-9)


def seed_length(words: int, min_score: float) -> int:
    """Words of the seeds of an item: some run of so many is whole in any copy that scores enough.

    With e edits a copy keeps at least ``min_score * words + e`` words in at most e + 1 runs. The
    longest run is shortest for the most edits, which leave all words in place.
    """
    return min(RUN, -(-words // (most_edits(words, min_score) + 1)))


@dataclass
class Items:
    """Benchmark items as word hashes, and their runs: hash, item and position, by hash."""

    ids: list[int]
    texts: list[np.ndarray]
    lengths: list[int]
    runs: np.ndarray
    item: np.ndarray
    position: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str | None], min_score: float = MIN_SCORE) -> Items:
        hashes, bounds = word_hashes(pa.array(texts, pa.string()))
        own = [hashes[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
        lengths = [seed_length(len(h), min_score) if len(h) >= MIN_WORDS else 0 for h in own]
        runs = [run_hashes(h, n) if n else h[:0] for h, n in zip(own, lengths, strict=True)]
        flat = np.concatenate([np.zeros(0, np.uint64), *runs])
        order = np.argsort(flat, kind="stable")
        item = np.repeat(np.arange(len(own)), [len(r) for r in runs])
        position = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(r)) for r in runs)])
        return cls(ids, own, sorted({*lengths} - {0}), flat[order], item[order], position[order])

    def rare(self, counts: np.ndarray) -> Items:
        """These items without their commonest runs; ``counts`` holds the corpus count of each run.

        A copy that keeps over COMMON_SHARE of an item's runs whole always keeps a seed.
        """
        _, which, sharing = np.unique(self.runs, return_inverse=True, return_counts=True)
        cost = counts * sharing[which]
        order = np.lexsort((-cost, self.item))
        sizes = np.bincount(self.item, minlength=len(self.texts))
        begins = np.cumsum(sizes) - sizes
        owner = self.item[order]
        rank = np.arange(len(order)) - begins[owner]
        long = np.array([len(t) >= COMMON_WORDS for t in self.texts], bool)
        median = cost[order][np.minimum(begins + sizes // 2, max(len(order) - 1, 0))] if len(order) else cost
        common = long[owner] & (rank < (COMMON_SHARE * sizes).astype(int)[owner]) & (cost[order] > COMMON_TIMES * np.maximum(median, 1)[owner])
        kept = np.ones(len(order), bool)
        kept[order[common]] = False
        return replace(self, runs=self.runs[kept], item=self.item[kept], position=self.position[kept])

    def hits(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word hashes and bounds of the texts; where runs of items stand, and which they are first."""
        hashes, bounds = word_hashes(column)
        if not len(self.runs):
            return hashes, bounds, np.zeros(0, np.int64), np.zeros(0, np.int64)
        places, firsts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for length in self.lengths:
            own = run_hashes(hashes, length)
            first = np.minimum(np.searchsorted(self.runs, own), len(self.runs) - 1)
            at = np.flatnonzero(self.runs[first] == own)
            text = np.searchsorted(bounds, at, side="right") - 1
            at = at[at + length <= bounds[text + 1]]
            places.append(at)
            firsts.append(first[at])
        return hashes, bounds, np.concatenate(places), np.concatenate(firsts)


def align(item: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of ``item`` with each row of ``windows``, and where it ends."""
    width = windows.shape[1]
    steps = np.arange(width + 1)
    above = np.zeros((len(windows), width + 1), np.int32)
    best, end = np.zeros(len(windows), np.int32), np.zeros(len(windows), np.int64)
    for word in item:
        here = np.zeros_like(above)
        here[:, 1:] = np.maximum(above[:, :-1] + np.where(windows == word, 1, -1), above[:, 1:] - 1)
        np.maximum(here, 0, out=here)
        here = np.maximum.accumulate(here + steps, axis=1) - steps  # words added in the window
        top = here.argmax(1)
        score = here[np.arange(len(here)), top]
        better = score > best
        best[better], end[better] = score[better], top[better]
        above = here
    return best, end


def _matches(items: Items, column: pa.Array, min_score: float) -> Iterator[tuple[int, int, float, int]]:
    """Row, item, similarity and last word of each item found in a text."""
    hashes, bounds, at, run = items.hits(column)
    last = np.searchsorted(items.runs, items.runs[run], side="right") if len(run) else run
    repeat = last - run  # several items may share a run
    at = np.repeat(at, repeat)
    run = np.repeat(run, repeat) + np.arange(len(at)) - np.repeat(np.cumsum(repeat) - repeat, repeat)
    order = np.argsort(items.item[run], kind="stable")
    at, run = at[order], run[order]
    item, text, diagonal = items.item[run], np.searchsorted(bounds, at, side="right") - 1, at - items.position[run]
    found, edges = np.unique(item, return_index=True)
    for k, a, b in zip(found, edges, np.append(edges[1:], len(item)), strict=False):
        own = items.texts[k]
        spare = most_edits(len(own), min_score) + 1  # as far as added words can move a copy's ends
        # Seeds of one copy lie on nearby diagonals and need one window.
        begin = np.unique(np.stack([text[a:b], diagonal[a:b] // spare * spare]), axis=1)
        inside = begin[1][:, None] + np.arange(-spare, len(own) + 2 * spare)
        low, high = bounds[begin[0]][:, None], bounds[begin[0] + 1][:, None]
        valid = (inside >= low) & (inside < high)
        windows = np.where(valid, hashes[np.clip(inside, 0, len(hashes) - 1)], ~own[0])
        # Where too few words are the item's, no alignment can score enough.
        near = np.isin(windows, own).sum(1) >= min_score * len(own)
        begin, inside, windows = begin[:, near], inside[near], windows[near]
        for lot in range(0, len(windows), 2_000):
            score, end = align(own, windows[lot : lot + 2_000])
            for j in np.flatnonzero(score >= min_score * len(own)):
                row = lot + j
                yield int(begin[0][row]), int(k), float(score[j] / len(own)), int(inside[row, end[j] - 1] - bounds[begin[0][row]])


def _run_counts(items: Items, docs: DataFrame) -> np.ndarray:
    """How often each run of the items occurs in all documents."""
    seeds = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(seeds.value.runs), np.int64)
        for part in words.slices(batches):
            total += np.bincount(seeds.value.hits(part.column("text"))[3], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["run", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    found, counts = counted.toArrow(), np.zeros(len(items.runs), np.int64)
    counts[found.column("run").to_numpy()] = found.column("n").to_numpy()
    return counts[np.searchsorted(items.runs, items.runs)]  # equal runs are counted at the first of them


def _blocks(docs: DataFrame, benchmark: DataFrame, min_score: float) -> Iterator[Items]:
    """The benchmark in blocks of bounded size, with the seeds that are rare in ``docs``."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // BLOCK_BYTES
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).distinct().orderBy("item_id").collect()
        found = Items.of([r.item_id for r in rows], [r.text for r in rows], min_score)
        yield found.rare(_run_counts(found, docs))


def leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``similarity`` and ``last_word``.

    One row per document and item, for the best alignment; ``last_word`` is the position in the
    document where it ends. Items of fewer than five words, and null items and texts, match
    nothing. Repeated rows give repeated rows; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    context, found = docs.sparkSession.sparkContext, None
    for items in _blocks(docs, benchmark, min_score):
        seeds = context.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], seeds=seeds) -> Iterator[pa.RecordBatch]:
            for part in words.slices(batches):
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for row, item, score, last in _matches(seeds.value, part.column("text"), min_score):
                    best[row, item] = max(best.get((row, item), (0.0, 0)), (score, last))
                ids = part.column("doc_id").to_pylist()
                rows = [(ids[row], seeds.value.ids[item], *hit) for (row, item), hit in best.items()]
                columns = zip(*rows, strict=True) if rows else ([], [], [], [])
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "similarity", "last_word"])

        part = texts.mapInArrow(search, "doc_id long, item_id long, similarity double, last_word long")
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept.

    Every row is judged by its own text, so ids may be missing or shared. Null texts and an empty
    benchmark leave documents alone; of repeated rows all stay or go.
    """
    context, left = docs.sparkSession.sparkContext, docs
    for items in _blocks(docs, benchmark, min_score):
        seeds = context.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], seeds=seeds) -> Iterator[pa.RecordBatch]:
            for part in words.slices(batches):
                stays = np.ones(part.num_rows, bool)
                stays[[row for row, *_ in _matches(seeds.value, part.column("text"), min_score)]] = False
                yield part.filter(pa.array(stays))

        left = left.mapInArrow(clean, docs.schema)
    return left


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return leaks(tables.read(spark, root, "documents"), tables.read(spark, root, "benchmark"))
