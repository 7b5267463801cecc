"""Text quality by a sparse ensemble of readable rules.

Small trees are boosted over text statistics; every path from a root to a node is a rule, a
conjunction of thresholds. A logistic model with lasso penalty keeps few of the rules, and
those become plain Spark column expressions over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import tables, words

#: Labelled texts the rules are fitted on.
SAMPLE_ROWS = 20_000

STATISTICS = (
    "words", "word_bytes", "repeated_next", "distinct", "top_word", "upper", "digits", "symbols", "bars", "line_ends",
    "odd_endings", "wide_bytes", "long_words",
)

_UPPER, _DIGIT, _SYMBOL = (np.array([b < 127 and chr(b) in kind for b in range(256)]) for kind in (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!\"#$%&*+/<=>@[\\]^_`{}~"
))


def statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS for every text: sizes on a log scale, the rest as shares."""
    raw, offsets = words.text_bytes(column)
    size = np.maximum(np.diff(offsets), 1)

    def share(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets]) / size

    found = words.split(column)
    bounds, n = found.bounds, np.diff(found.bounds)
    per = np.maximum(n, 1)

    def of_words(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds]) / per

    text = np.repeat(np.arange(len(n)), n)
    hashes = words.xxh64(found.data, found.starts, found.lengths)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((hashes, text))
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[1:] != text[:-1])
    begins = np.flatnonzero(first)
    top = np.zeros(len(n))
    np.maximum.at(top, text[begins], np.diff(np.append(begins, len(hashes))))
    last = found.data[np.maximum(found.starts + found.lengths - 1, 0)] if len(hashes) else np.zeros(0, np.uint8)
    return np.stack([
        np.log1p(n), of_words(found.lengths), of_words(again), np.bincount(text[begins], minlength=len(n)) / per, top / per,
        share(_UPPER[raw]), share(_DIGIT[raw]), share(_SYMBOL[raw]), share(raw == 124), share(raw == 10),
        of_words(_SYMBOL[last]), share(raw > 127), of_words(found.lengths > 20),
    ], axis=1)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every whole text.

    Null texts count as empty; repeated rows come out each; an empty table gives an empty result;
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            columns = statistics(part.column("text")).T
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)], ["doc_id", *STATISTICS])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, " + ", ".join(f"{s} double" for s in STATISTICS)
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


#: A rule: for each condition the statistic, the threshold, and whether values above it count.
Rule = tuple[tuple[int, float, bool], ...]


@dataclass
class Rules:
    """Weighted rules; a text's score is the logistic function of the summed weights that apply."""

    rules: list[Rule]
    weights: np.ndarray
    bias: float

    def column(self) -> Column:
        """The score as an expression over the statistics."""
        total = F.lit(self.bias)
        for rule, weight in zip(self.rules, self.weights.tolist(), strict=True):
            holds = F.lit(True)
            for statistic, threshold, above in rule:
                value = F.col(STATISTICS[statistic])
                holds = holds & (value > threshold if above else value <= threshold)
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _apply(rule: Rule, x: np.ndarray) -> np.ndarray:
    holds = np.ones(len(x), bool)
    for statistic, threshold, above in rule:
        holds &= (x[:, statistic] > threshold) == above
    return holds


def _grow(x: np.ndarray, slope: np.ndarray, bend: np.ndarray, cuts: list[np.ndarray], path: Rule, depth: int, out: list, step: np.ndarray) -> None:
    """Split the rows of ``path`` where the boosted loss falls most, down to ``depth``."""
    rows = _apply(path, x)
    s, b = slope[rows].sum(), bend[rows].sum()
    step[rows] = s / (b + 1)
    if not depth or rows.sum() < 20:
        return
    best, split = 1e-6, None
    for statistic, thresholds in enumerate(cuts):
        bins = np.searchsorted(thresholds, x[rows, statistic])  # bin k: above k thresholds
        left_s = np.cumsum(np.bincount(bins, slope[rows], len(thresholds) + 1))[:-1]
        left_b = np.cumsum(np.bincount(bins, bend[rows], len(thresholds) + 1))[:-1]
        gain = left_s**2 / (left_b + 1) + (s - left_s) ** 2 / (b - left_b + 1) - s**2 / (b + 1)
        if len(gain) and gain.max() > best:
            best, split = gain.max(), (statistic, float(thresholds[gain.argmax()]))
    if split:
        for above in (False, True):
            out.append((*path, (*split, above)))
            _grow(x, slope, bend, cuts, out[-1], depth - 1, out, step)


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 0.001) -> Rules:
    """Grow rules from statistics ``x`` and labels ``y`` (0 or 1), then weigh them with the lasso."""
    share = (y.sum() + 1) / (len(y) + 2)
    bias = float(np.log(share / (1 - share)))
    if len(y) < 20 or y.min() == y.max():
        return Rules([], np.zeros(0), bias)
    cuts = [np.unique(np.quantile(x[:, k], np.linspace(0.01, 0.99, 50))) for k in range(x.shape[1])]
    rules, margin = [], np.full(len(y), bias)
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        step = np.zeros(len(y))
        _grow(x, y - chance, chance * (1 - chance), cuts, (), depth, rules, step)
        margin += 0.3 * step
    rules = list(dict.fromkeys(rules))
    table = np.stack([_apply(r, x) for r in rules], axis=1).astype(np.float64)
    # Accelerated proximal gradient descent: a step along the slope, then shrinkage to zero.
    weights, ahead, pace = np.zeros(len(rules)), np.zeros(len(rules)), 1.0
    rate = 4 * len(y) / np.linalg.norm(table, 2) ** 2
    ahead_bias = old_bias = bias
    for _ in range(400):
        miss = 1 / (1 + np.exp(-(table @ ahead + ahead_bias))) - y
        moved = ahead - rate * (table.T @ miss) / len(y)
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        new_bias = ahead_bias - miss.mean()
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, ahead_bias = new + (pace - 1) / faster * (new - weights), new_bias + (pace - 1) / faster * (new_bias - old_bias)
        weights, old_bias, pace = new, new_bias, faster
    kept = np.flatnonzero(weights)
    return Rules([rules[k] for k in kept], weights[kept], float(old_bias))


def trained(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> Rules:
    """Rules learned from the quality labels outside the held-out fold.

    Rows of ``labels`` without a text, and null labels, are ignored; repeated ones count once. With
    labels of one kind, or fewer than 20, all texts get the same score.
    """
    known = labels.where(F.col("quality").isNotNull() & (tables.fold("doc_id", folds) != held_out))
    known = known.select("doc_id", F.col("quality").cast("double").alias("label"))
    texts = tables.picked(docs.select("doc_id", "text"), known, SAMPLE_ROWS)
    # The label stands in for the id, which the rules never see.
    rows = with_statistics(texts.select(F.col("label").alias("doc_id"), "text")).select(*STATISTICS, "doc_id")
    rows = rows.toPandas().to_numpy(np.float64).reshape(-1, len(STATISTICS) + 1)
    return fit(rows[:, :-1], rows[:, -1])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents; the labels of one fold in four are held out."""
    docs = tables.read(spark, root, "documents")
    rules = trained(docs, tables.read(spark, root, "labels"))
    scored = with_statistics(docs).select("doc_id", rules.column().alias("score"))
    return scored.select(
        "doc_id", (tables.fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
