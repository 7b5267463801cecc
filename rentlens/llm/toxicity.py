"""Toxic text by non-negative positive-unlabelled learning.

Only confirmed toxic texts and unlabelled texts are needed. The risk of calling an unlabelled
text clean is corrected by the share of toxic texts hidden among them; when the corrected risk
turns negative, the model has begun to memorise and the step is taken back
(non-negative risk estimator).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import tables, words

#: Texts the classifier is fitted on, and words it may use.
POSITIVE_ROWS = 3_000
UNLABELLED_ROWS = 9_000
VOCABULARY = 5_000


@dataclass
class Model:
    """A linear model over which words a text contains, told by their hashes in ascending order."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of being toxic for every text."""
        found = words.split(column)
        rows, hits = contained(found, self.hashes)
        sums = np.bincount(rows, self.weights[hits], minlength=len(column))
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30)))


def bare(found: words.Words) -> np.ndarray:
    """Hashes of the words without ASCII punctuation around them."""
    starts, lengths = found.starts.copy(), found.lengths.copy()
    if not len(starts):
        return np.zeros(0, np.uint64)
    for _ in range(8):
        ends = found.data[np.maximum(starts + lengths - 1, 0)]
        lengths -= (lengths > 1) & _PUNCTUATION[ends]
        cut = (lengths > 1) & _PUNCTUATION[found.data[starts]]
        starts, lengths = starts + cut, lengths - cut
    return words.xxh64(found.data, starts, lengths)


_PUNCTUATION = np.array([b < 127 and chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" for b in range(256)])


def contained(found: words.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct words among ``hashes``, as rows and positions."""
    own = bare(found)
    text = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
    hit = hashes[at] == own
    return np.divmod(np.unique(text[hit] * len(hashes) + at[hit]), len(hashes))


def _bags(docs: DataFrame) -> pd.DataFrame:
    """The distinct words of sampled texts, collected."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            found = words.split(part.column("text"))
            own = bare(found)
            bags = [np.unique(own[a:b]).tobytes() for a, b in zip(found.bounds, found.bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([part.column("positive"), pa.array(bags, pa.binary())], ["positive", "bag"])

    return docs.mapInArrow(run, "positive boolean, bag binary").toPandas()


def fit(docs: DataFrame, positives: DataFrame, prior: float, steps: int = 300) -> Model:
    """Train on texts of ``docs`` whose ids ``positives`` names, against a sample of all of them.

    ``prior`` is the share of toxic texts among all. Without any positive text the model
    calls everything clean.
    """
    texts = docs.select("doc_id", F.col("text").cast("string"))
    positive = tables.picked(texts, positives.select("doc_id"), POSITIVE_ROWS)
    unlabelled = tables.sampled(texts, UNLABELLED_ROWS)
    bags = _bags(positive.withColumn("positive", F.lit(True)).unionByName(unlabelled.withColumn("positive", F.lit(False))))
    positive = bags.positive.to_numpy(bool)
    if not positive.any() or positive.all():
        return Model(np.zeros(0, np.uint64), np.zeros(0), -5.0)
    flat = np.frombuffer(b"".join(bags.bag), np.uint64)
    rows = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags.bag])
    vocabulary, index = np.unique(flat, return_inverse=True)
    n_p, n_u = positive.sum(), (~positive).sum()
    in_p = np.bincount(index, positive[rows], minlength=len(vocabulary)) / n_p
    in_u = np.bincount(index, ~positive[rows], minlength=len(vocabulary)) / n_u
    # Words that separate the two samples beyond chance; of two occurrences little can be learned.
    pull = (in_p - in_u) / np.sqrt((in_p + in_u) / 2 * (1 / n_p + 1 / n_u))
    pull[np.bincount(index, minlength=len(vocabulary)) < 3] = 0
    chosen = np.sort(np.argsort(-np.abs(pull), kind="stable")[:VOCABULARY])
    chosen = chosen[np.abs(pull[chosen]) > 3]
    place = np.full(len(vocabulary), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[index] >= 0
    rows, columns = rows[used], place[index[used]]
    weights, bias = _descend(rows, columns, len(chosen), positive, prior, steps)
    return Model(vocabulary[chosen], weights, bias)


def _descend(rows: np.ndarray, columns: np.ndarray, width: int, positive: np.ndarray, prior: float, steps: int) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk of a logistic model by Adam steps over all texts."""
    theta, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    theta[-1] = -2.0
    p, u = positive / positive.sum(), ~positive / (~positive).sum()
    for step in range(1, steps + 1):
        margin = np.bincount(rows, theta[columns], minlength=len(positive)) + theta[-1]
        toxic = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_clean = np.logaddexp(0, margin)  # loss of calling a text clean
        hidden = u @ as_clean - prior * (p @ as_clean)
        slope = (u - prior * p) * toxic
        pull = -slope if hidden < 0 else slope - prior * p * (1 - toxic)
        gradient = np.append(np.bincount(columns, pull[rows], minlength=width), pull.sum())
        gradient[:-1] += 1e-5 * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta = theta - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and toxicity ``score`` of every whole text.

    Null texts count as empty; repeated rows are scored each; an empty table gives an empty result;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(shared.value.scores(part.column("text")))], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def trained(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, prior: float | None = None) -> Model:
    """A model from the toxic labels outside the held-out fold.

    ``prior`` is the share of toxic texts among all. By default it is taken from the labels, which
    must then cover clean texts too. Rows of ``labels`` without a text, and null labels, are ignored;
    repeated ones count once.
    """
    known = labels.where(F.col("toxic").isNotNull() & (tables.fold("doc_id", folds) != held_out)).select("doc_id", "toxic")
    if prior is None:
        prior = known.distinct().agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    train = docs.where(tables.fold("doc_id", folds) != held_out)
    return fit(train, known.where("toxic = 1").select("doc_id").distinct(), prior)


def clean(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The documents scored below ``threshold``, all columns kept.

    Null texts count as empty; of repeated rows all stay or go; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            yield part.filter(pa.array(shared.value.scores(part.column("text")) < threshold))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents; the labels of one fold in five are held out."""
    docs = tables.read(spark, root, "documents")
    result = scored(docs, trained(docs, tables.read(spark, root, "labels")))
    return result.select(
        "doc_id", (tables.fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
