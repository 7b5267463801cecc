"""Quality and toxicity: statistics against plain counts, held-out accuracy, and what scores may depend on."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentlens.llm import quality, tables, toxicity

ODD = [None, "", " \n ", "one", "a a a b", "Straße | 12% OFF!!\nNOW", "x" * 3000, "the end. " * 40]


def plain_statistics(text):
    text = text or ""
    raw, size = text.encode(), max(len(text.encode()), 1)
    found = [w.encode() for w in re.split("[\\x20\\x09-\\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    n, symbols = max(len(found), 1), b"!\"#$%&*+/<=>@[\\]^_`{}~"
    share = lambda test: sum(map(test, raw)) / size
    return [
        np.log1p(len(found)), sum(map(len, found)) / n, sum(a == b for a, b in pairwise(found)) / n, len(set(found)) / n,
        max(Counter(found).values(), default=0) / n, share(lambda b: 65 <= b <= 90), share(lambda b: 48 <= b <= 57), share(lambda b: b in symbols),
        share(lambda b: b == 124), share(lambda b: b == 10), sum(w[-1] in symbols for w in found) / n, share(lambda b: b > 127), sum(len(w) > 20 for w in found) / n,
    ]


def test_statistics_match_plain_counts():
    got = quality.statistics(pa.array(ODD, pa.string()))
    assert got == pytest.approx(np.array([plain_statistics(t) for t in ODD]))


def corpus(spark, bad):
    """Made-up texts; every third one holds what ``bad`` adds. Some rows repeat, one has no id."""
    rng, rows = random.Random(4), []
    for i in range(900):
        text = " ".join(rng.choices([f"word{k}" for k in range(300)], k=rng.randint(20, 60)))
        rows.append((i, f"{text} {bad(rng)}" if i % 3 == 0 else text, int(i % 3 == 0)))
    table = spark.createDataFrame([*rows, *rows[:50], (None, "no id", 1), (900, None, 0)], "doc_id long, text string, label int")
    return table.drop("label").withColumn("score", F.lit("x")), table


@pytest.mark.parametrize("module,label,bad", [
    (toxicity, "toxic", lambda rng: " ".join(rng.choices([f"vile{k}" for k in range(8)], k=4))),
    (quality, "quality", lambda rng: "!!! ### $$$ " * rng.randint(3, 9)),
])
def test_held_out_texts_are_told_apart(spark, module, label, bad):
    docs, table = corpus(spark, bad)
    labels = table.select("doc_id", F.col("label").alias(label))
    folds, held_out = (5, 0) if module is toxicity else (4, 2)
    unseen = tables.fold("doc_id", folds) == held_out

    def scores(labels):
        model = module.trained(docs, labels)
        found = module.scored(docs, model) if module is toxicity else module.with_statistics(docs).select("doc_id", model.column().alias("score"))
        assert found.count() == docs.count() and module.trained(docs.limit(0), labels) is not None
        return {r.doc_id: (r.score, r.unseen) for r in found.select("doc_id", "score", unseen.alias("unseen")).collect()}

    got = scores(labels)
    right = [(score >= 0.5) == (i % 3 == 0) for i, (score, unseen) in got.items() if unseen and i is not None and i < 900]
    assert len(right) > 100 and np.mean(right) > 0.95
    assert all(0 <= score <= 1 for score, _ in got.values())
    # Labels of the held-out fold never change a score.
    flipped = labels.withColumn(label, F.when(unseen, 1 - F.col(label)).otherwise(F.col(label)))
    assert scores(flipped) == got
    for only in (0, 1):
        assert all(0 <= score <= 1 for score, _ in scores(labels.where(F.col(label) == only)).values())


def test_a_row_that_repeats_often_does_not_flood_the_sample(spark):
    docs = spark.range(20_000).select(F.lit(1).cast("long").alias("doc_id"), F.lit("text").alias("text"))
    ids = spark.createDataFrame([(1, 1.0)] * 300, "doc_id long, label double")
    assert 400 < tables.picked(docs, ids, 500).count() < 600
