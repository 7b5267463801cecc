"""The corpus pipeline on small and odd tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_documents_and_pack_them(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert sorted(kept.columns) == sorted(docs.columns), name
        kept = spark.createDataFrame(kept.collect(), kept.schema)
        assert 0.5 * before < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_each_filtering_stage_removes_what_it_should(spark, tmp_path):
    # Made-up documents: clean ones, toxic ones, a near copy and a benchmark leak; ids are missing or shared.
    rng = random.Random(9)
    some = lambda n: " ".join(rng.choices([f"word{k}" for k in range(2000)], k=n))
    item, clean = some(30), [some(80) for _ in range(300)]
    toxic = [f"{some(40)} vile1 vile2 vile3 {some(9)}" for _ in range(150)]
    rows = [(i, t) for i, t in enumerate([*clean, *toxic])] + [(None, f"{some(20)} {item} {some(20)}"), (7, f"{item} {some(30)}"), (900, clean[0])]
    docs = spark.createDataFrame([(i, t, "web", "en", len(t)) for i, t in rows], "doc_id long, text string, source string, lang string, n_chars long")
    labels = [(i, int(i >= 300)) for i in range(450)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        texts.append([r.text for r in docs.select("text").collect()])
    assert not set(toxic) & set(texts[0]) and set(clean) <= set(texts[0])
    assert texts[0].count(clean[0]) == 2 and texts[1].count(clean[0]) == 1 and set(clean) <= set(texts[1])
    assert sum(item in t for t in texts[1]) == 2 and sorted(texts[2]) == sorted(clean)
