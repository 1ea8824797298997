"""The pipeline on a few documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(3)
    some = lambda n: [f"w{rng.randrange(10**6)}x" for _ in range(n)]
    join = " ".join
    near, passage, item = some(100), some(60), some(20)
    texts = {1: join(some(80)), 2: join(near), 3: join(near[:-1] + ["other"]), 4: None, 5: "123 ?",
             6: join(some(30) + passage), 7: join(passage + some(30)), 8: join(some(9) + item), 9: join(some(5000))}
    docs = spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, join(item))], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == before.columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["language"]) == {1, 2, 3, 6, 7, 8, 9}
    assert set(kept["near copies"]) == {1, 2, 6, 7, 8, 9}
    assert {k: len(t.split()) for k, t in kept["repeated passages"].items()} == {
        1: 80, 2: 100, 6: 30, 7: 30, 8: 29, 9: 5000}
    assert set(kept["benchmark passages"]) == {1, 2, 6, 7, 9}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {1, 2, 6, 7, 9}


def test_texts_stay_when_no_document_has_a_label(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words", None), (2, "日本", None), (3, None, None), (4, "12 ?", None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2}
