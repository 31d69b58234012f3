"""The pipeline on a made-up corpus: every stage's decision takes effect."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, tmp_path):
    words = [f"word{i}" for i in range(300)]
    good = " ".join(words)
    rows = [(0, good, "en", "a"), (1, good.upper(), "en", "a"), (2, good + " more", "en", "b"), (3, None, "en", "a"),
            (4, "123", None, "b"), *[(i, " ".join(f"{w}x{i}" for w in words[:40]), "en", "ab"[i % 2]) for i in range(5, 60)]]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r["doc_id"] for r in docs.collect()}
    everything = set(range(60))
    assert kept["language"] == everything - {3, 4}
    assert kept["exact copies"] == everything - {0, 3, 4}
    assert kept["near copies"] == everything - {0, 2, 3, 4}
    assert kept["source mix"] <= kept["near copies"]
    assert corpus_pipeline.run(spark, str(tmp_path)).where("n_tokens > 0").count() == docs.count()


def test_rows_without_an_id_of_their_own_are_judged_one_by_one(spark, tmp_path):
    texts = [" ".join(f"{w}{i}" for w in ("some", "words", "of", "text", "number")) for i in range(40)]
    # made up: ids are null or repeated, and rows to reject share them with rows to keep
    rows = [(None if i % 2 else 7, t, "en", "a") for i, t in enumerate(texts)]
    rows += [(None, None, "en", "a"), (7, "123", "en", "a"), (None, texts[1].upper(), "en", "a"), (7, texts[0], "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.count() == (42 if name == "language" else 40)
    assert {r["text"].lower() for r in docs.collect()} == set(texts)
    mixed = corpus_pipeline.mixed_sources(spark, docs, str(tmp_path))
    assert 1 < mixed.where("doc_id is null").select("text").distinct().count() < 20


def test_texts_stay_where_no_language_is_known(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words", None), (2, "слово", None), (3, "12 - 3", None), (4, None, None), (5, "", None)],
                                 "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()} == {1, 2}


def test_texts_that_stay_are_not_shuffled(spark, tmp_path):
    rows = [(i, None if i % 50 == 7 else f"some words of text {i}", "en") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = [r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert kept == [i for i in range(400) if i % 50 != 7]  # a shuffle would have changed their order
