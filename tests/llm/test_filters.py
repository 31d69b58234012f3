"""URL filter, quality rules, source mix, language and quality models on small made-up rows."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emporium.llm import queries
from emporium.llm.language_id import BLOCK, fit_language_model, identify_language, label_words
from emporium.llm.quality_ranking import _sums_by_score, fit_ranking, measure, score_quality
from emporium.llm.quality_rules import judge_quality
from emporium.llm.source_mix import mix_sources
from emporium.llm.url_filter import judge_urls
from emporium.llm.words import words_of


@pytest.mark.parametrize(("url", "expected"), [
    ("http://a.example.net/en/1", ("a.example.net", "/en/1", "example.net/en/", "allow")),
    ("http://EXAMPLE.NET/de/1?x=/en/", ("example.net", "/de/1", "net/", "block")),
    ("https://x.example.com/de/", ("x.example.com", "/de/", "example.com/de/", "block")),
    ("https://notexample.com/de/", ("notexample.com", "/de/", None, "allow")),
    ("https://a.org/fr/x#y", ("a.org", "/fr/x", "org/fr/", "allow")),
    ("https://a.net?q", ("a.net", "", None, "allow")),
    ("no url", ("", "", None, "allow")),
    ("", ("", "", None, "allow")),
    (None, ("", "", None, "allow")),
])
def test_urls(spark, url, expected):
    pages = spark.createDataFrame([(1, url, "x", "y"), (1, url, "x", "y")], "page_id long, url string, rule string, host string")
    rows = judge_urls(pages, spark.sql(queries.URL_RULES)).collect()
    assert [tuple(r)[1:] for r in rows] == [expected, expected]


def test_urls_match_brute_force_whatever_the_length_of_the_host(spark):
    hosts = ["net", "example.net", "a.b.example.net", "", ".net", "net.", "x..net", "a." * 20_000 + "net", "org", "netx"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/", "/en", "/de/x", "/EN/")]
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("b.example.net", "/", "allow"), ("org", "", "block")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in
             judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    for i, url in enumerate(urls):
        host, slash, path = url[7:].partition("/")
        fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if f".{host}".endswith(f".{h}") and (slash + path).startswith(p)]
        assert found[i] == (max(fits)[:1:-1] if fits else (None, "allow"))
    assert judge_urls(pages.limit(0), spark.sql(queries.URL_RULES)).count() == 0


def test_patterned_words_have_different_hashes():
    pair = ["ab", "ba"]
    for _ in range(9):  # each holds the other's parts in opposite order, where sums modulo 2**64 cancel out
        pair = [pair[0] + pair[1], pair[1] + pair[0]]
    assert len(set(words_of(pa.array(pair)).hashes().tolist())) == 2


def test_stop_words_in_capitals_count(spark):
    text = "THE CAT AND THE DOG SAT IN A HOUSE OF STONE " * 2
    row = judge_quality(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["n_stop_words"] == 12 and "stop_words" not in row["failed_rules"]


def test_quality_counts(spark):
    texts = {1: None, 2: "", 3: "a b c a b c", 4: "x #\n\n x #\nx #\nx #", 5: "the cat\u00a0sat\x0bon é" + " word" * 60}
    rows = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    picked = {i: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for i, r in rows.items()}
    assert picked[1] == picked[2] == (0, 0, 0, 0, 0)
    assert picked[3] == (6, 6, 0, 0, 6)
    assert picked[4] == (8, 8, 4, 2, 8)
    assert picked[5] == (64, 253, 0, 0, 60)
    assert not any(r["kept"] for r in rows.values())


def test_mix_reaches_the_weights(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 18_000, "big").when(F.col("id") < 19_990, "small").alias("source"),
        F.lit("x").alias("draws"), F.lit("y").alias("rows"))
    drawn = mix_sources(docs, seed=1)
    assert drawn.columns == docs.columns
    counts = {r["source"]: r["count"] for r in drawn.groupBy("source").count().collect()}
    # three equal shares of 20,000; the null source's 10 documents vary most
    assert abs(counts["big"] - 6667) < 400 and abs(counts["small"] - 6667) < 400 and abs(counts[None] - 6667) < 400
    again = mix_sources(docs.repartition(3), seed=1)
    assert drawn.exceptAll(again).count() == 0
    weights = spark.createDataFrame([("big", 1.0), ("other", 5.0)], "source string, weight double")
    assert {r["source"] for r in mix_sources(docs, weights).collect()} == {"big"}
    assert mix_sources(docs.limit(0)).count() == 0


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.range(1000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("s").alias("source"), F.col("id").alias("own"))
    for seed in (17, 18):
        drawn = mix_sources(docs, seed=seed)
        assert 850 < drawn.count() < 1150 and 550 < drawn.select("own").distinct().count() < 720


def test_mix_by_a_key_of_any_name(spark):
    docs = spark.range(5000).select(F.col("id").alias("__row"), F.lit("s").alias("source"))
    drawn = mix_sources(docs, key="__row")
    assert drawn.columns == docs.columns and 4700 < drawn.count() < 5300 and 3000 < drawn.distinct().count() < 3320


@pytest.mark.parametrize("kinds", [1, 3, 40])
def test_labels_equal_a_plain_viterbi_pass(kinds):
    rng = np.random.default_rng(kinds)
    counts = np.array([0, 1, 5, BLOCK, 0, BLOCK + 1, 3 * BLOCK + 7])
    scores = rng.normal(size=(counts.sum(), kinds))
    labels, at = label_words(scores, counts, 2.0), 0
    for n in counts:
        best, back = np.zeros(kinds), []
        for gain in scores[at:at + n]:
            moves = best[:, None] - np.where(np.eye(kinds, dtype=bool), 0.0, 2.0 * bool(back))
            back.append(moves.argmax(0) if back else np.arange(kinds))
            best = (moves.max(0) if len(back) > 1 else best) + gain
        path = [int(best.argmax())]
        for ways in back[:0:-1]:
            path.append(int(ways[path[-1]]))
        assert labels[at:at + n].tolist() == (path[::-1] if n else [])
        at += n


def test_languages_and_spans(spark):
    learn = spark.createDataFrame(
        [("en", "the cat sat on the mat and looked at this thing with that other one"),
         ("de", "der hund und die katze sind nicht auf dem sofa sondern unter einem baum"),
         ("ru", "кошка сидит на ковре и смотрит на собаку"), (None, "zzz")] * 20, "lang string, text string")
    model = fit_language_model(learn)
    assert model.languages == ["de", "en", "ru"]
    mixed = "the cat and that other thing with this one " * 3 + "der hund und die katze unter einem baum " * 6
    docs = spark.createDataFrame([(1, mixed, "x"), (2, "смотрит на собаку", "x"), (3, "12 34 !", "x"), (4, None, "x"), (5, "", "x")],
                                 "doc_id long, text string, lang_pred string")
    rows = {r["doc_id"]: r for r in identify_language(docs, model).collect()}
    assert [rows[i]["lang_pred"] for i in range(1, 6)] == ["de", "ru", "und", "und", "und"]
    assert [s["lang"] for s in rows[1]["spans"]] == ["en", "de"]
    assert abs(rows[1]["spans"][1]["first"] - 27) <= 2
    assert rows[4]["score"] == 0


def test_trigrams_decide_where_the_script_is_not_listed(spark):
    learn = spark.createDataFrame([("en", "the cat sat on the mat"), ("gu", "બિલાડી સાદડી પર બેઠી છે"), ("te", "పిల్లి చాప మీద కూర్చుంది"),
                                   ("vi", "con mèo ngồi trên tấm thảm việt")] * 20, "lang string, text string")
    docs = spark.createDataFrame([(1, "పిల్లి మీద"), (2, "સાદડી પર"), (3, "– “12” 🙂"), (4, "mèo việt")], "doc_id long, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_language(docs, fit_language_model(learn)).collect()}
    assert found == {1: ("te", 1.0), 2: ("gu", 1.0), 3: ("und", 0.0), 4: ("vi", 1.0)}


def test_ranking_without_labels_scores_the_cut(spark):
    measured = measure(spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string"))
    ranking = fit_ranking(measured.withColumn("label", F.lit(None).cast("int")))
    assert [round(r["score"], 6) for r in score_quality(measured, ranking).collect()] == [0.3, 0.3]


def test_ranking_learns_from_every_example(spark):
    features = F.array(*[F.rand(i) for i in range(9)])
    examples = spark.range(0, 30_000, 1, 4).select("id", features.alias("features"))
    examples = examples.withColumn("label", (F.col("features")[0] + F.rand(9) > 0.7).cast("int")).localCheckpoint()
    scored = score_quality(examples, fit_ranking(examples), key="id").join(examples, "id")
    found = scored.agg(F.count_if(F.col("label") == 0).alias("poor"), F.count_if(F.col("predicted") == 0).alias("predicted")).first()
    assert abs(found["poor"] - found["predicted"]) <= 1


def test_passes_over_the_examples_leave_no_shuffle_files(spark):
    examples = spark.range(0, 2000, 1, 4).select(F.array(*[F.rand(i) for i in range(9)]).alias("features"), (F.col("id") % 2 == 0).alias("good"))
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllFiles().size()
    good, poor = _sums_by_score(examples, np.zeros(9), np.ones(9), np.ones(18))
    assert good[:, 0].sum() == poor[:, 0].sum() == 1000
    assert disk.getAllFiles().size() <= before


def test_ranking_fits_all_pairs_of_good_and_poor(spark):
    rng = np.random.default_rng(1)
    x, good = rng.normal(size=(80, 9)), rng.random(80) < 0.5
    x[good, 0] += 1
    found = fit_ranking(spark.createDataFrame([(r.tolist(), int(g)) for r, g in zip(x, good)], "features array<double>, label int"),
                        penalty=0.01)
    z = (x - x.mean(0)) / x.std(0)
    difference = (np.column_stack([z, z * z])[good][:, None] - np.column_stack([z, z * z])[~good][None]).reshape(-1, 18)
    w = np.zeros(18)
    for _ in range(20):
        p = 1 / (1 + np.exp(difference @ w))
        curve = (difference * (p * (1 - p))[:, None]).T @ difference / len(p) + 0.01 * np.eye(18)
        w += np.linalg.solve(curve, difference.T @ p / len(p) - 0.01 * w)
    assert np.allclose(np.array(found.weights[9:]) * x.std(0) ** 2, w[9:], atol=2e-3)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    languages = queries.document_languages(spark, folder).where("held_out").join(docs, "doc_id").where("lang is not null")
    right = Counter(r["lang"] == r["lang_pred"] for r in languages.select("lang", "lang_pred").collect())
    assert right[True] >= 0.97 * sum(right.values())
    quality = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    right = Counter(r["quality"] == r["predicted"] for r in quality.select("quality", "predicted").collect())
    assert right[True] >= 0.95 * sum(right.values())
