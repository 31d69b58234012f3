"""Copies, near copies and repeated passages against brute force on small made-up texts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from emporium.llm.components import connected_components
from emporium.llm.exact_dedup import golomb_decode, golomb_encode, group_copies
from emporium.llm.repeated_passages import remove_repeats
from emporium.llm.similarity_join import group_similar, sets_in_batches

SCHEMA = "doc_id long, text string, digest string, size string, a string, b string, root string"


def made_up_texts(seed: int = 3) -> list[str | None]:
    """Invented word salad with exact copies, edited copies, shared passages, short, empty and null texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=45)
    texts: list[str | None] = [None, "", " \n ", "one", "One", "one two", "same " * 70]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(5, 120))
        if rng.random() < 0.4:
            words[3:3] = passage
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 1, 4])):
            edited = list(words)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = "edit"
            texts.append(" ".join(edited).upper() if rng.random() < 0.3 else " ".join(edited))
    rng.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, *"vwxyz") for i, t in enumerate(texts)], SCHEMA).repartition(5)


def test_golomb_codes_come_back():
    rng = np.random.default_rng(1)
    for values in ([0], [5], [0, 1, 2], np.unique(rng.integers(0, 2**40, 1000)), np.arange(7, 900, 7)):
        values = np.array(values, np.int64)
        assert golomb_decode(golomb_encode(values)).tolist() == values.tolist()


def test_copies(docs, texts):
    groups: dict[bytes, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").encode().lower(), []).append(i)
    expected = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in group_copies(docs).collect()} == expected


def test_copies_without_id_stay(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (1, "a"), (1, "a"), (2, "A")], "doc_id long, text string")
    rows = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in group_copies(docs).collect())
    assert rows == [(0, None, 1, True), (0, None, 1, True), (1, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True)]


def test_columns_named_like_those_within(spark):
    docs = spark.createDataFrame([(1, "a", 5, 6, "x"), (2, "A", 1, 7, "y")], "suspect long, folded string, doc_id long, row long, digest string")
    rows = group_copies(docs, key="suspect", text="folded").collect()
    assert sorted((r["suspect"], r["keep_id"], r["kept"]) for r in rows) == [(1, 2, False), (2, 2, True)]


def test_one_row_stays_of_a_table_loaded_twice(spark):
    once = spark.createDataFrame([(1, "a"), (2, "A"), (3, "b"), (4, None)], "doc_id long, text string")
    rows = group_copies(once.union(once)).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows) == sorted(
        [(1, 2, 4), (2, 2, 4), (3, 3, 2), (4, 4, 2)] * 2)
    assert sorted(r["doc_id"] for r in rows if r["kept"]) == [2, 3, 4]


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 1000), (5, 80, 2), (1, 50, 3)])
def test_similar_groups(docs, texts, words, percent, block):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in group_similar(docs, words, percent, block=block).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_phrase_sets_of_a_large_batch_take_little_memory():
    text = " ".join(f"w{i}" for i in range(3000))
    batch = pa.record_batch([pa.array([text] * 240)], ["text"])
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part, _, _ in sets_in_batches(iter([batch]), 3))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 240
    assert peak < 25 * batch.nbytes


def test_similar_groups_that_meet_at_one_very_frequent_word(spark):
    texts = ["x " * 40 + f"own{i}" for i in range(30)] + ["x", "other words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (4, 1000):
        got = {r["doc_id"]: r["component_id"] for r in group_similar(docs, 1, 50, block=block).collect()}
        assert got == {**dict.fromkeys(range(31), 0), 31: 31}


def test_repeated_passages(docs, texts):
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        words = (t or "").split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeats(docs).collect()} == expected
    assert sum(removed for _, removed, _ in expected.values()) > 500


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(101, 100), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert group_copies(docs).count() == group_similar(docs).count() == remove_repeats(docs).count() == 0


def test_long_texts_reach_workers_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    few = spark.createDataFrame([(1, "some words of text"), (2, "other words of text")], "doc_id long, text string")
    assert group_similar(few).count() == 2
    many = spark.range(0, 2000, 1, 1).selectExpr("repeat('words ', 2000) AS text")

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    assert max(r["size"] for r in many.mapInArrow(sizes, "size long").collect()) < 5_000_000
