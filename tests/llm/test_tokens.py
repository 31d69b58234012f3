"""Segmentations against the SentencePiece library's own unigram lattice, and exact round trips."""

from __future__ import annotations

import tracemalloc

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from emporium.llm import pieces, segmentation, token_counts

TEXTS = ["the thing and another", "a", "  two  spaces ", "line\nbreak\tand tab", "naïve 日本 🙂 \u0000", "", None,
         "x" * 5000, "the thing and another"]
DOCS = "doc_id long, text string, ids string, n_tokens string, nbest string, key string"


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.read_model(pieces.default_model())


@pytest.fixture(scope="module")
def library(model):
    """The same pieces and scores, read by the library as a unigram model."""
    proto = model_pb2.ModelProto()
    proto.ParseFromString(model)
    proto.trainer_spec.model_type = 1
    return sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())


@pytest.mark.parametrize("text", ["the thing", "andother things", "unbelievable words here", "thorough thoughts"])
def test_n_best_scores_match_the_library(model, library, text):
    lattice = segmentation.Lattice(pieces.Vocabulary(model))
    ids, best = segmentation.n_best(lattice, text, 5)
    score = lambda found: sum(library.get_score(i) for i in found)
    assert [s for s, _ in best] == [score(found) for found in library.nbest_encode_as_ids(text, 5)]
    for expected, changes in best:
        changed = ids.tolist()
        for at, size, other in reversed(changes):
            changed[at:at + size] = other
        assert score(changed) == expected
        assert library.decode(changed) == text


@pytest.mark.parametrize("text", ["-" * 20, "#" * 20, "-" * 1000, "#" * 1000])
def test_long_runs_of_one_character_have_n_different_segmentations(model, library, text):
    ids, best = segmentation.n_best(segmentation.Lattice(pieces.Vocabulary(model)), text, 4)
    found = set()
    for expected, changes in best:
        changed = ids.tolist()
        for at, size, other in reversed(changes):
            changed[at:at + size] = other
        assert sum(library.get_score(i) for i in changed) == expected
        assert library.decode(changed) == text
        found.add(tuple(changed))
    assert len(found) == len(best) == 4


def test_every_text_survives_a_round_trip_and_counts_agree(spark, model):
    docs = spark.createDataFrame([(i, t, "x", "y", "z", "k") for i, t in enumerate(TEXTS)], DOCS)
    tokens = segmentation.encode(docs, model)
    back = {r["doc_id"]: r["text"] for r in segmentation.decode(tokens, model).collect()}
    assert back == {i: t or "" for i, t in enumerate(TEXTS)}
    sizes = {r["doc_id"]: r["n_tokens"] for r in tokens.collect()}
    assert sizes == {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, model).collect()}
    assert sizes[5] == sizes[6] == 0 and sizes[0] == sizes[8]


@pytest.mark.parametrize("unit", ["日本語のテキストを続けて書く" * 4000, "-" * 50_000, "QmFzZTY0IHRleHQ" * 4000, "\u0e01\u2603" * 20_000])
def test_long_texts_without_spaces_take_little_memory(model, unit):
    # made-up text: Japanese, a separator line, base64 and characters that no piece holds
    vocabulary = pieces.Vocabulary(model)
    lattice, counts = segmentation.Lattice(vocabulary), token_counts.UnitCounts(vocabulary)
    segmentation.n_best(lattice, unit[:100], 4)
    tracemalloc.start()
    ids, best = segmentation.n_best(lattice, unit, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert segmentation.Decoder(vocabulary)(ids.tolist()) == unit
    assert len(ids) == sum(counts.count(u) for u in vocabulary.units(unit))
    assert [s for s, _ in best] == sorted((s for s, _ in best), reverse=True)
    assert peak < 250 * len(unit)


def test_an_unknown_character_loses_ties():
    class Tied:
        """Made-up pieces: "ab" costs as much as "a" and an unknown "b"."""

        pieces, single, unknown_score = {"a": (0, -1.0), "ab": (1, -3.0)}, frozenset("a"), -2.0

        def fallback(self, character):
            return [7, 8]

    assert token_counts.UnitCounts(Tied()).count("ab") == 1
    assert list(memoryview(segmentation.Lattice(Tied())["ab"][0]).cast("i")) == [1]


def test_encoding_tells_whether_the_ids_give_the_text_back(spark, model):
    texts = [*TEXTS, "a▁b"]  # the sign that pieces have for a space comes back as a space
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    restored = {r["doc_id"]: r["restored"] for r in segmentation.encode(docs, model).collect()}
    assert restored == {i: i < len(TEXTS) for i in range(len(texts))}


def test_empty_table(spark, model):
    docs = spark.createDataFrame([], DOCS)
    assert segmentation.encode(docs, model).count() == token_counts.count_tokens(docs, model).count() == 0
