"""Differences between versions against plain set operations, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from emporium.llm.version_sketch import BREAKS, differing_paragraphs, fingerprint, likeness, paragraph_digests


def made_up_versions(seed: int = 4) -> list[tuple]:
    """Invented paragraphs with a few edits, complete rewrites, empty and null texts, repeats and one very long text."""
    rng = random.Random(seed)
    rows = [(None, None), ("", None), ("a", None), ("a.\nb", "b\na."), ("same same\n" * 5, "same same\n"), ("x", "y")]
    for size in (1, 3, 10, 60, 4000):
        lines = [f"line {rng.random()}" for _ in range(size)]
        edited = [line if rng.random() < 0.9 else f"edit {rng.random()}" for line in lines]
        rows += [("\n".join(lines), "\n".join(edited)), ("\n".join(lines), "new. text! here"), ("\n".join(lines), "\n".join(lines[::-1]))]
    return rows


@pytest.fixture(scope="module")
def compared(spark):
    rows = [(i, "clash", *pair) for i, pair in enumerate(made_up_versions())]
    texts = spark.createDataFrame(rows, "id long, place string, a string, b string")
    pairs = texts.select("*", paragraph_digests("a").alias("old"), paragraph_digests("b").alias("new"))
    found = differing_paragraphs(pairs, ["id"]).select("*", F.size("removed").alias("gone"), F.size("added").alias("more"))
    return pairs.join(found, "id", "left").select(
        "id", "a", "b", "old", "new", "removed", "added", likeness("old", "gone", "more").alias("near"),
        fingerprint("old").alias("old_print"), fingerprint("new").alias("new_print")).collect()


def test_differences(compared):
    assert len(compared) == len(made_up_versions())
    for row in compared:
        old, new = set(row["old"]), set(row["new"])
        assert sorted(row["removed"] or []) == sorted(old - new) and sorted(row["added"] or []) == sorted(new - old)
        a, b = (set(re.split(BREAKS, text or "")) for text in (row["a"], row["b"]))
        assert row["near"] == pytest.approx(len(a & b) / len(a | b))


def test_fingerprints_are_equal_for_equal_paragraphs_only(compared):
    for row in compared:
        assert (row["old_print"] == row["new_print"]) == (set(row["old"]) == set(row["new"]))


def test_nothing_to_compare(spark):
    pairs = spark.createDataFrame([(1, None, None), (2, [], [])], "id long, old array<long>, new array<long>")
    assert differing_paragraphs(pairs, ["id"]).count() == 0
    assert differing_paragraphs(pairs.limit(0), ["id"]).count() == 0
    none = F.lit(None).cast("int")
    assert pairs.where("id = 2").withColumns({"removed": none, "added": none}).select(likeness("old")).first()[0] == 1
