"""The conversation tree against one built from all prefixes, on made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from emporium.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, path string, depth string"


def expected_tree(convs: list[tuple]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    whole = [(c, tuple((r or "", t or "") for r, t in turns or ())) for c, turns in convs]
    for c, turns in whole:
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(c for c, turns in whole if turns == node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def tree_rows(spark, convs: list[tuple]) -> list[tuple]:
    # columns whose names clash with those of the result must not matter
    frame = spark.createDataFrame([(c, turns, "x", "y") for c, turns in convs], SCHEMA).repartition(3)
    return sorted(tuple(-1 if x is None else x for x in row) for row in conversation_tree(frame).collect())


def made_up_conversations(seed: int, n: int) -> list[tuple]:
    """Invented turns from a small stock, so that many conversations begin alike; some are empty or end early."""
    rng = random.Random(seed)
    stock = [("user", "Hello"), ("user", "héllo"), ("assistant", "Yes?"), (None, "x"), ("user", None)]
    convs = [(i, [rng.choice(stock[:rng.choice([1, 2, 5])]) for _ in range(rng.randint(0, 6))]) for i in range(n)]
    return convs + [(n + i, [stock[0]] * 3) for i in range(n // 2)] + [(2 * n, None)]


@pytest.mark.parametrize("ranges", [1, 9])
def test_tree(spark, ranges):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": str(ranges)}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for seed, n in ((1, 60), (2, 7)):
            convs = made_up_conversations(seed, n)
            assert tree_rows(spark, convs) == expected_tree(convs)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_repeated_rows_and_an_empty_table(spark):
    convs = [(3, [("user", "a")]), (3, [("user", "a")]), (4, [])]
    assert tree_rows(spark, convs) == expected_tree(convs)
    assert tree_rows(spark, []) == []
    assert tree_rows(spark, [(1, None)]) == expected_tree([(1, None)])
