"""Fingerprints of texts that tell which paragraphs differ between two versions.

A text is the set of its paragraphs' digests.  Its fingerprint is an invertible
Bloom lookup table: every digest is added to one cell in each of three groups.
Subtracting the cells of two versions cancels what they share.  A cell that is
left with a single digest gives it away; taking that digest out of its other
cells may leave another one alone, and so on until all cells are empty.  If
that fails, the pair is tried again with larger tables.

Everything is a DataFrame expression.  The cells of a pair are rows of one
partition, so taking out digests shuffles nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.stored import settle

GROUPS = 3
SIZE = 4  # cells per group of a fingerprint
FIRST_SIZE, GROWTH = 64, 10  # of the tables that compare two versions; empty cells have no rows and cost nothing
SWEEPS = 2  # over all groups while emptying them
# A paragraph is a line, or a sentence of one.
BREAKS = r"(?<=[.!?])\s|\n"


def paragraph_digests(text: str | Column, breaks: str = BREAKS) -> Column:
    """The different 64-bit digests of a text's paragraphs; a null text is empty, which is one empty paragraph."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_distinct(F.transform(F.split(F.coalesce(text, F.lit("")), breaks), lambda p: F.xxhash64(p)))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def _place(digest: Column, group: int | Column, size: int) -> Column:
    """The cell of a digest in a group, numbered through all groups."""
    group = F.lit(group) if isinstance(group, int) else group
    return (group * size + F.pmod(F.xxhash64(digest, group, F.lit(size)), F.lit(size))).cast("int")


def fingerprint(digests: str | Column) -> Column:
    """The cells of a column of digests as text; equal texts have equal fingerprints."""
    digests = F.col(digests) if isinstance(digests, str) else digests
    placed = F.flatten(F.transform(digests, lambda d: F.array(*[
        F.struct(_place(d, g, SIZE).alias("place"), d.alias("digest"), _check(d).alias("check")) for g in range(GROUPS)])))

    def cell(all_placed: Column, i: Column) -> Column:
        mine = F.filter(all_placed, lambda p: p["place"] == i)
        return F.concat_ws(":", F.size(mine), *[F.hex(F.aggregate(mine, F.lit(0).cast("long"), lambda a, p: a.bitwiseXOR(p[part])))
                                                for part in ("digest", "check")])

    # the one-element array keeps the placed digests from being worked out once per cell
    cells = F.transform(F.array(placed), lambda p: F.transform(F.sequence(F.lit(0), F.lit(GROUPS * SIZE - 1)), lambda i: cell(p, i)))
    return F.array_join(cells[0], " ")


def _subtracted(pairs: DataFrame, keys: list[str], size: int) -> DataFrame:
    """The cells that are not empty once those of ``new`` are taken from those of ``old``."""
    sides = pairs.select(*keys, F.explode(F.array(F.struct(F.lit(1).alias("n"), F.col("old").alias("digests")),
                                                  F.struct(F.lit(-1).alias("n"), F.col("new").alias("digests")))).alias("side"))
    digests = sides.select(*keys, F.col("side.n").alias("n"), F.explode("side.digests").alias("digest"))
    placed = digests.withColumn("place", F.explode(F.array(*[_place(F.col("digest"), g, size) for g in range(GROUPS)])))
    return _summed(placed.select(*keys, "place", F.lit(None).cast("long").alias("found"), "n", "digest",
                                 _check(F.col("digest")).alias("check")), keys)


def _summed(cells: DataFrame, keys: list[str]) -> DataFrame:
    return cells.groupBy(*keys, "place", "found").agg(
        F.sum("n").cast("int").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check")).where(
        "n <> 0 OR digest <> 0")


def _take_out(cells: DataFrame, keys: list[str], group: int, size: int) -> DataFrame:
    """Find the digests that are alone in a cell of ``group`` and take them out of the other groups."""
    def row(place: Column, found: Column, n: Column, digest: Column, check: Column) -> Column:
        return F.struct(place.cast("int").alias("place"), found.cast("long").alias("found"), n.alias("n"), digest.alias("digest"),
                        check.alias("check"))

    n, digest, check = F.col("n"), F.col("digest"), F.col("check")
    alone = (F.floor(F.col("place") / size) == group) & (F.abs(n) == 1) & (check == _check(digest))
    others = [row(_place(digest, g, size), F.lit(None), -n, digest, check) for g in range(GROUPS) if g != group]
    rows = F.when(alone, F.array(row(F.lit(None), digest, n, digest, check), *others)).otherwise(
        F.array(row(F.col("place"), F.col("found"), n, digest, check)))
    return _summed(cells.select(*keys, F.inline(rows)), keys)


def differing_paragraphs(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """``removed`` and ``added`` digests for every pair of versions, ``old`` and ``new``, that differ.

    ``old`` and ``new`` are columns of different digests; null counts as none.  ``keys`` name a pair and
    must be unique and not null.  Pairs without differences have no row.  However much two versions differ,
    all of it is found.
    """
    todo, size, found = pairs.select(*keys, "old", "new"), FIRST_SIZE, []
    while True:
        # all cells of a pair meet in one partition here; what follows groups by more than the keys and stays there
        cells = _subtracted(todo.repartition(*keys), keys, size)
        for group in [*range(GROUPS)] * SWEEPS:
            cells = _take_out(cells, keys, group, size)
        tried = settle(cells.groupBy(*keys).agg(
            F.count("place").alias("left"),
            *[F.collect_list(F.when((F.col("n") == n) & F.col("place").isNull(), F.col("found"))).alias(c)
              for c, n in (("removed", 1), ("added", -1))]), "differences")
        found.append(tried.where("left = 0").drop("left"))
        # written down on its own, so that Spark sees how few these are and need not shuffle all pairs
        failed = settle(tried.where("left > 0").select(*keys), "failed")
        if failed.isEmpty():
            return reduce(DataFrame.union, found)
        todo = todo.join(failed, keys, "left_semi")
        size *= GROWTH


def likeness(old: str, removed: str = "removed", added: str = "added") -> Column:
    """Share of both versions' paragraphs that both have, from the old ones and the numbers of differences (null: none)."""
    gone, new = (F.coalesce(F.col(c), F.lit(0)) for c in (removed, added))
    return F.when(F.size(old) + new == 0, 1.0).otherwise((F.size(old) - gone) / (F.size(old) + new))
