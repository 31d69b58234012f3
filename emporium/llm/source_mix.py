"""Mix sources to target weights by Poisson replication.

A document of source *s* should occur ``weight(s) * total / rows(s)`` times on
average.  Its count is drawn from the Poisson distribution with that mean by
inverting the distribution function at a uniform number hashed from the seed
and the document's id, so a rerun or a retried task draws the same counts and
no state is shared between tasks.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.stored import settle

# Means are drawn as sums of independent draws with means up to this, for which exp(-mean) is far from 0.
LARGEST_MEAN = 16.0
# P(X > 90) is below 1e-35 for a mean of 16, less than any step of a double near 1.
_LONGEST = 90


def _cumulative(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson variable, up to where it no longer grows."""
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("all"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), (acc["sum"] + p).alias("sum"),
                        F.concat(acc["all"], F.array(acc["sum"] + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_LONGEST)), start, step, lambda acc: acc["all"])


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0,
                     source: str = "source") -> DataFrame:
    """Per source: rows, mean repetitions and the distribution that the draws invert.

    ``weights`` has ``source`` and ``weight`` (0 or more, any scale); a source
    that it does not list, or lists with null, gets weight 0.  Without it every
    source weighs the same.  A null source is a source of its own.
    """
    counted = docs.groupBy(F.col(source).alias("source")).agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        counted = counted.withColumn("weight", F.lit(1.0))
    else:
        wanted = weights.groupBy(F.col("source").alias("wanted")).agg(F.sum("weight").cast("double").alias("weight"))
        counted = counted.join(wanted, F.col("source").eqNullSafe(F.col("wanted")), "left").drop("wanted")
        counted = counted.fillna(0.0, ["weight"])
    total = counted.agg(F.sum("rows").alias("all_rows"), F.sum("weight").alias("all_weight"))
    mean = F.when(F.col("all_weight") > 0,
                  F.col("weight") / F.col("all_weight") * F.col("all_rows") * F.lit(size) / F.col("rows")).otherwise(0.0)
    draws = F.greatest(F.ceil(F.col("mean") / LARGEST_MEAN), F.lit(1)).cast("int")
    # total is one row
    return (
        counted.join(F.broadcast(total))
        .select("source", "rows", mean.alias("mean"))
        .withColumn("draws", draws)
        .withColumn("cumulative", _cumulative(F.col("mean") / F.col("draws")))
    )


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0, seed: int = 17,
                key: str = "doc_id", source: str = "source") -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, in random order.

    Returns the columns of ``docs`` once per drawn copy, about ``size`` times as
    many rows as ``docs`` has, dealt to partitions and sorted within them by a
    hash, which is a global shuffle.  Rows that share an id get the same count;
    rows without an id are drawn one by one.  An empty table gives an empty table.
    """
    rates = settle(repetition_rates(docs, weights, size, source), "rates").select(
        F.col("source").alias("__source"), F.col("draws").alias("__draws"), F.col("cumulative").alias("__cumulative"))
    numbered = docs.withColumn("__unnamed", F.when(F.col(key).isNull(), F.monotonically_increasing_id()))
    rated = numbered.join(rates, F.col(source).eqNullSafe(F.col("__source")))

    def uniform(i: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col("__unnamed"), i), 11)
        return (bits.cast("double") + 0.5) / float(2**53)

    def draw(i: Column) -> Column:
        return F.size(F.filter("__cumulative", lambda c: c < uniform(i)))

    count = F.aggregate(F.sequence(F.lit(1), F.col("__draws")), F.lit(0), lambda total, i: total + draw(i))
    place = F.xxhash64(F.lit(seed), F.lit("place"), F.col(key), F.col("__unnamed"), F.col("__copy"))
    return (
        rated.withColumn("__count", count)
        .where("__count > 0")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__count"))))
        .withColumn("__place", place)
        .repartition("__place")
        .sortWithinPartitions("__place")
        .select(*docs.columns)
    )
