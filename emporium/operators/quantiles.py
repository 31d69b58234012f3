"""Exact quantiles per group without sorting a group's rows in one task.

An approximate quantile brackets the wanted one.  Counting the values below,
inside and above the bracket tells which of the three parts holds the wanted
rank, and only the different values of that part are sorted.  The result is
exact wherever the bracket falls; a good one only keeps the part small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BRACKET = 0.002  # share of a group's rows to either side of the quantile; ten times the error of the approximate ones
ACCURACY = 5000


def exact_quantile(df: DataFrame, groups: Sequence[str], value: str, q: float,
                   alias: str = "quantile") -> DataFrame:
    """Linearly interpolated quantile ``q`` of ``value`` per group (NULL values ignored).

    For n values sorted ascending the quantile sits at 0-based position
    ``q * (n - 1)``; with an even count the median is the mean of the two
    middle values.  Returns ``groups`` plus ``alias``.  Without ``groups`` all
    rows are one group and the result is one row.
    """
    groups = list(groups)
    rows = df.filter(F.col(value).isNotNull()).select(*groups, F.col(value).alias("__v"))

    def with_group(values: DataFrame, facts: DataFrame) -> DataFrame:
        """``values`` with the one row of ``facts`` for their group; null is a group like any other."""
        if not groups:
            return values.join(F.broadcast(facts))
        facts = facts.withColumnsRenamed({g: f"__of_{g}" for g in groups})
        same = [F.col(g).eqNullSafe(F.col(f"__of_{g}")) for g in groups]
        return values.join(facts, same).drop(*[f"__of_{g}" for g in groups])

    ends = F.array(F.lit(max(q - BRACKET, 0.0)), F.lit(min(q + BRACKET, 1.0)))
    brackets = rows.groupBy(*groups).agg(F.percentile_approx("__v", ends, ACCURACY).alias("__ends"))
    part = F.when(F.col("__v") < F.col("__ends")[0], 0).when(F.col("__v") <= F.col("__ends")[1], 1).otherwise(2)
    hist = with_group(rows.groupBy(*groups, "__v").agg(F.count(F.lit(1)).alias("__c")), brackets).select(
        *groups, "__v", "__c", part.alias("__part"))
    sizes = hist.groupBy(*groups).agg(
        F.sum("__c").alias("__n"), *[F.sum(F.when(F.col("__part") < i, F.col("__c")).otherwise(0)).alias(f"__below{i}") for i in (1, 2)])
    pos = (F.col("__n") - 1) * F.lit(q)
    lo, hi = F.floor(pos), F.ceil(pos)
    first = F.when(F.col("__part") == 0, 0).when(F.col("__part") == 1, F.col("__below1")).otherwise(F.col("__below2"))
    end = F.when(F.col("__part") == 0, F.col("__below1")).when(F.col("__part") == 1, F.col("__below2")).otherwise(F.col("__n"))
    ordered = Window.partitionBy(*groups, "__part").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = with_group(hist, sizes).where((first <= hi) & (lo < end)).withColumn("__cum", first + F.sum("__c").over(ordered))

    def covers(idx: Column) -> Column:
        return (F.col("__cum") - F.col("__c") <= idx) & (idx < F.col("__cum"))

    picked = near.groupBy(*groups).agg(
        F.max(F.when(covers(lo), F.col("__v"))).alias("__lo"),
        F.max(F.when(covers(hi), F.col("__v"))).alias("__hi"),
        F.max(pos - lo).alias("__frac"),
    )
    result = F.col("__lo") + (F.col("__hi") - F.col("__lo")) * F.col("__frac")
    return picked.select(*groups, result.cast("double").alias(alias))
