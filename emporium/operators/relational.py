"""Generic joins, audit counts, aggregates and set helpers."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import UNKNOWN_KEY


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


# ----------------------------------------------------------------- joins

def lookup_key(df: DataFrame, dim: DataFrame, on: str, key: str, dim_on: str | None = None,
               default: str = UNKNOWN_KEY) -> DataFrame:
    """Left join a dimension's key by a natural key; a miss gets ``default``.

    ``dim`` must hold one row per natural key so the fact grain is kept.
    """
    dim_on = dim_on or on
    right = dim.select(F.col(dim_on).alias(f"__lk_{on}"), F.col(key).alias(f"__lk_{key}"))
    joined = df.join(right, df[on] == right[f"__lk_{on}"], "left")
    return joined.drop(f"__lk_{on}").withColumn(key, F.coalesce(F.col(f"__lk_{key}"), F.lit(default))).drop(f"__lk_{key}")


def find_orphans(child: DataFrame, parent: DataFrame, on: str, parent_on: str | None = None) -> DataFrame:
    """Child rows with no parent, including those whose foreign key is NULL."""
    parent_on = parent_on or on
    keys = parent.select(F.col(parent_on).alias("__parent_key"))
    return child.join(keys, child[on] == keys["__parent_key"], "left_anti")


# ------------------------------------------------------------ aggregates

@dataclass(frozen=True)
class Rule:
    """One audit rule: a numbered predicate over the rows of one source."""

    rule_id: int
    category: str
    entity: str
    predicate: Column
    description: str = ""


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows where each rule's predicate is true, one output row per rule, zeros included.

    All rules over one frame are counted in a single pass.
    """
    counts = df.agg(*[F.count_if(F.coalesce(r.predicate, F.lit(False))).alias(f"__rule{r.rule_id}") for r in rules])
    rows = F.array(*[
        F.struct(
            F.lit(r.rule_id).cast("bigint").alias("rule_id"),
            F.lit(r.category).alias("metric_category"),
            F.lit(r.entity).alias("source_entity"),
            F.col(f"__rule{r.rule_id}").cast("bigint").alias("records_affected_count"),
        )
        for r in rules
    ])
    return counts.select(F.inline(rows))


def centroid(df: DataFrame, key: str, lat: str, lng: str) -> DataFrame:
    """Arithmetic mean of coordinates per key; repeated points all count."""
    return df.groupBy(key).agg(F.avg(lat).alias(lat), F.avg(lng).alias(lng))


def max_label(df: DataFrame, key: str | Column, cols: Sequence[str]) -> DataFrame:
    """Greatest value of each column per group, each column chosen on its own."""
    return df.groupBy(key).agg(*[F.max(c).alias(c) for c in cols])


# ----------------------------------------------------------- set helpers

def with_unknown_member(dim: DataFrame, values: dict) -> DataFrame:
    """Append one constant fallback row, cast to the dimension's column types."""
    spark = dim.sparkSession
    row = spark.range(1).select(*[
        F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in dim.schema.fields
    ])
    return dim.unionByName(row)


def generate_days(spark: SparkSession, start: str | _dt.date, n: int) -> DataFrame:
    """``n`` consecutive dates from ``start`` as column ``full_date``."""
    start_text = start.isoformat() if isinstance(start, _dt.date) else str(start)
    return spark.range(n).select(
        F.date_add(F.lit(start_text).cast("date"), F.col("id").cast("int")).alias("full_date")
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """``unionByName`` over a list of frames with equal columns."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
