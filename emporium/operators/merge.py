"""Upserts of a deduplicated source into a current snapshot (no deletes).

Parquet has no MERGE, so an upsert is expressed as joins.  Its result can be
written as a new snapshot, or only the changed rows are written and readers
merge them onto the last snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.operators.dedup import latest_per_key


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Replace matched rows whole (even with NULLs), insert the rest, delete nothing.

    ``source`` must hold at most one row per key and the same columns as the
    target.
    """
    keys = _names(keys)
    if target is None:
        return source
    source = source.select(*target.columns)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source)


def upsert_columns(target: DataFrame | None, source: DataFrame, keys: Sequence[str] | str,
                   update: Sequence[str], stamp: str | None = None,
                   now: Column | None = None) -> DataFrame:
    """As ``upsert``, but a match changes only the ``update`` columns.

    A source NULL overwrites the stored value.  Unmatched target rows keep
    every column, including ``stamp``; inserted and updated rows get ``now``
    in ``stamp``.
    """
    keys = _names(keys)
    if target is None:
        return source if stamp is None or now is None else source.withColumn(stamp, now)
    columns = target.columns
    src = source.select(*keys, *[F.col(c).alias(f"__src_{c}") for c in columns if c not in keys],
                        F.lit(True).alias("__in_src"))
    tgt = target.withColumn("__in_tgt", F.lit(True))
    joined = tgt.join(src, keys, "full_outer")
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
        elif stamp is not None and c == stamp and now is not None:
            out.append(F.when(F.col("__in_src"), now).otherwise(F.col(c)).alias(c))
        elif c in update:
            out.append(F.when(F.col("__in_src"), F.col(f"__src_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(F.col("__in_tgt"), F.col(c)).otherwise(F.col(f"__src_{c}")).alias(c))
    return joined.select(*out)


def rows_to_store(target: DataFrame, source: DataFrame, keys: Sequence[str] | str, update: Sequence[str]) -> DataFrame:
    """The rows of ``source`` as ``upsert_columns`` would leave them, without the rows it would not touch.

    A row whose key is stored keeps all stored columns but ``update``.  Only stored rows with a key in
    ``source`` take part, so a small source never shuffles the whole target.
    """
    keys = _names(keys)
    kept = [c for c in source.columns if c not in keys and c not in update]
    stored = target.join(source.select(*keys), keys, "left_semi").select(
        *keys, F.struct(*kept).alias("__stored"))
    return source.join(stored, keys, "left").select(*[
        F.when(F.col("__stored").isNotNull(), F.col("__stored")[c]).otherwise(F.col(c)).alias(c) if c in kept else F.col(c)
        for c in source.columns])


def newest_rows(snapshot: DataFrame, changes: Sequence[DataFrame], keys: Sequence[str] | str) -> DataFrame:
    """A table from its last full snapshot and the changed rows written since, oldest first.

    The changes are reduced to the newest row per key first; the snapshot is only filtered by their keys.
    """
    keys = _names(keys)
    if not changes:
        return snapshot
    columns = snapshot.columns
    numbered = [df.select(*columns).withColumn("__change", F.lit(i)) for i, df in enumerate(changes)]
    newest = numbered[0].drop("__change") if len(changes) == 1 else latest_per_key(
        reduce(DataFrame.union, numbered), keys, ["__change"], [c for c in columns if c not in keys]).select(*columns)
    return upsert(snapshot, newest, keys)
