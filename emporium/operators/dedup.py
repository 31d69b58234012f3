"""Keep one row per key, chosen by an ordering, as a partial aggregation.

The winner is found with ``max`` (or ``min``) over a struct whose leading
fields are the ordering columns.  Unlike a ``row_number`` window, an
aggregation combines rows map-side before the shuffle, so a key holding a
large share of all rows never lands whole in one task.  Struct comparison
puts NULL below any value, so under ``max`` a NULL ordering value loses
(descending, NULLs last).  When the ordering covers every payload column,
ties can only occur between identical rows and the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the greatest by ``order``, every column descending, NULLs last.

    ``columns`` are the payload columns to return besides the keys (default:
    all other columns).  Output columns are keys followed by ``columns``.
    """
    keys = _names(keys)
    columns = [c for c in df.columns if c not in keys] if columns is None else list(columns)
    fields = [F.col(c).alias(f"__order{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in columns]
    winners = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("__winner"))
    return winners.select(*keys, *[F.col("__winner").getField(c).alias(c) for c in columns])


def earliest_per_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str],
                     columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the smallest by ``order``, every column ascending, NULLs last."""
    keys = _names(keys)
    columns = [c for c in df.columns if c not in keys] if columns is None else list(columns)
    fields = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"__null{i}"))
        fields.append(F.col(c).alias(f"__order{i}"))
    fields += [F.col(c).alias(c) for c in columns]
    winners = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("__winner"))
    return winners.select(*keys, *[F.col("__winner").getField(c).alias(c) for c in columns])


def silver_dedup(df: DataFrame, keys: Sequence[str] | str, leading: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """Deduplicate the way every silver model does.

    After the model's own leading ordering (load time, event time), remaining
    ties go to the greatest payload columns in schema order, all descending,
    NULLs last, so verbatim repeats collapse and the winner never depends on
    partitioning.
    """
    keys = _names(keys)
    payload = [c for c in columns if c not in keys]
    winners = latest_per_key(df, keys, list(leading) + payload, payload)
    return winners.select(*[c for c in columns if c in keys or c in payload], *[k for k in keys if k not in columns])
