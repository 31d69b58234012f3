"""A global rank computed without sending every row to one task.

Rows are range-partitioned on the ranking value, so equal values share a
partition and every row of an earlier partition ranks strictly ahead.  Each
partition ranks its own rows; adding the number of rows in earlier
partitions gives the global rank.  Only one count per partition is
combined globally, a table whose size is the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import shared_dir


def _numbered(ranged: DataFrame) -> DataFrame:
    """The range-partitioned rows with their partition's number, written to the checkpoint folder.

    Range bounds come from a sample, so a second plan over the same rows may
    cut them elsewhere.  Everything that is computed per partition therefore
    reads this one copy.
    """
    shared_dir(ranged.sparkSession)
    return ranged.withColumn("__pid", F.spark_partition_id()).checkpoint()


def global_rank(df: DataFrame, value: str, descending: bool = True, alias: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """``rank()`` over the whole frame by ``value`` (NULLs last), as a distributed computation."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.desc_nulls_last(value) if descending else F.asc_nulls_last(value)
    ranged = _numbered(df.repartitionByRange(n, order))
    sizes = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    local = ranged.withColumn("__local", F.rank().over(Window.partitionBy("__pid").orderBy(order)))
    # ``offsets`` has one row per partition, a size fixed by ``n``
    joined = local.join(F.broadcast(offsets), "__pid", "inner")
    return joined.withColumn(alias, (F.col("__offset") + F.col("__local")).cast("bigint")).drop(
        "__pid", "__local", "__offset")


def previous_in_key(df: DataFrame, key: str, order: list[str], carry: list[str],
                    prefix: str = "prev_", partitions: int | None = None) -> DataFrame:
    """Attach to each row the ``carry`` columns of the row before it in its key, by ``order``.

    Equivalent to ``lag`` over ``Window.partitionBy(key).orderBy(*order)``, but
    a key holding a large share of the rows is split: rows are range-partitioned
    on (key, order), each partition looks back within itself, and the first
    row of a partition takes its predecessor from the last row of the nearest
    earlier non-empty partition when the key continues there.  Only one
    first/last pair per partition is combined globally.  ``order`` must make
    rows unique within a key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(key).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in order]
    ranged = _numbered(df.repartitionByRange(n, *sort))
    within = Window.partitionBy("__pid", key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    looked = ranged.select("*", *[F.lag(c).over(within).alias(f"{prefix}{c}") for c in carry],
                           F.row_number().over(within).alias("__pos"))
    edge_fields = [F.col(key).isNull().alias("__knull"), F.col(key).alias("__k")]
    for i, c in enumerate(order):
        edge_fields += [F.col(c).isNull().alias(f"__onull{i}"), F.col(c).alias(f"__o{i}")]
    edge_fields += [F.col(c).alias(f"__v_{c}") for c in carry]
    edges = ranged.groupBy("__pid").agg(F.min(F.struct(*edge_fields)).alias("__first"),
                                        F.max(F.struct(*edge_fields)).alias("__last"))
    earlier = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    handoff = edges.select(
        "__pid",
        F.col("__first")["__k"].alias("__first_key"),
        F.last("__last", ignorenulls=True).over(earlier).alias("__before"),
    )
    # ``handoff`` has one row per partition, a size fixed by ``n``
    joined = looked.join(F.broadcast(handoff), "__pid", "left")
    continues = ((F.col("__pos") == 1) & F.col("__before").isNotNull()
                 & F.col(key).eqNullSafe(F.col("__first_key")) & F.col(key).eqNullSafe(F.col("__before")["__k"]))
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(continues, F.col("__before")[f"__v_{c}"]).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
          for c in carry],
    )
    return out
