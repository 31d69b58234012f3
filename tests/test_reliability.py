"""Replayed batches, global ranks on many rows, files added between queries, and session time zones."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium import catalog
from emporium.operators.ranking import global_rank, previous_in_key
from emporium.sources.snapshots import SnapshotTable


@pytest.fixture(scope="module")
def many(spark):
    """100,000 rows with ties, a key that holds a third of them, and columns that the operators do not need."""
    return spark.range(100_000).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key"),
        (F.xxhash64("id") % 5000).alias("value"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))


def test_global_rank_equals_a_plain_window(many):
    ranked = global_rank(many, "value", partitions=7)
    plain = many.withColumn("rank", F.rank().over(Window.orderBy(F.desc("value"))).cast("bigint"))
    assert ranked.select(plain.columns).exceptAll(plain).isEmpty() and ranked.count() == 100_000


def test_previous_equals_a_plain_window(many):
    looked = previous_in_key(many, "key", ["value", "id"], ["id", "extra"], partitions=7)
    order = Window.partitionBy("key").orderBy("value", "id")
    plain = many.withColumns({"prev_id": F.lag("id").over(order), "prev_extra": F.lag("extra").over(order)})
    assert looked.select(plain.columns).exceptAll(plain).isEmpty() and looked.count() == 100_000


def test_a_replayed_version_builds_on_the_one_below(spark, scratch):
    schema = spark.createDataFrame([], "n long").schema
    table = SnapshotTable(spark, scratch, schema)
    for version in (1, 2, 2):  # the last micro-batch comes twice
        added = spark.createDataFrame([(version,)], schema)
        table.publish(table.before(version).union(added), version)
    assert sorted(r["n"] for r in table.read().collect()) == [1, 2]


def test_new_files_are_seen(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001", "raw_payments.parquet")
    folder = tmp_path / "raw_payments.parquet"
    folder.mkdir()
    shutil.copy(source, folder / "a.parquet")
    before = catalog.silver_payments(spark, str(tmp_path))
    first = before.agg(F.count("*"), F.max("processed_at")).first()
    extra = spark.read.parquet(source).limit(1).withColumn("order_id", F.lit("f" * 32)).withColumn(
        "payment_sequential", F.lit("1"))
    extra.coalesce(1).write.mode("append").parquet(str(folder))
    second = catalog.silver_payments(spark, str(tmp_path)).agg(F.count("*"), F.max("processed_at")).first()
    assert second[0] == first[0] + 1 and second[1] > first[1]


@pytest.mark.parametrize("name", ["fulfillment_funnel", "review_response_time", "order_arrival_lag", "data_freshness"])
def test_time_spans_do_not_depend_on_the_session_zone(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    rows = {}
    for zone in ("America/New_York", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows[zone] = sorted(map(str, getattr(catalog, name)(spark, folder).collect()))
    assert rows["UTC"] == rows["America/New_York"]
