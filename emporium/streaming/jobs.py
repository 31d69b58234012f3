"""Structured Streaming jobs over raw feeds and the bronze store.

Every job keeps a checkpoint folder, so a restart resumes after the last
committed micro-batch, and publishes results through ``foreachBatch`` into
versioned tables numbered by the batch id, so a replayed batch rewrites the
same version with the same content.  Jobs run with the ``availableNow``
trigger: they process what has arrived, then stop until the next trigger.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions import normalize_id, try_timestamp
from emporium.operators import union_all, upsert
from emporium.operators.merge import rows_to_store
from emporium.plans import incremental as I
from emporium.plans import quality as Q
from emporium.plans import silver as S
from emporium.plans.batch import COMPACT_AFTER, SilverStore
from emporium.session import utc_now
from emporium.sources.bronze import MARKER_SCHEMA, BronzeStore
from emporium.sources.contracts import FEED_BY_TABLE, FeedContract
from emporium.sources.csv_feeds import read_header, read_raw_csv
from emporium.sources.snapshots import SnapshotTable


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _raw_stream(spark: SparkSession, path: str, table: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(FEED_BY_TABLE[table].bronze_schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


# ------------------------------------------------------- order status

def stream_order_status(spark: SparkSession, source: str, checkpoint: str, table_root: str,
                        max_files: int | None = None) -> SnapshotTable:
    """Keep the current state of every order from raw order rows arriving as files.

    Within a load date the silver winner is chosen; across load dates an order
    keeps its first load's columns and takes status and delivery time from its
    latest load.  The stateful aggregation keeps that fold per order in the
    checkpointed state store; each micro-batch upserts the changed orders into
    the current-state table.
    """
    raw = _raw_stream(spark, source, "raw_orders", max_files)
    folded = I.order_fold(raw)
    table = SnapshotTable(spark, table_root, _fold_schema(spark))

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = table.before(batch_id + 1)
        merged = upsert(current, batch.select(*current.columns), ["order_id"])
        table.publish(merged, batch_id + 1)

    _run(folded.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return table


def _fold_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], FEED_BY_TABLE["raw_orders"].bronze_schema)
    return I.order_fold(empty).schema


ORDER_STATUS_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                        "order_delivered_customer_date", "order_estimated_delivery_date")


def order_status_view(table: SnapshotTable) -> DataFrame:
    """Current order state from the folded table."""
    return I.orders_from_fold(table.read(), columns=ORDER_STATUS_COLUMNS)


# ---------------------------------------------------- hourly purchases

def _purchase_pairs(raw: DataFrame) -> DataFrame:
    rows = raw.filter(F.col("order_id").isNotNull()).select(
        normalize_id("order_id").alias("order_id"),
        try_timestamp("order_purchase_timestamp").alias("purchase"))
    return rows.filter(F.col("purchase").isNotNull())


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType(), True),
    T.StructField("window_end", T.TimestampNTZType(), True),
    T.StructField("orders", T.LongType(), True),
])


def stream_hourly_purchases(spark: SparkSession, source: str, checkpoint: str, table_root: str,
                            max_files: int | None = None) -> SnapshotTable:
    """Orders per purchase hour; each (order, purchase time) pair counts once however late it arrives.

    Deduplication keeps every pair seen in the state store (no lateness
    limit), then hourly windows are counted; each micro-batch republishes the
    complete, small hourly table.
    """
    pairs = _purchase_pairs(_raw_stream(spark, source, "raw_orders", max_files)).dropDuplicates(
        ["order_id", "purchase"])
    counts = pairs.groupBy(F.window("purchase", "1 hour")).agg(F.count(F.lit(1)).alias("orders"))
    out = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                        "orders")
    table = SnapshotTable(spark, table_root, HOURLY_SCHEMA)
    _run(out.writeStream.outputMode("complete").foreachBatch(lambda b, i: table.publish(b, i + 1)), checkpoint)
    return table


def stream_watermarked_purchases(spark: SparkSession, source: str, checkpoint: str, table_root: str,
                                 lateness: str = "48 hours", max_files: int | None = None) -> SnapshotTable:
    """Hourly purchase counts with a lateness limit on purchase time.

    Rows whose purchase time is older than the watermark (the latest purchase
    seen minus ``lateness``) are dropped, pairs are deduplicated within the
    watermark, and an hour is emitted once, when the watermark passes its
    end; state for closed hours is freed.  Emitted hours are appended to the
    result table.
    """
    pairs = _purchase_pairs(_raw_stream(spark, source, "raw_orders", max_files))
    # watermarks need a zoned timestamp; the session runs in UTC, so the cast is exact
    pairs = pairs.withColumn("purchase", F.col("purchase").cast("timestamp"))
    pairs = pairs.withWatermark("purchase", lateness).dropDuplicatesWithinWatermark(["order_id", "purchase"])
    counts = pairs.groupBy(F.window("purchase", "1 hour")).agg(F.count(F.lit(1)).alias("orders"))
    out = counts.select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                        F.col("window.end").cast("timestamp_ntz").alias("window_end"), "orders")
    table = SnapshotTable(spark, table_root, HOURLY_SCHEMA)

    def append(batch: DataFrame, batch_id: int) -> None:
        previous = table.before(batch_id + 1)
        table.publish(previous.unionByName(batch.select(*previous.columns)), batch_id + 1)

    _run(out.writeStream.outputMode("append").foreachBatch(append), checkpoint)
    return table


# ------------------------------------------------------------ dq counts

DQ_COUNT_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType(), True),
    T.StructField("rule_id", T.LongType(), True),
    T.StructField("records_affected_count", T.LongType(), True),
])


def stream_dq_counts(spark: SparkSession, sources: dict[str, str], checkpoint: str, table_root: str,
                     max_files: int | None = None) -> SnapshotTable:
    """The eleven inbound audit counts per load date, kept current as raw rows stream in.

    Each raw row becomes one (load date, rule, 0 or 1) entry per rule, so every
    load date carries all eleven rules; the union of the eight feed streams is
    summed per load date and rule.
    """
    rules = Q.inbound_rules()
    all_ids = sorted(r.rule_id for rs in rules.values() for r in rs)
    flagged = []
    for table, table_rules in rules.items():
        raw = _raw_stream(spark, sources[table], table, max_files)
        own = {r.rule_id: r.predicate for r in table_rules}
        entries = F.array(*[F.struct(F.lit(i).cast("bigint").alias("rule_id"),
                                     (F.coalesce(own[i], F.lit(False)).cast("bigint") if i in own
                                      else F.lit(0).cast("bigint")).alias("hit"))
                            for i in all_ids])
        flagged.append(raw.select(F.to_date("loaded_at").alias("load_date"), F.inline(entries)))
    counts = union_all(flagged).groupBy("load_date", "rule_id").agg(
        F.sum("hit").cast("bigint").alias("records_affected_count"))
    table = SnapshotTable(spark, table_root, DQ_COUNT_SCHEMA)
    _run(counts.writeStream.outputMode("complete").foreachBatch(lambda b, i: table.publish(b, i + 1)),
         checkpoint)
    return table


# --------------------------------------------------------- bronze load

LANDED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("feed", T.StringType(), True),
    T.StructField("rows_loaded", T.LongType(), True),
])


def stream_bronze_load(spark: SparkSession, landing_dir: str, bronze: BronzeStore, contract: FeedContract,
                       checkpoint: str, max_files: int | None = None,
                       clock: Callable[[], object] = utc_now) -> None:
    """Land feed CSV files as they arrive, each file exactly once.

    The file stream lists new files (their contents are not read by the
    stream); each micro-batch reads its files with the feed contract and
    appends them to bronze as the store's next batch.  The batch's marker names
    the stream and micro-batch, so a replay finds what is already published.
    """
    listing = T.StructType([
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ])
    reader = spark.readStream.format("binaryFile").schema(listing).option("pathGlobFilter", "*.csv")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(landing_dir).select("path")

    def land(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r["path"] for r in batch.collect())
        if not paths:
            return
        note = f"{checkpoint} micro-batch {batch_id}"
        if not bronze.markers().where(F.col("note") == note).isEmpty():
            return
        now = clock()
        bid = bronze.next_batch_id()
        try:
            # common case: every file shares the first file's header, which Spark checks per file
            df = read_raw_csv(spark, paths, contract, now, header=read_header(spark, paths[0]), check_headers=True)
            rows = bronze.write_table(contract.table, df, bid)
        except Exception as err:
            if "CSV header does not conform" not in str(err) and "CSV_HEADER" not in str(err):
                raise
            by_header: dict[tuple, list[str]] = {}
            for p in paths:
                by_header.setdefault(tuple(read_header(spark, p)), []).append(p)
            frames = [read_raw_csv(spark, ps, contract, now, header=list(h)) for h, ps in by_header.items()]
            rows = bronze.write_table(contract.table, union_all(frames), bid)
        bronze.commit(bid, now, {contract.feed: rows}, note=note)

    _run(files.writeStream.foreachBatch(land), checkpoint)


def landed_files(bronze: BronzeStore, contract: FeedContract) -> DataFrame:
    """One row per landed file with its feed and row count."""
    return bronze.read(contract.table).groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_loaded")).select(
        "source_file", F.lit(contract.feed).alias("feed"), "rows_loaded")


# --------------------------------------------------------------- silver

def apply_loads(spark: SparkSession, bronze: BronzeStore, store: SilverStore, batch_ids: list[int],
                now=None, load_times: dict[int, object] | None = None) -> dict | None:
    """Apply bronze batches to silver as consecutive per-load runs, published as one silver run.

    Whole-row entities take the winner of each key's latest load (load time
    leads their ordering); geolocation takes each zip's latest load centroid;
    orders keep first-load columns and take status and delivery time from the
    latest load.  Loads up to the published position, the same one that the
    silver batch reads and writes, are skipped, so no load is applied twice.  Twelve ledger rows are appended
    per applied load.  ``load_times`` maps batch ids to their load times when
    the caller already has the markers.
    """
    now = now or utc_now()
    latest = store.latest()
    position = None if latest is None else latest["position"]
    if load_times is None:
        load_times = {r["batch_id"]: r["loaded_at"] for r in
                      bronze.markers().where(F.col("batch_id").isin(list(batch_ids))).collect()}
    todo = sorted(b for b in batch_ids if position is None or load_times[b] > position)
    if not todo:
        return None
    run_id = 1 if latest is None else latest["run_id"] + 1
    raw = bronze.reader(todo)
    known = [b for b in bronze.committed_batches() if b <= todo[-1]]
    translation = bronze.reader(known)("raw_translation")

    def numbered(table: str) -> DataFrame:
        return bronze.read(table, todo)

    tables = S.build_silver(raw, now, translation=translation)
    tables["geolocation"] = S.enforce_widths(I.geolocation_by_load(numbered("raw_geolocation"), now, "batch_id"), "geolocation")
    tables["orders"] = S.enforce_widths(I.orders_from_fold(I.order_fold(numbered("raw_orders"), "batch_id"), now), "orders")
    if latest is not None:
        tables["orders"] = rows_to_store(store.table("orders", latest), tables["orders"], ["order_id"],
                                         (*S.ORDER_UPDATE_COLUMNS, "processed_at"))
    paths = store.write_tables(tables, latest, run_id, COMPACT_AFTER)
    orphans = Q.dq_orphan_items(store.merged("order_items", paths["order_items"]), store.merged("products", paths["products"]))
    per_load = Q.dq_rule_counts_by(numbered, "batch_id")
    ledger = Q.dq_audit_rows_by(per_load, orphans, "batch_id", todo, run_id, now)
    ledger.write.mode("overwrite").parquet(os.path.join(store.root, "audit_log", f"run_id={run_id}"))
    store.commit(run_id, max(load_times[b] for b in todo), paths, now)
    return {"run_id": run_id, "batches": todo}


def stream_silver(spark: SparkSession, bronze: BronzeStore, store: SilverStore, checkpoint: str,
                  max_files: int | None = None) -> None:
    """Refresh silver from bronze as loads are published, then stop.

    The stream reads the bronze commit markers (one file per load); each
    micro-batch applies its new loads with ``apply_loads``.
    """
    reader = spark.readStream.schema(T.StructType(MARKER_SCHEMA.fields))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    markers = reader.json(bronze.commits_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        loads = {r["batch_id"]: r["loaded_at"] for r in batch.select("batch_id", "loaded_at").collect()}
        apply_loads(spark, bronze, store, sorted(loads), load_times=loads)

    _run(markers.writeStream.foreachBatch(apply), checkpoint)
