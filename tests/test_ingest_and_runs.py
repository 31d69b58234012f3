"""CSV validation and loading, all-or-nothing silver runs, restarts and per-load folds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from emporium.plans import incremental as I
from emporium.plans import silver as S
from emporium.sources.contracts import FEEDS
from emporium.sources.csv_feeds import check_feed_files, read_raw_csv


def write_feeds(folder, rows_per_feed=None, header_override=None, skip=(), empty=()):
    """Write one small CSV per feed: a header and made-up rows for the test."""
    os.makedirs(folder, exist_ok=True)
    rows_per_feed = rows_per_feed or {}
    for c in FEEDS:
        path = os.path.join(folder, c.file_name)
        if c.feed in skip:
            continue
        if c.feed in empty:
            open(path, "wb").close()
            continue
        header = (header_override or {}).get(c.feed, ",".join(c.columns))
        body = rows_per_feed.get(c.feed, [",".join(f"{c.feed}{i}" for i in range(len(c.columns)))])
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(header + "\n" + "".join(line + "\n" for line in body))


def test_validation_statuses(spark, scratch):
    folder = os.path.join(scratch, "landing")
    write_feeds(folder, skip=("translation",), empty=("sellers",),
                header_override={"payments": "order_id,payment_sequential,payment_type,payment_installments,amount",
                                 "orders": "\ufeff ORDER_ID ,customer_id,order_status,order_purchase_timestamp,"
                                           "order_approved_at,order_delivered_carrier_date,"
                                           "order_delivered_customer_date,order_estimated_delivery_date"})
    status = {c.feed: c for c in check_feed_files(spark, folder)}
    assert status["translation"].status == "missing"
    assert status["sellers"].status == "empty"
    assert status["payments"].status == "header_drift"
    assert status["payments"].missing_columns == ("payment_value",)
    assert status["payments"].unexpected_columns == ("amount",)
    assert status["orders"].status == "ok"


def test_read_raw_csv_binds_by_name_and_nulls_tokens(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    path = os.path.join(scratch, "reviews.csv")
    # made-up review texts for the test, with quotes, a line break and padding
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\ufeffORDER_ID,review_id,REVIEW_SCORE,review_comment_title,review_comment_message,"
                 "review_creation_date,review_answer_timestamp\n")
        fh.write('o1,r1,5,NA,"said ""fine"", then\nchanged it",2018-01-06 00:00:00,\n')
        fh.write('o2,r2,  4 ,,null,bad,N/A\n')
    contract = {c.feed: c for c in FEEDS}["reviews"]
    rows = read_raw_csv(spark, path, contract, dt.datetime(2018, 1, 1)).collect()
    assert len(rows) == 2
    r1, r2 = sorted(rows, key=lambda r: r["review_id"])
    assert r1["order_id"] == "o1" and r1["review_comment_title"] is None
    assert r1["review_comment_message"] == 'said "fine", then\nchanged it'
    assert r2["review_score"] == "  4 " and r2["review_comment_message"] is None
    assert r2["review_answer_timestamp"] is None and r1["source_file"] == "reviews.csv"


def test_quoted_line_break_in_a_city(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    contract = next(c for c in FEEDS if c.feed == "sellers")
    path = os.path.join(scratch, "sellers_with_break.csv")
    with open(path, "w", newline="") as f:
        f.write(",".join(contract.columns) + '\ns1,01000,"sao\npaulo ""sp""",SP\ns2,01001,santos,SP\n')
    rows = read_raw_csv(spark, path, contract, dt.datetime(2018, 1, 1)).orderBy("seller_id").collect()
    assert [(r["seller_id"], r["seller_city"]) for r in rows] == [("s1", 'sao\npaulo "sp"'), ("s2", "santos")]


@pytest.mark.parametrize("piece", [7, 40, 1000])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_file_with_line_breaks_is_read_in_pieces(spark, scratch, piece, end):
    os.makedirs(scratch, exist_ok=True)
    contract = next(c for c in FEEDS if c.feed == "sellers")
    path = os.path.join(scratch, "sellers.csv")
    # made-up cities for the test, with line breaks, quotes, commas and padding
    cities = ["são\npaulo", 'a "b"\r\n\n"c"', " x ", "", "one,\n" * 30 + '"', "\n", "NA", "rio", '5"', "\U0001f600\r"] * 3
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write("\ufeff" + ",".join(c.upper() for c in reversed(contract.columns)) + end)
        for i, city in enumerate(cities):
            f.write(f'SP,"{city.replace(chr(34), chr(34) * 2)}",0{i},s{i}{end}')
    read = read_raw_csv(spark, path, contract, dt.datetime(2018, 1, 1), piece_bytes=piece)
    assert piece == 1000 or read.rdd.getNumPartitions() > 10
    assert {r["seller_id"]: (r["seller_zip_code_prefix"], r["seller_city"], r["seller_state"], r["source_file"]) for r in read.collect()} == {
        f"s{i}": (f"0{i}", None if city in ("", "NA") else city, "SP", "sellers.csv") for i, city in enumerate(cities)}
    assert read.count() == len(cities)


def _orders_rows(lines):
    return [",".join("" if v is None else v for v in line) for line in lines]


def test_per_load_fold_equals_runs_one_by_one(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "raw_orders.parquet"))
    days = sorted({r[0] for r in raw.select(F.to_date("loaded_at")).distinct().collect()})[:12]
    sample = raw.filter(F.to_date("loaded_at").isin(days))
    current = None
    for d in days:
        current = S.silver_orders(sample.filter(F.to_date("loaded_at") == d), current, dt.datetime(2020, 1, 1))
    sequential = {r["order_id"]: tuple(r) for r in current.drop("processed_at").collect()}
    folded = {r["order_id"]: tuple(r) for r in I.orders_by_load(sample).collect()}
    assert folded == sequential
