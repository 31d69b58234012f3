"""Helpers that compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

from emporium.plans.model import Marketplace

RAW_TABLES = ("raw_geolocation", "raw_customers", "raw_sellers", "raw_translation", "raw_products",
              "raw_orders", "raw_order_items", "raw_payments", "raw_reviews")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_with_items(spark, folder: str) -> duckdb.DuckDBPyConnection:
    """As ``duck_for``, with the library's own silver order items, which hand-made rows test."""
    con = duck_for(folder)
    con.register("silver_order_items", Marketplace(spark, folder).order_items.toArrow())
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(records, digits: int) -> list[tuple]:
    out = [tuple(_norm(x, digits) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, con, sql: str, digits: int = 6, drop: tuple[str, ...] = ()) -> None:
    """Assert a Spark DataFrame and a DuckDB query return the same rows, in any order."""
    cols = [c for c in spark_df.columns if c not in drop]
    got = rows_of([tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()], digits)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want_raw = rel.fetchall()
    want = rows_of([tuple(r[names.index(c)] for c in cols) for r in want_raw], digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n duckdb {w}"
