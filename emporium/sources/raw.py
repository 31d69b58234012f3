"""Readers for raw (bronze-shaped) tables.

A raw source is anything that returns the all-text DataFrame of a feed's
table by name.  Two layouts exist: a folder of one Parquet table per feed
(``<root>/<table>.parquet``, for exports and test data) and the bronze store
written by :mod:`emporium.sources.bronze`.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from emporium.sources.contracts import FEED_BY_TABLE

RawReader = Callable[[str], DataFrame]


def parquet_folder(spark: SparkSession, root: str) -> RawReader:
    """Reader for a folder holding ``<table>.parquet`` per raw table."""

    def read(table: str) -> DataFrame:
        path = os.path.join(root, f"{table}.parquet")
        contract = FEED_BY_TABLE.get(table)
        if contract is None:
            return spark.read.parquet(path)
        # a declared schema skips the footer-reading job that schema inference needs
        return spark.read.schema(contract.bronze_schema).parquet(path)

    return read

