"""Feed CSV files: contract checks and parsing into all-text rows.

Checks run before any data is read: the file must exist and be non-empty,
and its header names, trimmed and lower-cased, must equal the contract as a
set (order, case, padding and a byte-order mark do not matter).  Parsing reads
every field as text, binds columns by the file's own header, turns empty
fields and NA tokens into NULL and fails on a row with too many or too few
fields.
"""

from __future__ import annotations

import csv
import io
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions import as_timestamp
from emporium.operators import union_all
from emporium.sources.contracts import FEEDS, NA_TOKENS, FeedContract


# Files over this size that hold quoted line breaks are read in pieces of at most this size.
PIECE_BYTES = 64 << 20
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\n][^,\n]*+|)'
_RECORD = re.compile(rf"{_FIELD}(?:,{_FIELD})*+")
_CSV_OPTIONS = {"escape": '"', "quote": '"', "mode": "FAILFAST", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


class FeedValidationError(RuntimeError):
    """A contracted feed file is missing, empty or has a drifted header."""


@dataclass(frozen=True)
class FeedCheck:
    feed: str
    file_name: str
    status: str
    missing_columns: tuple[str, ...] = ()
    unexpected_columns: tuple[str, ...] = ()


FEED_CHECK_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("missing_columns", T.ArrayType(T.StringType(), False), False),
    T.StructField("unexpected_columns", T.ArrayType(T.StringType(), False), False),
])


def normalize_header_name(name: str) -> str:
    """Header name as bound to the contract: no byte-order mark, trimmed, lower-case."""
    return name.replace("\ufeff", "").strip().lower()


def parse_header_line(line: str) -> list[str]:
    """Column names of a CSV header line (quoted names allowed)."""
    return next(csv.reader(io.StringIO(line.lstrip("\ufeff"))), [])


def list_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Base name to size in bytes of every file directly in ``folder`` (contents are not read).

    Uses the Hadoop file system of the session, so it works for any storage
    Spark reads, and, unlike a ``binaryFile`` scan, it also lists empty files.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    return {st.getPath().getName(): int(st.getLen()) for st in fs.listStatus(path) if st.isFile()}


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Normalised header names of one CSV file; reads only its first line."""
    first = spark.read.text(path).first()
    return [normalize_header_name(n) for n in parse_header_line(first["value"] if first else "")]


def check_feed_files(spark: SparkSession, folder: str, contracts: Sequence[FeedContract] = FEEDS,
                     file_names: dict[str, str] | None = None) -> list[FeedCheck]:
    """Status of each contracted file: 'missing', 'empty', 'header_drift' or 'ok'."""
    file_names = file_names or {}
    present = list_files(spark, folder)
    checks = []
    for contract in contracts:
        name = file_names.get(contract.feed, contract.file_name)
        if name not in present:
            checks.append(FeedCheck(contract.feed, name, "missing"))
            continue
        if present[name] == 0:
            checks.append(FeedCheck(contract.feed, name, "empty"))
            continue
        header = set(read_header(spark, os.path.join(folder, name)))
        expected = set(contract.columns)
        if header != expected:
            checks.append(FeedCheck(contract.feed, name, "header_drift",
                                    tuple(sorted(expected - header)), tuple(sorted(header - expected))))
        else:
            checks.append(FeedCheck(contract.feed, name, "ok"))
    return checks


def validate_feed_files(spark: SparkSession, folder: str, contracts: Sequence[FeedContract] = FEEDS,
                        file_names: dict[str, str] | None = None) -> DataFrame:
    """One row per contracted feed with its status and any header drift."""
    rows = [(c.feed, c.file_name, c.status, list(c.missing_columns), list(c.unexpected_columns))
            for c in check_feed_files(spark, folder, contracts, file_names)]
    return spark.createDataFrame(rows, FEED_CHECK_SCHEMA)


def require_valid(checks: Sequence[FeedCheck]) -> None:
    """Raise unless every file passed its checks."""
    bad = [c for c in checks if c.status != "ok"]
    if bad:
        detail = "; ".join(f"{c.feed} ({c.file_name}): {c.status}"
                           + (f" missing={list(c.missing_columns)} unexpected={list(c.unexpected_columns)}"
                              if c.status == "header_drift" else "") for c in bad)
        raise FeedValidationError(f"feed files failed validation: {detail}")


def null_na_tokens(c: str, tokens: Sequence[str] = NA_TOKENS):
    """The field as text, NULL when empty or exactly an NA token."""
    col = F.col(c)
    return F.when((col == "") | col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def has_quoted_line_breaks(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Whether some line has an odd number of quotes, so that a quoted field goes on in the next line."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(list(paths)).where(quotes % 2 == 1).isEmpty()


def file_size(spark: SparkSession, path: str) -> int:
    """Size of a file in bytes, in any storage Spark reads."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return int(file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(file).getLen())


def csv_records(spark: SparkSession, path: str, piece_bytes: int = PIECE_BYTES) -> RDD[str]:
    """The records after the header of one CSV file whose quoted fields may hold line breaks, read in pieces.

    A line break ends a record if the number of quotes before it is even, so
    the quotes of every piece are counted first.  A record that goes on in the
    next piece is completed with that piece's first lines.
    """
    lines = spark.sparkContext.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text", conf={"textinputformat.record.delimiter": "\n",
                                           "mapreduce.input.fileinputformat.split.maxsize": str(piece_bytes)}).values()
    inside = [False]  # whether a piece starts within a quoted field
    for quotes in lines.mapPartitions(lambda ls: [sum(line.count('"') for line in ls)]).collect():
        inside.append(inside[-1] ^ (quotes % 2 == 1))

    def first_lines(piece: int, ls: Iterable[str]) -> Iterator[tuple[list[str], bool]]:
        """The lines of a piece that belong to an earlier record, and whether that record ends there."""
        found, closed = [], not inside[piece]
        while not closed and (line := next(ls, None)) is not None:
            found.append(line)
            closed = line.count('"') % 2 == 1
        yield found, closed

    rest: list[list[str]] = [[]]  # from the last piece to the first: what completes the last record of a piece
    for found, closed in reversed(lines.mapPartitionsWithIndex(first_lines).collect()):
        rest.append(found if closed else found + rest[-1])
    rest = rest[-2::-1]

    def records(piece: int, ls: Iterable[str]) -> Iterator[str]:
        held, skip, within = [], inside[piece], False
        if piece == 0:
            next(ls, None)
        for line in chain(ls, rest[piece]):
            odd = line.count('"') % 2 == 1
            if skip:
                skip = not odd
                continue
            held.append(line)
            within ^= odd
            if not within:
                record = "\n".join(held).removesuffix("\r")
                if len(held) > 1 and not _RECORD.fullmatch(record):
                    raise ValueError(f"{path} has a quote inside an unquoted field, so its records cannot be told apart")
                yield record
                held = []
        if held:
            raise ValueError(f"{path} ends within a quoted field")

    return lines.mapPartitionsWithIndex(records)


def read_raw_csv(spark: SparkSession, paths: str | Sequence[str], contract: FeedContract, loaded_at,
                 header: Sequence[str] | None = None, tokens: Sequence[str] = NA_TOKENS,
                 check_headers: bool = False, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Read feed CSV files as all-text rows in contract column order, with lineage.

    Columns bind by the files' own header (``header``: normalised names in file
    order, read from the first file when not given); every file of one call
    must share that header.  A row with too many or too few fields makes the
    read fail.  ``loaded_at`` is one constant per load and ``source_file`` the
    file's base name.  Quoted fields may hold line breaks in any feed; large
    files are split among tasks with and without them.  With ``check_headers`` Spark verifies, file by file
    while reading, that each header equals ``header`` in order (ignoring case).
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    broken = has_quoted_line_breaks(spark, paths)
    large = [p for p in paths if broken and file_size(spark, p) > piece_bytes]
    small = [p for p in paths if p not in large]
    frames = [_read_records(spark, p, contract, loaded_at, read_header(spark, p), tokens, piece_bytes) for p in large]
    if not small:
        return union_all(frames)
    names = list(header) if header is not None else read_header(spark, paths[0])
    fields = names if check_headers else [f"__c{i}" for i in range(len(names))]
    schema = T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
    df = (
        spark.read.schema(schema)
        .options(header=True, multiLine=broken, enforceSchema=not check_headers, **_CSV_OPTIONS)
        .csv(small)
    )
    return union_all([_bound(df, dict(zip(names, fields)), contract, loaded_at, F.col("_metadata.file_name"), tokens), *frames])


def _read_records(spark: SparkSession, path: str, contract: FeedContract, loaded_at, names: Sequence[str],
                  tokens: Sequence[str], piece_bytes: int) -> DataFrame:
    """One large file with quoted line breaks, as ``read_raw_csv`` returns it."""
    fields = [f"__c{i}" for i in range(len(names))]
    schema = T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
    df = spark.read.schema(schema).options(multiLine=True, lineSep="\n", **_CSV_OPTIONS).csv(csv_records(spark, path, piece_bytes))
    return _bound(df, dict(zip(names, fields)), contract, loaded_at, F.lit(os.path.basename(path)), tokens)


def _bound(df: DataFrame, field_of: dict[str, str], contract: FeedContract, loaded_at, source_file: Column,
           tokens: Sequence[str]) -> DataFrame:
    return df.select(
        *[null_na_tokens(field_of[c], tokens).alias(c) for c in contract.columns],
        as_timestamp(loaded_at).alias("loaded_at"),
        source_file.alias("source_file"),
    )
