"""Exact duplicates by a fingerprint exchange and a comparison of the texts.

Each slice of the corpus sends its documents' fingerprints, sorted and
Golomb-coded, to the owners of ranges of fingerprints.  The owners answer with
one bit per fingerprint: whether another slice has it too.  Only the texts of
documents with a hit, the suspects, are then shuffled and compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.stored import settle, shuffle_width

FINGERPRINT_BITS = 40


def golomb_encode(values: np.ndarray) -> bytes:
    """Code sorted distinct whole numbers as gaps: the high part of each in unary, the low bits as they are.

    Unary parts and low bits are kept apart, so that arrays of them decode at once.
    """
    gaps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    low = max(0, int(gaps.mean()).bit_length() - 1) if len(gaps) else 0
    ones = np.cumsum((gaps >> low) + 1) - 1
    unary = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, bool)
    unary[ones] = True
    rest = (gaps[:, None] >> np.arange(low)) & 1
    head = np.array([len(gaps), low], np.uint32)
    return head.tobytes() + np.packbits(rest.astype(bool)).tobytes() + np.packbits(unary).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    n, low = (int(x) for x in np.frombuffer(code, np.uint32, 2))
    data = np.frombuffer(code, np.uint8, offset=8)
    size = -(-n * low // 8)
    rest = np.unpackbits(data[:size], count=n * low).reshape(n, low).astype(np.int64) @ (1 << np.arange(low, dtype=np.int64))
    high = np.diff(np.flatnonzero(np.unpackbits(data[size:]))[:n], prepend=-1) - 1
    return np.cumsum((high << low) + rest)


def _folded(text: str | None) -> bytes:
    return (text or "").encode().lower()  # of bytes, only A-Z change


def digest_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", with_text: bool = False) -> DataFrame:
    """``doc_id`` and the SHA-256 of the normalised text; on request the normalised text too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_folded(t) for t in batch["text"].to_pylist()]
            columns = [batch["doc_id"], pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())]
            yield pa.record_batch([*columns, pa.array(texts, pa.binary())] if with_text else columns,
                                  ["doc_id", "digest", "folded"][:2 + with_text])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, digest binary" + ", folded binary" * with_text)


def suspects(digests: DataFrame) -> DataFrame:
    """``doc_id`` of every document whose fingerprint also occurs elsewhere."""
    owners = shuffle_width(digests.sparkSession)
    shift = np.uint64(64 - FINGERPRINT_BITS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            heads = b"".join(d[:8] for d in batch["digest"].to_pylist())
            prints = (np.frombuffer(heads, ">u8").astype(np.uint64) >> shift).astype(np.int64)
            order = np.argsort(prints, kind="stable")
            values, first, counts = np.unique(prints[order], return_index=True, return_counts=True)
            ids = batch["doc_id"].to_numpy()[order]
            owner = (values * owners) >> FINGERPRINT_BITS
            edges = np.searchsorted(owner, np.arange(owners + 1))
            rows = [(o, golomb_encode(values[i:j]), ids[first[i]:first[j - 1] + counts[j - 1]].tobytes(),
                     counts[i:j].astype(np.int32).tobytes())
                    for o, (i, j) in enumerate(zip(edges.tolist(), edges[1:].tolist())) if j > i]
            sender = hashlib.sha256(heads + ids.tobytes()).hexdigest()
            yield pa.record_batch([pa.array([sender] * len(rows)), *[pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int32(), *[pa.binary()] * 3))]], ["sender", "owner", "code", "ids", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        parts = [golomb_decode(c) for c in table["code"].to_pylist()]
        _, at, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        shared = np.split(counts[at] > 1, np.cumsum([len(p) for p in parts])[:-1])
        return pa.table({"sender": table["sender"], "owner": table["owner"],
                         "bits": pa.array([np.packbits(s).tobytes() for s in shared], pa.binary())})

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.frombuffer(row["counts"], np.int32)
                hit = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=len(counts)).astype(bool) | (counts > 1)
                yield pa.record_batch([pa.array(np.frombuffer(row["ids"], np.int64)[np.repeat(hit, counts)])], ["suspect"])

    # written down, so that a sender's ids and the answer to it stay in step if a task runs again
    sent = settle(digests.where("doc_id is not null").mapInArrow(
        send, "sender string, owner int, code binary, ids binary, counts binary"), "fingerprints")
    answers = sent.select("sender", "owner", "code").groupBy("owner").applyInArrow(
        answer, "sender string, owner int, bits binary")
    return sent.select("sender", "owner", "ids", "counts").join(answers, ["sender", "owner"]).mapInArrow(
        pick, "suspect long").distinct()


def group_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its group of equal texts and whether it stays.

    Texts are equal when they agree after lower-casing A-Z; null counts as
    empty.  ``keep_id`` is the largest id of the group, ``group_size`` its number
    of rows, ``kept`` whether the row is the one that stays and ``digest`` the
    SHA-256 of the normalised text.  Exactly one row of each group stays, also
    where several have its largest id.  A row with a null id is not compared: it
    stays, with a null ``keep_id``.
    """
    # rows are numbered before they are written down, so that a number stays with its row
    digests = settle(digest_texts(docs, key, text).withColumn("row", F.monotonically_increasing_id()), "digests")
    hits = settle(suspects(digests), "suspects")
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    compared = digest_texts(texts.join(hits, F.col("id") == F.col("suspect"), "left_semi"), "id", with_text=True)
    # grouping by the text itself is the comparison; copies collapse before the shuffle
    groups = (compared.groupBy("digest", "folded")
              .agg(F.max("doc_id").alias("largest"), F.count(F.lit(1)).alias("rows"))
              .where("rows > 1").select(F.col("digest").alias("same"), "largest", "rows"))
    last = (digests.join(hits, F.col("doc_id") == F.col("suspect"), "left_semi").groupBy(F.col("digest").alias("of"))
            .agg(F.max(F.struct("doc_id", "row"))["row"].alias("last")))
    groups = groups.join(last, F.col("same") == F.col("of"))
    found = digests.join(groups, (F.col("digest") == F.col("same")) & F.col("doc_id").isNotNull(), "left")
    return found.select(F.col("doc_id").alias(key), F.coalesce("largest", "doc_id").alias("keep_id"),
                        F.coalesce("rows", F.lit(1)).alias("group_size"),
                        F.coalesce(F.col("row") == F.col("last"), F.lit(True)).alias("kept"), "digest")
