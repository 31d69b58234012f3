"""Cut passages that already occur earlier in the corpus, by a join of hashed windows.

A window is a fixed number of consecutive words.  Windows are dealt to blocks
by their anchors, the smallest hashed phrase inside each, so equal windows
always meet in the same block whatever surrounds them.  A window whose hash
also starts earlier is a repeat, and neighbouring repeats in a block form one
span.  Where the anchor changes, the next windows are looked up in another
block, so nothing is lost at boundaries.

Slices of documents look up their own windows first and send only the first
occurrence of each, so a passage that a third of all documents share reaches a
block once per slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.stored import shuffle_width
from emporium.llm.words import mix, run_hashes, slices, words_of

_BLOCKS = "block int, docs binary, starts binary, sizes binary, windows binary"


def anchors(hashes: np.ndarray, at: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """For the window at each of ``at``, the smallest hash of a phrase inside it."""
    n = len(hashes) - phrase + 1
    every = np.arange(n)
    least, width, reach = run_hashes(hashes, every, every + phrase), 1, window - phrase + 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[at], least[at + reach - width])


def _runs(docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where a new run of consecutive windows of one document begins."""
    return np.flatnonzero(np.concatenate([[True], (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1)])
                          if len(docs) else np.zeros(0, bool))


def _spans(docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first window and number of windows of each run."""
    opens = _runs(docs, starts)
    return docs[opens], starts[opens], np.diff(np.concatenate([opens, [len(docs)]]))


def repeated_spans(docs: DataFrame, window: int = 20, phrase: int = 8, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Passages found earlier: ``doc_id``, ``first`` word and ``size`` in words.

    A span is a run of windows whose words also start earlier, in a document
    with a smaller id or further ahead in the same one.  Spans may overlap.  Rows with a
    null id are left out; rows that share an id count as one document.
    """
    blocks = shuffle_width(docs.sparkSession)

    def pack(block: int, docs: np.ndarray, starts: np.ndarray, windows: np.ndarray) -> tuple:
        of, first, size = _spans(docs, starts)
        return (block, of.astype(np.int64).tobytes(), first.astype(np.int32).tobytes(), size.astype(np.int32).tobytes(),
                windows.tobytes())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch["text"])
            hashes = words.hashes()
            at, windows = words.windows(hashes, window)
            if not len(at):
                continue
            doc = words.doc[at]
            ids = batch["doc_id"].to_numpy()[doc]
            starts = at - words.first[doc]
            block = (mix(anchors(hashes, at, window, phrase)) % np.uint64(blocks)).astype(np.uint16 if blocks < 65536 else np.int64)
            again = _found_earlier(ids, starts, windows)
            here = int(windows[0] % np.uint64(blocks))  # what is settled travels on its own, spread over the blocks
            rows = [pack(here, ids[again], starts[again], windows[:0])] if again.any() else []
            left = np.flatnonzero(~again)
            left = left[np.argsort(block[left], kind="stable")]
            edges = np.searchsorted(block[left], np.arange(blocks + 1))
            rows += [pack(b, ids[left[i:j]], starts[left[i:j]], windows[left[i:j]])
                     for b, (i, j) in enumerate(zip(edges, edges[1:])) if j > i]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4))],
                                  ["block", "docs", "starts", "sizes", "windows"])

    def parse(table: pa.Table) -> pa.Table:
        found, ids, starts, windows = [], [], [], []
        for row in table.to_pylist():
            doc, first, size = (np.frombuffer(row[c], t) for c, t in (("docs", np.int64), ("starts", np.int32), ("sizes", np.int32)))
            if not row["windows"]:
                found.append((doc, first, size))
                continue
            opens = np.cumsum(size) - size
            ids.append(np.repeat(doc, size))
            starts.append(np.repeat(first - opens, size).astype(np.int32) + np.arange(size.sum(), dtype=np.int32))
            windows.append(np.frombuffer(row["windows"], np.uint64))
        if ids:
            ids, starts, windows = np.concatenate(ids), np.concatenate(starts), np.concatenate(windows)
            again = _found_earlier(ids, starts, windows)
            found.append(_spans(ids[again], starts[again]))
        doc, first, size = (np.concatenate(x) for x in zip(*found))
        return pa.table({"doc_id": doc.astype(np.int64), "first": first.astype(np.int32),
                         "size": (size + window - 1).astype(np.int32)})

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(send, _BLOCKS).groupBy("block").applyInArrow(parse, "doc_id long, first int, size int")


def _found_earlier(ids: np.ndarray, starts: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Whether each window's words also start earlier among these windows."""
    order = np.lexsort((starts, ids)) if (np.diff(ids) < 0).any() else np.arange(len(ids))
    order = order[np.argsort(windows[order], kind="stable")]
    w = windows[order]
    first = np.flatnonzero(np.concatenate([[True], w[1:] != w[:-1]]))
    lead = np.repeat(order[first], np.diff(np.concatenate([first, [len(w)]])))
    again = np.zeros(len(w), bool)
    again[order] = (ids[lead] != ids[order]) | (starts[lead] != starts[order])
    return again


def remove_repeats(docs: DataFrame, window: int = 20, phrase: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the words inside repeated passages.

    Returns ``key``, ``n_words``, ``n_removed`` and ``kept_text``, the words that
    stay joined by single spaces.  A passage stays where it occurs first.
    Passages are judged on the input, not on what is left of it.  A null text has
    no words.  A row with a null id keeps all its words.  Other columns are not read.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, removed, kept = [], [], []
            for value, spans in zip(batch["text"].to_pylist(), batch["spans"]):
                words = value.encode().split() if value else []
                counts.append(len(words))
                if spans.is_valid and len(spans):
                    keep = np.ones(len(words), bool)
                    for first, size in zip(spans.values.field(0).to_numpy(), spans.values.field(1).to_numpy()):
                        keep[first:first + size] = False
                    words = list(compress(words, keep))
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch([batch["key"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())], ["key", "n_words", "n_removed", "kept_text"])

    spans = repeated_spans(docs, window, phrase, key, text).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "size")).alias("spans"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    joined = rows.join(spans, F.col("key") == F.col("doc_id"), "left").select("key", "text", "spans")
    schema = f"key {dict(rows.dtypes)['key']}, n_words long, n_removed long, kept_text string"
    return joined.mapInArrow(cut, schema).withColumnRenamed("key", key)
