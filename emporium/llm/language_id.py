"""Language identification that also labels spans of mixed-language text.

Each word gets a score per language from its byte trigrams.  The scripts of its
letters narrow the languages that come into question.  A Viterbi pass over the
words, with a penalty for every switch, then labels spans, so one foreign name
does not start a span but a foreign sentence does.

The passes run over all documents of a slice at once: texts are cut into blocks
of words, each block is solved for every language it could start in, and the
blocks are then chained.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.words import SLICE_BYTES, Words, slices, words_of

TRIGRAMS = 1 << 16
BLOCK = 128
UNKNOWN = "und"
TEXT_BYTES = SLICE_BYTES // 4  # labelled at once; every byte needs about 60 bytes of memory
# First and last code point of the letters of each script.
SCRIPTS = (
    ("Latin", 0x0041, 0x024F), ("Greek", 0x0370, 0x03FF), ("Cyrillic", 0x0400, 0x052F), ("Armenian", 0x0530, 0x058F),
    ("Hebrew", 0x0590, 0x05FF), ("Arabic", 0x0600, 0x06FF), ("Devanagari", 0x0900, 0x097F), ("Bengali", 0x0980, 0x09FF),
    ("Tamil", 0x0B80, 0x0BFF), ("Thai", 0x0E00, 0x0E7F), ("Georgian", 0x10A0, 0x10FF), ("Kana", 0x3040, 0x30FF),
    ("Han", 0x4E00, 0x9FFF), ("Hangul", 0xAC00, 0xD7AF),
)
UNLISTED = len(SCRIPTS)
_FIRSTS = np.array([first for _, first, _ in SCRIPTS])
_LASTS = np.array([last for _, _, last in SCRIPTS])
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True


def trigram_ids(data: np.ndarray) -> np.ndarray:
    """For each byte, a table index for it and its two neighbours, A-Z folded."""
    padded = np.full(len(data) + 2, 32, np.uint32)
    padded[1:-1] = _FOLD[data]
    code = (padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def word_scripts(words: Words) -> np.ndarray:
    """The script of each word: that of its last non-Latin letter, else Latin (0), or -1 without letters.

    A word whose letters are all of scripts that ``SCRIPTS`` does not list is ``UNLISTED``.
    """
    sums = np.concatenate([[0], np.cumsum(_ASCII_LETTER[words.data])])
    script = np.where(sums[words.ends] > sums[words.starts], 0, -1)
    lead = np.flatnonzero(words.data >= 0xC2)
    if len(lead):
        tail = np.concatenate([words.data, np.zeros(3, np.uint8)]).astype(np.int64)
        a, b, c, d = tail[lead], tail[lead + 1] & 63, tail[lead + 2] & 63, tail[lead + 3] & 63
        point = np.where(a < 0xE0, ((a & 31) << 6) | b, np.where(
            a < 0xF0, ((a & 15) << 12) | (b << 6) | c, ((a & 7) << 18) | (b << 12) | (c << 6) | d))
        at = np.searchsorted(_FIRSTS, point, "right") - 1
        ok = (at >= 0) & (point <= _LASTS[at])
        place = np.searchsorted(words.starts, lead[ok], "right") - 1
        np.maximum.at(script, place, at[ok])
        others, which = np.unique(point[~ok], return_inverse=True)
        letter = np.array([unicodedata.category(chr(x)).startswith("L") for x in others.tolist()], bool)[which]
        place = np.searchsorted(words.starts, lead[~ok][letter], "right") - 1
        script[place[script[place] < 0]] = UNLISTED
    return script


@dataclass
class LanguageModel:
    """Per language: log-probabilities of trigrams, and which scripts it is written in."""

    languages: list[str]
    trigrams: np.ndarray  # TRIGRAMS x languages
    scripts: np.ndarray  # scripts x languages


def fit_language_model(docs: DataFrame, language: str = "lang", text: str = "text",
                       least_script_share: float = 0.001) -> LanguageModel:
    """Count trigrams and scripts of every text with a known language; only sums per language reach the driver."""
    rows = docs.where(F.col(language).isNotNull()).select(F.col(language).alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in slices(batches, most=TEXT_BYTES):
            words, names = words_of(batch["text"]), batch["lang"].dictionary_encode()
            code = names.indices.to_numpy()
            of_byte = np.repeat(code, np.diff(words.bounds))
            of_word = code[words.doc]
            ids, scripts = trigram_ids(words.data), word_scripts(words)
            for k, name in enumerate(names.dictionary.to_pylist()):
                found = np.concatenate([np.bincount(ids[of_byte == k], minlength=TRIGRAMS),
                                        np.bincount(scripts[of_word == k] + 1, minlength=len(SCRIPTS) + 2)[1:-1]])
                total[name] = total.get(name, 0) + found
        for name, found in total.items():
            at = np.flatnonzero(found)
            yield pa.record_batch([pa.array([name] * len(at)), pa.array(at.astype(np.int32)),
                                   pa.array(found[at].astype(np.int64))], ["lang", "feature", "n"])

    sums = rows.mapInArrow(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    table = sums.toArrow()  # at most one row per language and table entry
    names = sorted(set(table["lang"].to_pylist()))
    counts = np.zeros((TRIGRAMS + len(SCRIPTS), len(names)))
    index = {name: i for i, name in enumerate(names)}
    column = np.array([index[x] for x in table["lang"].to_pylist()], np.int64)
    counts[table["feature"].to_numpy(), column] = table["n"].to_numpy()
    seen = counts[:TRIGRAMS]
    share = counts[TRIGRAMS:] / np.maximum(counts[TRIGRAMS:].sum(0), 1)
    return LanguageModel(names, np.log((seen + 0.5) / (seen.sum(0) + 0.5 * TRIGRAMS)), share >= least_script_share)


def label_words(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The best language per word, for texts of ``counts`` words, when each switch costs ``penalty``."""
    total, kinds = scores.shape
    blocks = -(-counts // BLOCK)
    first_block = np.concatenate([[0], np.cumsum(blocks)])
    starts = np.repeat(np.cumsum(counts) - counts, blocks) + BLOCK * (
        np.arange(first_block[-1]) - np.repeat(first_block[:-1], blocks))
    sizes = np.minimum(np.repeat(np.cumsum(counts), blocks) - starts, BLOCK)
    order = np.argsort(-sizes, kind="stable")  # the blocks still running at any step come first
    starts, sizes = starts[order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(BLOCK), "left")
    stay = np.arange(kinds, dtype=np.int16)

    def run(value: np.ndarray, came: np.ndarray | None = None) -> np.ndarray:
        """Carry the scores in ``value[block, ..., latest language]`` through the blocks; ``came`` takes the ways back."""
        for t in range(BLOCK):
            n = running[t]
            if not n:
                break
            now = value[:n]
            if t:
                top = now.argmax(-1)[..., None]
                switched = np.take_along_axis(now, top, -1) - penalty
                if came is not None:
                    came[t, :n] = np.where(now >= switched, stay, top)
                now = np.maximum(now, switched)
            gain = scores[starts[:n] + t]
            value[:n] = now + (gain if value.ndim == 2 else gain[:, None, :])
        return value

    # value[b, s, l]: best score of block b when its first word has language s and its last has l
    value = run(np.where(np.eye(kinds, dtype=bool), 0.0, -np.inf)[None].repeat(len(starts), 0))
    # chain the blocks of each text
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    best = np.zeros((len(counts), kinds))
    entered, left = np.zeros((len(order), kinds), np.int16), np.zeros((len(order), kinds), np.int16)
    switch = np.where(np.eye(kinds, dtype=bool), 0.0, -penalty)
    for k in range(int(blocks.max(initial=0))):
        texts = np.flatnonzero(blocks > k)
        b = place[first_block[texts] + k]
        enter = best[texts][:, :, None] + (switch if k else np.where(np.eye(kinds, dtype=bool), 0.0, -np.inf))
        left[b] = enter.argmax(1)
        through = enter.max(1)[:, :, None] + value[b]
        entered[b] = through.argmax(1)
        best[texts] = through.max(1)
    begin, end = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    last = best.argmax(1)
    for k in range(int(blocks.max(initial=0)) - 1, -1, -1):
        texts = np.flatnonzero(blocks > k)
        b = place[first_block[texts] + k]
        end[b] = last[texts]
        begin[b] = entered[b, end[b]]
        last[texts] = left[b, begin[b]]
    # with the first language known, one way back per word and language is enough
    came = np.zeros((BLOCK, len(starts), kinds), np.int16)
    run(np.where(stay == begin[:, None], 0.0, -np.inf), came)
    labels = np.zeros(total, np.int64)
    now = end.copy()
    for t in range(BLOCK - 1, -1, -1):
        n = running[t]
        b = np.arange(n)
        labels[starts[:n] + t] = now[:n]
        if t:
            now[:n] = came[t, b, now[:n]]
    return labels


def identify_language(docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Language, its share of the words and the spans of every row of ``docs``.

    ``spans`` lists (first word, number of words, language) in order.  The
    text's language is the one with most words.  A text that is null or has no
    letter, or any text if the model knows no language, is ``und`` with score 0
    and no spans.  Only ``key`` and ``text`` are read.
    """
    kinds = len(model.languages)
    names = pa.array([*model.languages, UNKNOWN])
    span = pa.struct([("first", pa.int32()), ("size", pa.int32()), ("lang", pa.string())])
    shared = docs.sparkSession.sparkContext.broadcast((model.trigrams.astype(np.float32), model.scripts))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams, scripts = shared.value
        most = TEXT_BYTES // max(1, kinds * kinds // 16)
        for batch in slices(batches, most=most):
            words = words_of(batch["text"])
            counts = words.counts
            lettered = pc.fill_null(pc.match_substring_regex(batch["text"], r"\pL"), False).to_numpy(zero_copy_only=False)
            lettered &= (counts > 0) & (kinds > 0)
            if kinds:
                ids, scores = trigram_ids(words.data), np.empty((len(words.starts), kinds))
                for k in range(kinds):
                    sums = np.concatenate([[0.0], np.cumsum(trigrams[ids, k], dtype=np.float64)])
                    scores[:, k] = sums[words.ends] - sums[words.starts]
                script = word_scripts(words)
                fits = np.concatenate([scripts, np.ones((1, kinds), bool)])[script]
                scores[~fits & fits.any(1)[:, None]] -= 100.0
                scores[script < 0] = 0.0
                labels = label_words(scores, counts, switch_penalty)
            else:
                labels = np.zeros(len(words.starts), np.int64)
            doc = words.doc
            votes = np.bincount(doc * max(1, kinds) + labels, weights=script >= 0 if kinds else None,
                                minlength=len(counts) * max(1, kinds)).reshape(len(counts), -1)
            chosen = np.where(lettered, votes.argmax(1), kinds)
            share = np.where(lettered, votes.max(1) / np.maximum(votes.sum(1), 1), 0.0)
            opens = np.flatnonzero(np.concatenate([[True], (labels[1:] != labels[:-1]) | (doc[1:] != doc[:-1])])
                                   if len(labels) else np.zeros(0, bool))
            lengths = np.diff(np.concatenate([opens, [len(labels)]]))
            kept = lettered[doc[opens]]
            opens, lengths = opens[kept], lengths[kept]
            offsets = np.concatenate([[0], np.cumsum(np.bincount(doc[opens], minlength=len(counts)))]).astype(np.int32)
            spans = pa.StructArray.from_arrays(
                [pa.array((opens - words.first[doc[opens]]).astype(np.int32)), pa.array(lengths.astype(np.int32)),
                 names.take(pa.array(labels[opens]))], fields=list(span))
            yield pa.record_batch([batch["key"], names.take(pa.array(chosen)), pa.array(share),
                                   pa.ListArray.from_arrays(pa.array(offsets), spans)], ["key", "lang_pred", "score", "spans"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = (f"key {dict(rows.dtypes)['key']}, lang_pred string, score double, "
              "spans array<struct<first: int, size: int, lang: string>>")
    return rows.mapInArrow(predict, schema).withColumnRenamed("key", key)
