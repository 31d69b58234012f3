"""Token counts without tokens: a Viterbi pass that carries only score and count.

An Aho-Corasick automaton over the vocabulary lists every piece that ends at
each character.  For each end the best total score is kept with the number of
pieces that reach it; of equal scores the earliest start, so the longest piece,
wins, as in SentencePiece's unigram tokenizer.  An unknown character is a step
of its own and loses ties.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, MutableSequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.pieces import CACHED_LENGTH, CACHED_UNITS, LONG, WORST, Vocabulary
from emporium.llm.words import slices


class UnitCounts(dict):
    """The number of tokens of each unit, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        for piece, (_, score) in vocabulary.pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, unit: str) -> int:
        count = self.count(unit)
        if len(unit) <= CACHED_LENGTH and len(self) < CACHED_UNITS:
            self[unit] = count
        return count

    def count(self, unit: str) -> int:
        size = len(unit)
        best, counts = [0.0] + [WORST] * size, [0] * (size + 1)
        if size > LONG:
            best, counts = array("d", best), array("i", counts)
        known = self.vocabulary.single.issuperset(unit)
        done = 0
        for end, (length, score) in self.automaton.iter(unit):
            if not known:
                while done < end:  # ends that only an unknown character reaches
                    done += 1
                    self._unknown(unit, done, best, counts)
            end += 1
            total = best[end - length] + score
            if total > best[end]:
                best[end], counts[end] = total, counts[end - length] + 1
        while not known and done < size:
            done += 1
            self._unknown(unit, done, best, counts)
        return counts[size]

    def _unknown(self, unit: str, end: int, best: MutableSequence, counts: MutableSequence) -> None:
        character = unit[end - 1]
        if character in self.vocabulary.single:
            return
        total = best[end - 1] + self.vocabulary.unknown_score
        if total > best[end]:
            best[end], counts[end] = total, counts[end - 1] + len(self.vocabulary.fallback(character))


@lru_cache(maxsize=1)
def _unit_counts(model: bytes) -> UnitCounts:
    return UnitCounts(Vocabulary(model))


def count_tokens(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``n_tokens`` for every row of ``docs``.

    Null and empty texts have no tokens.  Only the two columns are read; repeated
    rows are counted one by one.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _unit_counts(model)
        units = counts.vocabulary.units
        for batch in slices(batches):
            found = [sum(map(counts.__getitem__, units(t))) for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["key"], pa.array(found, pa.int64())], ["key", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(count, f"key {dict(rows.dtypes)['key']}, n_tokens long").withColumnRenamed("key", key)
