"""SentencePiece encoding with the N best segmentations, and decoding.

A forward Viterbi pass scores the best way to reach each character of a unit.
Those scores are exact estimates of what is left for an A* search that runs
backward from the unit's end, so the search pops complete segmentations in
order of their score.  Units are independent; of a whole text's N best
segmentations each departs from the best one only in units whose second-best
segmentation costs least, so the search runs for N - 1 units and their
alternatives are merged.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.pieces import CACHED_LENGTH, CACHED_UNITS, LONG, SPACE, WORST, Vocabulary
from emporium.llm.stored import small_batches
from emporium.llm.words import SLICE_BYTES, slices

TEXT_BYTES = SLICE_BYTES // 8  # encoded at once
SCHEMA = ("n_tokens long, ids array<int>, restored boolean, "
          "nbest array<struct<score: double, changes: array<struct<at: int, size: int, ids: array<int>>>>>")


class Lattice(dict):
    """Segmentations of single units; ``lattice[unit]`` is the best one, kept once worked out."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        for piece, (i, score) in vocabulary.pieces.items():
            self.automaton.add_word(piece, (len(piece), score, i))
        self.automaton.make_automaton()
        lengths = sorted({len(piece) for piece in vocabulary.pieces}, reverse=True)
        self.lengths = [[n for n in lengths if n <= end] for end in range(lengths[0] + 1)]

    def matches(self, unit: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Last character, and length, score and id, of every piece in order of its end; id -1 for an unknown character."""
        single, step = self.vocabulary.single, (1, self.vocabulary.unknown_score, -1)
        if single.issuperset(unit):
            return self.automaton.iter(unit)

        def with_unknown() -> Iterator[tuple[int, tuple[int, float, int]]]:
            done = 0
            for last, piece in self.automaton.iter(unit):
                yield from ((at, step) for at in range(done, last) if unit[at] not in single)
                done = last
                yield last, piece
            yield from ((at, step) for at in range(done, len(unit)) if unit[at] not in single)

        return with_unknown()

    def ending(self, unit: str, end: int) -> Iterator[tuple[int, float, int]]:
        """Start, score and id of the pieces that end at a character, longest first."""
        pieces = self.vocabulary.pieces
        for length in self.lengths[min(end, len(self.lengths) - 1)]:
            if piece := pieces.get(unit[end - length:end]):
                yield end - length, piece[1], piece[0]
        if unit[end - 1] not in self.vocabulary.single:
            yield end - 1, self.vocabulary.unknown_score, -1

    def forward(self, unit: str) -> array:
        """Best score of reaching each character."""
        best = array("d", [WORST]) * (len(unit) + 1)
        best[0] = 0.0
        for last, (length, score, _) in self.matches(unit):
            if (total := best[last + 1 - length] + score) > best[last + 1]:
                best[last + 1] = total
        return best

    def __missing__(self, unit: str) -> tuple[bytes, float, float]:
        """The best segmentation's ids as bytes, its score, and how much worse the second best is."""
        size = len(unit)
        best, second = [0.0] + [WORST] * size, [WORST] * (size + 1)
        start_of, piece_of = [0] * (size + 1), [0] * (size + 1)
        if size > LONG:  # 24 bytes a character, whatever the unit's length
            best, second, start_of, piece_of = array("d", best), array("d", second), array("i", start_of), array("i", piece_of)
        for last, (length, score, i) in self.matches(unit):
            end, start = last + 1, last + 1 - length
            total = best[start] + score
            top = best[end]
            if total > top:
                best[end], start_of[end], piece_of[end] = total, start, i
                other = top
            else:
                other = total
            if other > second[end]:
                second[end] = other
            if (total := second[start] + score) > second[end]:
                second[end] = total
        ids, end = array("i"), size
        while end:
            if (i := piece_of[end]) >= 0:
                ids.append(i)
            else:
                ids.extend(self.vocabulary.fallback(unit[end - 1])[::-1])
            end = start_of[end]
        ids.reverse()
        result = ids.tobytes(), best[size], best[size] - second[size]
        if size <= CACHED_LENGTH and len(self) < CACHED_UNITS:
            self[unit] = result
        return result

    def search(self, unit: str, n: int) -> list[tuple[float, array]]:
        """The ``n`` best segmentations, best first, by A* from the end with forward scores as estimates.

        Of equal estimates the newest goes first, so a path is completed before its ties are.  The estimates are
        exact and no two entries lead to the same segmentation, so only the best ``n`` entries need to be kept.
        """
        score = self.forward(unit)
        found: list[tuple[float, array]] = []
        # (estimate, tie order, position, score so far, pieces so far as a linked list)
        agenda, order = [(-score[len(unit)], 0, len(unit), 0.0, None)], 0
        while agenda and len(found) < n:
            estimate, _, end, tail, path = agenda.pop(0)
            if end == 0:
                ids = array("i")
                while path:
                    (start, i), path = path
                    ids.extend([i] if i >= 0 else self.vocabulary.fallback(unit[start]))
                found.append((-estimate, ids))
                continue
            for start, cost, i in self.ending(unit, end):
                order -= 1
                agenda.append((-(score[start] + cost + tail), order, start, cost + tail, ((start, i), path)))
            agenda.sort()
            del agenda[n - len(found):]
        return found


def change(best: bytes, other: array, at: int) -> tuple[int, int, list[int]]:
    """What turns the ids ``best``, which start at token ``at``, into ``other``: place, tokens replaced and new ids.

    Of long units only the part that differs is replaced.
    """
    if len(best) < 1000:
        return at, len(best) // other.itemsize, other.tolist()
    old, new = np.frombuffer(best, np.int32), np.frombuffer(other, np.int32)
    shared = min(len(old), len(new))
    differ = np.flatnonzero(old[:shared] != new[:shared])
    head = int(differ[0]) if len(differ) else shared
    differ = np.flatnonzero(old[::-1][:shared - head] != new[::-1][:shared - head])
    tail = int(differ[0]) if len(differ) else shared - head
    return at + head, len(old) - head - tail, new[head:len(new) - tail].tolist()


def n_best(lattice: Lattice, text: str | None, n: int) -> tuple[np.ndarray, list[tuple[float, list]]]:
    """Token ids of the best segmentation, and the ``n`` best as (score, changes to the best).

    A change is (at, size, ids): replace ``size`` tokens from ``at`` by ``ids``.
    """
    units = lattice.vocabulary.units(text)
    solved = list(map(lattice.__getitem__, units))
    ids = np.frombuffer(b"".join([s[0] for s in solved]), np.int32)
    if not solved:
        return ids, [(0.0, [])]
    total = float(sum([s[1] for s in solved]))
    options: list[tuple[float, int]] = heapq.nsmallest(n - 1, zip([s[2] for s in solved], range(len(solved))))
    # merge the units' alternatives: each result is a choice of rank per unit, worsened in one place at a time
    results: list[tuple[float, tuple]] = [(0.0, ())]
    for gap, place in options:
        if gap > -WORST / 2:
            break
        ranked = lattice.search(units[place], n)
        # a tie may come before the segmentation that ids has, or push it out
        others = [r for r in ranked if r[1].tobytes() != solved[place][0]][:n - 1]
        joined = results + [(loss + ranked[0][0] - score, (*picks, (place, other)))
                            for loss, picks in results for score, other in others]
        results = heapq.nsmallest(n, joined, key=lambda r: r[0])
    at = np.concatenate([[0], np.cumsum(np.fromiter((len(s[0]) for s in solved), np.int64, len(solved)) // 4)]) if len(results) > 1 else None
    return ids, [(total - loss, [change(solved[p][0], other, int(at[p])) for p, other in sorted(picks, key=lambda x: x[0])])
                 for loss, picks in results]


class Decoder:
    """Text of token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.parts = [t.replace(SPACE, " ").encode() for t in vocabulary.texts]
        if vocabulary.has_bytes:
            for byte, i in enumerate(vocabulary.bytes):
                self.parts[i] = bytes([byte])

    def __call__(self, ids: Sequence[int]) -> str:
        """Pieces joined, bytes put back together, and the space in front of the text taken off."""
        return b"".join(map(self.parts.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def _lattice(model: bytes) -> Lattice:
    return Lattice(Vocabulary(model))


@lru_cache(maxsize=1)
def _decoder(model: bytes) -> Decoder:
    return Decoder(_lattice(model).vocabulary)


def encode(docs: DataFrame, model: bytes, n: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids and the ``n`` best segmentations of every row of ``docs``.

    ``ids`` is the best segmentation; ``nbest`` has up to ``n`` scores, best
    first, each with the changes that turn ``ids`` into that segmentation.
    ``restored`` tells whether decoding ``ids`` gives the text again.
    Null and empty texts have no tokens and one segmentation with score 0.
    Long texts are encoded whole; one without any space takes some 50 bytes a character.
    Only ``key`` and ``text`` are read; repeated rows are encoded one by one.
    """
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, decoder = _lattice(model), _decoder(model)
        change = pa.struct([("at", pa.int32()), ("size", pa.int32()), ("ids", pa.list_(pa.int32()))])
        kind = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))
        for batch in slices(batches, most=TEXT_BYTES):
            texts = batch["text"].to_pylist()
            results = [n_best(lattice, t, n) for t in texts]
            restored = [decoder(ids.tolist()) == (t or "") for t, (ids, _) in zip(texts, results)]
            sizes = np.array([len(ids) for ids, _ in results])
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([ids for ids, _ in results])))
            best = pa.array([[{"score": s, "changes": [dict(zip(("at", "size", "ids"), c)) for c in changes]}
                              for s, changes in found] for _, found in results], kind)
            yield pa.record_batch([batch["key"], pa.array(sizes, pa.int64()), ids, pa.array(restored, pa.bool_()), best],
                                  ["key", "n_tokens", "ids", "restored", "nbest"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {dict(rows.dtypes)['key']}, {SCHEMA}").withColumnRenamed("key", key)


def decode(tokens: DataFrame, model: bytes, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key`` and ``text`` for every row of ``tokens``; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = _decoder(model)
        for batch in batches:
            yield pa.record_batch([batch["key"], pa.array([text(i or ()) for i in batch["ids"].to_pylist()], pa.string())],
                                  ["key", "text"])

    rows = tokens.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    return rows.mapInArrow(run, f"key {dict(rows.dtypes)['key']}, text string").withColumnRenamed("key", key)
