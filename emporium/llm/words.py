"""Words of Arrow text columns as NumPy arrays of byte positions and hashes.

A word is a run of bytes other than the space and the control characters 9 to
13, which is how ``bytes.split()`` cuts as well.  A whole slice of documents is
handled by a few array operations, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000
LONG_WORD = 32

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(direction: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the odd hash base, or of its inverse, modulo 2**64."""
    known = _powers[direction]
    while len(known) < n:
        base = _BASE if direction == "up" else pow(_BASE, -1, 2**64)
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 2**64))])
        _powers[direction] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs ``values[starts:ends]``, equal for equal runs wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=sums[1:])
    shift = _power("down", len(values) + 1)
    return mix((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some documents, in order."""

    data: np.ndarray  # the documents' bytes, one after another
    bounds: np.ndarray  # where each document starts in data, and the end
    starts: np.ndarray  # of each word
    ends: np.ndarray
    first: np.ndarray  # index of each document's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        """The document's row for each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word.

        Sums modulo 2**64 cannot tell some long patterned words apart, so words over ``LONG_WORD`` bytes get a digest.
        """
        found = run_hashes(_BYTE_VALUE[self.data], self.starts, self.ends)
        for i in np.flatnonzero(self.ends - self.starts > LONG_WORD).tolist():
            word = self.data[self.starts[i]:self.ends[i]]
            found[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return found

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every ``size`` consecutive words inside one document."""
        if len(hashes) < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        doc = self.doc
        at = np.flatnonzero(doc[: len(doc) - size + 1] == doc[size - 1:])
        return at, run_hashes(hashes, at, at + size)


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Split every text; null counts as empty.  ``lower`` folds the letters A-Z."""
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        raw = _LOWER[raw]
    inside = ~_SPACE[raw]
    cut = np.ones(len(raw) + 1, bool)  # whether a word may start here even without a space before it
    cut[1:-1] = ~inside[:-1]
    cut[bounds] = True
    starts = np.flatnonzero(inside & cut[:-1])
    last = np.ones(len(raw), bool)
    last[:-1] = ~inside[1:]
    last[bounds[1:][bounds[1:] > 0] - 1] = True
    ends = np.flatnonzero(inside & last) + 1
    return Words(raw, bounds, starts, ends, np.searchsorted(starts, bounds))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds one document or about ``most`` bytes of text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        size = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // most
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)
