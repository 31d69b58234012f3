"""Quality scores learnt from preference pairs with the Bradley-Terry model.

Of two labelled documents the better one is preferred.  The probability of a
preference is the logistic function of the difference of two scores, and a
score is a weighted sum of features of the text, so the weights come from a
logistic regression on feature differences.  Every good document is preferred
to every poor one.  How likely a preference is depends on two scores only, so
sums per narrow range of scores stand for all pairs, and the work grows with
the documents.  A quantile of the scores, taken at the labels' share of poor
documents, then separates good from poor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.stored import freed_shuffles, settle
from emporium.llm.words import mix, slices, words_of
from emporium.operators.quantiles import exact_quantile

FEATURES = ("words", "word_length", "symbols", "digits", "capitals", "exclamations", "repeated_windows",
            "repeated_words", "letters")
CUT = 0.3
RANGES = 32  # ranges of scores per unit; within one, all documents count with their mean score
WIDEST = 32  # scores further from zero share the outermost ranges


def _bytes_in(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_CLASSES = {
    "symbols": _bytes_in(b"#*$%&|<>@{}[]=\\^~_/"), "digits": _bytes_in(b"0123456789"),
    "capitals": _bytes_in(bytes(range(65, 91))), "exclamations": _bytes_in(b"!?"),
    "letters": _bytes_in(bytes([*range(65, 91), *range(97, 123), *range(128, 256)])),
}


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty or null text has no words and zero ratios."""
    words = words_of(texts)
    n, hashes, doc = words.counts, words.hashes(), words.doc.astype(np.uint64)
    some = np.maximum(n, 1)

    def repeated(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        _, first = np.unique(values ^ mix(of + np.uint64(1)), return_index=True)
        return np.bincount(of.astype(np.int64), minlength=len(n)) - np.bincount(of[first].astype(np.int64), minlength=len(n))

    at, windows = words.windows(hashes, 3)
    sums = {name: np.concatenate([[0], np.cumsum(table[words.data])]) for name, table in _CLASSES.items()}
    size = np.maximum(np.diff(np.concatenate([[0], np.cumsum(words.ends - words.starts)])[words.first]), 1)
    share = {name: np.diff(s[words.bounds]) / size for name, s in sums.items()}
    ratio = {
        "words": n / 1000.0, "word_length": size / some, "repeated_windows": repeated(windows, doc[at]) / some,
        "repeated_words": repeated(hashes, doc) / some / np.log(some + 2.0), **share}
    # logarithms spread out small ratios, where good and poor texts part
    return np.column_stack([np.log(0.01 + ratio[name]) for name in FEATURES])


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``features`` of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = text_features(batch["text"])
            offsets = np.arange(len(found) + 1, dtype=np.int32) * len(FEATURES)
            yield pa.record_batch([batch["key"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))],
                                  ["key", "features"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {dict(rows.dtypes)['key']}, features array<double>").withColumnRenamed("key", key)


@dataclass
class Ranking:
    """``score = 1 / (1 + exp(-(features . weights + offset)))``, which is ``CUT`` at the quantile."""

    weights: list[float]
    offset: float


def _terms(features: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Standardised features and their squares: a text can be poor by being too far off either way."""
    z = (features - mean) / spread
    return np.column_stack([z, z * z])


def _sums_by_score(examples: DataFrame, mean: np.ndarray, spread: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """For good and for poor examples, one row per range of scores: their number, sum of terms and sum of products of terms.

    Tasks send the product of two terms once, not in both orders, and their shuffle files go with each pass.
    """
    k = len(weights)
    one, other = np.triu_indices(k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), 5000):
                rows = batch.slice(start, 5000)
                z = _terms(rows["features"].flatten().to_numpy().reshape(-1, len(mean)), mean, spread)
                ranges = np.clip(np.floor(z @ weights * RANGES), -WIDEST * RANGES, WIDEST * RANGES).astype(np.int64)
                part = ranges * 2 + rows["good"].to_numpy(zero_copy_only=False)
                order = np.argsort(part, kind="stable")
                found, first = np.unique(part[order], return_index=True)
                z = z[order]
                added = np.add.reduceat(np.column_stack([np.ones(len(z)), z, z[:, one] * z[:, other]]), first)
                for key, row in zip(found.tolist(), added):
                    sums[key] = sums[key] + row if key in sums else row
        if sums:
            yield pa.record_batch([pa.array(sums.keys(), pa.int64()), pa.array(sums.values(), pa.list_(pa.float64()))],
                                  ["part", "sums"])

    with freed_shuffles(examples.sparkSession):
        parts = examples.mapInArrow(run, "part long, sums array<double>").groupBy("part").agg(
            Summarizer.sum(array_to_vector("sums")).alias("sums")).collect()
    place = np.zeros((k, k), np.int64)
    place[one, other] = place[other, one] = np.arange(len(one))
    columns = np.concatenate([np.arange(k + 1), k + 1 + place.ravel()])
    return [np.array([r["sums"].toArray()[columns] for r in parts if r["part"] % 2 == good]) for good in (1, 0)]


def _newton_step(good: np.ndarray, poor: np.ndarray, w: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Mean penalised logistic loss over all pairs of a good and a poor example at ``w``, and the step that lowers it."""
    k = len(w)
    (n, z, zz), (m, y, yy) = ((s[:, 0], s[:, 1:k + 1], s[:, k + 1:]) for s in (good, poor))
    pairs = n.sum() * m.sum()
    ahead = np.clip((z @ w / n)[:, None] - (y @ w / m)[None, :], -500, 500)
    p = 1 / (1 + np.exp(ahead))
    h = p * (1 - p)
    loss = n @ np.logaddexp(0, -ahead) @ m / pairs + penalty / 2 * w @ w
    slope = ((p @ m) @ z - (n @ p) @ y) / pairs - penalty * w
    across = z.T @ h @ y
    curve = (((h @ m) @ zz + (n @ h) @ yy).reshape(k, k) - across - across.T) / pairs + penalty * np.eye(k)
    return float(loss), np.linalg.solve(curve, slope)


def fit_ranking(examples: DataFrame, rounds: int = 50, penalty: float = 1e-5) -> Ranking:
    """Fit on ``features`` and ``label`` (1 good, 0 poor; null rows are left out).

    All labelled rows take part, each good one paired with each poor one.  The
    driver only holds sums per range of scores, whatever the number of rows.
    Without examples of both labels every text scores ``CUT``.
    """
    examples = settle(examples.where("label is not null and features is not null")
                      .select("features", (F.col("label") > 0).alias("good")), "examples")
    each = range(len(FEATURES))
    facts = examples.agg(F.count(F.lit(1)), F.count_if(~F.col("good")), *[F.avg(F.col("features")[i]) for i in each],
                         *[F.stddev_pop(F.col("features")[i]) for i in each]).first()
    n, n_poor = facts[:2]
    if n_poor in (0, n):
        return Ranking([0.0] * len(FEATURES), float(np.log(CUT / (1 - CUT))))
    mean, spread = np.array(facts[2:], float).reshape(2, -1)
    spread = spread + 1e-9
    w = np.zeros(2 * len(FEATURES))
    best, lowest, step = w, np.inf, w
    for _ in range(rounds):
        loss, ahead = _newton_step(*_sums_by_score(examples, mean, spread, w), w, penalty)
        if loss <= lowest:
            best, lowest, step = w, loss, ahead
        else:  # too far
            step = step / 2
        if np.abs(step).max() < 1e-3:
            break
        w = best + step
    linear, square = best[:len(mean)] / spread, best[len(mean):] / spread**2
    # written out as a polynomial in the features themselves
    weights = [*(linear - 2 * square * mean).tolist(), *square.tolist()]
    cut = exact_quantile(examples.select(_weighted(weights).alias("score")), [], "score", n_poor / n).first()["quantile"]
    return Ranking(weights, float(np.log(CUT / (1 - CUT)) - cut))


def _weighted(weights: list[float]) -> Column:
    """The weighted sum of ``features`` and, if there are twice as many weights, of their squares."""
    total = F.lit(0.0)
    for i, weight in enumerate(weights):
        feature = F.col("features")[i % len(FEATURES)]
        total = total + F.lit(weight) * (feature if i < len(FEATURES) else feature * feature)
    return total


def score_quality(measured: DataFrame, ranking: Ranking, key: str = "doc_id") -> DataFrame:
    """``key``, ``score`` from 0 to 1 and ``predicted`` (1 from ``CUT`` up) for every measured text."""
    total = _weighted(ranking.weights) + ranking.offset
    score = 1 / (1 + F.exp(-F.greatest(F.least(total, F.lit(500.0)), F.lit(-500.0))))
    return measured.select(key, score.alias("score"), F.when(score >= CUT, 1).otherwise(0).alias("predicted"))
