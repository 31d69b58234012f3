"""Rule-based quality filter as one projection of built-in functions.

``RULES`` is a table of thresholds on length, symbol, stop-word and line
ratios.  ``judge_quality`` compiles it with the counts it needs into a single
``select``: no user functions, no shuffle, one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A document passes if ``low <= count / per <= high``; a zero ``per`` passes."""

    name: str
    count: str
    per: str
    low: float
    high: float


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 3.0, 12.0),
    Rule("symbols_per_word", "n_symbols", "n_words", 0.0, 0.1),
    Rule("exclamations_per_word", "n_exclamations", "n_words", 0.0, 0.3),
    Rule("stop_words", "n_stop_words", "n_words", 0.02, 0.6),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.5),
)

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "for", "with", "was", "on",
    "der", "die", "das", "und", "ist", "nicht", "von", "zu", "den", "ein",
    "le", "la", "les", "de", "des", "et", "que", "une", "pour",
    "el", "los", "las", "en", "por", "se", "un",
)

_SYMBOL = r"[#*$%&|<>]"
_SPACE = r"[\x20\x09-\x0D]"
_NO_SPACE = r"[^\x20\x09-\x0D]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _covered(places: Column) -> Column:
    """How many words the three-word windows starting at these sorted places cover."""
    return F.aggregate(
        places, F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda acc, at: F.struct((acc["words"] + F.least(F.lit(3), at - acc["last"])).alias("words"), at.alias("last")),
        lambda acc: acc["words"])


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text holds at least twice."""
    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(ordered, lambda o: F.transform(
            F.filter(F.transform(o, lambda x, i: F.struct(
                x["i"].alias("i"),
                (((i > 0) & (F.get(o, i - 1)["h"] == x["h"])) |
                 F.coalesce(F.get(o, i + 1)["h"] == x["h"], F.lit(False))).alias("again"))), lambda x: x["again"]),
            lambda x: x["i"]))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            _covered(F.sort_array(repeated)))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - 3),
                           lambda i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)))

    return F.when(F.size(words) < 3, F.lit(0)).otherwise(
        _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(windows(hashes), count)))


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, stop_words: Sequence[str] = STOP_WORDS,
                  least_words: int = 50, most_repeated: float = 0.5, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Counts, the names of failed rules and the verdict for every row of ``docs``.

    The base check fails a text with fewer than ``least_words`` words or with
    more than ``most_repeated`` of its words in repeated three-word windows.  A
    null text counts as empty: all counts are 0 and the base check fails.
    ``stop_words`` are in lower case and match in any case; texts in languages
    that they do not cover need words of their own, or fail that rule.  Only
    ``key`` and ``text`` are read, so other columns cannot clash; repeated rows
    are judged one by one.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def counts(pieces: Column) -> Column:
        # one more piece than there are space characters
        characters = F.length(whole) - F.size(pieces) + 1
        lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(_NO_SPACE))
        return _let(F.array_remove(pieces, ""), lambda words: _let(lines, lambda line: F.struct(
            F.size(words).cast("long").alias("n_words"),
            characters.cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
            (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(line).cast("long").alias("n_lines"),
            F.regexp_count(whole, F.lit("!")).cast("long").alias("n_exclamations"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(list(stop_words)))).cast("long").alias("n_stop_words"))))

    def verdict(c: Column) -> Column:
        base_failed = (c["n_words"] < least_words) | (c["n_repeat_words"] > most_repeated * c["n_words"])
        failed = F.filter(F.array(*[
            F.when((c[r.per] > 0) & ~(c[r.count] / c[r.per]).between(r.low, r.high), F.lit(r.name)) for r in rules
        ]), lambda name: name.isNotNull())
        return F.struct(c.alias("counts"), base_failed.alias("base_failed"), failed.alias("failed_rules"))

    judged = docs.select(F.col(key), F.explode(F.array(_let(_let(F.split(whole, _SPACE), counts), verdict))).alias("v"))
    return judged.select(
        key, "v.counts.*", "v.base_failed", "v.failed_rules",
        (~F.col("v.base_failed") & (F.size("v.failed_rules") == 0)).alias("kept"))
