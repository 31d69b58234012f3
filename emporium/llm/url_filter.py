"""Allow and block lists for URLs, matched by host suffix and path prefix.

Every URL is expanded into the expressions a rule could be written as: suffixes
of its host joined with prefixes of its path, of the lengths that rules have.  Expressions and rules
meet in an equi-join on the first four bytes of their SHA-256 digests; the full
digests then confirm the match, and the longest rule decides.  The cost per URL
depends on how many lengths the rules have, not on their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: str, path: str | Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws("\n", host, path), 256))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: key, host, path, the deciding rule and the verdict.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains where the URL's path starts with the rule's path.  The
    longest fitting rule wins; of equally long ones that with the longer host,
    then ``block``.  A URL that no rule fits, or that is null or has no
    ``://``, gets ``default`` and a null rule.  Null hosts or paths of rules
    count as empty.  Each distinct host and path is judged once.  Repeated rows of ``pages`` each stay; other columns of
    ``pages`` are not read, so their names cannot clash.
    """
    listed = rules.select(F.translate(F.coalesce("host", F.lit("")), _UPPER, _LOWER).alias("rule_host"),
                          F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    # only what is as long as some rule's path, or has as many labels as some rule's host, can be a rule
    lengths, depths = (sorted(r[0] for r in listed.select(size).distinct().collect())
                       for size in (F.length("rule_path"), F.size(F.split("rule_host", r"\."))))
    listed = listed.withColumn("rule_digest", _digest("rule_host", "rule_path"))

    places = pages.select(F.col(key).alias(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    suffixes = F.transform(F.filter(F.array(*[F.lit(n) for n in depths]).cast("array<int>"),
                                    lambda n: n <= F.size(F.split("host", r"\."))),
                           lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    prefixes = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = (
        places.select("host", "path").distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"))
        .select("host", "path", "suffix", F.explode(prefixes).alias("length"))
        .withColumn("digest", _digest("suffix", F.substring("path", F.lit(1), F.col("length"))))
    )
    rule = F.struct((F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host"),
                    F.col("rule_verdict").alias("verdict"), F.concat("rule_host", "rule_path").alias("rule"))
    won = (
        expressions.join(listed, F.substring("digest", 1, 4) == F.substring("rule_digest", 1, 4))
        .groupBy("host", "path")
        # confirmed here, as Spark would make a filter part of the join's key
        .agg(F.max(F.when(F.col("digest") == F.col("rule_digest"), rule)).alias("won"))
    )
    return places.join(won, ["host", "path"], "left").select(
        key, "host", "path", F.col("won.rule").alias("rule"),
        F.coalesce("won.verdict", F.lit(default)).alias("verdict"))
