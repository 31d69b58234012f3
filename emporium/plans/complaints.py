"""What unhappy customers write about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.text import plain_letters
from emporium.plans.models import review_text_examples


def complaint_terms(raw_reviews: DataFrame) -> DataFrame:
    """Per word or pair of neighbouring words: negative and positive reviews that hold it, and the log-odds.

    Scores 1 and 2 are negative, 4 and 5 positive.  Case and accents do not matter.  Above 0, a term is
    typical of complaints; half a review is added to every count, so rare terms stay finite.
    """
    rated = review_text_examples(raw_reviews, with_score=True).where("review_score <> 3")
    # anything but letters and blanks parts neighbours
    runs = F.split(F.regexp_replace(plain_letters("message"), r"[^\p{L}\p{IsWhite_Space}]+", "|"), r"\|")
    words = F.transform(runs, lambda run: F.filter(F.split(run, r"\p{IsWhite_Space}+"), lambda w: w != ""))
    terms = rated.select("label", words.alias("runs")).selectExpr("label", """
        array_distinct(flatten(transform(runs, words -> concat(words,
            transform(slice(words, 2, greatest(size(words) - 1, 0)), (w, i) -> concat(words[i], ' ', w)))))) AS terms""")
    counts = terms.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count_if(F.col("label") == 1).alias("negative_reviews"), F.count_if(F.col("label") == 0).alias("positive_reviews"))
    totals = rated.agg(F.count_if(F.col("label") == 1).alias("negative"), F.count_if(F.col("label") == 0).alias("positive")).first()
    n, p = F.col("negative_reviews"), F.col("positive_reviews")
    odds = (n + 0.5) * (totals["positive"] - p + 0.5) / ((totals["negative"] - n + 0.5) * (p + 0.5))
    return counts.withColumn("log_odds", F.log(odds))
