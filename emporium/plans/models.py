"""Predictive models trained and scored with Spark ML.

Both models hold out orders or reviews by the first hex character of their
id: ids starting with 0-b train, the rest are scored.  Features are built
with DataFrame expressions, the estimators are distributed Spark ML ones,
and the output is one probability per held-out row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    NGram,
    OneHotEncoder,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import days_between
from emporium.plans import silver as S

TRAIN_PREFIX = "^[0-9a-b]"


def is_training(id_col: str):
    """True for ids whose first character is 0-9, a or b."""
    return F.col(id_col).rlike(TRAIN_PREFIX)


def _fit(pipeline: Pipeline, train: DataFrame):
    """Fit with the training rows persisted, so each estimator pass reads them once.

    Persisted blocks lost with an executor are recomputed from lineage.
    """
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(train)
    finally:
        train.unpersist()


# ------------------------------------------------------- late deliveries

LATE_NUMERIC = ("items", "price", "freight", "mean_km", "max_km", "sellers", "estimated_days",
                "purchase_hour", "purchase_dow", "purchase_month", "purchase_year", "freight_ratio")
LATE_CATEGORICAL = ("customer_state", "seller_state", "category")


def late_delivery_examples(orders: DataFrame, item_facts: DataFrame) -> DataFrame:
    """One row per delivered order with an estimate: purchase-time features and the late label."""
    per_order = item_facts.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("price").cast("double")).alias("price"),
        F.sum(F.col("freight_value").cast("double")).alias("freight"),
        F.avg("avg_distance_km").alias("mean_km"),
        F.max("avg_distance_km").alias("max_km"),
        F.countDistinct("seller_id").alias("sellers"),
        F.max("customer_state").alias("customer_state"),
        F.max("seller_state").alias("seller_state"),
        F.max("category_name_english").alias("category"),
    )
    done = orders.filter(F.col("order_delivered_customer_date").isNotNull()
                         & F.col("order_estimated_delivery_date").isNotNull())
    purchase = F.col("order_purchase_timestamp")
    base = done.select(
        "order_id",
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("double").alias("label"),
        days_between(purchase, "order_estimated_delivery_date").cast("double").alias("estimated_days"),
        F.hour(purchase).cast("double").alias("purchase_hour"),
        F.dayofweek(purchase).cast("double").alias("purchase_dow"),
        F.month(purchase).cast("double").alias("purchase_month"),
        F.year(purchase).cast("double").alias("purchase_year"),
    )
    joined = base.join(per_order, "order_id", "left")
    return joined.select(
        "order_id", "label",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in LATE_NUMERIC if c != "freight_ratio"],
        F.coalesce(F.col("freight") / F.when(F.col("price") > 0, F.col("price")), F.lit(0.0)).alias("freight_ratio"),
        *[F.coalesce(F.col(c), F.lit("NONE")).alias(c) for c in LATE_CATEGORICAL],
    )


def late_delivery_model(orders: DataFrame, item_facts: DataFrame, seed: int = 7) -> DataFrame:
    """Late-delivery probability for every held-out delivered order (gradient-boosted trees)."""
    examples = late_delivery_examples(orders, item_facts)
    train = examples.filter(is_training("order_id"))
    test = examples.filter(~is_training("order_id"))
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in LATE_CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in LATE_CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in LATE_CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=list(LATE_NUMERIC) + [f"{c}_vec" for c in LATE_CATEGORICAL],
                                outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=25, maxDepth=4, stepSize=0.15, seed=seed)
    model = _fit(Pipeline(stages=[*indexers, encoder, assembler, gbt]), train)
    scored = model.transform(test)
    return scored.select("order_id", vector_to_array("probability")[1].alias("late_probability"))


# ------------------------------------------------------- review messages

def review_text_examples(raw_reviews: DataFrame, with_score: bool = False) -> DataFrame:
    """Silver reviews with a message on their winning raw row and a score of 1 to 5."""
    prepared = S.prepare_reviews(raw_reviews, keep_message=True)
    winners = S.winners_reviews(prepared, extra=["__message"])
    rows = winners.filter(F.col("__message").isNotNull() & F.col("review_score").between(1, 5))
    return rows.select(
        "review_id", "order_id",
        F.col("__message").alias("message"),
        (F.col("review_score") <= 2).cast("double").alias("label"),
        *(["review_score"] if with_score else []),
    )


def review_text_model(raw_reviews: DataFrame, num_features: int = 1 << 14) -> DataFrame:
    """Negative-review probability for every held-out review from its message alone.

    Text is lower-cased and trimmed, split into words, and represented by
    hashed word and word-pair counts weighted by IDF; a logistic regression
    gives the probability.
    """
    examples = review_text_examples(raw_reviews)
    train = examples.filter(is_training("review_id"))
    test = examples.filter(~is_training("review_id"))
    clean = SQLTransformer(statement="SELECT *, trim(lower(message)) AS text FROM __THIS__")
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}]+", toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features)
    tf_pairs = HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=num_features)
    assemble = VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01)
    model = _fit(Pipeline(stages=[clean, tokens, pairs, tf_words, tf_pairs, assemble, idf, lr]), train)
    scored = model.transform(test)
    return scored.select("review_id", "order_id", vector_to_array("probability")[1].alias("negative_probability"))
