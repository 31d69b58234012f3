"""Turn raw documents into token ids in five stages.

Language identification drops texts without a language, exact and near copies
are reduced to one document each, sources are mixed to equal weights, and the
result is encoded.  Each stage works on all that its predecessor kept, which is
written as Parquet in between, so a lost executor costs one task at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import exact_dedup, language_id, pieces, segmentation, similarity_join, source_mix
from emporium.llm.stored import settle

ROW = "__row"
MARKS = 1 << 24


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised; texts that are null or have no letters go.

    Where no document names its language, none can be learnt, and all other texts stay.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = _keyed(docs)
    found = language_id.identify_language(rows, model, key=ROW)
    return _without(docs, rows, found.where(F.col("lang_pred") == language_id.UNKNOWN))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    rows = _keyed(docs)
    return _without(docs, rows, exact_dedup.group_copies(rows, key=ROW).where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of similar texts."""
    rows = _keyed(docs)
    groups = similarity_join.group_similar(rows, words=5, percent=80, key=ROW)
    return _without(docs, rows, groups.where(F.col(ROW) != F.col("component_id")))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source weighs the same."""
    return source_mix.mix_sources(_keyed(docs), key=ROW).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and best segmentations of every document."""
    return segmentation.encode(docs, pieces.read_model(pieces.default_model()))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("tokens", encoded),
]


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key in ``ROW`` that no two rows share.

    That is the id where every row has its own.  If ids are null or repeated, rows
    are numbered and written down, so that a number stays with its row.
    """
    if ROW in docs.columns:
        return docs
    ids = docs.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("doc_id").alias("different")).first()
    if ids["rows"] == ids["different"]:
        return docs.withColumn(ROW, F.col("doc_id"))
    return settle(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def _without(docs: DataFrame, rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The columns of ``docs`` for those of its keyed ``rows`` whose key is not in ``dropped``.

    Texts that stay are not shuffled for this.  A broadcast table of limited size marks the
    hashes of the dropped keys, 64 to a row; only documents with a marked hash are joined.
    """
    keys = settle(dropped.select(F.col(ROW).alias("dropped_row")), "dropped")

    def mark(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(MARKS))

    marks = keys.select(mark("dropped_row").alias("mark")).groupBy(F.expr("mark div 64").alias("__part")).agg(
        F.expr("bit_or(shiftleft(1L, cast(mark % 64 as int)))").alias("__bits"))
    place = rows.withColumn("__mark", mark(ROW)).withColumn("__of", F.expr("__mark div 64"))
    place = place.join(F.broadcast(marks), F.col("__of") == F.col("__part"), "left")
    marked = F.coalesce(F.getbit("__bits", (F.col("__mark") % 64).cast("int")) == 1, F.lit(False))
    doubtful = place.where(marked).join(keys, F.col(ROW) == F.col("dropped_row"), "left_anti")
    return place.where(~marked).select(*docs.columns).union(doubtful.select(*docs.columns))


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = _keyed(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
