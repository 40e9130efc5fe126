"""From crawled documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir): the session, the documents that the
stage before has kept, and the folder of the other tables. Its result is written
as Parquet and read again, so a stage can be repeated or inspected by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from titletrends.llm import jobs, language_id, near_dedup, packing, passages, quality
from titletrends.llm.key_filter import split_by_keys
from titletrends.session import free_shuffles, materialize

#: A text that shares no letter run with any known language scores one in their number.
MIN_LANGUAGE_SCORE = 0.3


def _boxed(docs: DataFrame) -> DataFrame:
    """The text beside a struct of the other columns, whose names can then clash with nothing."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text")


def _unboxed(boxed: DataFrame, docs: DataFrame) -> DataFrame:
    return boxed.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the base limits or the rules learned from ``labels`` reject."""
    rules = quality.learn_rules(docs, jobs.read(spark, sf_dir, "labels"))
    return _unboxed(quality.judge(quality.text_counts(_boxed(docs)), rules).where("kept"), docs)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents without letters and those that resemble no language of the labelled ones."""
    model = language_id.fit(docs.select("text", "lang"))
    judged = language_id.predict(_boxed(docs), model)
    if model is None:
        return docs
    return _unboxed(judged.where((F.col("lang_pred") != language_id.UNKNOWN)
                                 & (F.col("score") >= MIN_LANGUAGE_SCORE)), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates.

    Rows that repeat a doc_id are one document; of them any one row stays. Rows without
    a doc_id stay.
    """
    copies = materialize(near_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct(), "copies")
    possible, others = split_by_keys(docs, copies)
    kept = others.union(possible.join(copies, "doc_id", "left_anti").select(*docs.columns))
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():  # then no text needs to be moved to the others with its doc_id
        return kept
    repeats = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).orderBy("text")
    return (kept.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
            .withColumn("place", F.row_number().over(repeats))
            .where("place = 1 or doc_id is null").select("row.*"))


def without_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages out of every document but the first that has them; n_chars follows the text."""
    cut = passages.remove_passages(docs, passages.repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return packing.pack(docs, jobs.tokenizer_definition())


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", known_languages),
    ("near_dedup", one_of_each_group),
    ("substring_dedup", without_shared_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``sf_dir``."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        free_shuffles(spark)
    return docs
