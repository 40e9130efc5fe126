"""Each operator applied to its whole table, with the settings used in production.

Every job takes (spark, tables_dir), where ``tables_dir`` holds one Parquet
dataset for each table, and returns a DataFrame.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titletrends.llm import (language_id, licenses, mixing, near_dedup, packing, passages, pieces, quality, url_rules,
                             vector_dedup)

URL_RULES = """VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
                      ('net', '/es/', 'block'), ('net', '/fr/', 'block') AS rules(host, path, verdict)"""


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer that training sequences are made with; ``folder`` defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    held_out tells which documents were never learned from, so that accuracy can be
    measured on them.
    """
    documents = read(spark, tables_dir, "documents")
    draw = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    model = language_id.fit(documents.where(draw != 2).select("text", "lang"))
    marked = documents.select("doc_id", F.coalesce(draw == 2, F.lit(False)).alias("held_out"), "text")
    return language_id.predict(marked, model, ["doc_id", "held_out"])


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.95 or more."""
    return vector_dedup.near_vectors(read(spark, tables_dir, "embeddings"), cosine=0.95)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be used, by URL_RULES."""
    return url_rules.judge_urls(read(spark, tables_dir, "pages"), spark.sql(f"SELECT * FROM {URL_RULES}"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack(read(spark, tables_dir, "documents"), tokenizer_definition())


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by sharing 85 percent of their three-word shingles."""
    return near_dedup.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share with earlier ones."""
    return passages.repeated_passages(read(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the learned quality rules keep it."""
    documents = read(spark, tables_dir, "documents")
    rules = quality.learn_rules(documents, read(spark, tables_dir, "labels"))
    judged = quality.judge(quality.text_counts(documents, ["doc_id"]), rules)
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept", "rule")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with whether decoding them gives the text back.

    A null text counts as empty.
    """
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_and_verify(read(spark, tables_dir, "documents"), model)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mix in which sources weigh 3, 1 and 2 in turn."""
    return mixing.mix_sources(read(spark, tables_dir, "documents"))
