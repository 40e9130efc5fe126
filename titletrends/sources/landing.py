"""Readers for the landed and stored tables, always with explicit schemas.

``tables_dir`` is any folder (local, HDFS, object store) holding one Parquet
dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

# Word lists longer than this are not inlined into expressions; callers switch
# to join-based matching instead.
INLINE_WORD_LIMIT = 50_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed or stored table with its declared schema."""
    return spark.read.schema(schemas.LANDED[name]).parquet(table_path(tables_dir, name))


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


def stopword_union(stop: DataFrame, languages: Iterable[str] | None = None) -> DataFrame:
    """Distinct words of the chosen languages' stop-word lists (all languages by default)."""
    if languages is not None:
        stop = stop.where(F.col("language").isin(*sorted(set(languages))))
    return stop.select("word").distinct()


class WordListTooLarge(ValueError):
    """A word list exceeds the size that may be inlined into an expression."""


def word_lists(stop: DataFrame, languages: Iterable[str] | None = None,
               limit: int = INLINE_WORD_LIMIT) -> dict[str, list[str]]:
    """Stop words grouped by language, for inlining as literal sets.

    The list is a small reference table; its size is checked before it is
    brought to the driver, and an oversized list raises so callers can use the
    join-based path.
    """
    if languages is not None:
        stop = stop.where(F.col("language").isin(*sorted(set(languages))))
    pairs = stop.select("language", "word").where(F.col("word").isNotNull()).distinct()
    rows = pairs.limit(limit + 1).collect()
    if len(rows) > limit:
        raise WordListTooLarge(f"more than {limit} stop words")
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r["language"], []).append(r["word"])
    return {k: sorted(v) for k, v in out.items()}


def all_words(lists: dict[str, list[str]]) -> list[str]:
    return sorted({w for ws in lists.values() for w in ws})


def core_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "core_hits")


def core_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "core_pages")


def arxiv_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "arxiv_feeds")


def distinct_hits(hits: DataFrame) -> DataFrame:
    """One row per (page_id, position); rows sharing that pair are exact copies."""
    return hits.dropDuplicates(["page_id", "position"])


def scan_core_pages(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per hit whose page has a header row, carrying the page's landing data.

    Repeated hits stay repeated; pages without hits add nothing and hits
    without a page row are left out.
    """
    header = pages.select("page_id", "landing_id", "scroll_id", "page_no", "fetched_at")
    joined = hits.join(header, "page_id", "inner")
    return joined.select("landing_id", "scroll_id", "page_no", "fetched_at",
                         *[c for c in schemas.CORE_HITS.fieldNames()])


XML_OPTIONS = {
    # Keep titles exactly as written: wrapped lines and their indentation.
    "ignoreSurroundingSpaces": "false",
    # A malformed document becomes a null row instead of failing the batch.
    "mode": "PERMISSIVE",
}


def scan_arxiv_feed(feeds: DataFrame) -> DataFrame:
    """One row per Atom ``entry`` of each feed document, position from 0.

    Parsed with an explicit entry schema; a feed without entries or a malformed
    document adds no rows. Entity references are decoded by the parser.
    """
    parsed = feeds.select(
        "feed_id", "landing_id", "start_date", "end_date", "fetched_at",
        F.from_xml("body", schemas.ATOM_FEED, XML_OPTIONS).alias("doc"))
    entries = parsed.select(
        "feed_id", "landing_id", "start_date", "end_date", "fetched_at",
        F.posexplode(F.coalesce(F.col("doc.entry"),
                                F.array().cast(f"array<{schemas.ATOM_ENTRY.simpleString()}>"))))
    return entries.select(
        "feed_id", "landing_id", "start_date", "end_date", "fetched_at",
        F.col("pos").cast("int").alias("position"),
        F.col("col.id").alias("id"),
        F.col("col.published").alias("published"),
        F.col("col.updated").alias("updated"),
        F.col("col.title").alias("title"),
        F.coalesce(F.transform(F.col("col.author"), lambda a: a["name"]),
                   F.array().cast("array<string>")).alias("authors"),
    )
