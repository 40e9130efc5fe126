"""Source records to the common work record, its filters, and the flat tables.

All steps are narrow (no shuffle): projections and filters over one row at a
time, so they fuse into the scan's codegen stage.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.fields import (decimal_key, extract_arxiv_id, extract_doi, extract_issn,
                                parse_published_date)
from ..functions.text import english_rule, letter_runs, mostly_ascii
from ..sources.landing import WordListTooLarge, word_lists

WORK_FIELDS = ["id", "title", "doi", "publishedDate", "publisher", "authors",
               "identifiers", "journals"]


def _empty(element) -> Column:
    return F.array().cast(f"array<{element.simpleString()}>")


def author_names(authors: str | Column = "authors") -> Column:
    """``[{name}]`` entries as a plain list of names, order, nulls and repeats kept."""
    col = F.col(authors) if isinstance(authors, str) else authors
    return F.transform(col, lambda a: a["name"])


def normalize_core(hits: DataFrame, keep: Sequence[str] = ("page_id", "position")) -> DataFrame:
    """Aggregator hits reduced to the eight work fields, authors as names."""
    return hits.select(*keep, "id", "title", "doi", "publishedDate", "publisher",
                       author_names().alias("authors"), "identifiers", "journals")


def normalize_arxiv(entries: DataFrame, keep: Sequence[str] = ("feed_id", "position")) -> DataFrame:
    """Parsed Atom entries as work records: no doi, publisher, identifiers or journals."""
    return entries.select(
        *keep, extract_arxiv_id("id").alias("id"), "title",
        F.lit(None).cast("string").alias("doi"), F.col("published").alias("publishedDate"),
        F.lit(None).cast("string").alias("publisher"), "authors",
        _empty(schemas.IDENTIFIER).alias("identifiers"),
        _empty(schemas.LANDED_JOURNAL).alias("journals"))


def declared_english(language: str = "language") -> Column:
    """Declared language absent, or its code exactly ``en``."""
    return F.col(language).isNull() | F.coalesce(F.col(f"{language}.code") == F.lit("en"),
                                                 F.lit(False))


def filter_declared_language(hits: DataFrame) -> DataFrame:
    """Keep hits whose declared language is absent or exactly ``en`` (cheap, run first)."""
    return hits.where(declared_english())


def filter_english_titles(df: DataFrame, lists: Mapping[str, Sequence[str]] | DataFrame,
                          title: str = "title", key: Sequence[str] | None = None,
                          english: str = "english") -> DataFrame:
    """Keep rows whose title passes the fixed English letter and stop-word rule.

    ``lists`` is either per-language word lists or the stop-word table. A table
    small enough is inlined as hash sets; a larger one is matched with a join,
    which needs ``key`` columns identifying a row (equal keys must be copies).
    """
    if isinstance(lists, DataFrame):
        try:
            lists = word_lists(lists)
        except WordListTooLarge:
            if not key:
                raise
            return _english_by_join(df, lists, title, list(key), english)
    return df.where(english_rule(title, lists))


def _english_by_join(df: DataFrame, stop: DataFrame, title: str, key: list[str],
                     english: str) -> DataFrame:
    """The English rule with stop-word hits counted by a join instead of inline sets."""
    tokens = df.select(*key, F.explode(letter_runs(title)).alias("_tok"))
    pairs = stop.select("language", F.col("word").alias("_tok")).distinct()
    per_lang = tokens.join(pairs, "_tok").groupBy(*key, "language").agg(F.count("*").alias("_c"))
    per_row = per_lang.groupBy(*key).agg(
        F.max(F.when(F.col("language") == english, F.col("_c"))).alias("_en"),
        F.max(F.when(F.col("language") != english, F.col("_c"))).alias("_other"))
    joined = df.join(per_row.dropDuplicates(key), key, "left")
    ok = mostly_ascii(title) & (F.coalesce("_en", F.lit(0)) >= F.coalesce("_other", F.lit(0)))
    return joined.where(ok).drop("_en", "_other")


def with_published_date(df: DataFrame, source: str = "publishedDate") -> DataFrame:
    return df.withColumn("published_date", parse_published_date(source))


def filter_published_range(df: DataFrame, start: str, end: str,
                           date: str = "published_date") -> DataFrame:
    """Keep rows whose date lies in ``[start, end]``; null dates never pass."""
    return df.where(F.col(date).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def paper_table(records: DataFrame, keep: Sequence[str] = ("page_id", "position")) -> DataFrame:
    """One flat paper row per record: id, title, resolved doi, date and publisher."""
    return records.select(*keep, "id", "title", extract_doi().alias("doi"),
                          parse_published_date("publishedDate").alias("published_date"),
                          "publisher")


def author_table(records: DataFrame, keep: Sequence[str] = ("page_id", "position"),
                 names: Column | None = None) -> DataFrame:
    """One row per author entry, ordinal from 1; an empty list gives none."""
    names = author_names() if names is None else names
    return records.select(*keep, F.col("id").alias("paper_id"),
                          F.posexplode(names).alias("_pos", "name")) \
        .select(*keep, (F.col("_pos") + 1).cast("int").alias("ordinal"), "paper_id", "name")


def stored_journals(journals: str | Column = "journals") -> Column:
    """Landed journal entries as ``(issn, name)`` structs."""
    col = F.col(journals) if isinstance(journals, str) else journals
    return F.transform(col, lambda j: F.struct(extract_issn(j["identifiers"]).alias("issn"),
                                               j["title"].alias("name")))


def journal_table(records: DataFrame, keep: Sequence[str] = ("page_id", "position")) -> DataFrame:
    """One row per journal entry, ordinal from 1, with its ISSN and name."""
    return records.select(*keep, F.col("id").alias("paper_id"),
                          F.posexplode("journals").alias("_pos", "_j")) \
        .select(*keep, (F.col("_pos") + 1).cast("int").alias("ordinal"), "paper_id",
                extract_issn("_j.identifiers").alias("issn"), F.col("_j.title").alias("name"))


def tag_source(records: DataFrame, source: str, keep: Sequence[str] = ("page_id", "position"),
               numeric_id: bool = True) -> DataFrame:
    """The source name and the record id as the store's text key."""
    key = decimal_key("id") if numeric_id else F.col("id").cast("string")
    return records.select(*keep, F.lit(source).alias("api_name"), key.alias("api_id"))


HitMapping = Callable[[Column], Column]


def default_hit_mapping(hit: Column) -> Column:
    """Nothing unless the declared language is absent or ``en``; else the work fields."""
    record = F.struct(hit["id"].alias("id"), hit["title"].alias("title"),
                      hit["doi"].alias("doi"), hit["publishedDate"].alias("publishedDate"),
                      hit["publisher"].alias("publisher"),
                      author_names(hit["authors"]).alias("authors"),
                      hit["identifiers"].alias("identifiers"), hit["journals"].alias("journals"))
    ok = hit["language"].isNull() | F.coalesce(hit["language"]["code"] == F.lit("en"),
                                               F.lit(False))
    return F.when(ok, record)


def transform_hits(hits: DataFrame, mapping: HitMapping = default_hit_mapping,
                   keep: Sequence[str] = ("page_id", "position")) -> DataFrame:
    """Apply a caller's Column -> Column mapping to each hit; a null result drops the hit."""
    hit = F.struct(*[F.col(c) for c in hits.columns])
    mapped = hits.select(*keep, mapping(hit).alias("_rec")).where(F.col("_rec").isNotNull())
    return mapped.select(*keep, "_rec.*")
