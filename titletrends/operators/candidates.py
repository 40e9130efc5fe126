"""Landed records as candidate papers for the store, with their arrival order.

A candidate carries the store's columns plus ``landing_id`` and ``arrival``, a
struct ``(landing_id, fetched_at, position, container_id)`` that is unique per
landed record and orders records the way they arrived: by landing run, then
page or feed fetch time, then place in it. Landing runs never mix sources, so
the same order ranks both sources together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.fields import (decimal_key, extract_arxiv_id, extract_doi, parse_published_date,
                                query_range)
from ..sources.landing import scan_arxiv_feed
from .normalize import author_names, declared_english, filter_english_titles, stored_journals

CANDIDATE_COLUMNS = ["api_name", "api_id", "title", "doi", "published_date", "publisher",
                     "authors", "journals", "landing_id", "arrival"]


def arrival(landing_id: str, fetched_at: str, position: str, container: str) -> Column:
    return F.struct(F.col(landing_id).alias("landing_id"), F.col(fetched_at).alias("fetched_at"),
                    F.col(position).alias("position"), F.col(container).alias("container_id"))


def core_records(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Every hit that has a page header, as a work record with its arrival order."""
    q_start, q_end = query_range("query")
    # The searched range is parsed once per page, before pages meet their hits.
    header = pages.select("page_id", "landing_id", "fetched_at", q_start.alias("range_start"),
                          q_end.alias("range_end"))
    joined = hits.join(header, "page_id", "inner")
    return joined.select(
        F.lit("core").alias("api_name"), decimal_key("id").alias("api_id"), "title",
        extract_doi().alias("doi"), parse_published_date("publishedDate").alias("published_date"),
        "publisher", author_names().alias("authors"), stored_journals().alias("journals"),
        "landing_id", arrival("landing_id", "fetched_at", "position", "page_id").alias("arrival"),
        "language", "range_start", "range_end")


def core_candidates(hits: DataFrame, pages: DataFrame,
                    lists: Mapping[str, Sequence[str]] | DataFrame) -> DataFrame:
    """Aggregator hits that may enter the store.

    Cheap tests first: declared language absent or ``en``, publication date
    inside the searched range of the page's query; then the English title rule
    (``lists`` may be word lists or the stop-word table).
    """
    recs = core_records(hits, pages)
    in_range = F.col("published_date").between(F.col("range_start"), F.col("range_end"))
    # The rule sees a title only where the page's range has let it through. So it needs the
    # page, and the optimizer can't move it below the join, where it would run on every hit.
    kept = recs.where(declared_english()).where(in_range).withColumn("_title", F.when(in_range, F.col("title")))
    return filter_english_titles(kept, lists, "_title", key=["arrival"]).select(*CANDIDATE_COLUMNS)


def arxiv_records(feeds: DataFrame) -> DataFrame:
    """Every Atom entry of every feed as a work record with its arrival order."""
    entries = scan_arxiv_feed(feeds)
    empty_journals = F.array().cast(f"array<{schemas.STORED_JOURNAL.simpleString()}>")
    return entries.select(
        F.lit("arxiv").alias("api_name"), extract_arxiv_id("id").alias("api_id"), "title",
        F.lit(None).cast("string").alias("doi"),
        parse_published_date("published").alias("published_date"),
        F.lit(None).cast("string").alias("publisher"), "authors",
        empty_journals.alias("journals"), "landing_id",
        arrival("landing_id", "fetched_at", "position", "feed_id").alias("arrival"),
        F.try_to_date("start_date", "yyyy-MM-dd").alias("range_start"),
        F.try_to_date("end_date", "yyyy-MM-dd").alias("range_end"))


def arxiv_candidates(feeds: DataFrame, lists: Mapping[str, Sequence[str]] | DataFrame) -> DataFrame:
    """Preprint entries published in their feed's searched week with an English title."""
    recs = arxiv_records(feeds)
    kept = recs.where(F.col("published_date").between(F.col("range_start"), F.col("range_end")))
    return filter_english_titles(kept, lists, key=["arrival"]).select(*CANDIDATE_COLUMNS)


def union_sources(*candidates: DataFrame) -> DataFrame:
    """Both sources as one set of candidate records."""
    out = candidates[0]
    for c in candidates[1:]:
        out = out.unionByName(c)
    return out
