"""Checks on landed aggregator data: per-hit defects and per-landing summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fields import parse_published_date, query_range
from ..session import materialize

REASONS = ["bad_date", "bad_issn", "no_title", "null_language_code", "orphan_page",
           "outside_query", "repeated_row"]


def _bad_issn(journals: str = "journals"):
    """Some journal identifier contains ``issn`` but has no second ``:`` field."""
    return F.coalesce(F.exists(F.col(journals), lambda j: F.coalesce(F.exists(
        j["identifiers"],
        lambda x: x.contains("issn") & (F.size(F.split(x, ":")) < 2)), F.lit(False))),
        F.lit(False))


def hit_defects(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Every distinct hit with the sorted list of its defect codes (possibly empty).

    What a hit shows by itself is worked out first, so the aggregation on
    (page_id, position) that folds and counts copies shuffles a few numbers for
    each hit and no texts; the page header is joined by its unique page_id.
    """
    own = {
        "bad_issn": _bad_issn(),
        "no_title": F.col("title").isNull() | ~F.col("title").rlike(r"\p{L}"),
        "null_language_code": F.col("language").isNotNull() & F.col("language.code").isNull(),
    }
    seen = hits.select("page_id", "position", "id", parse_published_date("publishedDate").alias("_date"),
                       *[test.alias(reason) for reason, test in own.items()])
    folded = seen.groupBy("page_id", "position").agg(
        F.count("*").alias("_copies"), *[F.any_value(c).alias(c) for c in ("id", "_date", *own)])
    header = pages.select("page_id", F.lit(True).alias("_has_page"), "query")
    joined = folded.join(header, "page_id", "left")
    date = F.col("_date")
    lo, hi = query_range("query")
    checks = {reason: F.col(reason) for reason in own} | {
        "bad_date": date.isNull(),
        "orphan_page": F.col("_has_page").isNull(),
        "outside_query": F.coalesce(date.isNotNull() & F.col("_has_page").isNotNull()
                                    & ~date.between(lo, hi), F.lit(False)),
        "repeated_row": F.col("_copies") > 1,
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in REASONS]))
    return joined.select("page_id", "position", "id", reasons.alias("reasons"))


def quarantine(hits: DataFrame, pages: DataFrame, quarantine_path: str) -> DataFrame:
    """Append defective hits with their reasons to ``quarantine_path``; return clean hits.

    Clean hits are the landed rows, unchanged (copies included), whose
    (page_id, position) has no defect. The defect list is materialised once so
    the quarantine write and the clean rows agree.
    """
    flagged = materialize(hit_defects(hits, pages).where(F.size("reasons") > 0), "defects")
    flagged.write.mode("append").parquet(quarantine_path)
    return hits.join(flagged.select("page_id", "position"), ["page_id", "position"], "left_anti")


def landing_summary(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Per landing run: pages, empty pages, hit rows, distinct ids, repeats, termination.

    A landing terminated properly when, for every scroll, its highest page_no
    delivered no hits. Hits without a page header are not counted.
    """
    per_page = hits.groupBy("page_id").agg(
        F.count("*").alias("_rows"), F.count_distinct("position").alias("_positions"))
    p = pages.join(per_page, "page_id", "left").select(
        "page_id", "landing_id", "scroll_id", "page_no", "fetched_at",
        F.coalesce("_rows", F.lit(0)).alias("_rows"),
        F.coalesce("_positions", F.lit(0)).alias("_positions"))
    scroll_end = p.groupBy("landing_id", "scroll_id").agg(
        F.max_by("_rows", "page_no").alias("_last_rows"))
    ended = scroll_end.groupBy("landing_id").agg(
        F.bool_and(F.col("_last_rows") == 0).alias("terminated"))
    ids = hits.join(pages.select("page_id", "landing_id"), "page_id", "inner") \
        .groupBy("landing_id").agg(F.count_distinct("id").alias("n_distinct_ids"))
    base = p.groupBy("landing_id").agg(
        F.count("*").alias("n_pages"),
        F.sum(F.when(F.col("_rows") == 0, 1).otherwise(0)).cast("long").alias("n_empty_pages"),
        F.sum("_rows").cast("long").alias("n_hit_rows"),
        (F.sum("_rows") - F.sum("_positions")).cast("long").alias("n_repeated_rows"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))
    out = base.join(ended, "landing_id", "left").join(ids, "landing_id", "left")
    return out.select("landing_id", "n_pages", "n_empty_pages", "n_hit_rows",
                      F.coalesce("n_distinct_ids", F.lit(0)).cast("long").alias("n_distinct_ids"),
                      "n_repeated_rows", "terminated", "first_fetched_at", "last_fetched_at")
