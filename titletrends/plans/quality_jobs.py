"""Data-quality and language jobs over the landed aggregator tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import language_model as lm
from ..operators import quality
from ..session import fresh_dir, materialize
from ..sources import landing
from .record_jobs import _PUBLISHED_DATE

_QUERY_LO = r"CAST(regexp_extract(query, 'publishedDate\s*>=\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)"
_QUERY_HI = r"CAST(regexp_extract(query, 'publishedDate\s*<=\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)"

VALIDATE_CORE_HITS_SQL = rf"""
WITH f AS (
    SELECT page_id, position, count(*) AS copies, any_value(id) AS id, any_value(title) AS title,
           any_value(publishedDate) AS publishedDate, any_value(journals) AS journals,
           any_value(language) AS language
    FROM core_hits GROUP BY page_id, position),
j AS (
    SELECT f.*, p.page_id AS header_id, p.query, {_PUBLISHED_DATE} AS d
    FROM f LEFT JOIN core_pages p ON p.page_id = f.page_id),
r AS (
    SELECT page_id, position, id, list_filter([
        CASE WHEN d IS NULL THEN 'bad_date' END,
        CASE WHEN coalesce(len(list_filter(journals, lambda jj: coalesce(len(list_filter(
                 jj.identifiers, lambda x: contains(x, 'issn') AND len(string_split(x, ':')) < 2)),
                 0) > 0)), 0) > 0 THEN 'bad_issn' END,
        CASE WHEN title IS NULL OR NOT regexp_matches(title, '\p{{L}}') THEN 'no_title' END,
        CASE WHEN language IS NOT NULL AND language.code IS NULL THEN 'null_language_code' END,
        CASE WHEN header_id IS NULL THEN 'orphan_page' END,
        CASE WHEN d IS NOT NULL AND header_id IS NOT NULL
                  AND NOT (d BETWEEN {_QUERY_LO} AND {_QUERY_HI}) THEN 'outside_query' END,
        CASE WHEN copies > 1 THEN 'repeated_row' END], lambda x: x IS NOT NULL) AS reasons
    FROM j)
SELECT page_id, position, id, reasons FROM r WHERE len(reasons) > 0"""

LANDING_SUMMARY_SQL = """
WITH per_page AS (SELECT page_id, count(*) AS r, count(DISTINCT position) AS pos
                  FROM core_hits GROUP BY page_id),
p AS (SELECT c.*, coalesce(pp.r, 0) AS r, coalesce(pp.pos, 0) AS pos
      FROM core_pages c LEFT JOIN per_page pp ON pp.page_id = c.page_id),
ends AS (SELECT landing_id, bool_and(last_r = 0) AS terminated
         FROM (SELECT landing_id, scroll_id, arg_max(r, page_no) AS last_r
               FROM p GROUP BY landing_id, scroll_id)
         GROUP BY landing_id),
ids AS (SELECT c.landing_id, count(DISTINCT h.id) AS n
        FROM core_hits h JOIN core_pages c ON c.page_id = h.page_id GROUP BY c.landing_id)
SELECT p.landing_id, count(*) AS n_pages, CAST(sum(CASE WHEN r = 0 THEN 1 ELSE 0 END) AS BIGINT)
       AS n_empty_pages, CAST(sum(r) AS BIGINT) AS n_hit_rows,
       CAST(coalesce(ids.n, 0) AS BIGINT) AS n_distinct_ids,
       CAST(sum(r) - sum(pos) AS BIGINT) AS n_repeated_rows, ends.terminated,
       min(p.fetched_at) AS first_fetched_at, max(p.fetched_at) AS last_fetched_at
FROM p LEFT JOIN ends ON ends.landing_id = p.landing_id
       LEFT JOIN ids ON ids.landing_id = p.landing_id
GROUP BY p.landing_id, ends.terminated, ids.n"""


def validate_core_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defective landed hits with their reasons, as written to a quarantine table."""
    hits = landing.core_hits(spark, tables_dir)
    pages = landing.core_pages(spark, tables_dir)
    path = fresh_dir(spark, "quarantine")
    quality.quarantine(hits, pages, path)
    return spark.read.parquet(path).select("page_id", "position", "id", "reasons")


def landing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per aggregator landing run: pages, hits, repeats and whether scrolls ended."""
    return quality.landing_summary(landing.core_hits(spark, tables_dir),
                                   landing.core_pages(spark, tables_dir))


def detect_title_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every landed title with a language learned from declared codes.

    Rows whose id is divisible by 5 are held out of training so accuracy can
    be measured on them.
    """
    hits = materialize(landing.distinct_hits(landing.core_hits(spark, tables_dir)).select(
        "page_id", "position", "id", "title", F.col("language.code").alias("code")), "titles")
    training = hits.where(F.col("code").isNotNull() & (F.col("id") % 5 != 0))
    model = lm.train(training)
    return lm.predict(model, hits).select("page_id", "position", "language")
