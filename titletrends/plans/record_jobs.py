"""Record-level jobs over landed hits and feeds: normalise, filter, flatten.

Each job reads one row per distinct (page_id, position) of the landed hits
(repeated rows are exact copies) or one row per Atom entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import fields as fx
from ..operators import normalize as nz
from ..sources import landing

KEY = ["page_id", "position"]

# DuckDB: distinct hits, and the published-date rule shared by several statements.
_DISTINCT_HITS = "(SELECT DISTINCT ON (page_id, position) * FROM core_hits)"
_PUBLISHED_DATE = """CASE WHEN regexp_full_match(substr(publishedDate, 1, 10),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND substr(publishedDate, 1, 4) <> '0000'
          AND (length(publishedDate) = 10 OR substr(publishedDate, 11, 1) IN ('T', ' '))
     THEN CAST(try_strptime(substr(publishedDate, 1, 10), '%Y-%m-%d') AS DATE) END"""
_DOI = """coalesce(doi, list_filter(identifiers, lambda x: x.type = 'DOI')[-1].identifier)"""
_ISSN = """string_split(list_filter({ids}, lambda x: contains(x, 'issn'))[-1], ':')[2]"""

NORMALIZE_CORE_SQL = f"""
SELECT page_id, position, id, title, doi, publishedDate, publisher,
       list_transform(authors, lambda a: a.name) AS authors, identifiers, journals
FROM {_DISTINCT_HITS}"""

FILTER_DECLARED_LANGUAGE_SQL = f"""
SELECT page_id, position, id FROM {_DISTINCT_HITS}
WHERE language IS NULL OR language.code = 'en'"""

_ENGLISH_RULE_SQL = r"""
runs AS (SELECT page_id, position,
                unnest(regexp_extract_all(lower(title), '\p{L}+')) AS tok FROM h),
lang_hits AS (SELECT r.page_id, r.position, s.language, count(*) AS c
              FROM runs r JOIN stop_words s ON s.word = r.tok
              GROUP BY r.page_id, r.position, s.language),
per_title AS (SELECT page_id, position,
                     coalesce(max(c) FILTER (WHERE language = 'english'), 0) AS en,
                     coalesce(max(c) FILTER (WHERE language <> 'english'), 0) AS other
              FROM lang_hits GROUP BY page_id, position),
english AS (
    SELECT h.* FROM h LEFT JOIN per_title p USING (page_id, position)
    WHERE length(regexp_replace(title, '[^\p{L}]', '', 'g')) > 0
      AND 2 * length(regexp_replace(title, '[^A-Za-z]', '', 'g'))
          > length(regexp_replace(title, '[^\p{L}]', '', 'g'))
      AND coalesce(p.en, 0) >= coalesce(p.other, 0)
)"""

FILTER_ENGLISH_TITLES_SQL = f"""
WITH h AS (SELECT page_id, position, id, title FROM {_DISTINCT_HITS} WHERE title IS NOT NULL),
{_ENGLISH_RULE_SQL}
SELECT page_id, position, id, title FROM english"""

FILTER_PUBLISHED_RANGE_SQL = f"""
SELECT * FROM (SELECT page_id, position, id, {_PUBLISHED_DATE} AS published_date
               FROM {_DISTINCT_HITS})
WHERE published_date BETWEEN DATE '2023-11-06' AND DATE '2023-11-12'"""

PAPER_TABLE_SQL = f"""
SELECT page_id, position, id, title, {_DOI} AS doi, {_PUBLISHED_DATE} AS published_date, publisher
FROM {_DISTINCT_HITS}"""

AUTHOR_TABLE_SQL = f"""
SELECT page_id, position, CAST(o AS INTEGER) AS ordinal, id AS paper_id, authors[o].name AS name
FROM (SELECT *, unnest(range(1, len(authors) + 1)) AS o FROM {_DISTINCT_HITS})"""

JOURNAL_TABLE_SQL = f"""
SELECT page_id, position, CAST(o AS INTEGER) AS ordinal, id AS paper_id,
       {_ISSN.format(ids="journals[o].identifiers")} AS issn, journals[o].title AS name
FROM (SELECT *, unnest(range(1, len(journals) + 1)) AS o FROM {_DISTINCT_HITS})"""

EXTRACT_ISSN_SQL = f"""
SELECT page_id, position, CAST(o AS INTEGER) AS ordinal,
       {_ISSN.format(ids="journals[o].identifiers")} AS issn
FROM (SELECT *, unnest(range(1, len(journals) + 1)) AS o FROM {_DISTINCT_HITS})"""

TAG_SOURCE_SQL = f"""
SELECT page_id, position, 'core' AS api_name, CAST(id AS VARCHAR) AS api_id FROM {_DISTINCT_HITS}"""

EXTRACT_DOI_SQL = f"SELECT page_id, position, {_DOI} AS doi FROM {_DISTINCT_HITS}"

PARSE_PUBLISHED_DATE_SQL = f"""
SELECT page_id, position, {_PUBLISHED_DATE} AS published_date FROM {_DISTINCT_HITS}"""

WEEK_BOUNDS_SQL = f"""
SELECT published_date,
       strftime(date_trunc('week', published_date), '%Y-%m-%d') AS start_date,
       strftime(date_trunc('week', published_date) + INTERVAL 6 DAY, '%Y-%m-%d') AS end_date
FROM (SELECT DISTINCT {_PUBLISHED_DATE} AS published_date FROM core_hits)
WHERE published_date IS NOT NULL"""

TRANSFORM_HITS_SQL = f"""
SELECT page_id, position, id, title, doi, publishedDate, publisher,
       list_transform(authors, lambda a: a.name) AS authors, identifiers, journals
FROM {_DISTINCT_HITS}
WHERE language IS NULL OR language.code = 'en'"""

SCAN_CORE_PAGES_SQL = """
SELECT p.landing_id, p.scroll_id, p.page_no, p.fetched_at, h.*
FROM core_hits h JOIN core_pages p USING (page_id)"""


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.distinct_hits(landing.core_hits(spark, tables_dir))


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.scan_arxiv_feed(landing.arxiv_feeds(spark, tables_dir))


def normalize_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct hit as a work record, authors as plain names."""
    return nz.normalize_core(_hits(spark, tables_dir))


def normalize_arxiv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Atom entry as a work record with empty identifiers and journals."""
    return nz.normalize_arxiv(_entries(spark, tables_dir))


def filter_declared_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits whose declared language is absent or exactly ``en``."""
    hits = landing.core_hits(spark, tables_dir)
    return landing.distinct_hits(nz.filter_declared_language(hits).select(*KEY, "id"))


def filter_english_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits whose title passes the fixed English rule."""
    hits = landing.core_hits(spark, tables_dir).select(*KEY, "id", "title")
    return landing.distinct_hits(nz.filter_english_titles(hits, landing.stop_words(spark, tables_dir), key=KEY))


def filter_published_range(spark: SparkSession, tables_dir: str, start: str = "2023-11-06",
                           end: str = "2023-11-12") -> DataFrame:
    """Hits published within ``[start, end]``, whole end day included."""
    hits = nz.with_published_date(landing.core_hits(spark, tables_dir).select(*KEY, "id", "publishedDate"))
    return landing.distinct_hits(nz.filter_published_range(hits, start, end).select(*KEY, "id", "published_date"))


def paper_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat paper row per distinct hit."""
    return nz.paper_table(_hits(spark, tables_dir))


def author_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per author entry of each distinct hit."""
    return nz.author_table(_hits(spark, tables_dir))


def journal_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per journal entry of each distinct hit, with its ISSN."""
    return nz.journal_table(_hits(spark, tables_dir))


def extract_issn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ISSN of every journal entry of each distinct hit."""
    return nz.journal_table(_hits(spark, tables_dir)).select(*KEY, "ordinal", "issn")


def tag_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source name and text key of every distinct hit."""
    return nz.tag_source(_hits(spark, tables_dir), "core")


def extract_doi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolved DOI of every distinct hit."""
    return nz.paper_table(_hits(spark, tables_dir)).select(*KEY, "doi")


def extract_arxiv_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preprint id, version kept, of every Atom entry."""
    return nz.normalize_arxiv(_entries(spark, tables_dir)) \
        .select("feed_id", "position", F.col("id").alias("api_id"))


def parse_published_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar date written at the start of each hit's publishedDate."""
    return _hits(spark, tables_dir).select(
        *KEY, fx.parse_published_date("publishedDate").alias("published_date"))


def week_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monday and Sunday of the week of every distinct publication date."""
    dates = landing.core_hits(spark, tables_dir) \
        .select(fx.parse_published_date("publishedDate").alias("published_date")) \
        .where(F.col("published_date").isNotNull()).distinct()
    start, end = fx.week_bounds("published_date")
    return dates.select("published_date", start.alias("start_date"), end.alias("end_date"))


def transform_hits(spark: SparkSession, tables_dir: str,
                   mapping: nz.HitMapping = nz.default_hit_mapping) -> DataFrame:
    """Each distinct hit through a caller's mapping, dropping hits mapped to nothing."""
    return landing.distinct_hits(nz.transform_hits(landing.core_hits(spark, tables_dir), mapping))


def scan_core_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit with a page header row, carrying the page's landing data."""
    return landing.scan_core_pages(landing.core_hits(spark, tables_dir),
                                   landing.core_pages(spark, tables_dir))


def scan_arxiv_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per Atom entry of every landed feed document."""
    return _entries(spark, tables_dir).select(
        "feed_id", "landing_id", "position", "id", "published", "updated", "title", "authors")
