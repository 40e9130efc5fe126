"""Keyword jobs over the landed hits and the stored paper table.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The SQL
constants state the same results in DuckDB over views named like the tables;
the test suite compares the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bursts
from ..operators import keywords as kw
from ..session import materialize
from ..sources import landing
from ..sources.store import PaperStore
from . import pipeline

# DuckDB building blocks shared by the keyword statements: tokenised dated
# titles of stored_papers, every gram with its start, and the stop positions.
_STORED_TOKENS_SQL = r"""
titles AS (
    SELECT row_number() OVER () AS rid,
           CAST(date_trunc('week', published_date) AS DATE) AS week_start_date, title
    FROM stored_papers
    WHERE published_date IS NOT NULL AND title IS NOT NULL AND title <> 'NaN'
),
tok AS (
    SELECT rid, week_start_date,
           list_filter(string_split(lower(regexp_replace(translate(title, '-Σ', ' σ'),
                       '[^\p{L} ]', '', 'g')), ' '), lambda x: x <> '') AS tokens
    FROM titles
)"""

_GRAMS_SQL = r"""
grams AS (
    SELECT rid, week_start_date, n, s AS start,
           array_to_string(tokens[s:s + n - 1], ' ') AS word
    FROM (SELECT rid, week_start_date, tokens, n,
                 unnest(range(1, len(tokens) - n + 2)) AS s
          FROM tok, (VALUES (1), (2), (3)) v(n)
          WHERE len(tokens) >= n)
),
stop_pos AS (
    SELECT DISTINCT x.rid, x.p
    FROM (SELECT rid, unnest(tokens) AS t, unnest(range(1, len(tokens) + 1)) AS p FROM tok) x
    JOIN (SELECT DISTINCT word FROM stop_words) s ON s.word = x.t
),
good AS (
    SELECT g.* FROM grams g
    WHERE NOT EXISTS (SELECT 1 FROM stop_pos sp
                      WHERE sp.rid = g.rid AND sp.p BETWEEN g.start AND g.start + g.n - 1)
),
counts AS (
    SELECT week_start_date, n, word, CAST(count(*) AS BIGINT) AS count
    FROM good GROUP BY week_start_date, n, word
),
totals AS (
    SELECT week_start_date, n, CAST(sum(count) AS BIGINT) AS total
    FROM counts GROUP BY week_start_date, n
)"""

NGRAM_COUNTS_SQL = "WITH " + _STORED_TOKENS_SQL + "," + _GRAMS_SQL + """
SELECT week_start_date, CAST(n AS INTEGER) AS n, word, count FROM counts"""

NGRAM_TOTALS_SQL = "WITH " + _STORED_TOKENS_SQL + "," + _GRAMS_SQL + """
SELECT week_start_date, CAST(n AS INTEGER) AS n, total FROM totals"""

KEYWORD_SHARE_SQL = "WITH " + _STORED_TOKENS_SQL + "," + _GRAMS_SQL + """
SELECT c.week_start_date, CAST(c.n AS INTEGER) AS n, c.word, c.count, t.total,
       CAST((20000000 * CAST(c.count AS HUGEINT) + t.total) // (2 * t.total) AS DOUBLE) / 100000
           AS week_percentage
FROM counts c JOIN totals t USING (week_start_date, n)"""

TOP_NGRAMS_PER_WEEK_SQL = "WITH " + _STORED_TOKENS_SQL + "," + _GRAMS_SQL + """
SELECT * FROM (
    SELECT week_start_date, CAST(n AS INTEGER) AS n,
           CAST(row_number() OVER (PARTITION BY week_start_date, n
                                   ORDER BY count DESC, word ASC) AS INTEGER) AS rank,
           word, count
    FROM counts)
WHERE rank <= 200"""

WEEKLY_KEYWORDS_SQL = "WITH " + _STORED_TOKENS_SQL + "," + _GRAMS_SQL + """
SELECT week_start_date, CAST(n AS INTEGER) AS n, word, count,
       CAST((20000000 * CAST(count AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 100000
           AS week_percentage
FROM (SELECT c.*, t.total,
             row_number() OVER (PARTITION BY c.week_start_date, c.n
                                ORDER BY c.count DESC, c.word ASC) AS rk
      FROM counts c JOIN totals t USING (week_start_date, n))
WHERE rk <= 200"""

KEYWORDS_FOR_RANGE_SQL = ("WITH " + _STORED_TOKENS_SQL.replace(
    "CAST(date_trunc('week', published_date) AS DATE)", "DATE '2023-09-04'").replace(
    "WHERE published_date IS NOT NULL",
    "WHERE published_date BETWEEN DATE '2023-09-04' AND DATE '2023-09-10'")
    + "," + _GRAMS_SQL + """
SELECT week_start_date, CAST(n AS INTEGER) AS n, word, count,
       CAST((20000000 * CAST(count AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 100000
           AS week_percentage
FROM (SELECT c.*, t.total,
             row_number() OVER (PARTITION BY c.n ORDER BY c.count DESC, c.word ASC) AS rk
      FROM counts c JOIN totals t USING (week_start_date, n))
WHERE rk <= 200""")

# Hit-level text steps over distinct (page_id, position) of core_hits.
_HIT_TOKENS_SQL = r"""
hits AS (SELECT DISTINCT ON (page_id, position) page_id, position, title
         FROM core_hits WHERE title IS NOT NULL),
tok AS (
    SELECT page_id, position,
           list_filter(string_split(lower(regexp_replace(translate(title, '-Σ', ' σ'),
                       '[^\p{L} ]', '', 'g')), ' '), lambda x: x <> '') AS tokens
    FROM hits
)"""

TOKENIZE_TITLES_SQL = "WITH " + _HIT_TOKENS_SQL + "\nSELECT page_id, position, tokens FROM tok"

_HIT_GRAMS_SQL = r"""
grams AS (
    SELECT page_id, position, n, s AS start, tokens[s:s + n - 1] AS parts
    FROM (SELECT page_id, position, tokens, n, unnest(range(1, len(tokens) - n + 2)) AS s
          FROM tok, (VALUES {orders}) v(n) WHERE len(tokens) >= n)
)"""

TITLE_NGRAMS_SQL = "WITH " + _HIT_TOKENS_SQL + "," + _HIT_GRAMS_SQL.format(orders="(2)") + """
SELECT page_id, position, CAST(start AS INTEGER) AS start, CAST(n AS INTEGER) AS n,
       array_to_string(parts, ' ') AS gram
FROM grams"""

DROP_STOPWORD_NGRAMS_SQL = "WITH " + _HIT_TOKENS_SQL + "," + _HIT_GRAMS_SQL.format(orders="(2)") + """
SELECT page_id, position, CAST(start AS INTEGER) AS start, CAST(n AS INTEGER) AS n,
       array_to_string(parts, ' ') AS gram
FROM grams
WHERE NOT list_has_any(parts, (SELECT list(DISTINCT word) FROM stop_words))"""

UNION_NGRAM_ORDERS_SQL = ("WITH " + _HIT_TOKENS_SQL + ","
                          + _HIT_GRAMS_SQL.format(orders="(1), (2), (3)") + """
SELECT page_id, position, CAST(n AS INTEGER) AS n, CAST(start AS INTEGER) AS start,
       array_to_string(parts, ' ') AS gram
FROM grams
WHERE NOT list_has_any(parts, (SELECT list(DISTINCT word) FROM stop_words))""")

STOPWORD_UNION_SQL = "SELECT DISTINCT word FROM stop_words"


def _stored_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.read_table(spark, tables_dir, "stored_papers")


def _stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.stop_words(spark, tables_dir)


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.distinct_hits(
        landing.core_hits(spark, tables_dir).select("page_id", "position", "title"))


def tokenize_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword tokens of every landed hit title."""
    return kw.tokenize_titles(_hits(spark, tables_dir), keep=["page_id", "position"])


def title_ngrams(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """All contiguous n-token phrases of every landed hit title."""
    return kw.title_ngrams(_hits(spark, tables_dir), n, keep=["page_id", "position"])


def drop_stopword_ngrams(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The n-token phrases of landed hit titles that contain no stop word."""
    grams = kw.phrase_grams(_hits(spark, tables_dir), _stop(spark, tables_dir), (n,),
                            keep=["page_id", "position"], key=["page_id", "position"])
    return grams.select("page_id", "position", F.col("start").cast("int"),
                        F.col("n").cast("int"), "gram")


def union_ngram_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving one-, two- and three-token phrases of every hit title, titles read once."""
    grams = kw.phrase_grams(_hits(spark, tables_dir), _stop(spark, tables_dir),
                            keep=["page_id", "position"], key=["page_id", "position"])
    return grams.select("page_id", "position", F.col("n").cast("int"),
                        F.col("start").cast("int"), "gram")


def stopword_union(spark: SparkSession, tables_dir: str,
                   languages: list[str] | None = None) -> DataFrame:
    """The distinct union of the chosen languages' stop words (all by default)."""
    return landing.stopword_union(_stop(spark, tables_dir), languages)


def _stored_grams(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = kw.with_week(kw.titled_rows(_stored_papers(spark, tables_dir)))
    return kw.phrase_grams(rows, _stop(spark, tables_dir), keep=["week_start_date"],
                           key=["api_name", "api_id"], with_start=False)


def ngram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase occurrences per week and length over stored paper titles."""
    counts = kw.ngram_counts(_stored_grams(spark, tables_dir))
    return counts.select("week_start_date", F.col("n").cast("int"), "word", "count")


def ngram_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All surviving phrase occurrences per week and length."""
    totals = kw.ngram_totals(kw.ngram_counts(_stored_grams(spark, tables_dir)))
    return totals.select("week_start_date", F.col("n").cast("int"), "total")


def keyword_bursts(spark: SparkSession, tables_dir: str, cost: float = 2.0) -> DataFrame:
    """The periods in which each phrase of stored titles was hot against its usual share."""
    counts = kw.ngram_counts(_stored_grams(spark, tables_dir))
    return bursts.keyword_bursts(counts, kw.ngram_totals(counts), cost)


def keyword_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every phrase's count, its week total and its half-up share in percent."""
    counts = kw.ngram_counts(_stored_grams(spark, tables_dir))
    shared = kw.keyword_share(counts, kw.ngram_totals(counts))
    return shared.select("week_start_date", F.col("n").cast("int"), "word", "count",
                         "total", "week_percentage")


def top_ngrams_per_week(spark: SparkSession, tables_dir: str, k: int = kw.TOP_K) -> DataFrame:
    """The k most frequent phrases per week and length, ranked without ties."""
    top = kw.top_ngrams(kw.ngram_counts(_stored_grams(spark, tables_dir)), k)
    return top.select("week_start_date", F.col("n").cast("int"), F.col("rank").cast("int"),
                      "word", "count")


def _store_and_papers(spark: SparkSession, tables_dir: str, store_root: str | None) -> tuple[PaperStore, DataFrame]:
    """The lasting store and its papers; without one, a new keyword store and the earlier loader's papers."""
    if store_root is None:
        return pipeline.new_store(spark, "keyword-store"), _stored_papers(spark, tables_dir)
    store = pipeline.seeded_store(spark, tables_dir, root=store_root)
    return store, store.papers(spark)


def weekly_keywords(spark: SparkSession, tables_dir: str, start: str | None = None,
                    store_root: str | None = None) -> DataFrame:
    """Every week's top 200 phrases of each length with counts and shares.

    The rows replace the store's keyword rows of the weeks computed. The store is the
    lasting one at ``store_root``, whose papers are counted, or a new one.
    """
    store, papers = _store_and_papers(spark, tables_dir, store_root)
    rows = materialize(kw.weekly_keywords(papers, _stop(spark, tables_dir), start=start), "keywords")
    store.write_keywords(spark, rows)
    return rows


def keywords_for_range(spark: SparkSession, tables_dir: str, start: str = "2023-09-04",
                       end: str = "2023-09-10", store_root: str | None = None,
                       mode: str = "replace") -> DataFrame:
    """Top phrases of one inclusive interval, labelled with its start date.

    The rows are stored under the start date: ``replace`` takes the place of what is
    there, ``ignore`` only adds phrases that are missing. The store is the lasting one at
    ``store_root``, whose papers are counted, or a new one.
    """
    store, papers = _store_and_papers(spark, tables_dir, store_root)
    rows = materialize(kw.keywords_for_range(papers, _stop(spark, tables_dir), start, end), "keywords")
    store.write_keywords(spark, rows, mode, [dt.date.fromisoformat(start)] if mode == "replace" else ())
    return rows


def keyword_papers(spark: SparkSession, tables_dir: str, k: int = kw.TOP_K) -> DataFrame:
    """The stored papers behind every week's top phrases."""
    return kw.keyword_papers(_stored_papers(spark, tables_dir), _stop(spark, tables_dir), k)


def approx_top_ngrams_per_week(spark: SparkSession, tables_dir: str,
                               k: int = kw.TOP_K, max_items: int = 20_000) -> DataFrame:
    """Approximate top phrases per week and length, from mergeable sketches."""
    return kw.approx_top_ngrams(_stored_grams(spark, tables_dir), k, max_items)
