"""Report jobs over the stored paper, author, journal and keyword tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports as rp
from ..sources import landing

STORED = {"paper": "stored_papers", "author": "stored_authors",
          "journal": "stored_journals", "keyword": "stored_keywords"}

TITLES_IN_RANGE_SQL = """
SELECT api_name, api_id, title FROM stored_papers
WHERE published_date BETWEEN DATE '2023-09-04' AND DATE '2023-09-10'"""

PAPERS_IN_MONTH_SQL = """
SELECT api_name, api_id FROM stored_papers
WHERE year(published_date) = 2023 AND month(published_date) = 8"""

DROP_MISSING_NAMES_SQL = """
SELECT api_name, api_id, name FROM stored_authors WHERE name IS NOT NULL AND name <> 'NaN'"""

_MONTH_KEYS = """(SELECT DISTINCT api_name, api_id FROM stored_papers
       WHERE year(published_date) = {y} AND month(published_date) = {m})"""

MONTH_JOURNALS_SQL = f"""
SELECT j.api_name, j.api_id, j.issn, j.name FROM stored_journals j
JOIN {_MONTH_KEYS.format(y=2023, m=8)} p USING (api_name, api_id)"""

MONTH_AUTHORS_SQL = f"""
SELECT a.api_name, a.api_id, a.name FROM stored_authors a
JOIN {_MONTH_KEYS.format(y=2023, m=8)} p USING (api_name, api_id)"""

JOURNAL_COUNTS_SQL = f"""
SELECT j.name, j.issn, count(*) AS count FROM stored_journals j
JOIN {_MONTH_KEYS.format(y=2023, m=8)} p USING (api_name, api_id)
WHERE j.name IS NOT NULL AND j.name <> 'NaN'
GROUP BY j.name, j.issn"""

AUTHOR_COUNTS_SQL = f"""
SELECT a.name, count(*) AS count FROM stored_authors a
JOIN {_MONTH_KEYS.format(y=2023, m=8)} p USING (api_name, api_id)
WHERE a.name IS NOT NULL AND a.name <> 'NaN'
GROUP BY a.name"""

_PREV_MONTH = """(SELECT year(d) AS y, month(d) AS m FROM
    (SELECT CAST(date_trunc('month', max(week_start_date)) - INTERVAL 1 MONTH AS DATE) AS d
     FROM stored_keywords))"""

TOP_JOURNALS_SQL = f"""
WITH pm AS {_PREV_MONTH},
keys AS (SELECT DISTINCT api_name, api_id FROM stored_papers, pm
         WHERE year(published_date) = pm.y AND month(published_date) = pm.m),
c AS (SELECT j.name, j.issn, count(*) AS count FROM stored_journals j
      JOIN keys USING (api_name, api_id)
      WHERE j.name IS NOT NULL AND j.name <> 'NaN' GROUP BY j.name, j.issn)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count DESC, name ASC, issn ASC NULLS LAST)
                AS INTEGER) AS rank, name, issn, count FROM c)
WHERE rank <= 20"""

TOP_AUTHORS_SQL = f"""
WITH pm AS {_PREV_MONTH},
keys AS (SELECT DISTINCT api_name, api_id FROM stored_papers, pm
         WHERE year(published_date) = pm.y AND month(published_date) = pm.m),
c AS (SELECT a.name, count(*) AS count FROM stored_authors a
      JOIN keys USING (api_name, api_id)
      WHERE a.name IS NOT NULL AND a.name <> 'NaN' GROUP BY a.name)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count DESC, name ASC) AS INTEGER) AS rank, name, count
    FROM c)
WHERE rank <= 20"""

ALLTIME_KEYWORD_TOTALS_SQL = """
SELECT word, CAST(sum(count) AS BIGINT) AS total_count FROM stored_keywords
WHERE n = 1 GROUP BY word"""

TOP_KEYWORDS_ALLTIME_SQL = """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_count DESC, word ASC) AS INTEGER) AS rank,
           word, total_count
    FROM (SELECT word, CAST(sum(count) AS BIGINT) AS total_count FROM stored_keywords
          WHERE n = 1 GROUP BY word))
WHERE rank <= 30"""

ALLTIME_KEYWORD_TREND_SQL = """
WITH top AS (SELECT word FROM stored_keywords WHERE n = 1 GROUP BY word
             ORDER BY sum(count) DESC, word ASC LIMIT 10)
SELECT week_start_date, word, week_percentage FROM stored_keywords
WHERE n = 1 AND word IN (SELECT word FROM top)"""

_LATEST = "(SELECT max(week_start_date) FROM stored_keywords)"

TOP_KEYWORDS_OF_WEEK_SQL = f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
    FROM stored_keywords WHERE week_start_date = {_LATEST} AND n = 1)
WHERE rank <= 30"""

WEEKLY_KEYWORD_TREND_SQL = f"""
WITH top AS (SELECT word FROM stored_keywords WHERE week_start_date = {_LATEST} AND n = 1
             ORDER BY count DESC, word ASC LIMIT 10)
SELECT week_start_date, word, week_percentage FROM stored_keywords
WHERE word IN (SELECT word FROM top)"""

WORD_FREQUENCIES_SQL = f"""
SELECT {_LATEST} AS week_start_date, 2 AS n,
       map_from_entries(list({{'k': word, 'v': count}})) AS frequencies
FROM (SELECT word, count FROM stored_keywords WHERE week_start_date = {_LATEST} AND n = 2
      ORDER BY count DESC, word ASC LIMIT 30)"""

MINMAX_BUCKETS_SQL = f"""
WITH r AS (SELECT word, count FROM stored_keywords WHERE week_start_date = {_LATEST} AND n = 1),
b AS (SELECT min(count) AS lo, max(count) AS hi FROM r)
SELECT word, count,
       CASE WHEN hi = lo THEN 0.0 ELSE CAST(count - lo AS DOUBLE) / (hi - lo) END AS scaled,
       CAST(floor(CASE WHEN hi = lo THEN 0.0 ELSE CAST(count - lo AS DOUBLE) / (hi - lo) END * 19)
            AS INTEGER) AS bucket
FROM r, b"""

DISTINCT_WEEKS_SQL = """
SELECT week_start_date, CAST(row_number() OVER (ORDER BY week_start_date DESC) AS INTEGER) AS recency
FROM (SELECT DISTINCT week_start_date FROM stored_keywords)"""

LATEST_WEEK_SQL = "SELECT max(week_start_date) AS week_start_date FROM stored_keywords"

DISTINCT_YEARS_SQL = """
SELECT year, CAST(row_number() OVER (ORDER BY year DESC) AS INTEGER) AS recency
FROM (SELECT DISTINCT CAST(year(published_date) AS INTEGER) AS year FROM stored_papers
      WHERE published_date IS NOT NULL)"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'paper' AS table_name, count(*) AS n_rows FROM stored_papers
UNION ALL SELECT 'author', count(*) FROM stored_authors
UNION ALL SELECT 'journal', count(*) FROM stored_journals
UNION ALL SELECT 'keyword', count(*) FROM stored_keywords"""

LOAD_TABLES_SQL = TABLE_ROW_COUNTS_SQL.replace("table_name", "view_name")

PREVIOUS_MONTH_SQL = f"SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month FROM {_PREV_MONTH}"

PREVIEW_TABLE_SQL = """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY api_name ASC NULLS FIRST, api_id ASC NULLS FIRST,
                title ASC NULLS FIRST, doi ASC NULLS FIRST, published_date ASC NULLS FIRST,
                publisher ASC NULLS FIRST) AS INTEGER) AS rank, *
    FROM stored_papers)
WHERE rank <= 5"""


RISING_KEYWORDS_SQL = f"""
WITH cur AS (SELECT word, week_percentage FROM stored_keywords
             WHERE week_start_date = {_LATEST} AND n = 1),
prev AS (SELECT word, week_percentage AS previous_percentage FROM stored_keywords
         WHERE week_start_date = CAST({_LATEST} - INTERVAL 7 DAY AS DATE) AND n = 1),
j AS (SELECT cur.word, cur.week_percentage, prev.previous_percentage,
             cur.week_percentage - coalesce(prev.previous_percentage, 0.0) AS delta
      FROM cur LEFT JOIN prev USING (word))
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY delta DESC, word ASC) AS INTEGER) AS rank,
           word, week_percentage, previous_percentage, delta FROM j)
WHERE rank <= 20"""

PUBLISHER_COUNTS_SQL = """
WITH p AS (SELECT lower(trim(publisher)) AS publisher FROM stored_papers
           WHERE year(published_date) = 2023 AND month(published_date) = 8
             AND publisher IS NOT NULL AND publisher <> 'NaN' AND trim(publisher) <> '')
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, publisher ASC) AS INTEGER) AS rank,
           publisher, count(*) AS count
    FROM p GROUP BY publisher)
WHERE rank <= 20"""

SOURCE_MIX_SQL = """
SELECT CAST(date_trunc('week', published_date) AS DATE) AS week_start_date,
       CASE WHEN regexp_matches(api_id, '[^0-9]') THEN 'arxiv' ELSE 'core' END AS api_name,
       count(*) AS n_papers
FROM stored_papers WHERE published_date IS NOT NULL
GROUP BY 1, 2"""


def _t(spark: SparkSession, tables_dir: str, short: str) -> DataFrame:
    return landing.read_table(spark, tables_dir, STORED[short])


def _week_or_latest(spark: SparkSession, tables_dir: str, week: str | None) -> dt.date | None:
    if week is not None:
        return dt.date.fromisoformat(week)
    return rp.latest_week_value(_t(spark, tables_dir, "keyword"))


AUTHOR_TREND_SQL = """
WITH listed AS (
    SELECT DISTINCT api_name, api_id, name FROM stored_authors WHERE name <> 'NaN'
), dated AS (
    SELECT *, CAST(date_trunc('week', published_date) AS DATE) AS week_start_date
    FROM stored_papers WHERE published_date IS NOT NULL
), chosen AS (
    SELECT name FROM dated JOIN listed USING (api_name, api_id)
    GROUP BY name ORDER BY count(*) DESC, name LIMIT 1
)
SELECT week_start_date, (SELECT name FROM chosen) AS name, count(l.name) AS n_papers
FROM dated d LEFT JOIN (SELECT * FROM listed WHERE name = (SELECT name FROM chosen)) l USING (api_name, api_id)
GROUP BY week_start_date"""


def _month_or_default(spark: SparkSession, tables_dir: str, year: int | None,
                      month: int | None) -> tuple[int, int]:
    if year is not None and month is not None:
        return year, month
    prev = rp.previous_month_of(rp.latest_week_value(_t(spark, tables_dir, "keyword")))
    return prev if prev is not None else (1, 1)


def titles_in_range(spark: SparkSession, tables_dir: str, start: str = "2023-09-04",
                    end: str = "2023-09-10") -> DataFrame:
    """Titles of stored papers published within an inclusive interval."""
    return rp.titles_in_range(_t(spark, tables_dir, "paper"), start, end)


def papers_in_month(spark: SparkSession, tables_dir: str, year: int = 2023, month: int = 8) -> DataFrame:
    """Keys of the stored papers published in one calendar month."""
    return rp.papers_in_month(_t(spark, tables_dir, "paper"), year, month)


def drop_missing_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored author rows with a real name (not null, not the literal NaN)."""
    return rp.drop_missing_names(_t(spark, tables_dir, "author"))


def month_journals(spark: SparkSession, tables_dir: str, year: int = 2023, month: int = 8) -> DataFrame:
    """Journal rows of the papers published in one month."""
    return rp.month_children(_t(spark, tables_dir, "journal"), _t(spark, tables_dir, "paper"),
                             year, month)


def month_authors(spark: SparkSession, tables_dir: str, year: int = 2023, month: int = 8) -> DataFrame:
    """Author rows of the papers published in one month."""
    return rp.month_children(_t(spark, tables_dir, "author"), _t(spark, tables_dir, "paper"),
                             year, month)


def journal_counts(spark: SparkSession, tables_dir: str, year: int = 2023, month: int = 8) -> DataFrame:
    """Journal rows per (name, issn) among one month's papers."""
    return rp.journal_counts(_t(spark, tables_dir, "journal"), _t(spark, tables_dir, "paper"),
                             year, month)


def author_counts(spark: SparkSession, tables_dir: str, year: int = 2023, month: int = 8) -> DataFrame:
    """Author rows per exact name among one month's papers."""
    return rp.author_counts(_t(spark, tables_dir, "author"), _t(spark, tables_dir, "paper"),
                            year, month)


def top_journals(spark: SparkSession, tables_dir: str, year: int | None = None,
                 month: int | None = None, limit: int = 20) -> DataFrame:
    """Journals with the most rows in a month (default: the month before the latest week)."""
    y, m = _month_or_default(spark, tables_dir, year, month)
    return rp.top_journals(rp.journal_counts(_t(spark, tables_dir, "journal"),
                                             _t(spark, tables_dir, "paper"), y, m), limit)


def top_authors(spark: SparkSession, tables_dir: str, year: int | None = None,
                month: int | None = None, limit: int = 20) -> DataFrame:
    """Authors with the most rows in a month (default: the month before the latest week)."""
    y, m = _month_or_default(spark, tables_dir, year, month)
    return rp.top_authors(rp.author_counts(_t(spark, tables_dir, "author"),
                                           _t(spark, tables_dir, "paper"), y, m), limit)


def alltime_keyword_totals(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Summed stored counts per phrase of one length."""
    return rp.alltime_keyword_totals(_t(spark, tables_dir, "keyword"), n)


def top_keywords_alltime(spark: SparkSession, tables_dir: str, n: int = 1, limit: int = 30) -> DataFrame:
    """Phrases of one length with the largest summed stored counts."""
    return rp.top_keywords_alltime(_t(spark, tables_dir, "keyword"), n, limit)


def alltime_keyword_trend(spark: SparkSession, tables_dir: str, n: int = 1, limit: int = 10) -> DataFrame:
    """Weekly share series of the all-time top phrases."""
    return rp.alltime_keyword_trend(_t(spark, tables_dir, "keyword"), n, limit)


def top_keywords_of_week(spark: SparkSession, tables_dir: str, week: str | None = None,
                         n: int = 1, limit: int = 30) -> DataFrame:
    """One week's most frequent stored phrases (default: the latest week)."""
    return rp.top_keywords_of_week(_t(spark, tables_dir, "keyword"),
                                   _week_or_latest(spark, tables_dir, week), n, limit)


def weekly_keyword_trend(spark: SparkSession, tables_dir: str, week: str | None = None,
                         n: int = 1, limit: int = 10) -> DataFrame:
    """Share series over every stored week of one week's top phrases."""
    return rp.weekly_keyword_trend(_t(spark, tables_dir, "keyword"),
                                   _week_or_latest(spark, tables_dir, week), n, limit)


def word_frequencies(spark: SparkSession, tables_dir: str, week: str | None = None,
                     n: int = 2, limit: int = 30) -> DataFrame:
    """One week's top phrases as a phrase -> count map."""
    return rp.word_frequencies(_t(spark, tables_dir, "keyword"),
                               _week_or_latest(spark, tables_dir, week), n, limit)


def minmax_buckets(spark: SparkSession, tables_dir: str, week: str | None = None,
                   n: int = 1) -> DataFrame:
    """One week's stored counts scaled to [0, 1] and to twenty colour buckets."""
    kw_rows = rp.week_rows(_t(spark, tables_dir, "keyword"),
                           _week_or_latest(spark, tables_dir, week), n)
    return rp.minmax_buckets(kw_rows)


def distinct_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks with stored keyword rows, newest first."""
    return rp.distinct_with_recency(_t(spark, tables_dir, "keyword"), F.col("week_start_date"),
                                    "week_start_date")


def latest_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest week with stored keyword rows."""
    return _t(spark, tables_dir, "keyword").agg(F.max("week_start_date").alias("week_start_date"))


def distinct_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication years of the stored papers, newest first."""
    return rp.distinct_with_recency(_t(spark, tables_dir, "paper"),
                                    F.year("published_date").cast("int"), "year")


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each stored table."""
    return rp.row_counts({short: _t(spark, tables_dir, short) for short in STORED})


def load_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the stored tables as views ``paper``, ``author``, ``journal``, ``keyword``."""
    views = {}
    for short in STORED:
        df = _t(spark, tables_dir, short)
        df.createOrReplaceTempView(short)
        views[short] = spark.table(short)
    return rp.row_counts(views, "view_name")


def previous_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month before the latest keyword week's month."""
    latest = _t(spark, tables_dir, "keyword").agg(F.max("week_start_date").alias("w"))
    prev = F.add_months(F.trunc("w", "month"), -1)
    return latest.select(F.year(prev).cast("int").alias("year"),
                         F.month(prev).cast("int").alias("month"))


def preview_table(spark: SparkSession, tables_dir: str, table: str = "stored_papers",
                  nrows: int = 5) -> DataFrame:
    """The first rows of a stored table in the order of all its columns."""
    return rp.preview(landing.read_table(spark, tables_dir, table), nrows)


def rising_keywords(spark: SparkSession, tables_dir: str, week: str | None = None,
                    n: int = 1, limit: int = 20) -> DataFrame:
    """Phrases whose share grew most from the week before (default: the latest week)."""
    return rp.rising_keywords(_t(spark, tables_dir, "keyword"),
                              _week_or_latest(spark, tables_dir, week), n, limit)


def publisher_counts(spark: SparkSession, tables_dir: str, year: int = 2023, month: int = 8,
                     limit: int = 20) -> DataFrame:
    """Publishers with the most stored papers in one month, spelling variants folded."""
    return rp.publisher_counts(_t(spark, tables_dir, "paper"), year, month, limit)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored papers per week and true source."""
    return rp.source_mix(_t(spark, tables_dir, "paper"))


def author_trend(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Weekly papers under one author's name (default: the name on the most dated papers)."""
    papers, authors = _t(spark, tables_dir, "paper"), _t(spark, tables_dir, "author")
    return rp.author_trend(papers, authors, name if name is not None else rp.most_published_author(papers, authors))
