"""Round trips, keyword writes, SQL over the store views, and the weekly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import keywords as kw
from ..operators import reports as rp
from ..session import fresh_dir
from ..sources import files, landing
from . import pipeline
from .keyword_jobs import WEEKLY_KEYWORDS_SQL
from .report_jobs import STORED

CSV_IO_SQL = "SELECT * FROM stored_papers"

# The keyword table after a replace-mode write of freshly computed weeks.
WRITE_KEYWORDS_SQL = f"""
WITH fresh AS ({WEEKLY_KEYWORDS_SQL})
SELECT week_start_date, n, word, count, week_percentage FROM fresh
UNION ALL
SELECT week_start_date, n, word, count, week_percentage FROM stored_keywords
WHERE week_start_date NOT IN (SELECT week_start_date FROM fresh)"""

JSON_IO_SQL = """
SELECT p.landing_id, h.page_id, h.position, h.id, h.title, h.abstract, h.doi, h.publishedDate,
       h.publisher, h.authors, h.identifiers, h.journals, h.language
FROM core_hits h JOIN core_pages p USING (page_id)"""


def json_io(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed hits written as JSON envelopes per landing page and read back."""
    hits = landing.core_hits(spark, tables_dir)
    pages = landing.core_pages(spark, tables_dir).select("page_id", "landing_id")
    path = fresh_dir(spark, "json") + "/hits"
    files.write_hit_envelopes(hits.join(pages, "page_id", "inner"), path)
    return files.read_hit_envelopes(spark, path)


def csv_io(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored paper table written as CSV with a header and read back unchanged."""
    papers = landing.read_table(spark, tables_dir, "stored_papers")
    path = fresh_dir(spark, "csv") + "/paper"
    files.write_csv(papers, path)
    return files.read_csv(spark, path, schemas.PAPER)


def write_keywords(spark: SparkSession, tables_dir: str, mode: str = "replace") -> DataFrame:
    """The keyword table after storing freshly computed weekly rows by week.

    ``replace`` rewrites every week that has new rows; ``ignore`` keeps stored
    (week, word) rows and adds only new ones.
    """
    store = pipeline.new_store(spark)
    store.write_keywords(spark, landing.read_table(spark, tables_dir, "stored_keywords"))
    fresh = kw.weekly_keywords(landing.read_table(spark, tables_dir, "stored_papers"),
                               landing.stop_words(spark, tables_dir))
    store.write_keywords(spark, fresh, mode)
    return store.keywords(spark)


def register_stored_views(spark: SparkSession, tables_dir: str) -> None:
    for short, table in STORED.items():
        landing.read_table(spark, tables_dir, table).createOrReplaceTempView(short)


DEFAULT_SQL = """
SELECT k.week_start_date, k.word, k.count, k.week_percentage
FROM keyword k
WHERE k.n = :n AND k.week_start_date = (SELECT max(week_start_date) FROM keyword)
ORDER BY k.count DESC, k.word
LIMIT :limit"""


def run_sql(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_SQL,
            args: dict | None = None) -> DataFrame:
    """Caller SQL with named parameters over the paper, author, journal and keyword views.

    Parameters are bound by Spark (``:name`` markers), never formatted into
    the text.
    """
    register_stored_views(spark, tables_dir)
    return spark.sql(sql, args=args if args is not None else {"n": 1, "limit": 10})


def static_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly report for the latest keyword week, as one long table.

    Sections: top phrases (n = 1, 2, 3), the two-word cloud, the trend of the
    week's top words and of the all-time top words, all-time top words, and last month's top journals and
    authors. Each row is ``section, rank, label, detail, week_start_date, value``.
    """
    papers = landing.read_table(spark, tables_dir, "stored_papers")
    authors = landing.read_table(spark, tables_dir, "stored_authors")
    journals = landing.read_table(spark, tables_dir, "stored_journals")
    keywords = landing.read_table(spark, tables_dir, "stored_keywords")
    week = rp.latest_week_value(keywords)
    month = rp.previous_month_of(week) or (1, 1)
    parts = []
    for n in (1, 2, 3):
        top = rp.top_keywords_of_week(keywords, week, n, 30)
        parts.append(top.select(F.lit(f"top_phrases_n{n}").alias("section"), "rank",
                                F.col("word").alias("label"), F.lit(None).cast("string").alias("detail"),
                                F.lit(week).alias("week_start_date"),
                                F.col("count").cast("double").alias("value")))
    cloud = rp.word_frequencies(keywords, week, 2, 30).select(F.explode("frequencies"))
    parts.append(cloud.select(F.lit("word_cloud").alias("section"),
                              F.lit(None).cast("int").alias("rank"), F.col("key").alias("label"),
                              F.lit(None).cast("string").alias("detail"),
                              F.lit(week).alias("week_start_date"),
                              F.col("value").cast("double").alias("value")))
    trend = rp.weekly_keyword_trend(keywords, week, 1, 10)
    parts.append(trend.select(F.lit("weekly_trend").alias("section"),
                              F.lit(None).cast("int").alias("rank"), F.col("word").alias("label"),
                              F.lit(None).cast("string").alias("detail"), "week_start_date",
                              F.col("week_percentage").alias("value")))
    series = rp.alltime_keyword_trend(keywords, 1, 10)
    parts.append(series.select(F.lit("alltime_trend").alias("section"),
                               F.lit(None).cast("int").alias("rank"), F.col("word").alias("label"),
                               F.lit(None).cast("string").alias("detail"), "week_start_date",
                               F.col("week_percentage").alias("value")))
    alltime = rp.top_keywords_alltime(keywords, 1, 30)
    parts.append(alltime.select(F.lit("alltime_top").alias("section"), "rank",
                                F.col("word").alias("label"), F.lit(None).cast("string").alias("detail"),
                                F.lit(None).cast("date").alias("week_start_date"),
                                F.col("total_count").cast("double").alias("value")))
    tj = rp.top_journals(rp.journal_counts(journals, papers, *month), 20)
    parts.append(tj.select(F.lit("top_journals").alias("section"), "rank",
                           F.col("name").alias("label"), F.col("issn").alias("detail"),
                           F.lit(None).cast("date").alias("week_start_date"),
                           F.col("count").cast("double").alias("value")))
    ta = rp.top_authors(rp.author_counts(authors, papers, *month), 20)
    parts.append(ta.select(F.lit("top_authors").alias("section"), "rank",
                           F.col("name").alias("label"), F.lit(None).cast("string").alias("detail"),
                           F.lit(None).cast("date").alias("week_start_date"),
                           F.col("count").cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_tables_jdbc(spark: SparkSession, tables_dir: str, url: str, prefix: str = "",
                       properties: dict | None = None) -> DataFrame:
    """Export the flat stored tables to a caller's relational database and count them back.

    Each table is written with ``mode('overwrite')`` (replacing an earlier
    export of the same name), then read back for its row count.
    """
    props = properties or {}
    counts = []
    for short, table in STORED.items():
        target = f"{prefix}{short}"
        landing.read_table(spark, tables_dir, table).write.mode("overwrite") \
            .jdbc(url, target, properties=props)
        n = spark.read.jdbc(url, target, properties=props).count()
        counts.append((short, n))
    return spark.createDataFrame(counts, "table_name string, n_rows long")
