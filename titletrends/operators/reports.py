"""Report queries over the paper, author, journal and keyword tables.

Inputs are the flat tables (or views over the nested store). Scalar defaults,
such as the latest keyword week, are aggregated to one value and applied as a
literal, so week filters prune partitions and nothing row-sized reaches the
driver. Top-k results use ``orderBy().limit()``, which plans as a per-task
top-k followed by a merge of at most k rows per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.fields import month_range, week_start

KEY = ["api_name", "api_id"]


# -- scalar defaults -----------------------------------------------------------
def latest_week_value(keywords: DataFrame) -> dt.date | None:
    """The newest week with keyword rows (one aggregated value)."""
    return keywords.agg(F.max("week_start_date")).collect()[0][0]


def previous_month_of(week: dt.date | None) -> tuple[int, int] | None:
    """Calendar month before the week's month; January gives December of the year before."""
    if week is None:
        return None
    return (week.year - 1, 12) if week.month == 1 else (week.year, week.month - 1)


# -- filters and joins ---------------------------------------------------------
def titles_in_range(papers: DataFrame, start: str, end: str) -> DataFrame:
    """Stored titles with ``published_date`` in ``[start, end]``; null dates excluded."""
    return papers.where(F.col("published_date").between(F.to_date(F.lit(start)),
                                                        F.to_date(F.lit(end)))) \
        .select("api_name", "api_id", "title")


def papers_in_month(papers: DataFrame, year: int, month: int) -> DataFrame:
    """Keys of papers published in one month, as a pushable half-open date range."""
    first, after = month_range(year, month)
    return papers.where((F.col("published_date") >= first) & (F.col("published_date") < after)) \
        .select(*KEY)


def month_children(children: DataFrame, papers: DataFrame, year: int, month: int) -> DataFrame:
    """Child rows of the papers published in one month; repeats kept.

    A semi-join, so a paper key repeated in the paper table cannot multiply rows.
    """
    return children.join(papers_in_month(papers, year, month), KEY, "left_semi")


def drop_missing_names(rows: DataFrame, name: str = "name") -> DataFrame:
    """Drop rows whose name is null or exactly the literal ``NaN``."""
    return rows.where(F.col(name).isNotNull() & (F.col(name) != F.lit("NaN")))


def journal_counts(journals: DataFrame, papers: DataFrame, year: int, month: int) -> DataFrame:
    """Journal rows per exact (name, issn) among one month's papers; null issn is a group."""
    rows = drop_missing_names(month_children(journals, papers, year, month))
    return rows.groupBy("name", "issn").agg(F.count("*").alias("count"))


def author_counts(authors: DataFrame, papers: DataFrame, year: int, month: int) -> DataFrame:
    """Author rows per exact name among one month's papers (rows, not distinct papers)."""
    rows = drop_missing_names(month_children(authors, papers, year, month))
    return rows.groupBy("name").agg(F.count("*").alias("count"))


# -- ranking helpers -----------------------------------------------------------
def ranked_top(df: DataFrame, order: Sequence[Column], limit: int, columns: Sequence[str]) -> DataFrame:
    """The first ``limit`` rows in ``order`` with a gap-free rank from 1.

    The limit runs first, so the rank window only ever sees ``limit`` rows.
    """
    top = df.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *columns)


def top_journals(counts: DataFrame, limit: int = 20) -> DataFrame:
    order = [F.desc("count"), F.asc("name"), F.asc_nulls_last("issn")]
    return ranked_top(counts, order, limit, ["name", "issn", "count"])


def top_authors(counts: DataFrame, limit: int = 20) -> DataFrame:
    return ranked_top(counts, [F.desc("count"), F.asc("name")], limit, ["name", "count"])


# -- keyword reports -----------------------------------------------------------
def alltime_keyword_totals(keywords: DataFrame, n: int) -> DataFrame:
    """Sum of stored counts per phrase of length n: a lower bound of its all-time count."""
    return keywords.where(F.col("n") == n).groupBy("word") \
        .agg(F.sum("count").cast("long").alias("total_count"))


def top_keywords_alltime(keywords: DataFrame, n: int, limit: int = 30) -> DataFrame:
    totals = alltime_keyword_totals(keywords, n)
    return ranked_top(totals, [F.desc("total_count"), F.asc("word")], limit, ["word", "total_count"])


def week_rows(keywords: DataFrame, week: dt.date, n: int) -> DataFrame:
    return keywords.where((F.col("week_start_date") == F.lit(week)) & (F.col("n") == n))


def top_keywords_of_week(keywords: DataFrame, week: dt.date, n: int, limit: int = 30) -> DataFrame:
    return ranked_top(week_rows(keywords, week, n), [F.desc("count"), F.asc("word")], limit,
                      ["word", "count"])


def keyword_series(keywords: DataFrame, words: DataFrame) -> DataFrame:
    """Every stored row, of any week, whose word is in ``words`` (at most ``limit`` rows).

    ``words`` is a top-k result, so broadcasting it is bounded by k.
    """
    return keywords.join(F.broadcast(words.select("word").distinct()), "word", "left_semi") \
        .select("week_start_date", "word", "week_percentage")


def weekly_keyword_trend(keywords: DataFrame, week: dt.date, n: int, limit: int = 10) -> DataFrame:
    """Share series, over all stored weeks, of one week's top phrases."""
    return keyword_series(keywords, top_keywords_of_week(keywords, week, n, limit))


def alltime_keyword_trend(keywords: DataFrame, n: int, limit: int = 10) -> DataFrame:
    """Share series of the all-time top phrases of one length."""
    return keyword_series(keywords.where(F.col("n") == n), top_keywords_alltime(keywords, n, limit))


def word_frequencies(keywords: DataFrame, week: dt.date, n: int, limit: int = 30) -> DataFrame:
    """One week's top phrases as a single phrase -> count map (a word-cloud input)."""
    top = week_rows(keywords, week, n).orderBy(F.desc("count"), F.asc("word")).limit(limit)
    return top.agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("word", "count"))))
                   .alias("frequencies")) \
        .select(F.lit(week).alias("week_start_date"), F.lit(n).cast("int").alias("n"), "frequencies")


def rising_keywords(keywords: DataFrame, week: dt.date, n: int, limit: int = 20) -> DataFrame:
    """One week's phrases ranked by the growth of their share over the week before.

    A phrase absent from the previous week's stored rows counts as share 0.
    Without a week, as for an empty keyword table, there are no rows.
    """
    before = week and week - dt.timedelta(days=7)
    cur = week_rows(keywords, week, n).select("word", "week_percentage")
    prev = week_rows(keywords, before, n) \
        .select("word", F.col("week_percentage").alias("previous_percentage"))
    joined = cur.join(prev, "word", "left").withColumn(
        "delta", F.col("week_percentage") - F.coalesce("previous_percentage", F.lit(0.0)))
    return ranked_top(joined, [F.desc("delta"), F.asc("word")], limit,
                      ["word", "week_percentage", "previous_percentage", "delta"])


def normalized_publisher(col: str = "publisher") -> Column:
    """Publisher name folded for grouping: trimmed, lower-cased; missing or NaN is null."""
    name = F.lower(F.trim(F.col(col)))
    return F.when(F.col(col).isNotNull() & (F.col(col) != F.lit("NaN")) & (name != F.lit("")), name)


def publisher_counts(papers: DataFrame, year: int, month: int, limit: int = 20) -> DataFrame:
    """Publishers with the most papers in a month, spelling variants folded together."""
    first, after = month_range(year, month)
    rows = papers.where((F.col("published_date") >= first) & (F.col("published_date") < after)) \
        .select(normalized_publisher().alias("publisher")).where(F.col("publisher").isNotNull())
    counts = rows.groupBy("publisher").agg(F.count("*").alias("count"))
    return ranked_top(counts, [F.desc("count"), F.asc("publisher")], limit, ["publisher", "count"])


def source_mix(papers: DataFrame) -> DataFrame:
    """Dated papers per week and true source (ids with a non-digit are preprints)."""
    source = F.when(F.col("api_id").rlike("[^0-9]"), F.lit("arxiv")).otherwise(F.lit("core"))
    dated = papers.where(F.col("published_date").isNotNull())
    return dated.groupBy(F.trunc("published_date", "week").alias("week_start_date"),
                         source.alias("api_name")).agg(F.count("*").alias("n_papers"))


def minmax_buckets(rows: DataFrame, measure: str = "count", label: str = "word",
                   buckets: int = 20) -> DataFrame:
    """Scale a measure to [0, 1] and to ``buckets`` colour buckets (0 when all equal).

    The bounds are one row, sent to every task, so the rows stay where they are.
    """
    bounds = rows.agg(F.min(measure).alias("_lo"), F.max(measure).alias("_hi"))
    rows = rows.join(F.broadcast(bounds))
    lo, hi = F.col("_lo"), F.col("_hi")
    scaled = F.when(hi == lo, F.lit(0.0)).otherwise(
        (F.col(measure) - lo).cast("double") / (hi - lo).cast("double"))
    out = rows.select(label, measure, scaled.alias("scaled"))
    return out.withColumn("bucket", F.floor(F.col("scaled") * (buckets - 1)).cast("int"))


def distinct_with_recency(df: DataFrame, col: Column, name: str) -> DataFrame:
    """Distinct values, newest first, with recency 1, 2, ... .

    The distinct set is one row per week or year, so the ranking window is
    bounded by the calendar span, not by the data size.
    """
    values = df.select(col.alias(name)).where(F.col(name).isNotNull()).distinct()
    return values.select(name, F.row_number().over(Window.orderBy(F.desc(name)))
                         .cast("int").alias("recency"))


def row_counts(tables: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One row per named table with its row count."""
    parts = [df.agg(F.count("*").cast("long").alias("n_rows"))
             .select(F.lit(name).alias(label), "n_rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, nrows: int = 5) -> DataFrame:
    """The first rows in the order of every column ascending, nulls first, with a rank."""
    if not 1 <= nrows <= 20:
        raise ValueError("nrows must be between 1 and 20")
    order = [F.asc_nulls_first(c) for c in df.columns]
    return ranked_top(df, order, nrows, df.columns)


def most_published_author(papers: DataFrame, authors: DataFrame) -> str | None:
    """The name on the most dated papers, ties by name; null and NaN are no names."""
    dated = papers.where("published_date is not null").select(*KEY)
    named = drop_missing_names(authors).select(*KEY, "name").distinct()
    counts = named.join(dated, KEY).groupBy("name").agg(F.count("*").alias("n"))
    top = counts.orderBy(F.desc("n"), "name").first()
    return top.name if top else None


def author_trend(papers: DataFrame, authors: DataFrame, name: str | None) -> DataFrame:
    """Papers under exactly ``name`` in every week that has stored papers, 0 included.

    A name listed twice on a paper counts once.
    """
    theirs = authors.where(F.col("name") == F.lit(name)).select(*KEY).distinct().withColumn("theirs", F.lit(1))
    dated = papers.where("published_date is not null").select(*KEY, week_start("published_date").alias("week_start_date"))
    return dated.join(theirs, KEY, "left").groupBy("week_start_date").agg(F.count("theirs").alias("n_papers")).select(
        "week_start_date", F.lit(name).cast("string").alias("name"), "n_papers")
