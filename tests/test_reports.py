"""Report operators over the stored tables."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, duck_rows, duck_views, spark_rows
from titletrends.operators import reports as rp
from titletrends.plans import report_jobs as rj


def test_minmax_buckets_examples(spark):
    df = spark.createDataFrame([("a", 10), ("b", 20), ("c", 30)], "word string, count long")
    assert [r.bucket for r in rp.minmax_buckets(df).orderBy("word").collect()] == [0, 9, 19]
    same = spark.createDataFrame([("a", 5), ("b", 5)], "word string, count long")
    assert [(r.scaled, r.bucket) for r in rp.minmax_buckets(same).collect()] == [(0.0, 0), (0.0, 0)]
    assert rp.minmax_buckets(same.limit(0)).count() == 0


def test_previous_month_wraps_january():
    assert rp.previous_month_of(dt.date(2024, 1, 22)) == (2023, 12)
    assert rp.previous_month_of(dt.date(2023, 11, 6)) == (2023, 10)


def test_journal_counts_groups_issn(spark):
    papers = spark.createDataFrame([("core", "1", dt.date(2023, 8, 3))],
                                   "api_name string, api_id string, published_date date")
    journals = spark.createDataFrame(
        [("core", "1", "1", "J"), ("core", "1", "2", "J"), ("core", "1", None, "J"),
         ("core", "1", None, "J"), ("core", "1", "NaN", "NaN"), ("core", "1", "3", None)],
        "api_name string, api_id string, issn string, name string")
    got = {(r.name, r.issn): r["count"] for r in rp.journal_counts(journals, papers, 2023, 8).collect()}
    assert got == {("J", "1"): 1, ("J", "2"): 1, ("J", None): 2}


def test_top_journals_tie_order(spark):
    counts = spark.createDataFrame([("B", "1", 3), ("A", None, 3), ("A", "9", 3), ("C", "1", 5)],
                                   "name string, issn string, count long")
    got = [(r["rank"], r.name, r.issn) for r in rp.top_journals(counts, 3).collect()]
    assert got == [(1, "C", "1"), (2, "A", "9"), (3, "A", None)]


def test_preview_bounds(spark):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        rp.preview(df, 21)


REPORT_JOBS = ["titles_in_range", "papers_in_month", "drop_missing_names", "month_journals",
               "month_authors", "journal_counts", "author_counts", "top_journals", "top_authors",
               "alltime_keyword_totals", "top_keywords_alltime", "alltime_keyword_trend",
               "top_keywords_of_week", "weekly_keyword_trend", "word_frequencies",
               "minmax_buckets", "distinct_weeks", "latest_week", "distinct_years",
               "table_row_counts", "load_tables", "previous_month", "preview_table",
               "rising_keywords", "publisher_counts", "source_mix"]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_jobs_match_sql(spark, sf001, name):
    job = getattr(rj, name)
    sql = getattr(rj, name.upper() + "_SQL")
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(duck_views(sf001), sql))
