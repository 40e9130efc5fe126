"""Inputs that once stopped a job or lost rows: folders of part files, missing keys, empty tables."""

from __future__ import annotations

import datetime as dt

from titletrends import schemas
from titletrends.operators import dedup, reports
from titletrends.plans import io_jobs, record_jobs, stream_jobs
from titletrends.sources import landing
from titletrends.sources.store import PaperStore

from conftest import TABLES, spark_rows


def as_folders(spark, tables_dir, target) -> str:
    """The same tables, each written as a folder of several part files."""
    for name in TABLES:
        landing.read_table(spark, tables_dir, name).repartition(3).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_streams_read_files_and_folders_alike(spark, sf001, tmp_path):
    folders = as_folders(spark, sf001, tmp_path)
    for job in (stream_jobs.stream_land_core_hits, stream_jobs.stream_incremental_refresh):
        single = spark_rows(job(spark, sf001))
        assert single and sorted(single, key=repr) == sorted(spark_rows(job(spark, folders)), key=repr)


def test_first_wins_with_missing_keys_and_titles(spark):
    rows = [(1, None, None), (2, None, None), (3, None, "a"), (4, "x", "a"), (5, "x", "b"), (6, None, "b"), (7, "y", None)]
    records = spark.createDataFrame(rows, "arrival long, id string, title string")
    won = dedup.first_wins(records, key=["id"])
    assert sorted(r.arrival for r in won.collect()) == [1, 2, 3, 5, 7]
    assert won.columns == ["arrival", "id", "title"]
    fresh = dedup.new_papers(records, records.where("arrival = 5"), key=["id"])
    assert sorted(r.arrival for r in fresh.collect()) == [1, 2, 3, 7]


def test_reports_on_an_empty_keyword_table(spark):
    keywords = spark.createDataFrame([], schemas.KEYWORD)
    assert reports.rising_keywords(keywords, reports.latest_week_value(keywords), 1).count() == 0
    assert reports.minmax_buckets(keywords).count() == 0


def test_children_of_a_key_that_two_papers_share_are_not_multiplied(spark, tmp_path):
    day = dt.date(2023, 9, 5)
    papers = spark.createDataFrame([("core", "1", "a", None, day, None), ("core", "1", "b", None, day, None)], schemas.PAPER)
    authors = spark.createDataFrame([("core", "1", "N"), ("core", "1", "M")], "api_name string, api_id string, name string")
    journals = spark.createDataFrame([], "api_name string, api_id string, issn string, name string")
    store = PaperStore(str(tmp_path / "store")).create(spark)
    store.add_earlier_tables(papers, authors, journals)
    assert store.authors(spark).count() == 2


def test_hit_filters_run_before_the_shuffle(spark, sf001):
    plan = record_jobs.filter_published_range(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")


def test_static_report_has_both_trends(spark, sf001):
    sections = {r.section for r in io_jobs.static_report(spark, sf001).select("section").distinct().collect()}
    assert {"weekly_trend", "alltime_trend", "top_phrases_n1", "top_authors"} <= sections
