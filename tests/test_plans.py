"""Physical-plan properties of the core jobs, and partitioning independence."""

from __future__ import annotations

import re

import pytest

from conftest import assert_same_rows, spark_rows
from titletrends.operators import keywords as kw
from titletrends.plans import keyword_jobs, pipeline, quality_jobs, record_jobs, store_jobs
from titletrends.sources import landing

SLOW_OPERATORS = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
                  "CartesianProduct", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _weekly_keywords(spark, tables_dir):
    """The counting itself; the job writes its rows and reads them back."""
    return kw.weekly_keywords(landing.read_table(spark, tables_dir, "stored_papers"), landing.stop_words(spark, tables_dir))


@pytest.mark.parametrize("job", [_weekly_keywords, keyword_jobs.union_ngram_orders,
                                 record_jobs.filter_english_titles, record_jobs.journal_table,
                                 store_jobs.new_papers])
def test_core_paths_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for name in SLOW_OPERATORS:
        assert name not in plan


def test_keyword_scan_reads_two_columns_and_pushes_filters(spark, sf001):
    plan = _plan(_weekly_keywords(spark, sf001))
    assert "ReadSchema: struct<title:string,published_date:date>" in plan
    assert "PushedFilters: [IsNotNull(published_date), IsNotNull(title)" in plan
    assert "WindowGroupLimit" in plan


def test_refresh_reads_only_touched_weeks(spark, sf001):
    store = pipeline.seeded_store(spark, sf001)
    weeks = sorted(r[0] for r in store.paper_rows(spark).select("week_start_date")
                   .where("week_start_date IS NOT NULL").distinct().limit(2).collect())
    df = pipeline.keywords_of_weeks(spark, store, landing.stop_words(spark, sf001), weeks)
    plan = _plan(df)
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert filters and all("week_start_date" in f and " IN (" in f for f in filters)
    assert "EqualTo(is_paper,true)" in plan


def test_english_rule_runs_on_hits_that_their_page_let_through(spark, sf001):
    one = store_jobs.core_candidates(spark, sf001).where("landing_id = 11")
    plan = one._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Join Inner", 1)
    condition, below = below.split("\n", 1)
    assert "aggregate(" in above + condition and "aggregate(" not in below


def test_defect_checks_shuffle_no_texts(spark, sf001):
    plan = _plan(quality_jobs.validate_core_hits(spark, sf001))
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_repartitioning_changes_nothing(spark, sf001):
    papers = landing.read_table(spark, sf001, "stored_papers")
    stop = landing.stop_words(spark, sf001)
    base = spark_rows(kw.weekly_keywords(papers, stop))
    for n in (1, 7):
        shuffled = papers.repartition(n, "title")
        assert_same_rows(spark_rows(kw.weekly_keywords(shuffled, stop)), base)


def test_command_line_writes_a_job_result(spark, sf001, tmp_path):
    from titletrends.__main__ import job_names, main
    assert {"weekly_keywords", "ingest_core", "top_journals"} <= set(job_names())
    out = str(tmp_path / "latest")
    main(["latest_week", sf001, out])
    assert spark.read.parquet(out).count() == 1
