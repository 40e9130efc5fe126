"""Works, revisions, delays, topics and the papers behind phrases, against plain models."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata
import xml.etree.ElementTree as ET
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck_rows, duck_views, spark_rows
from titletrends import schemas
from titletrends.operators import works
from titletrends.plans import keyword_jobs, report_jobs
from titletrends.sources import landing

ATOM = "{http://www.w3.org/2005/Atom}"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request) -> str:
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {request.param}")
    return path


def _rows(spark, folder, table):
    return landing.read_table(spark, folder, table).collect()


def _entries(spark, folder):
    """(feed, position, id, title) of every Atom entry."""
    for feed in _rows(spark, folder, "arxiv_feeds"):
        for i, entry in enumerate(ET.fromstring(feed.body).findall(f"{ATOM}entry")):
            yield feed, i, entry.findtext(f"{ATOM}id"), entry.findtext(f"{ATOM}title")


def _title(text):
    kept = [c for c in text or "" if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"]
    return "".join(c.lower()[0] for c in kept) if any(c.isalpha() for c in kept) else None


def _doi(text):
    at = (text or "").find("10.")
    return None if at < 0 else "".join(c.lower() if c.isascii() else c for c in text[at:] if not c.isspace())


def _version_free(text):
    return None if text is None else re.sub(r"v[0-9]+\Z", "", text)


def test_a_title_of_a_third_of_the_records_links_them_once(spark):
    # Records made up for the test: 300 share one title, others stand alone or form a chain.
    shared = [("core", str(i), [("title", "same")]) for i in range(300)]
    chain = [("core", str(1000 + i), [("doi", str(i)), ("doi", str(i + 1))]) for i in range(9)]
    alone = [("core", str(2000 + i), [("title", None)]) for i in range(500)]
    rows = spark.createDataFrame([*shared, *chain, *alone, *shared[:5]],
                                 "api_name string, api_id string, keys array<struct<kind string, value string>>")
    got = Counter(r.work_id for r in works.link_works(rows).collect())
    assert got["core:0"] == 300 and got["core:1000"] == 9 and len(got) == 502


def test_going_back_to_an_old_state_is_a_new_revision(spark):
    # Deliveries made up for the test: one id, titles a, a, b, null, null, a over three landings.
    titles = ["a", "a", "b", None, None, "a"]
    hits = spark.createDataFrame([(i, 0, 7, t, None, None, None, None, [], [], [], None) for i, t in enumerate(titles)],
                                 schemas.CORE_HITS)
    pages = spark.createDataFrame([(i, 10 * (i // 2) + 1, "s", 0, "q", 1, dt.datetime(2023, 9, 11, i), 1.0)
                                   for i in range(6)], schemas.CORE_PAGES)
    from titletrends.operators.revisions import revision_history
    got = sorted((r.revision, r.title, r.n_deliveries, r.valid_from.hour, r.valid_to and r.valid_to.hour)
                 for r in revision_history(hits, pages).collect())
    assert got == [(1, "a", 2, 0, 2), (2, "b", 1, 2, 3), (3, None, 2, 3, 5), (4, "a", 1, 5, None)]


def test_papers_of_phrases_add_up_to_the_weekly_counts(spark, folder):
    rows = keyword_jobs.keyword_papers(spark, folder)
    sums = rows.groupBy("week_start_date", "n", "word").agg(F.sum("occurrences"))
    expected = keyword_jobs.weekly_keywords(spark, folder).select("week_start_date", "n", "word", "count")
    assert_same_rows(spark_rows(sums), spark_rows(expected))
    for r in rows.where("n = 1").limit(50).collect():
        words = "".join(c.lower() for c in r.title.replace("-", " ") if c.isalpha() or c == " ").split(" ")
        assert words.count(r.word) == r.occurrences


def test_author_trend_matches_sql_and_has_every_week(spark, folder):
    rows = spark_rows(report_jobs.author_trend(spark, folder))
    assert_same_rows(rows, duck_rows(duck_views(folder), report_jobs.AUTHOR_TREND_SQL))
    unknown = spark_rows(report_jobs.author_trend(spark, folder, "nobody of this name"))
    assert {r[0] for r in unknown} == {r[0] for r in rows} and {r[2] for r in unknown} <= {0}
