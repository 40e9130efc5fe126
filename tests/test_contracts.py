"""Job-level behaviour on small tables written by the tests, including odd rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from titletrends import schemas
from titletrends.plans import store_jobs

WEEK = "publishedDate>=2023-09-04 AND publishedDate<=2023-09-10"


def _write_tables(spark, tables):
    root = tempfile.mkdtemp(prefix="tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.LANDED[name]).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


def _hit(page, pos, hid, title, date="2023-09-05", authors=(), journals=(), language=None):
    return (page, pos, hid, title, None, None, date, None, [(a,) for a in authors], [],
            [(t, ids) for t, ids in journals], language)


def _page(page, landing, fetched_minute):
    return (page, landing, f"s{landing}", 0, WEEK, 10, dt.datetime(2023, 9, 11, 2, fetched_minute), 1.0)


def _feed(fid, landing, body):
    return (fid, landing, "2023-09-04", "2023-09-10", "q", 0, dt.datetime(2023, 9, 11, 3, fid), body)


def _atom(*entries):
    parts = []
    for eid, title, published, authors in entries:
        names = "".join(f"<author><name>{a}</name></author>" for a in authors)
        parts.append(f"<entry><id>http://p/abs/{eid}</id><published>{published}</published>"
                     f"<title>{title}</title>{names}</entry>")
    return f'<feed xmlns="http://www.w3.org/2005/Atom">{"".join(parts)}</feed>'


STOP = [("english", "the"), ("english", "of"), ("english", "and"), ("portuguese", "de"),
        ("portuguese", "em")]


@pytest.fixture(scope="module")
def tables(spark):
    # Landed rows made up for the test: a repeated id with a second author list,
    # a title clash across ids, an exact double write, a non-English title and a
    # stored paper that blocks one hit by title and one by key.
    return _write_tables(spark, {
        "core_hits": [
            _hit(1, 0, 11, "Graph networks for the sea", authors=["A", "B"],
                 journals=[("J1", ["issn:1111-1111"])]),
            _hit(1, 1, 12, "Graph networks for the sea", authors=["C"]),
            _hit(1, 2, 13, "Deep models of rivers", authors=["D", None]),
            _hit(1, 2, 13, "Deep models of rivers", authors=["D", None]),
            _hit(2, 0, 11, "Revised graph title", authors=["E"]),
            _hit(2, 1, 14, "Estudo de caso em rios", authors=["F"]),
            _hit(2, 2, 15, "Known stored title", authors=["G"]),
            _hit(2, 3, 16, "Fresh title about lakes", authors=["H"]),
            _hit(2, 4, 17, "Outside the week", date="2023-10-01"),
        ],
        "core_pages": [_page(1, 1, 0), _page(2, 1, 5), _page(3, 1, 9)],
        "arxiv_feeds": [
            _feed(1, 2, _atom(("2309.1v1", "Deep models of rivers", "2023-09-06T10:00:00Z", ["X"]),
                              ("2309.2v1", "Quantum lakes and seas", "2023-09-07T10:00:00Z", ["Y", "Z"]))),
            _feed(2, 2, _atom(("2309.2v1", "Quantum lakes and seas", "2023-09-07T10:00:00Z", ["Y", "Z"]))),
            _feed(3, 2, '<feed xmlns="http://www.w3.org/2005/Atom"></feed>'),
        ],
        "stored_papers": [("core", "16", "Old entry", None, dt.date(2023, 8, 1), "P"),
                          ("core", "900", "Known stored title", None, dt.date(2023, 8, 2), "NaN")],
        "stored_authors": [("core", "16", "Q"), ("core", "16", "Q"), ("core", "900", "NaN")],
        "stored_journals": [("core", "16", "NaN", "NaN")],
        "stored_keywords": [(dt.date(2023, 8, 28), 1, "old", 3, 100.0)],
        "stop_words": STOP,
    })


def test_ingest_core_first_wins(spark, tables):
    got = {r.api_id: r for r in store_jobs.ingest_core(spark, tables).collect()}
    # 11 wins its key; 12 loses the title to 11; 13 is written twice but loaded once;
    # the second delivery of 11 loses by key; 14 is not English; 15 clashes with a
    # stored title; 16 with a stored key; 17 is outside the searched week.
    assert sorted(got) == ["11", "13"]
    assert got["11"].authors == ["A", "B"] and [tuple(j) for j in got["11"].journals] == [("1111-1111", "J1")]
    assert got["13"].authors == ["D", None]


def test_attach_children_matches_by_key_over_the_batch(spark, tables):
    rows = sorted((r.api_id, r.name or "") for r in store_jobs.attach_children(spark, tables).collect())
    assert rows == [("11", "A"), ("11", "B"), ("11", "E"), ("13", ""), ("13", ""), ("13", "D"), ("13", "D")]


def test_write_papers_counts_children(spark, tables):
    got = {(r.api_name, r.api_id): (r.n_authors, r.n_journals)
           for r in store_jobs.write_papers(spark, tables).collect()}
    assert got == {("core", "16"): (2, 1), ("core", "900"): (1, 0), ("core", "11"): (2, 1),
                   ("core", "13"): (2, 0)}


def test_ingest_arxiv_dedups_repeated_entries(spark, tables):
    got = {r.api_id: r for r in store_jobs.ingest_arxiv(spark, tables).collect()}
    assert sorted(got) == ["2309.1v1", "2309.2v1"]
    assert got["2309.2v1"].authors == ["Y", "Z"] and got["2309.2v1"].doi is None


def test_backfill_lets_the_aggregator_win_title_clashes(spark, tables):
    papers = {(r.api_name, r.api_id): r for r in store_jobs.backfill_from_landing(spark, tables).collect()}
    assert ("core", "13") in papers and ("arxiv", "2309.1v1") not in papers
    assert ("arxiv", "2309.2v1") in papers
    assert papers[("core", "900")].publisher == "NaN"


def test_weekly_cycle_keywords_of_the_week(spark, tables):
    rows = {(r.n, r.word): (r["count"], r.week_percentage)
            for r in store_jobs.weekly_cycle(spark, tables, "2023-09-06").collect()}
    # Accepted titles of the week: "Graph networks for the sea", "Deep models of rivers",
    # "Quantum lakes and seas": 10 one-word occurrences once stop words are dropped.
    assert rows[(1, "graph")] == (1, 10.0)
    assert (2, "networks for") in rows and (2, "the sea") not in rows
    assert {r[0] for r in rows} == {1, 2, 3}


def test_incremental_refresh_only_touched_weeks(spark, tables):
    rows = store_jobs.incremental_refresh(spark, tables).collect()
    assert {r.week_start_date for r in rows} == {dt.date(2023, 9, 4)}


def test_delete_papers_cascades(spark, tables):
    got = {r.api_id: (r.n_authors, r.n_journals)
           for r in store_jobs.delete_papers(spark, tables, "2023-08-02").collect()}
    assert got == {"900": (1, 0)}


def test_union_sources_ranks_aggregator_first(spark, tables):
    rows = store_jobs.union_sources(spark, tables).collect()
    core_max = max(r.arrival_rank for r in rows if r.api_name == "core")
    arxiv_min = min(r.arrival_rank for r in rows if r.api_name == "arxiv")
    assert core_max < arxiv_min
    copies = [r.arrival_rank for r in rows if r.api_id == "13"]
    assert len(copies) == 2 and copies[0] == copies[1]
    assert sorted({r.arrival_rank for r in rows})[:3] == [1, 2, 3]


def test_migrate_restores_sources(spark, tables):
    rows = {r.api_id: r for r in store_jobs.migrate_stored_tables(spark, tables).collect()}
    assert rows["900"].publisher is None and rows["900"].authors == [None]
    assert rows["16"].authors == ["Q", "Q"] and [tuple(j) for j in rows["16"].journals] == [(None, None)]
