"""Corrections of stored papers against a plain model."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from conftest import data_root
from titletrends import schemas
from titletrends.operators import corrections
from titletrends.operators import keywords as kw
from titletrends.plans import store_jobs
from titletrends.sources import landing
from titletrends.sources.store import PaperStore


def _model_titles(papers):
    """Titles afterwards of (old, wanted or None): take all wishes, then withdraw clashing ones until none is left."""
    wanted = Counter(w for _, w in papers if w is not None)
    granted = {i for i, (_, w) in enumerate(papers) if w is not None and wanted[w] == 1}
    while True:
        kept = {old for i, (old, _) in enumerate(papers) if i not in granted}
        refused = {i for i in granted if papers[i][1] in kept}
        if not refused:
            return [w if i in granted else old for i, (old, w) in enumerate(papers)]
        granted -= refused


def test_titles_are_swapped_but_never_repeated(spark):
    # Made-up titles: a swap, a chain that ends free, a chain that ends at a kept title, a title wanted twice,
    # one held by two papers of which one keeps it, a loop that such a refusal breaks, and papers without titles.
    papers = [("a", "b"), ("b", "a"), ("c", "d"), ("d", "e"), ("f", "g"), ("g", "h"), ("h", "i"), ("i", None),
              ("j", "k"), ("l", "k"), ("m", "n"), ("n", "o"), ("n", None), ("p", "q"), ("q", "p"), ("p", None),
              (None, "r"), (None, None), ("s", "m")]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(papers)], "id long, title string, wanted string")
    granted = {r.id: r.wanted for r in corrections.allowed_titles(frame).collect()}
    assert [granted.get(i, old) for i, (old, _) in enumerate(papers)] == _model_titles(papers)
    assert granted == {0: "b", 1: "a", 2: "d", 3: "e", 11: "o", 16: "r"}
    assert corrections.allowed_titles(frame.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_papers_take_their_last_values(spark, tmp_path, name):
    folder = os.path.join(data_root(), name)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {name}")
    pages = {p.page_id: (p.landing_id, p.fetched_at) for p in landing.core_pages(spark, folder).collect()}
    last = defaultdict(dict)
    hits = [h for h in landing.core_hits(spark, folder).collect() if h.page_id in pages]
    for h in sorted(hits, key=lambda h: (*pages[h.page_id], h.position, h.page_id)):
        typed = [x.identifier for x in h.identifiers or [] if x.type == "DOI"]
        try:
            date = dt.date.fromisoformat((h.publishedDate or "")[:10])
        except ValueError:
            date = None
        values = (h.title, h.doi if h.doi is not None else typed[-1] if typed else None, date, h.publisher)
        last["core", str(h.id)] |= {i: v for i, v in enumerate(values) if v not in (None, "")}
    stored = [tuple(r) for r in landing.read_table(spark, folder, "stored_papers").select(
        "api_name", "api_id", *corrections.FIELDS).collect()]
    wishes = [last.get(p[:2], {}).get(0) for p in stored]
    titles = _model_titles([(p[2], w if w != p[2] else None) for p, w in zip(stored, wishes)])
    expected = []
    for paper, title in zip(stored, titles):
        after = (title, *(last.get(paper[:2], {}).get(i, paper[2 + i]) for i in (1, 2, 3)))
        expected.append((*paper[:2], *after, sum(a != b for a, b in zip(after, paper[2:]))))
    root = str(tmp_path / "store")
    got = [tuple(r) for r in store_jobs.correct_stored_papers(spark, folder, store_root=root).collect()]
    assert Counter(got) == Counter(expected)
    assert any(r[-1] for r in got)

    store = PaperStore(root)
    assert Counter(tuple(r) for r in store.papers(spark).select("api_name", "api_id", *corrections.FIELDS).collect()) \
        == Counter(r[:-1] for r in expected)
    assert store.row_counts(spark)["author"] == landing.read_table(spark, folder, "stored_authors").count()
    weeks = {d - dt.timedelta(d.weekday()) for old, new in zip(stored, expected) if old[2] != new[2] or old[4] != new[4]
             for d in (old[4], new[4]) if d is not None}
    fresh = kw.weekly_keywords(store.papers(spark), landing.stop_words(spark, folder)).collect()
    in_weeks = lambda rows: {(r.week_start_date, r.n, r.word, r["count"]) for r in rows if r.week_start_date in weeks}
    assert in_weeks(store.keywords(spark).collect()) == in_weeks(fresh)
    again = store_jobs.correct_stored_papers(spark, folder, store_root=root)
    assert again.where("n_changed > 0").count() == 0 and again.count() == len(stored)


def test_papers_that_share_a_key_keep_their_own_values(spark, tmp_path):
    columns = "api_name string, api_id string, title string, doi string, published_date date, publisher string"
    day = dt.date(2024, 1, 3)
    papers = spark.createDataFrame([("core", "1", "x", None, None, "p"), ("core", "1", "y", "d", None, "q"),
                                    ("core", "2", "z", None, day, None)], columns)
    values = spark.createDataFrame([("core", "1", "w", "new", None, None), ("core", "2", None, None, None, None)], columns)
    store = PaperStore(str(tmp_path / "store")).create(spark)
    store.add_earlier_tables(papers, spark.createDataFrame([], schemas.AUTHOR), spark.createDataFrame([], schemas.JOURNAL))
    store.correct_papers(spark, corrections.corrected_papers(store.papers(spark), values))
    assert {tuple(r) for r in store.papers(spark).collect()} == {
        ("core", "1", "x", "new", None, "p"), ("core", "1", "y", "new", None, "q"), ("core", "2", "z", None, day, None)}
