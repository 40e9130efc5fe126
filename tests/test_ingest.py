"""First-wins dedup and ingestion against a row-by-row model of constrained inserts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from titletrends.operators import dedup
from titletrends.plans import pipeline, store_jobs
from titletrends.sources import landing


def _first_wins_model(rows, stored_keys=(), stored_titles=()):
    """Sequential inserts under a key and a unique-title constraint."""
    keys, titles, out = set(stored_keys), set(stored_titles), []
    for order, key, title in sorted(rows, key=lambda r: r[0]):
        if key in keys or (title is not None and title in titles):
            continue
        keys.add(key)
        if title is not None:
            titles.add(title)
        out.append(order)
    return out


def _run_first_wins(spark, rows):
    df = spark.createDataFrame(rows, "arrival int, k string, title string")
    return sorted(r.arrival for r in dedup.first_wins(df, key=["k"]).collect())


@pytest.mark.parametrize("rows,expected", [
    ([(1, "k1", "A"), (2, "k2", "A"), (3, "k2", "B")], [1, 3]),
    ([(1, "k1", "A"), (2, "k1", "B"), (3, "k2", "B")], [1, 3]),
    ([(1, "k1", None), (2, "k2", None), (3, "k3", "A"), (4, "k4", "a")], [1, 2, 3, 4]),
    ([(1, "k1", "A"), (1, "k1", "A"), (2, "k1", "A")], [1]),
])
def test_first_wins_examples(spark, rows, expected):
    assert _run_first_wins(spark, rows) == expected


def test_first_wins_long_chain(spark):
    # A chain where each record clashes with the next: needs many rounds.
    rows = []
    for i in range(12):
        rows.append((2 * i, f"k{i}", f"T{i}"))
        rows.append((2 * i + 1, f"k{i + 1}", f"T{i}"))
    assert _run_first_wins(spark, rows) == _first_wins_model(rows)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.sampled_from("ABCDE"))),
                min_size=1, max_size=25))
def test_first_wins_matches_sequential_model(spark, pairs):
    rows = [(i, f"k{k}", t) for i, (k, t) in enumerate(pairs)]
    random.Random(len(rows)).shuffle(rows)
    assert _run_first_wins(spark, rows) == sorted(_first_wins_model(rows))


def _english(title, lists):
    if title is None:
        return False
    letters = regex.findall(r"\p{L}", title)
    ascii_letters = [c for c in letters if c.isascii()]
    if not letters or 2 * len(ascii_letters) <= len(letters):
        return False
    runs = regex.findall(r"\p{L}+", title.lower())
    hits = {lang: sum(t in set(ws) for t in runs) for lang, ws in lists.items()}
    en = hits.get("english", 0)
    return all(en >= h for lang, h in hits.items() if lang != "english")


def _date(text):
    if text is None or len(text) < 10 or (len(text) > 10 and text[10] not in "T "):
        return None
    head = text[:10]
    if not regex.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head):
        return None
    try:
        return dt.date.fromisoformat(head)
    except ValueError:
        return None


def _core_model(spark, tables_dir):
    hits = landing.core_hits(spark, tables_dir).collect()
    pages = {p.page_id: p for p in landing.core_pages(spark, tables_dir).collect()}
    lists = landing.word_lists(landing.stop_words(spark, tables_dir))
    stored = landing.read_table(spark, tables_dir, "stored_papers").collect()
    rows = []
    for h in hits:
        p = pages.get(h.page_id)
        if p is None:
            continue
        if h.language is not None and h.language.code != "en":
            continue
        d = _date(h.publishedDate)
        lo, hi = regex.findall(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", p.query)[:2]
        if d is None or not (dt.date.fromisoformat(lo) <= d <= dt.date.fromisoformat(hi)):
            continue
        if not _english(h.title, lists):
            continue
        rows.append(((p.landing_id, p.fetched_at, h.position, h.page_id), ("core", str(h.id)), h.title))
    accepted = _first_wins_model(rows, {(s.api_name, s.api_id) for s in stored},
                                 {s.title for s in stored if s.title is not None})
    by_order = {r[0]: r for r in rows}
    return sorted((by_order[o][1][1], by_order[o][2] or "") for o in accepted)


def _tables(root_env_sub):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, root_env_sub)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), root_env_sub)
    if not os.path.isdir(path):
        pytest.skip(f"no {root_env_sub} tables")
    return path


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_ingest_core_matches_model(spark, which):
    tables_dir = _tables(which)
    got = sorted((r.api_id, r.title or "") for r in store_jobs.ingest_core(spark, tables_dir).collect())
    assert got == _core_model(spark, tables_dir)


def test_replaying_a_batch_appends_nothing(spark, sf001):
    store = pipeline.seeded_store(spark, sf001)
    cands = store_jobs.core_candidates(spark, sf001)
    first = pipeline.load(spark, store, cands).count()
    before = sum(store.row_counts(spark).values())
    again = pipeline.load(spark, store, cands).count()
    assert first > 0 and again == 0 and sum(store.row_counts(spark).values()) == before


def test_papers_land_with_their_children(spark, sf001):
    store = pipeline.seeded_store(spark, sf001)
    accepted = pipeline.load(spark, store, store_jobs.core_candidates(spark, sf001))
    want = {(r.api_id, len(r.authors), len(r.journals)) for r in accepted.collect()}
    landed = store.paper_rows(spark).where("landing_id IS NOT NULL").select("api_name", "api_id")
    counts = store.child_counts(spark).join(landed, ["api_name", "api_id"], "left_semi")
    assert {(r.api_id, r.n_authors, r.n_journals) for r in counts.collect()} == want


def test_union_sources_rank(spark, sf001):
    rows = store_jobs.union_sources(spark, sf001).collect()
    ranks = sorted(r.arrival_rank for r in rows)
    assert ranks[0] == 1 and ranks[-1] <= len(rows)
    core = [r for r in rows if r.api_name == "core"]
    arxiv = [r for r in rows if r.api_name == "arxiv"]
    for a in arxiv[:50]:
        earlier = [c for c in core if c.landing_id < a.landing_id]
        assert all(c.arrival_rank < a.arrival_rank for c in earlier[:50])


def test_global_rank_matches_counting(spark):
    from titletrends.operators.ranking import global_rank
    # Arrival values made up for the test, with ties and many slices.
    vals = [(i % 37, (i * 7) % 11) for i in range(400)] + [(3, 3)] * 5
    df = spark.createDataFrame([((a, b),) for a, b in vals], "arrival struct<a:int,b:int>")
    got = sorted((tuple(r.arrival), r.rank) for r in global_rank(df, "arrival").collect())
    expected = sorted((v, 1 + sum(1 for w in vals if w < v)) for v in vals)
    assert got == expected


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_dedup_first_wins_matches_model(spark, which):
    tables_dir = _tables(which)
    hits = landing.core_hits(spark, tables_dir).collect()
    pages = {p.page_id: p for p in landing.core_pages(spark, tables_dir).collect()}
    rows = {}
    for h in hits:
        p = pages.get(h.page_id)
        if p is not None:
            rows[(p.landing_id, p.fetched_at, h.position, h.page_id)] = (h.id, h.title)
    accepted = _first_wins_model([(o, k, t) for o, (k, t) in rows.items()])
    expected = sorted((o[3], o[2]) for o in accepted)
    got = sorted((r.page_id, r.position) for r in store_jobs.dedup_first_wins(spark, tables_dir).collect())
    assert got == expected


def _arxiv_model(spark, tables_dir):
    import xml.etree.ElementTree as ET
    ns = {"a": "http://www.w3.org/2005/Atom"}
    lists = landing.word_lists(landing.stop_words(spark, tables_dir))
    stored = landing.read_table(spark, tables_dir, "stored_papers").collect()
    rows = []
    for f in landing.arxiv_feeds(spark, tables_dir).collect():
        try:
            root = ET.fromstring(f.body)
        except ET.ParseError:
            continue
        lo, hi = dt.date.fromisoformat(f.start_date), dt.date.fromisoformat(f.end_date)
        for pos, e in enumerate(root.findall("a:entry", ns)):
            eid = e.findtext("a:id", default=None, namespaces=ns)
            title = e.findtext("a:title", default=None, namespaces=ns)
            d = _date(e.findtext("a:published", default=None, namespaces=ns))
            if eid is None or d is None or not (lo <= d <= hi) or not _english(title, lists):
                continue
            key = ("arxiv", eid.rsplit("/abs/", 1)[-1])
            rows.append(((f.landing_id, f.fetched_at, pos, f.feed_id), key, title))
    accepted = _first_wins_model(rows, {(s.api_name, s.api_id) for s in stored},
                                 {s.title for s in stored if s.title is not None})
    by_order = {r[0]: r for r in rows}
    return sorted((by_order[o][1][1], by_order[o][2] or "") for o in accepted)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_ingest_arxiv_matches_model(spark, which):
    tables_dir = _tables(which)
    got = sorted((r.api_id, r.title or "") for r in store_jobs.ingest_arxiv(spark, tables_dir).collect())
    assert got == _arxiv_model(spark, tables_dir)
