"""Store writes, refreshes, streams, round trips, validation and the language labeller."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows, duck_views, spark_rows
from titletrends import schemas
from titletrends.operators import keywords as kw
from titletrends.operators import language_model as lm
from titletrends.operators import quality
from titletrends.plans import io_jobs, keyword_jobs, pipeline, quality_jobs, store_jobs, stream_jobs
from titletrends.sources import files, landing
from titletrends.sources.store import PaperStore, create_tables, reset_tables
from titletrends.streaming import land, refresh


@pytest.mark.parametrize("name", ["validate_core_hits", "landing_summary"])
def test_quality_jobs_match_sql(spark, sf001, name):
    job = getattr(quality_jobs, name)
    sql = getattr(quality_jobs, name.upper() + "_SQL")
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(duck_views(sf001), sql))


@pytest.mark.parametrize("name", ["json_io", "csv_io", "write_keywords"])
def test_io_jobs_match_sql(spark, sf001, name):
    job = getattr(io_jobs, name)
    sql = getattr(io_jobs, name.upper() + "_SQL")
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(duck_views(sf001), sql))


def test_stream_landing_matches_sql(spark, sf001):
    assert_same_rows(spark_rows(stream_jobs.stream_land_core_hits(spark, sf001)),
                     duck_rows(duck_views(sf001), stream_jobs.STREAM_LAND_CORE_HITS_SQL))


def _hit(page, pos, **kw_):
    base = dict(page_id=page, position=pos, id=page * 100 + pos, title="Graph networks",
                abstract=None, doi=None, publishedDate="2023-09-05", publisher=None, authors=[],
                identifiers=[], journals=[], language=None)
    base.update(kw_)
    return tuple(base[f] for f in schemas.CORE_HITS.fieldNames())


def _pages(spark, rows):
    return spark.createDataFrame(
        [(p, lid, sc, no, "publishedDate>=2023-09-04 AND publishedDate<=2023-09-10", 1,
          dt.datetime(2023, 9, 11, 2, 0, p), 1.0) for p, lid, sc, no in rows], schemas.CORE_PAGES)


def test_defect_reasons(spark):
    # Hits made up for the test, one defect (or none) each.
    hits = spark.createDataFrame([
        _hit(1, 0), _hit(1, 1, title=None), _hit(1, 2, publishedDate="2023-13-45"),
        _hit(1, 3, publishedDate="2023-10-01"), _hit(1, 4, language=(None,)),
        _hit(1, 5, journals=[("J", ["issn"])]), _hit(9, 0), _hit(1, 6), _hit(1, 6),
        _hit(1, 7, title="123 456"), _hit(1, 8, journals=[("J", None)])], schemas.CORE_HITS)
    pages = _pages(spark, [(1, 1, "s", 0)])
    got = {(r.page_id, r.position): list(r.reasons)
           for r in quality.hit_defects(hits, pages).collect()}
    assert got == {(1, 0): [], (1, 1): ["no_title"], (1, 2): ["bad_date"],
                   (1, 3): ["outside_query"], (1, 4): ["null_language_code"],
                   (1, 5): ["bad_issn"], (9, 0): ["orphan_page"], (1, 6): ["repeated_row"],
                   (1, 7): ["no_title"], (1, 8): []}


def test_quarantine_passes_clean_rows(spark):
    hits = spark.createDataFrame([_hit(1, 0), _hit(1, 1, title=None), _hit(1, 0)][:2],
                                 schemas.CORE_HITS)
    path = tempfile.mkdtemp(prefix="quarantine-") + "/q"
    clean = quality.quarantine(hits, _pages(spark, [(1, 1, "s", 0)]), path)
    assert [(r.page_id, r.position) for r in clean.collect()] == [(1, 0)]
    assert spark.read.parquet(path).count() == 1


def test_landing_summary_termination(spark):
    hits = spark.createDataFrame([_hit(1, 0), _hit(1, 0), _hit(3, 0)], schemas.CORE_HITS)
    pages = _pages(spark, [(1, 1, "a", 0), (2, 1, "a", 1), (3, 2, "b", 0)])
    got = {r.landing_id: (r.n_pages, r.n_empty_pages, r.n_hit_rows, r.n_repeated_rows, r.terminated)
           for r in quality.landing_summary(hits, pages).collect()}
    assert got == {1: (2, 1, 2, 1, True), 2: (1, 0, 1, 0, False)}


def test_json_round_trip_keeps_nulls_and_empties(spark):
    # Records made up for the test: null versus empty string, array and struct.
    rows = [_hit(1, 0, doi="", title="tab\there\nnewline ü", authors=[(None,)], language=(None,)),
            _hit(1, 1, doi=None, authors=[], identifiers=None, language=None)]
    hits = spark.createDataFrame(rows, schemas.CORE_HITS).withColumn("landing_id", F.lit(7).cast("long"))
    path = tempfile.mkdtemp(prefix="json-") + "/hits"
    files.write_hit_envelopes(hits, path)
    back = files.read_hit_envelopes(spark, path).orderBy("position").collect()
    assert back[0].doi == "" and back[0].title == "tab\there\nnewline ü"
    assert back[0].authors == [(None,)] and back[0].language is not None and back[0].language.code is None
    assert back[1].doi is None and back[1].authors == [] and back[1].identifiers is None
    assert back[1].language is None


def test_csv_round_trip_keeps_titles(spark):
    # Titles made up for the test, with quotes, commas, newlines and padding.
    rows = [("core", "1", '  "Quoted", title\nwith newline  ', None, dt.date(2023, 9, 5), "P, Inc"),
            ("arxiv", "2", "\ttab first", "", None, None)]
    df = spark.createDataFrame(rows, schemas.PAPER)
    path = tempfile.mkdtemp(prefix="csv-") + "/paper"
    files.write_csv(df, path)
    back = {r.api_id: r for r in files.read_csv(spark, path, schemas.PAPER).collect()}
    assert back["1"].title == rows[0][2] and back["1"].publisher == "P, Inc"
    assert back["2"].title == "\ttab first" and back["2"].doi in ("", None)


def test_write_keywords_modes(spark):
    store = pipeline.new_store(spark)
    old = spark.createDataFrame([(dt.date(2023, 9, 4), 1, "a", 5, 1.0),
                                 (dt.date(2023, 9, 11), 1, "b", 3, 2.0)], schemas.KEYWORD)
    store.write_keywords(spark, old)
    new = spark.createDataFrame([(dt.date(2023, 9, 4), 1, "a", 9, 9.0),
                                 (dt.date(2023, 9, 4), 1, "c", 1, 1.0)], schemas.KEYWORD)
    store.write_keywords(spark, new, "ignore")
    got = {(r.week_start_date.day, r.word): r["count"] for r in store.keywords(spark).collect()}
    assert got == {(4, "a"): 5, (4, "c"): 1, (11, "b"): 3}
    store.write_keywords(spark, new, "replace")
    store.write_keywords(spark, new, "replace")
    got = {(r.week_start_date.day, r.word): r["count"] for r in store.keywords(spark).collect()}
    assert got == {(4, "a"): 9, (4, "c"): 1, (11, "b"): 3}


def test_migrate_cleans_and_nests(spark):
    papers = spark.createDataFrame([("core", "2303.1v1", "NaN", "NaN", None, "NaN"),
                                    ("core", "42", "T", None, dt.date(2023, 5, 1), "P")], schemas.PAPER)
    authors = spark.createDataFrame([("core", "42", "b"), ("core", "42", "NaN"), ("core", "42", "a"),
                                     ("core", "42", "a"), ("core", "99", "x")], schemas.AUTHOR)
    journals = spark.createDataFrame([("core", "42", None, "J"), ("core", "42", "2", "K"),
                                      ("core", "42", "1", "NaN")], schemas.JOURNAL)
    out = {r.api_id: r for r in store_jobs.migrate(papers, authors, journals).collect()}
    first = out["2303.1v1"]
    assert first.api_name == "arxiv" and first.title is None and first.doi is None
    assert first.authors == [] and first.journals == []
    second = out["42"]
    assert second.api_name == "core" and second.authors == ["a", "a", "b", None]
    assert [tuple(j) for j in second.journals] == [("1", None), ("2", "K"), (None, "J")]
    orphans = store_jobs.orphan_children(papers, authors, journals).collect()
    assert [(o.table_name, o.api_id) for o in orphans] == [("author", "99")]


def test_refresh_batch_stream_and_recompute_agree(spark, sf001):
    batch = spark_rows(store_jobs.incremental_refresh(spark, sf001))
    streamed = spark_rows(stream_jobs.stream_incremental_refresh(spark, sf001))
    assert_same_rows(streamed, batch)
    store = pipeline.seeded_store(spark, sf001)
    both = store_jobs.core_candidates(spark, sf001).unionByName(store_jobs.arxiv_candidates(spark, sf001))
    accepted = pipeline.load(spark, store, both)
    weeks = {r[0] for r in accepted.select(F.trunc("published_date", "week")).distinct().collect()}
    full = kw.weekly_keywords(store.papers(spark), landing.stop_words(spark, sf001))
    expected = spark_rows(full.where(F.col("week_start_date").isin(*weeks)))
    assert_same_rows(batch, expected)


def test_refresh_replay_changes_nothing(spark, sf001):
    store = pipeline.seeded_store(spark, sf001, with_keywords=True)
    stop = landing.stop_words(spark, sf001)
    cands = store_jobs.core_candidates(spark, sf001)
    ids = [r[0] for r in landing.core_pages(spark, sf001).select("landing_id").distinct().collect()]
    first = spark_rows(pipeline.incremental_refresh(spark, store, stop, cands, ids))
    papers = sum(store.row_counts(spark).values())
    second = spark_rows(pipeline.incremental_refresh(spark, store, stop, cands, ids))
    assert sum(store.row_counts(spark).values()) == papers
    assert_same_rows(second, first)


def _by_landing(spark, tables_dir, table):
    df = landing.read_table(spark, tables_dir, table)
    if table == "core_hits":
        pages = landing.core_pages(spark, tables_dir).select("page_id", F.col("landing_id").alias("_l"))
        df = df.join(pages, "page_id", "left").fillna({"_l": -1})
    else:
        df = df.withColumn("_l", F.col("landing_id"))
    ids = sorted(r[0] for r in df.select("_l").distinct().collect())
    return df, ids


def _land(df, ids, folder):
    """Write the given landing runs' rows into ``folder``, one sub-folder per run."""
    for i in ids:
        df.where(F.col("_l") == i).drop("_l").coalesce(1).write.parquet(f"{folder}/landing_{i:05d}")


def test_stream_refresh_restart_equals_one_run(spark, sf001):
    # Landing files are written by the test, one folder per landing run, in two arrivals.
    work = tempfile.mkdtemp(prefix="stream-")
    hits_dir, feeds_dir = f"{work}/hits", f"{work}/feeds"
    hits, hit_ids = _by_landing(spark, sf001, "core_hits")
    feeds, feed_ids = _by_landing(spark, sf001, "arxiv_feeds")
    stop = landing.stop_words(spark, sf001)
    lists = landing.word_lists(stop)
    pages = landing.core_pages(spark, sf001)
    store = pipeline.seeded_store(spark, sf001, with_keywords=True)
    checkpoint = f"{work}/checkpoint"
    halves = [(hit_ids[: len(hit_ids) // 2], feed_ids[: len(feed_ids) // 2]),
              (hit_ids[len(hit_ids) // 2:], feed_ids[len(feed_ids) // 2:])]
    for hit_part, feed_part in halves:
        _land(hits, hit_part, hits_dir)
        _land(feeds, feed_part, feeds_dir)
        cands = refresh.candidate_stream(spark, hits_dir + "/*", pages, feeds_dir + "/*", lists)
        refresh.run_refresh_stream(spark, store, stop, cands, checkpoint)
    restarted = spark_rows(refresh.refreshed_keywords(spark, store))
    assert_same_rows(restarted, spark_rows(store_jobs.incremental_refresh(spark, sf001)))


def test_landing_copy_is_exactly_once_across_restarts(spark, sf001):
    work = tempfile.mkdtemp(prefix="land-")
    inbox, table, checkpoint = f"{work}/inbox", f"{work}/table", f"{work}/checkpoint"
    hits, ids = _by_landing(spark, sf001, "core_hits")
    pages = landing.core_pages(spark, sf001)
    for part in (ids[: len(ids) // 2], ids[len(ids) // 2:]):
        _land(hits, part, inbox)
        land.land_core_hits(spark, inbox + "/*", pages, table, checkpoint, max_files=3)
        land.land_core_hits(spark, inbox + "/*", pages, table, checkpoint, max_files=3)
    assert spark.read.parquet(table).count() == landing.core_hits(spark, sf001).count()


def test_language_labeller_accuracy_and_invariance(spark, sf01):
    pred = quality_jobs.detect_title_language(spark, sf01)
    hits = landing.distinct_hits(landing.core_hits(spark, sf01)).select(
        "page_id", "position", "id", "title", F.col("language.code").alias("code"))
    held = hits.where("code IS NOT NULL AND id % 5 = 0 AND title IS NOT NULL") \
        .join(pred, ["page_id", "position"])
    n = held.count()
    assert n > 0 and held.where("code = language").count() / n >= 0.9
    training = hits.where(F.col("code").isNotNull() & (F.col("id") % 5 != 0))
    model = lm.train(training)
    sample = hits.where("title IS NOT NULL").limit(200)
    varied = sample.withColumn("title", F.concat(F.lit("  "), F.upper("title"), F.lit("\t ")))
    a = {(r.page_id, r.position): r.language for r in lm.predict(model, sample).collect()}
    b = {(r.page_id, r.position): r.language for r in lm.predict(model, varied).collect()}
    assert a == b


def test_refreshed_week_without_phrases_loses_its_old_rows(spark, sf001):
    store = pipeline.new_store(spark)
    old = spark.createDataFrame([(dt.date(2023, 9, 4), 1, "a", 5, 1.0),
                                 (dt.date(2023, 9, 11), 1, "b", 3, 2.0)], schemas.KEYWORD)
    store.write_keywords(spark, old)
    stop = landing.stop_words(spark, sf001)
    assert pipeline.refresh(spark, store, stop, [dt.date(2023, 9, 4)]).count() == 0
    assert [r.word for r in store.keywords(spark).collect()] == ["b"]


def _small_store(spark, root):
    store = PaperStore(root).create(spark)
    papers = spark.createDataFrame([("core", "1", "Old", None, dt.date(2023, 3, 1), None),
                                    ("core", "2", "New", None, dt.date(2023, 3, 2), None),
                                    ("core", "3", "Undated", None, None, None)], schemas.PAPER)
    authors = spark.createDataFrame([("core", i, n) for i, n in ("1a", "1b", "2c", "3d")], schemas.AUTHOR)
    journals = spark.createDataFrame([("core", "1", None, "J"), ("core", "2", None, "J")], schemas.JOURNAL)
    store.add_earlier_tables(papers, authors, journals)
    return store


def _child_counts(spark, store):
    return {r.api_id: (r.n_authors, r.n_journals) for r in store.child_counts(spark).collect()}


def test_create_keeps_and_reset_empties_the_tables(spark, tmp_path):
    root = str(tmp_path / "store")
    create_tables(spark, root)
    assert spark.table("keyword").count() == 0 and spark.table("paper").count() == 0
    store = _small_store(spark, root)
    store.write_keywords(spark, spark.createDataFrame([(dt.date(2023, 9, 4), 1, "a", 5, 1.0)], schemas.KEYWORD))
    create_tables(spark, root)
    assert spark.table("keyword").count() == 1 and spark.table("author").count() == 4
    reset_tables(spark, root)
    assert all(spark.table(t).count() == 0 for t in ("paper", "author", "journal", "keyword"))
    _small_store(spark, root)
    assert len(_child_counts(spark, store)) == 3


def test_deleted_papers_leave_the_store_with_their_children(spark, tmp_path):
    store = _small_store(spark, str(tmp_path / "store"))
    store.delete_papers(spark, store.papers(spark).where("title = 'Old'"))
    assert _child_counts(spark, store) == {"2": (1, 1), "3": (1, 0)}
    store.delete_papers(spark, store.papers(spark).where("published_date is null"))
    assert _child_counts(spark, store) == {"2": (1, 1)}
    assert store.authors(spark).count() == 1 and store.journals(spark).count() == 1


def test_unfinished_write_stays_unread_and_its_retry_is_whole(spark, sf001, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    store = pipeline.seeded_store(spark, sf001, root=root)
    before = sum(store.row_counts(spark).values())

    def stop_before_record(*args):
        raise OSError("lost before the landings were logged")

    with monkeypatch.context() as broken:
        broken.setattr(PaperStore, "log_landings", stop_before_record)
        with pytest.raises(OSError):
            store_jobs.ingest_core(spark, sf001, store_root=root)
    assert sum(store.row_counts(spark).values()) == before
    accepted = store_jobs.ingest_core(spark, sf001, store_root=root)
    lists = accepted.select(F.sum(F.lit(1) + F.size("authors") + F.size("journals"))).first()[0]
    assert sum(store.row_counts(spark).values()) == before + lists
    assert store_jobs.ingest_core(spark, sf001, store_root=root).count() == 0
    assert sum(store.row_counts(spark).values()) == before + lists


def test_keyword_jobs_write_to_the_lasting_store(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    rows = keyword_jobs.weekly_keywords(spark, sf001, start="2023-09-04", store_root=root)
    store = PaperStore(root)
    later = store.keywords(spark).where("week_start_date >= '2023-09-04'")
    weeks = [r[0] for r in rows.select("week_start_date").distinct().collect()]
    assert weeks
    assert_same_rows(spark_rows(later.where(F.col("week_start_date").isin(*weeks))), spark_rows(rows))
    assert store.keywords(spark).where("week_start_date < '2023-09-04'").count() > 0
    some = keyword_jobs.keywords_for_range(spark, sf001, "2023-08-01", "2023-08-20", store_root=root)
    stored = store.keywords(spark).where("week_start_date = '2023-08-01'")
    assert some.count() > 0
    assert_same_rows(spark_rows(stored), spark_rows(some))
    fewer = keyword_jobs.keywords_for_range(spark, sf001, "2023-08-01", "2023-08-02", root, "ignore")
    words = {r.word for r in some.collect()} | {r.word for r in fewer.collect()}
    kept = store.keywords(spark).where("week_start_date = '2023-08-01'")
    assert {r.word for r in kept.collect()} == words
    assert kept.join(some, some.columns).count() == some.count()


def test_retry_after_crash_between_writes_heals(spark, sf001):
    stop = landing.stop_words(spark, sf001)
    cands = store_jobs.core_candidates(spark, sf001)
    ids = [r[0] for r in landing.core_pages(spark, sf001).select("landing_id").distinct().collect()]
    clean_store = pipeline.seeded_store(spark, sf001, with_keywords=True)
    clean = spark_rows(pipeline.incremental_refresh(spark, clean_store, stop, cands, ids))
    crashed = pipeline.seeded_store(spark, sf001, with_keywords=True)
    pipeline.load(spark, crashed, cands)  # papers written, keyword write never happened
    healed = spark_rows(pipeline.incremental_refresh(spark, crashed, stop, cands, ids))
    assert_same_rows(healed, clean)
    assert_same_rows(spark_rows(crashed.keywords(spark)), spark_rows(clean_store.keywords(spark)))


def test_new_landings_load_once_and_account_for_every_record(spark, sf001, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    whole = spark_rows(store_jobs.load_new_landings(spark, sf001))
    assert all(n == filtered + key + title + taken for _, _, n, filtered, key, title, taken in whole)
    landed = spark_rows(store_jobs.landed_records(spark, sf001).select("landing_id", "api_name", "n_records"))
    assert_same_rows([r[:3] for r in whole], landed)
    store = pipeline.seeded_store(spark, sf001, root=root)
    before = store.row_counts(spark)

    def stop(*args):
        raise OSError("lost before the landings were logged")

    with monkeypatch.context() as broken:
        broken.setattr(PaperStore, "log_landings", stop)
        with pytest.raises(OSError):
            store_jobs.load_new_landings(spark, sf001, store_root=root)
    assert store.row_counts(spark) == before
    assert_same_rows(spark_rows(store_jobs.load_new_landings(spark, sf001, store_root=root)), whole)
    loaded = store.row_counts(spark)
    assert loaded["paper"] == before["paper"] + sum(r[-1] for r in whole)
    assert_same_rows(spark_rows(store_jobs.load_new_landings(spark, sf001, store_root=root)), whole)
    assert store.row_counts(spark) == loaded
    both = store_jobs.backfill_from_landing(spark, sf001)
    assert_same_rows(spark_rows(store.papers(spark)), spark_rows(both))


def test_landings_are_told_apart_without_moving_authors_and_journals(spark, sf001, monkeypatch):
    accept, compared = pipeline.dedup.accept, []

    def noted(candidates, stored):
        compared.extend(candidates.columns)
        return accept(candidates, stored)

    monkeypatch.setattr(pipeline.dedup, "accept", noted)
    store_jobs.load_new_landings(spark, sf001)
    assert sorted(compared) == ["api_id", "api_name", "arrival", "title"]


def test_landings_loaded_one_by_one_give_the_same_log(spark, sf001, tmp_path):
    store = pipeline.seeded_store(spark, sf001, root=str(tmp_path / "store"))
    records = store_jobs.landed_records(spark, sf001)
    both = store_jobs.core_candidates(spark, sf001).unionByName(store_jobs.arxiv_candidates(spark, sf001))
    for last in (40, 90, 1000):
        pipeline.load_new_landings(spark, store, records.where(F.col("landing_id") < last), both)
    assert_same_rows(spark_rows(store.landings(spark).where("landing_id > 0")),
                     spark_rows(store_jobs.load_new_landings(spark, sf001)))


def test_reset_removes_files_and_lets_landings_load_again(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    assert {r[1:] for r in spark_rows(store_jobs.reset_tables(spark, sf001, store_root=root))} == {(0, 0)}
    first = spark_rows(store_jobs.load_new_landings(spark, sf001, store_root=root))
    store_jobs.reset_tables(spark, sf001, store_root=root)
    left = [p for t in ("papers", "keywords") for p in (tmp_path / "store" / t).rglob("*.parquet")]
    assert not any(spark.read.parquet(f"file:{p}").count() for p in left) and len(left) <= 2
    assert_same_rows(spark_rows(store_jobs.load_new_landings(spark, sf001, store_root=root)), first)


def test_reset_counts_the_rows_of_every_table(spark, sf001):
    expected = {t: landing.read_table(spark, sf001, f"stored_{t}s").count()
                for t in ("paper", "author", "journal", "keyword")}
    assert {r[0]: r[1:] for r in spark_rows(store_jobs.reset_tables(spark, sf001))} == {
        t: (n, 0) for t, n in expected.items()}


def test_stream_jobs_go_on_in_the_folders_they_are_given(spark, sf001, tmp_path):
    work = str(tmp_path / "raw")
    first = stream_jobs.stream_land_core_hits(spark, sf001, work).count()
    assert stream_jobs.stream_land_core_hits(spark, sf001, work).count() == first > 0
    root, checkpoint = str(tmp_path / "store"), str(tmp_path / "checkpoint")
    rows = spark_rows(stream_jobs.stream_incremental_refresh(spark, sf001, root, checkpoint))
    papers = PaperStore(root).row_counts(spark)
    assert_same_rows(spark_rows(stream_jobs.stream_incremental_refresh(spark, sf001, root, checkpoint)), rows)
    assert rows and PaperStore(root).row_counts(spark) == papers


def test_weekly_keywords_are_stored_in_a_new_store(spark, sf001, monkeypatch):
    stores = []
    new_store = pipeline.new_store
    monkeypatch.setattr(pipeline, "new_store", lambda *args: stores.append(new_store(*args)) or stores[-1])
    for job in (keyword_jobs.weekly_keywords, keyword_jobs.keywords_for_range):
        assert_same_rows(spark_rows(job(spark, sf001)), spark_rows(stores[-1].keywords(spark)))
    assert len(stores) == 2
