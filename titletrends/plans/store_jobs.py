"""Ingestion and store jobs: load landings, dedup, write papers and keywords.

A job works on the lasting store at ``store_root``, so next week's run goes on
where this one ended. Without it, the job builds its own store in a fresh folder
under the shared working folder. A new store starts with the earlier loader's tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fields import decimal_key, week_start
from ..operators import candidates as cand
from ..operators import corrections, dedup
from ..operators import keywords as kw
from ..operators.normalize import author_names
from ..operators.ranking import global_rank
from ..sources import landing
from ..session import materialize
from ..sources.store import EARLIER, PAPER_COLUMNS, PaperStore, nest_children
from . import pipeline

LANDING_EPOCH = dt.date(2023, 9, 4)

NEW_PAPERS_SQL = """
SELECT h.page_id, h.position, CAST(h.id AS VARCHAR) AS api_id, h.title
FROM (SELECT DISTINCT ON (page_id, position) * FROM core_hits) h
WHERE NOT EXISTS (SELECT 1 FROM stored_papers s
                  WHERE s.api_name = 'core' AND s.api_id = CAST(h.id AS VARCHAR))
  AND (h.title IS NULL OR NOT EXISTS (SELECT 1 FROM stored_papers s WHERE s.title = h.title))"""

DELETE_PAPERS_SQL = """
WITH kept AS (SELECT * FROM stored_papers
              WHERE published_date IS NULL OR published_date >= DATE '2023-04-01')
SELECT k.api_name, k.api_id,
       (SELECT count(*) FROM stored_authors a
        WHERE a.api_name = k.api_name AND a.api_id = k.api_id) AS n_authors,
       (SELECT count(*) FROM stored_journals j
        WHERE j.api_name = k.api_name AND j.api_id = k.api_id) AS n_journals
FROM kept k"""


def core_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cand.core_candidates(landing.core_hits(spark, tables_dir),
                                landing.core_pages(spark, tables_dir),
                                landing.stop_words(spark, tables_dir))


def arxiv_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cand.arxiv_candidates(landing.arxiv_feeds(spark, tables_dir),
                                 landing.stop_words(spark, tables_dir))


def _accepted_columns(df: DataFrame, with_journals: bool = True) -> DataFrame:
    cols = [*PAPER_COLUMNS, "authors"] + (["journals"] if with_journals else [])
    return df.select(*cols)


def ingest_core(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load every landed aggregator hit into a store seeded with the stored papers."""
    store = pipeline.seeded_store(spark, tables_dir, root=store_root)
    accepted = pipeline.load(spark, store, core_candidates(spark, tables_dir))
    return _accepted_columns(accepted)


def ingest_arxiv(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load every landed preprint feed into a store seeded with the stored papers."""
    store = pipeline.seeded_store(spark, tables_dir, root=store_root)
    accepted = pipeline.load(spark, store, arxiv_candidates(spark, tables_dir))
    return _accepted_columns(accepted, with_journals=False)


def write_papers(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The store after loading the aggregator landings: papers with child counts."""
    store = pipeline.seeded_store(spark, tables_dir, root=store_root)
    pipeline.load(spark, store, core_candidates(spark, tables_dir))
    return store.child_counts(spark).select("api_name", "api_id", "title", "n_authors",
                                            "n_journals")


def attach_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author rows of every landed hit whose paper key the aggregator load accepted.

    Matching is by key over the whole batch, so an id delivered by several hits
    contributes the authors of all of them.
    """
    store = pipeline.seeded_store(spark, tables_dir)
    accepted = pipeline.load(spark, store, core_candidates(spark, tables_dir))
    hits = landing.core_hits(spark, tables_dir)
    rows = hits.select(F.lit("core").alias("api_name"), decimal_key("id").alias("api_id"),
                       F.explode(author_names()).alias("name"))
    return dedup.attach_children(rows, accepted)


def new_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed hits whose key and exact title are not already stored."""
    hits = landing.distinct_hits(landing.core_hits(spark, tables_dir)).select(
        "page_id", "position", F.lit("core").alias("api_name"),
        decimal_key("id").alias("api_id"), "title")
    stored = landing.read_table(spark, tables_dir, "stored_papers")
    return dedup.new_papers(hits, stored).select("page_id", "position", "api_id", "title")


def dedup_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within the landed hits, in arrival order, the first record of each key and title."""
    hits = landing.core_hits(spark, tables_dir)
    pages = landing.core_pages(spark, tables_dir).select("page_id", "landing_id", "fetched_at")
    recs = hits.join(pages, "page_id", "inner").select(
        "page_id", "position", "id", "title",
        cand.arrival("landing_id", "fetched_at", "position", "page_id").alias("arrival"))
    won = dedup.first_wins(recs, key=["id"])
    return recs.join(won.select("arrival"), "arrival", "left_semi") \
        .dropDuplicates(["arrival"]).select("page_id", "position", "id", "title")


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sources' landed records with a global arrival rank."""
    core = cand.core_records(landing.core_hits(spark, tables_dir),
                             landing.core_pages(spark, tables_dir))
    arxiv = cand.arxiv_records(landing.arxiv_feeds(spark, tables_dir))
    cols = ["api_name", "api_id", "title", "landing_id", "arrival"]
    both = core.select(*cols).unionByName(arxiv.select(*cols))
    ranked = global_rank(both, "arrival", "arrival_rank")
    return ranked.select("api_name", "api_id", "title", "landing_id", "arrival_rank")


def _all_landing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.core_pages(spark, tables_dir).select("landing_id").unionByName(
        landing.arxiv_feeds(spark, tables_dir).select("landing_id")).distinct()


def backfill_from_landing(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Catch up from nothing: every landing in arrival order, then every week's keywords."""
    store = pipeline.seeded_store(spark, tables_dir, root=store_root)
    both = cand.union_sources(core_candidates(spark, tables_dir),
                              arxiv_candidates(spark, tables_dir))
    pipeline.load(spark, store, both)
    stop = landing.stop_words(spark, tables_dir)
    store.write_keywords(spark, kw.weekly_keywords(store.papers(spark), stop), "replace")
    return store.papers(spark)


def incremental_refresh(spark: SparkSession, tables_dir: str,
                        landing_ids: list[int] | None = None, store_root: str | None = None) -> DataFrame:
    """Load a set of landings (all by default), then recompute only the weeks they touch."""
    store = pipeline.seeded_store(spark, tables_dir, with_keywords=True, root=store_root)
    core = core_candidates(spark, tables_dir)
    arxiv = arxiv_candidates(spark, tables_dir)
    if landing_ids is not None:
        ids = sorted(set(landing_ids))
        core = core.where(F.col("landing_id").isin(*ids))
        arxiv = arxiv.where(F.col("landing_id").isin(*ids))
        chosen = ids
    else:
        chosen = _all_landing_ids(spark, tables_dir)
    return pipeline.incremental_refresh(spark, store, landing.stop_words(spark, tables_dir),
                                        cand.union_sources(core, arxiv), chosen)


def landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing run and source with its number of landed records, 0 included."""
    pages = landing.core_pages(spark, tables_dir).select("page_id", "landing_id")
    hits = landing.core_hits(spark, tables_dir).select("page_id", "position").distinct()
    per_page = hits.groupBy("page_id").agg(F.count("*").alias("n"))
    core = pages.join(per_page, "page_id", "left").groupBy(F.lit("core").alias("api_name"), "landing_id").agg(
        F.sum(F.coalesce("n", F.lit(0))).alias("n_records"))
    feeds = landing.arxiv_feeds(spark, tables_dir)
    entries = landing.scan_arxiv_feed(feeds).select("landing_id", F.lit(1).alias("n")).unionByName(
        feeds.select("landing_id", F.lit(0).alias("n")))
    return core.unionByName(entries.groupBy(F.lit("arxiv").alias("api_name"), "landing_id").agg(
        F.sum("n").alias("n_records")))


def load_new_landings(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the landings that the store doesn't hold yet; returns its whole log, with what became of the records."""
    store = pipeline.seeded_store(spark, tables_dir, root=store_root)
    both = cand.union_sources(core_candidates(spark, tables_dir), arxiv_candidates(spark, tables_dir))
    pipeline.load_new_landings(spark, store, landed_records(spark, tables_dir), both)
    return store.landings(spark).where(F.col("landing_id") != EARLIER)


def reset_tables(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Drop all rows of a store with their files, so that the next load starts afresh.

    Returns each table's rows before and after. Without ``store_root``, it is done to a
    new store with the earlier loader's tables.
    """
    store = PaperStore(store_root) if store_root else pipeline.seeded_store(spark, tables_dir, with_keywords=True)
    dropped = store.reset(spark)
    left = store.row_counts(spark)
    return spark.createDataFrame([(t, n, left[t]) for t, n in dropped.items()],
                                 "table_name string, n_dropped long, n_rows long")


def weekly_cycle(spark: SparkSession, tables_dir: str, logical_date: str = "2023-11-08",
                 store_root: str | None = None) -> DataFrame:
    """One scheduled week: aggregator landing, then preprint landing, then keywords."""
    day = dt.date.fromisoformat(logical_date)
    monday = day - dt.timedelta(days=day.weekday())
    k = (monday - LANDING_EPOCH).days // 7
    store = pipeline.seeded_store(spark, tables_dir, root=store_root)
    core = core_candidates(spark, tables_dir).where(F.col("landing_id") == 10 * k + 1)
    pipeline.load(spark, store, core)
    arxiv = arxiv_candidates(spark, tables_dir).where(F.col("landing_id") == 10 * k + 2)
    pipeline.load(spark, store, arxiv)
    return pipeline.refresh(spark, store, landing.stop_words(spark, tables_dir), [monday])


def migrate_stored_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier loader's tables as nested store rows, NaN as null, true source names."""
    papers = landing.read_table(spark, tables_dir, "stored_papers")
    authors = landing.read_table(spark, tables_dir, "stored_authors")
    journals = landing.read_table(spark, tables_dir, "stored_journals")
    store = pipeline.new_store(spark, "migrated")
    migrated = materialize(migrate(papers, authors, journals), "migrated-papers")
    store.add_papers(migrated, {EARLIER: None})
    # Child rows that match no paper are not migrated; they are kept aside for review.
    orphan_children(papers, authors, journals).write.mode("append") \
        .parquet(f"{store.root.rstrip('/')}/orphan_children")
    return migrated.select(*PAPER_COLUMNS, "authors", "journals")


def _nan_to_null(col: str):
    return F.when(F.col(col) != F.lit("NaN"), F.col(col))


def _true_source():
    return F.when(F.col("api_id").rlike("[^0-9]"), F.lit("arxiv")).otherwise(F.lit("core"))


def migrate(papers: DataFrame, authors: DataFrame, journals: DataFrame) -> DataFrame:
    """Nest children under their papers (by the original key), cleaning literal NaN."""
    authors = authors.select("api_name", "api_id", _nan_to_null("name").alias("name"))
    journals = journals.select("api_name", "api_id", _nan_to_null("issn").alias("issn"),
                               _nan_to_null("name").alias("name"))
    nested = nest_children(papers, authors, journals)
    return nested.select(_true_source().alias("api_name"), "api_id", _nan_to_null("title").alias("title"),
                         _nan_to_null("doi").alias("doi"), "published_date",
                         _nan_to_null("publisher").alias("publisher"), "authors", "journals",
                         "is_paper", "landing_id")


def orphan_children(papers: DataFrame, authors: DataFrame, journals: DataFrame) -> DataFrame:
    """Child rows whose (api_name, api_id) matches no paper, by table."""
    keys = papers.select("api_name", "api_id").distinct()
    a = authors.join(keys, ["api_name", "api_id"], "left_anti").select(
        F.lit("author").alias("table_name"), "api_name", "api_id")
    j = journals.join(keys, ["api_name", "api_id"], "left_anti").select(
        F.lit("journal").alias("table_name"), "api_name", "api_id")
    return a.unionByName(j)


def delete_papers(spark: SparkSession, tables_dir: str, cutoff: str = "2023-04-01",
                  store_root: str | None = None) -> DataFrame:
    """Delete papers published before ``cutoff`` with their children; count what remains."""
    store = pipeline.seeded_store(spark, tables_dir, root=store_root)
    store.delete_papers(spark, store.papers(spark).where(F.col("published_date") < F.to_date(F.lit(cutoff))))
    return store.child_counts(spark).select("api_name", "api_id", "n_authors", "n_journals")


def correct_stored_papers(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Bring stored papers up to date with their later deliveries; tell how many fields of each changed.

    Keyword rows of the weeks whose titles or dates change are computed anew. They are
    written before the papers, so a run after a broken one finds the same changes and
    repeats both.
    """
    store = pipeline.seeded_store(spark, tables_dir, with_keywords=True, root=store_root)
    values = corrections.last_values(landing.core_hits(spark, tables_dir), landing.core_pages(spark, tables_dir))
    changed = {c: (~F.col(c).eqNullSafe(F.col("before")[c])).cast("int") for c in corrections.FIELDS}
    papers = materialize(corrections.corrected_papers(store.papers(spark), values)
                         .withColumn("n_changed", sum(changed.values(), F.lit(0))), "corrected")
    moved = papers.where(changed["title"] + changed["published_date"] > 0).select(
        F.explode(F.array(week_start("published_date"), week_start("before.published_date"))).alias("week"))
    weeks = [r.week for r in moved.where("week is not null").distinct().collect()]  # bounded by the calendar
    if weeks:
        touched = papers.where(week_start("published_date").isin(*weeks)).select(*PAPER_COLUMNS)
        store.write_keywords(spark, kw.weekly_keywords(touched, landing.stop_words(spark, tables_dir)), "replace", weeks)
    store.correct_papers(spark, papers.where("n_changed > 0"))
    return papers.select(*PAPER_COLUMNS, "n_changed")
