"""Loading landings into the store and refreshing the weeks they touch.

``load`` accepts candidates against the store and each other (first wins, in
arrival order), computes them only from tables it materialised first, and
adds them; re-loading the same landings therefore adds nothing.
``refresh`` recomputes the keyword rows of the weeks whose papers came from a
given set of landings, read back from the store, so a retry after a crash
between the two writes recomputes the same weeks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dedup
from ..operators import keywords as kw
from ..session import fresh_dir, materialize
from ..sources import landing
from ..sources.store import PAPER_COLUMNS, PaperStore


def new_store(spark: SparkSession, name: str = "store") -> PaperStore:
    """A new, empty store in a fresh folder under the shared working folder."""
    return PaperStore(fresh_dir(spark, name)).create(spark)


def import_stored_tables(spark: SparkSession, store: PaperStore, tables_dir: str,
                         with_keywords: bool = False) -> PaperStore:
    """Copy an earlier loader's tables into the store unchanged (literal NaN kept)."""
    papers = landing.read_table(spark, tables_dir, "stored_papers")
    authors = landing.read_table(spark, tables_dir, "stored_authors")
    journals = landing.read_table(spark, tables_dir, "stored_journals")
    if with_keywords:
        store.write_keywords(spark, landing.read_table(spark, tables_dir, "stored_keywords"))
    store.add_earlier_tables(papers, authors, journals)  # last: a store that logs them is fully seeded
    return store


def seeded_store(spark: SparkSession, tables_dir: str, with_keywords: bool = False,
                 root: str | None = None) -> PaperStore:
    """The lasting store at ``root``, or a new one in a fresh folder.

    A store that logs no landing is first given the earlier loader's tables, a lasting
    one with its keywords.
    """
    if root is None:
        return import_stored_tables(spark, new_store(spark), tables_dir, with_keywords)
    store = PaperStore(root).create(spark)
    if not store.known_landings(spark):
        import_stored_tables(spark, store, tables_dir, with_keywords=True)
    return store


def load(spark: SparkSession, store: PaperStore, candidates: DataFrame) -> DataFrame:
    """Accept candidates against the store, add them, and return what was accepted."""
    # Written once: the store and callers read it.
    accepted = materialize(dedup.accept(candidates, store.papers(spark)), "accepted")
    runs = dict(map(tuple, accepted.select("landing_id", "api_name").distinct().collect()))
    if runs:
        store.add_papers(accepted, runs)
    return accepted


COUNTS = ["n_records", "n_filtered", "n_known_key", "n_known_title", "n_accepted"]


def load_new_landings(spark: SparkSession, store: PaperStore, records: DataFrame, candidates: DataFrame) -> None:
    """Load the landing runs that the store doesn't log yet, and log what became of each one's records.

    ``records`` has api_name, landing_id and n_records for every landed run.
    ``candidates`` are loaded in arrival order in one pass, which accepts the same
    papers as one run after the other. The log is written last: after a broken run, the
    next one finds the same landings new and replaces what was left of them.
    """
    known = store.known_landings(spark)
    fresh = materialize(records.where(~F.col("landing_id").isin(*known)) if known else records, "new-landings")
    # A few runs for each week.
    runs = dict(map(tuple, fresh.select("landing_id", "api_name").collect()))
    if not runs:
        return
    stored = store.papers(spark).select(*dedup.KEY).distinct().withColumn("stored", F.lit(True))
    candidates = materialize(candidates.where(F.col("landing_id").isin(*runs)), "new-candidates")
    # Keys and titles decide; authors and journals only move once, with the accepted papers.
    won = materialize(dedup.accept(candidates.select(*dedup.KEY, "title", "arrival"), store.papers(spark)), "accepted")
    accepted = candidates.join(won.select("arrival"), "arrival", "left_semi").dropDuplicates(["arrival"])
    keys = won.select(*dedup.KEY, F.col("arrival").alias("accepted_at"))
    judged = (candidates.select(*dedup.KEY, "landing_id", "arrival").dropDuplicates(["arrival"])
              .join(stored, list(dedup.KEY), "left").join(keys, list(dedup.KEY), "left"))
    is_accepted = F.coalesce(F.col("accepted_at") == F.col("arrival"), F.lit(False))
    is_known = F.coalesce("stored", F.lit(False)) | F.coalesce(F.col("accepted_at") < F.col("arrival"), F.lit(False))
    counts = judged.groupBy("landing_id", "api_name").agg(
        F.count_if(is_known).alias("n_known_key"), F.count_if(~is_known & ~is_accepted).alias("n_known_title"),
        F.count_if(is_accepted).alias("n_accepted"))
    log = fresh.join(counts, ["landing_id", "api_name"], "left").fillna(0, COUNTS[2:]).withColumn(
        "n_filtered", F.expr("n_records - n_known_key - n_known_title - n_accepted"))
    store.add_papers(accepted, runs, materialize(log, "landing-log"))


def weeks_of_landings(spark: SparkSession, store: PaperStore,
                      landing_ids: Iterable[int] | DataFrame) -> list[dt.date]:
    """Distinct weeks of stored papers that were accepted from the given landings.

    The calendar bounds their number, so they are listed, and tables partitioned by
    week prune on them.
    """
    papers = store.paper_rows(spark).where(F.col("week_start_date").isNotNull())
    if isinstance(landing_ids, DataFrame):
        papers = papers.join(landing_ids.select("landing_id").distinct(), "landing_id", "left_semi")
    else:
        papers = papers.where(F.col("landing_id").isin(*sorted(set(landing_ids))))
    return sorted(r[0] for r in papers.select("week_start_date").distinct().collect())


def keywords_of_weeks(spark: SparkSession, store: PaperStore, stop: DataFrame,
                      weeks: list[dt.date], k: int = kw.TOP_K) -> DataFrame:
    """Keyword rows of the given weeks over every paper now in the store."""
    papers = store.paper_rows(spark).where(F.col("week_start_date").isin(*weeks))
    return kw.weekly_keywords(papers.select(*PAPER_COLUMNS), stop, k)


def refresh(spark: SparkSession, store: PaperStore, stop: DataFrame, weeks: list[dt.date],
            k: int = kw.TOP_K) -> DataFrame:
    """Recompute and replace the keyword rows of ``weeks``; returns the new rows.

    The new rows are materialised once and both written and returned, so the
    result is exactly what was recomputed. A week left without phrases loses its old rows.
    """
    if not weeks:
        return store.keywords(spark).limit(0)
    rows = materialize(keywords_of_weeks(spark, store, stop, weeks, k), "refreshed")
    store.write_keywords(spark, rows, "replace", weeks)
    return rows


def incremental_refresh(spark: SparkSession, store: PaperStore, stop: DataFrame,
                        candidates: DataFrame, landing_ids: Iterable[int] | DataFrame,
                        k: int = kw.TOP_K) -> DataFrame:
    """Load a set of landings, then refresh exactly the weeks their papers fall in."""
    load(spark, store, candidates)
    return refresh(spark, store, stop, weeks_of_landings(spark, store, landing_ids), k)
