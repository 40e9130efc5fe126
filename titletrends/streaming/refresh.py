"""The incremental keyword refresh as a continuously running stream.

Landed hits (with their page headers) and Atom feeds are read as two file
streams, turned into candidate papers and unioned. Each micro-batch loads its
candidates into the store, first wins in arrival order, and then recomputes
the weeks its landings' papers fall in. Key and title uniqueness lives in the
store itself, so acceptance never expires, and the batch function is
idempotent, so replaying a micro-batch after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import candidates as cand
from ..plans import pipeline
from ..sources.store import PaperStore
from .land import file_stream, hit_stream


def candidate_stream(spark: SparkSession, hits_folder: str, pages: DataFrame, feeds_folder: str,
                     lists: Mapping[str, Sequence[str]], hits_pattern: str | None = None,
                     feeds_pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    """Candidate papers of both sources as one stream."""
    hits = hit_stream(spark, hits_folder, hits_pattern, max_files)
    feeds = file_stream(spark, schemas.ARXIV_FEEDS, feeds_folder, feeds_pattern, max_files)
    core = cand.core_candidates(hits, pages, lists)
    arxiv = cand.arxiv_candidates(feeds, lists)
    return core.unionByName(arxiv)


def refresh_batch(spark: SparkSession, store: PaperStore, stop: DataFrame):
    """The foreachBatch function: load the batch, then refresh the weeks it touched."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            landings = batch.select("landing_id").distinct()
            pipeline.load(spark, store, batch)
            pipeline.refresh(spark, store, stop, pipeline.weeks_of_landings(spark, store, landings))
        finally:
            batch.unpersist()
    return run


def run_refresh_stream(spark: SparkSession, store: PaperStore, stop: DataFrame,
                       candidates: DataFrame, checkpoint: str) -> None:
    """Drain what has landed through the refresh, keeping progress in ``checkpoint``."""
    query = (candidates.writeStream.foreachBatch(refresh_batch(spark, store, stop))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def refreshed_keywords(spark: SparkSession, store: PaperStore) -> DataFrame:
    """Keyword rows of every week that holds a paper accepted from a landing."""
    weeks = store.paper_rows(spark).where(F.col("landing_id").isNotNull()) \
        .select("week_start_date").where(F.col("week_start_date").isNotNull()).distinct()
    # One row per calendar week, so the broadcast is bounded by the span of weeks.
    return store.keywords(spark).join(F.broadcast(weeks), "week_start_date", "left_semi")
