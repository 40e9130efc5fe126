"""Streaming jobs over the landed tables: raw landing copy and continuous refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..session import fresh_dir
from ..sources import landing
from ..streaming import land, refresh
from . import pipeline

STREAM_LAND_CORE_HITS_SQL = """
SELECT h.*, p.landing_id, p.scroll_id, p.page_no, p.fetched_at,
       CAST(DATE '2023-09-04' + INTERVAL (7 * (p.landing_id // 10)) DAY AS DATE) AS landing_week
FROM core_hits h LEFT JOIN core_pages p USING (page_id)"""

RAW_COLUMNS = [*schemas.CORE_HITS.fieldNames(), "landing_id", "scroll_id", "page_no",
               "fetched_at", "landing_week"]


def stream_land_core_hits(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every landed hit copied once into a raw table partitioned by landing week.

    ``work_dir`` keeps the table and the stream's progress: run again with it, the job
    goes on where it stopped. By default both are new.
    """
    work = work_dir or fresh_dir(spark, "raw-hits")
    table, checkpoint = f"{work}/table", f"{work}/checkpoint"
    land.land_core_hits(spark, tables_dir, landing.core_pages(spark, tables_dir), table,
                        checkpoint, pattern="core_hits.parquet*")
    return spark.read.parquet(table).select(*RAW_COLUMNS)


def stream_incremental_refresh(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """The incremental refresh driven by streams of landed hits and feeds.

    With the lasting store at ``store_root`` and the stream's progress in the folder
    ``checkpoint``, a stopped job goes on where it was. By default both are new.
    """
    store = pipeline.seeded_store(spark, tables_dir, with_keywords=True, root=store_root)
    stop = landing.stop_words(spark, tables_dir)
    lists = landing.word_lists(stop)
    candidates = refresh.candidate_stream(
        spark, tables_dir, landing.core_pages(spark, tables_dir), tables_dir, lists,
        hits_pattern="core_hits.parquet*", feeds_pattern="arxiv_feeds.parquet*")
    refresh.run_refresh_stream(spark, store, stop, candidates, checkpoint or fresh_dir(spark, "refresh-checkpoint"))
    return refresh.refreshed_keywords(spark, store)
