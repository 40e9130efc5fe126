"""Land aggregator hits continuously into a raw table partitioned by landing week.

The file sink records every committed micro-batch in its metadata log, and the
source offsets live in the checkpoint, so a restart neither loses nor repeats
input: each landed row appears exactly once in the table, copies included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

LANDING_EPOCH = dt.date(2023, 9, 4)


def landing_week(landing_id: str = "landing_id"):
    """Monday of a landing run's week: the epoch plus 7 days per run week (id div 10)."""
    return F.date_add(F.lit(LANDING_EPOCH), (F.floor(F.col(landing_id) / 10) * 7).cast("int"))


def file_stream(spark: SparkSession, schema, folder: str, pattern: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder``, or in what ``pattern`` matches there.

    A match may be a file or a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}" if pattern else folder)


def hit_stream(spark: SparkSession, folder: str, pattern: str | None = None,
               max_files: int | None = None) -> DataFrame:
    """Landed hit files as a stream, read with the explicit hit schema."""
    return file_stream(spark, schemas.CORE_HITS, folder, pattern, max_files)


def enrich_with_pages(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Attach each hit's landing data; hits without a page keep nulls."""
    header = pages.select("page_id", "landing_id", "scroll_id", "page_no", "fetched_at")
    joined = hits.join(header, "page_id", "left")
    return joined.select(*schemas.CORE_HITS.fieldNames(), "landing_id", "scroll_id", "page_no",
                         "fetched_at", landing_week().alias("landing_week"))


def land_core_hits(spark: SparkSession, folder: str, pages: DataFrame, table_path: str,
                   checkpoint: str, pattern: str | None = None,
                   max_files: int | None = None) -> None:
    """Copy every landed hit into ``table_path`` once, processing what has arrived.

    Runs with ``availableNow`` so a scheduled run drains the backlog and stops;
    run it again later and it resumes from ``checkpoint``.
    """
    stream = enrich_with_pages(hit_stream(spark, folder, pattern, max_files), pages)
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).partitionBy("landing_week")
             .trigger(availableNow=True).start(table_path))
    query.awaitTermination()
