"""What repeated deliveries of the same record tell: its revisions, and how late it arrived.

The loader keeps a record's first delivery and rejects later ones as repeats. These
operators read all deliveries instead, in arrival order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.fields import decimal_key, extract_arxiv_id, extract_doi, parse_published_date
from ..sources.landing import scan_arxiv_feed

FIRST_WEEK = dt.date(2023, 9, 4)
STATE = ["title", "doi", "published_date", "publisher"]


def revision_history(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Every revision of each aggregator work, with the time it held.

    A revision begins with the first delivery and wherever title, doi, publication date
    or publisher differ from the delivery before (null equals null), also when they go
    back to older values. ``valid_to`` is null for the latest one. Repeated rows of one
    (page_id, position) are one delivery; hits without a page are left out.

    Equal deliveries in a row are folded within each landing first, so an id that
    arrives very often brings only its changes into the task that orders its landings.
    """
    header = pages.select("page_id", "landing_id", "fetched_at")
    deliveries = hits.select(
        "page_id", "position", "id", F.struct(
            "title", extract_doi().alias("doi"), parse_published_date("publishedDate").alias("published_date"),
            "publisher").alias("state")).join(header, "page_id").dropDuplicates(["id", "landing_id", "page_id", "position"])
    within = Window.partitionBy("id", "landing_id").orderBy("fetched_at", "position", "page_id")
    changed = lambda window: F.when(F.col("state").eqNullSafe(F.lag("state").over(window))
                                    & (F.row_number().over(window) > 1), 0).otherwise(1)
    folded = (deliveries.withColumn("changed", changed(within)).withColumn("part", F.sum("changed").over(within))
              .groupBy("id", "landing_id", "part")
              .agg(F.first("state").alias("state"), F.count("*").alias("n"), F.min("fetched_at").alias("fetched_at")))
    across = Window.partitionBy("id").orderBy("landing_id", "part")
    revisions = (folded.withColumn("changed", changed(across)).withColumn("revision", F.sum("changed").over(across))
                 .groupBy("id", "revision")
                 .agg(F.first("state").alias("state"), F.sum("n").alias("n_deliveries"),
                      F.min_by("fetched_at", F.struct("landing_id", "part")).alias("valid_from")))
    following = Window.partitionBy("id").orderBy("revision")
    return revisions.select("id", F.col("revision").cast("int").alias("revision"),
                            *(F.col("state")[c].alias(c) for c in STATE), "n_deliveries", "valid_from",
                            F.lead("valid_from").over(following).alias("valid_to"))


def indexing_delay(hits: DataFrame, pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """New records of each searched week by the weeks they came late, with the share known by then.

    Only a record's first arrival counts; it is found with a minimum that tasks combine
    before the shuffle. A delay of 0 is the week's own run.
    """
    first_date = F.try_to_date(F.regexp_extract("query", r"[0-9]{4}-[0-9]{2}-[0-9]{2}", 0), "yyyy-MM-dd")
    place = ["landing_id", "fetched_at", "position", "container", "searched_week"]
    core = hits.select("page_id", "position", decimal_key("id").alias("key")).join(
        pages.select("page_id", "landing_id", "fetched_at", first_date.alias("searched_week")), "page_id").select(
        F.lit("core").alias("api_name"), "key", *place[:3], F.col("page_id").alias("container"), "searched_week")
    arxiv = scan_arxiv_feed(feeds).where("id is not null").select(
        F.lit("arxiv").alias("api_name"), extract_arxiv_id("id").alias("key"), *place[:3],
        F.col("feed_id").alias("container"), F.try_to_date("start_date", "yyyy-MM-dd").alias("searched_week"))
    first = core.unionByName(arxiv).groupBy("api_name", "key").agg(F.min(F.struct(*place)).alias("first"))
    weeks = F.floor(F.datediff("first.searched_week", F.lit(FIRST_WEEK)) / 7)
    counts = first.groupBy("api_name", F.col("first.searched_week").alias("searched_week"),
                           (F.floor(F.col("first.landing_id") / 10) - weeks).cast("int").alias("delay_weeks")
                           ).agg(F.count("*").alias("n_new"))
    week = Window.partitionBy("api_name", "searched_week")
    so_far = F.sum("n_new").over(week.orderBy("delay_weeks"))
    return counts.select("api_name", "searched_week", "delay_weeks", "n_new",
                         (100 * so_far / F.sum("n_new").over(week)).alias("percent_so_far"))
