"""Later corrections of stored papers, which the loader rejects as repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fields import decimal_key, extract_doi, parse_published_date
from ..session import materialize

KEY = ["api_name", "api_id"]
FIELDS = ["title", "doi", "published_date", "publisher"]


def last_values(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """For each aggregator paper, every field's last delivered value that is neither null nor empty."""
    order = F.struct("landing_id", "fetched_at", "position", "page_id")
    deliveries = hits.select(
        "page_id", "position", F.lit("core").alias("api_name"), decimal_key("id").alias("api_id"), "title",
        extract_doi().alias("doi"), parse_published_date("publishedDate").alias("published_date"), "publisher",
    ).join(pages.select("page_id", "landing_id", "fetched_at"), "page_id")
    return deliveries.groupBy(*KEY).agg(
        *(F.max_by(c, F.when(F.col(c).cast("string") != "", order)).alias(c) for c in FIELDS))


def allowed_titles(wishes: DataFrame) -> DataFrame:
    """The rows of ``wishes`` (title, wanted and others) that can get the title they want.

    Every paper has a row; ``wanted`` is null where it keeps its title. A title that
    several want goes to none. One that others hold is free only if all of them get
    theirs, so papers can swap titles. Refusals are passed on from holder to
    wanter, one link of the longest refused chain in each round.
    """
    single = wishes.groupBy("wanted").agg(F.count("*").alias("n")).where("n = 1").select("wanted", F.lit(True).alias("single"))
    judged = materialize(wishes.join(single, "wanted", "left"), "wishes")
    open_wishes, refused = judged.where("single").drop("single"), judged.where("single is null")
    while True:
        taken = refused.where("title is not null").select(F.col("title").alias("wanted"), F.lit(True).alias("taken")).distinct()
        judged = materialize(open_wishes.join(taken, "wanted", "left"), "wishes")
        open_wishes, refused = judged.where("taken is null").drop("taken"), judged.where("taken")
        if refused.isEmpty():
            return open_wishes


def corrected_papers(papers: DataFrame, values: DataFrame) -> DataFrame:
    """``papers`` with the fields of ``values`` that are not null, and ``before``, a struct of the old ones.

    One row for each row of ``papers``. A title changes only where no title is repeated
    by it; a refused title leaves the other fields' changes valid.
    """
    both = materialize(papers.select(*KEY, F.struct(*FIELDS).alias("before")).join(
        values.select(*KEY, F.struct(*FIELDS).alias("new")), KEY, "left"), "corrections")
    wanted = F.when(~F.col("new.title").eqNullSafe(F.col("before.title")), F.col("new.title"))
    titles = allowed_titles(both.select(*KEY, "before.title", wanted.alias("wanted"))).select(*KEY, "wanted")
    return both.join(titles, KEY, "left").select(*KEY, F.coalesce("wanted", "before.title").alias("title"), *(
        F.coalesce(f"new.{c}", f"before.{c}").alias(c) for c in FIELDS[1:]), "before")
