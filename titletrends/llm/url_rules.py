"""Allow and block rules for URLs, by a sort-merge range join.

A rule is a host and a path prefix; it holds for the host and its subdomains.
With the host's labels reversed, all URLs that a rule covers lie in one interval
of the sorted keys, and intervals are nested or apart. A sweep over the sorted
keys keeps the stack of open rules: the running number of open intervals is the
stack's height, and the rule opened last at that height is its top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes that UTF-8 never uses: one ends a host, a prefix with the other added ends the interval of that prefix.
HOST_END, AFTER_ALL = "X'FE'", "X'FF'"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Reversed host labels, their end and the path, as bytes that sort by prefix."""
    return F.concat(F.encode(F.array_join(F.reverse(labels), "."), "UTF-8"), F.expr(HOST_END), F.encode(path, "UTF-8"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", spread: int | None = None) -> DataFrame:
    """Applies ``rules`` (host, path, verdict) to the url of every row of ``pages`` (page_id, url).

    The longest rule that fits decides; of two equal rules with different verdicts,
    ``block`` does. A URL that no rule fits gets ``default``, or ``block`` if it has
    no host. A rule's null path counts as empty; a rule without a host is left out.
    Returns page_id, host, path, rule (host and path of the deciding rule, else
    null) and verdict, one row for each input row; other columns are ignored.

    URLs are spread over ``spread`` sweeps (by default the number of shuffle
    partitions) by a hash of the whole URL and rules are repeated in each, so a
    busy host is cut like any other rows and one shuffle is enough.
    """
    spread = spread or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                         F.monotonically_increasing_id().alias("row"))
            .withColumn("sweep", F.pmod(F.xxhash64("row"), F.lit(spread)).cast("int")))
    labels = F.split("host", r"\.")
    asked = (urls.withColumn("depth", F.explode(F.sequence(F.lit(1), F.size(labels))))
             .withColumn("key", _key(F.slice(labels, F.size(labels) - F.col("depth") + 1, F.col("depth")),
                                     F.col("path")))
             .select("sweep", "key", F.lit(1).alias("kind"), F.lit(0).alias("step"), "page_id", "host", "path", "row",
                     F.lit(None).cast("struct<size:int,rule:string,verdict:string>").alias("opened")))
    known = (rules.where("host is not null and host != ''")
             .select(F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .withColumn("rule", F.concat("host", "path"))
             .withColumn("sweep", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
             .withColumn("key", _key(labels, F.col("path"))))
    blank = [F.lit(None).cast(asked.schema[c].dataType).alias(c) for c in ("page_id", "host", "path", "row")]
    opens = known.select("sweep", "key", F.lit(0).alias("kind"), F.lit(1).alias("step"), *blank,
                         F.struct(F.length("rule").alias("size"), "rule", "verdict").alias("opened"))
    closes = known.select("sweep", F.expr(f"concat(key, {AFTER_ALL})").alias("key"), F.lit(0).alias("kind"),
                          F.lit(-1).alias("step"), *blank, F.lit(None).cast(asked.schema["opened"].dataType).alias("opened"))
    sweep = Window.partitionBy("sweep").orderBy("key", "kind")
    level = Window.partitionBy("sweep", "height").orderBy("key", "kind")
    rows = Window.unboundedPreceding, Window.currentRow
    top = F.when(F.col("height") > 0, F.last("opened", ignorenulls=True).over(level.rowsBetween(*rows)))
    swept = (asked.union(opens).union(closes)
             .withColumn("height", F.sum("step").over(sweep.rowsBetween(*rows)))
             .withColumn("top", top).where("kind = 1"))
    missing = F.when(F.col("host") == "", F.lit("block")).otherwise(F.lit(default))
    return (swept.groupBy("sweep", "row", "page_id", "host", "path").agg(F.max("top").alias("top"))
            .select("page_id", "host", "path", F.col("top.rule").alias("rule"),
                    F.coalesce("top.verdict", missing).alias("verdict")))
