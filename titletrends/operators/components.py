"""Connected components of an edge table, by alternating star contraction.

Each half round points a node's neighbours at the smallest node among them
(Kiveris and others, SoCC 2014). The minima are combined before the shuffle and
joined back, so a node with very many neighbours is spread like any other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import discard, materialize

#: So many links are a task's share. Where there are fewer, a round needs no shuffle.
LINKS_A_TASK = 1 << 20


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """From (u, v) rows: every v other than the smallest of u's closed neighbourhood, with it."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return edges.join(least, "u")


def _two_rows(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """For every row, one (u, v) row for each of ``pairs`` of columns."""
    made = F.array(*(F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in pairs))
    return rows.select(F.explode(made).alias("link")).select("link.u", "link.v")


def components(edges: DataFrame) -> DataFrame:
    """Maps every node of ``edges`` (a, b) but the roots to its component's smallest node.

    Returns (node, root). Self-loops and repeated edges are allowed; an empty
    table gives an empty one. Rounds are not capped: their number grows with
    the logarithm of the longest chain.
    """
    links = materialize(edges.where("a != b")
                        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct(), "links")
    size, state = links.count(), None
    while size:
        both = _two_rows(links.coalesce(size // LINKS_A_TASK + 1), ("u", "v"), ("v", "u"))
        large = (_towards_minimum(both).where("v > u")
                 .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        small = _two_rows(_towards_minimum(large), ("v", "least"), ("u", "least"))
        before, links = links, materialize(small.where("u != v").distinct(), "links")
        discard(before)
        size, digest = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if (size, digest) == state:
            break
        state = size, digest
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
