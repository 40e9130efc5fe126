"""Mixes sources to target weights by repeating and leaving out whole documents.

A source's target is filled by whole passes over it and a selection for the rest. The
selection is made on counts of documents by exact size: a proportional share of each
size, then a bounded knapsack (subset sums) for the last words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from titletrends.llm.tasks import package_on_executors
from titletrends.operators.ranking import global_rank
from titletrends.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Words of each source that are left to the knapsack.
LAST_WORDS = 1 << 16
#: Documents of one source and size that are ranked together.
BUCKET = 256


def subset_sum(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each size (counts[i] at most) come nearest to ``budget`` without going over it.

    The sums that can be reached are the bits of one large number. Counts are split into
    powers of two, and each sum remembers the item that reached it first.
    """
    taken = np.zeros(len(sizes), np.int64)
    reached, within = 1, (1 << (budget + 1)) - 1
    by = np.full(budget + 1, -1, np.int64)
    items = []
    for i in np.argsort(sizes, kind="stable").tolist():
        left, chunk, size = min(int(counts[i]), budget // int(sizes[i])), 1, int(sizes[i])
        while left and not reached >> budget & 1:
            chunk = min(chunk, left)
            new = (reached << size * chunk) & within & ~reached
            if new:
                bits = np.frombuffer(new.to_bytes(budget // 8 + 1, "little"), np.uint8)
                by[np.flatnonzero(np.unpackbits(bits, bitorder="little"))] = len(items)
                items.append((i, chunk))
                reached |= new
            left -= chunk
            chunk *= 2
    at = reached.bit_length() - 1
    while at:
        i, chunk = items[by[at]]
        taken[i] += chunk
        at -= int(sizes[i]) * chunk
    return taken


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take, so that their words come near ``budget``.

    From long to short, each size gives its share and passes on what is left over.
    """
    taken = np.zeros(len(sizes), np.int64)
    words = int((sizes * counts).sum())
    if budget >= words:
        return counts.copy()
    share, over = max(budget - LAST_WORDS, 0) / max(words, 1), 0.0
    for i in np.argsort(-sizes, kind="stable").tolist():
        if sizes[i]:
            over += share * float(sizes[i]) * float(counts[i])
            taken[i] = min(int(over // int(sizes[i])), int(counts[i]))
            over -= float(taken[i] * sizes[i])
    some = sizes > 0
    taken[some] += subset_sum(sizes[some], (counts - taken)[some], max(budget - int((sizes * taken).sum()), 0))
    return taken


def _fit(lengths: pd.DataFrame) -> pd.DataFrame:
    counts = lengths["count"].to_numpy()
    return lengths[["source", "size", "count"]].assign(
        chosen=fit_counts(lengths["size"].to_numpy(), counts, int(lengths["rest"].iloc[0])))


def source_targets(sources: DataFrame, weights: Sequence[float], amount: float, most: float) -> DataFrame:
    """Adds ``target`` to ``sources`` (source, source_size).

    The sources, in code-point order with null last, share ``amount`` times all words by
    ``weights``, which repeat. A target stops at ``most`` times its source; what is over is
    shared out again until no target is above.
    """
    place = F.struct(F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name"))
    ranked = global_rank(sources.withColumn("place", place), "place").withColumn("cap", most * F.col("source_size"))
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int"))
    ranked = materialize(ranked.withColumn("weight", weight), "source-weights")
    level, full = 0.0, -1
    while True:
        capped = F.col("cap") <= F.lit(level) * F.col("weight")
        row = ranked.agg(F.sum("source_size"), F.sum(F.when(capped, F.col("cap")).otherwise(0.0)),
                         F.sum(F.when(~capped, F.col("weight"))), F.count_if(capped)).first()
        if row[3] == full or not row[2]:
            break
        level, full = (amount * row[0] - row[1]) / row[2], row[3]
    return ranked.select("source", "source_size", F.least("cap", F.lit(level) * F.col("weight")).alias("target"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), amount: float = 1.5, most: int = 2,
                seed: int = 1) -> DataFrame:
    """Decides how often each document enters a mix of sources.

    ``documents`` has doc_id, source and text; other columns are ignored. Returns one row for
    each input row: doc_id, size (words of the text; null has none), source_size (all words
    of its source), target (words wanted from the source) and taken (size times the number
    of copies, ``most`` at most). Null is a source of its own. Which documents of a size are
    taken depends on ``seed`` and doc_id alone, so a rerun agrees.
    """
    package_on_executors(documents.sparkSession)
    docs = materialize(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    # Null sources take part in joins through a struct.
    group = F.struct("source").alias("group")
    lengths = materialize(docs.groupBy("source", "size").agg(F.count("*").alias("count")), "lengths")
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
    targets = source_targets(sources, weights, amount, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = materialize(targets.withColumn("passes", passes).withColumn(
        "rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
        .select(group, "source_size", "target", "passes", "rest"), "targets")
    # A group here has a row for each size that occurs, not for each document.
    plan = lengths.withColumn("group", group).join(targets, "group").groupBy("group").applyInPandas(
        _fit, f"source {documents.schema['source'].dataType.simpleString()}, size long, count long, chosen long")
    plan = materialize(plan.select(group, "size", "count", "chosen"), "plan").join(targets.drop("rest"), "group")
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    known = docs.withColumn("group", group).join(plan, ["group", "size"]).select(
        "doc_id", "group", "size", "source_size", "target", "passes", "count", "chosen", order.alias("order"))
    # Documents of one source and size are ranked in buckets, so that very many don't meet in one task.
    known = known.withColumn("bucket", F.pmod("order", F.ceil(F.col("count") / BUCKET)))
    some = materialize(known.where("chosen > 0 and chosen < count"), "choice")
    earlier = Window.partitionBy("group", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = some.groupBy("group", "size", "bucket").agg(F.count("*").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    nth = F.row_number().over(Window.partitionBy("group", "size", "bucket").orderBy("order", "doc_id"))
    judged = some.withColumn("nth", nth).join(buckets, ["group", "size", "bucket"]).withColumn(
        "extra", (F.col("nth") + F.col("before") <= F.col("chosen")).cast("long"))
    others = known.where("chosen = 0 or chosen = count").withColumn("extra", (F.col("chosen") > 0).cast("long"))
    columns = ["doc_id", "size", "source_size", "target", "passes", "extra"]
    return others.select(*columns).unionByName(judged.select(*columns)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * (F.col("passes") + F.col("extra"))).alias("taken"))
