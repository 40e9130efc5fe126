"""Uniqueness of the paper store, enforced with joins instead of constraints.

A paper is unique by its key ``(api_name, api_id)`` and by its exact title
(null titles never clash). Incoming records are checked in arrival order: a
record is accepted unless an already stored or earlier accepted record has its
key or its title, and a rejected record reserves nothing.

That sequential rule is the lexicographically-first maximal independent set of
the "shares a key or a title" graph in arrival order. It is computed in rounds
(Blelloch, Fineman and Shun, SPAA 2012): every record that is the earliest
remaining one for both its key and its title is accepted, records clashing with
those are removed, and the rest go to the next round. Each round is two
aggregations and two anti-joins, all keyed so that no task holds a whole hot
key: per-key and per-title minima are combined map-side, and winners are matched
back on the unique arrival value. Lineage is cut by a table written to the shared
folder per round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

KEY = ("api_name", "api_id")


def new_papers(candidates: DataFrame, stored: DataFrame, key: Sequence[str] = KEY,
               title: str = "title") -> DataFrame:
    """Candidates whose key and (non-null) exact title are both absent from ``stored``.

    Two chained anti-joins, never one OR condition, so each is a hash join.
    Candidates are not compared with each other.
    """
    key = list(key)
    stored_keys = stored.select(*key).distinct()
    stored_titles = stored.select(title).where(F.col(title).isNotNull()).distinct()
    return _without_titles(candidates.join(stored_keys, key, "left_anti"), stored_titles, title, key)


def _without_titles(records: DataFrame, titles: DataFrame, title: str, spread_by: Sequence[str]) -> DataFrame:
    """Records whose title is not in ``titles``; null titles all stay.

    Null is the most frequent title, so those rows are spread by ``spread_by``
    in place of meeting in one partition.
    """
    spread = F.when(F.col(title).isNull(), F.xxhash64(*spread_by)).otherwise(F.lit(0).cast("long"))
    taken = titles.select(title, F.lit(0).cast("long").alias("_spread"))
    return records.withColumn("_spread", spread).join(taken, [title, "_spread"], "left_anti") \
        .select(*records.columns)


def first_wins(records: DataFrame, key: Sequence[str] = KEY, title: str = "title",
               order: str = "arrival", materialized: bool = False) -> DataFrame:
    """Records accepted in arrival order when a key or exact title may appear once.

    ``order`` must be unique per record (exact copies may share it: they
    collapse into one). A record with a null in its key has no key and can
    only clash by title. Returns the accepted ``order, *key, title`` rows.
    Pass ``materialized=True`` when ``records`` is already a written table, to
    skip copying it.
    """
    key = list(key)
    keyless = F.greatest(*[F.col(k).isNull().cast("int") for k in key], F.lit(0)) == 1
    # Equal structs have equal fields, nulls included, so a keyless record carries its own order.
    identity = F.struct(*key, F.when(keyless, F.col(order)).alias("_own"))
    remaining = records.select(order, identity.alias("_key"), title)
    if not materialized:
        remaining = materialize(remaining, "first-wins")
    rounds: list[DataFrame] = []
    while not remaining.isEmpty():
        by_key = remaining.groupBy("_key").agg(F.min(order).alias(order),
                                               F.min_by(title, order).alias(title))
        by_title = remaining.where(F.col(title).isNotNull()).groupBy(title) \
            .agg(F.min(order).alias(order)).select(order)
        won = by_key.where(F.col(title).isNull()).unionByName(
            by_key.where(F.col(title).isNotNull()).join(by_title, order, "left_semi"))
        won = materialize(won, "first-wins-won")
        if won.isEmpty():
            raise ValueError(f"{order} must not be null")
        rounds.append(won)
        remaining = materialize(
            _without_titles(remaining.join(won.select("_key"), "_key", "left_anti"),
                            won.where(F.col(title).isNotNull()), title, ["_key"]),
            "first-wins-rest")
    accepted = rounds[0] if rounds else remaining
    for part in rounds[1:]:
        accepted = accepted.unionByName(part)
    return accepted.select(order, *[F.col("_key")[k].alias(k) for k in key], title)


def accept(candidates: DataFrame, stored: DataFrame | None, key: Sequence[str] = KEY,
           title: str = "title", order: str = "arrival") -> DataFrame:
    """Full candidate rows accepted against the store and each other, in arrival order.

    The candidates left after the store check are checkpointed once, so the
    result depends only on materialised data: appending it to the store cannot
    change it, and the candidates are derived a single time.
    """
    fresh = candidates if stored is None else new_papers(candidates, stored, key, title)
    fresh = materialize(fresh, "candidates")
    won = first_wins(fresh, key, title, order, materialized=True)
    return fresh.join(won.select(order), order, "left_semi").dropDuplicates([order])


def attach_children(children: DataFrame, accepted: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Child rows whose paper key was accepted (matched by key over the whole batch)."""
    key = list(key)
    return children.join(accepted.select(*key).distinct(), key, "left_semi")
