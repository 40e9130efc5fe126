"""Periods in which a phrase was hot against its own usual share.

Two states for each week, usual and hot, as in Kleinberg's burst model for batches
("Bursty and hierarchical structure in streams", KDD 2002): in a hot week the odds of
the phrase are doubled, and each period pays a fixed cost. The best set of periods
begins and ends in weeks that have the phrase, so only those weeks are visited; running
totals give what the weeks between them cost.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIODS = "array<struct<first_week date, last_week date, count bigint, score double>>"
#: A set of periods. Sets compare by score, then by fewer weeks.
CHOICE = f"struct<score double, minus_weeks int, periods {PERIODS}>"


def _choice(score: Column, minus_weeks: Column, periods: Column) -> Column:
    return F.struct(score.alias("score"), minus_weeks.cast("int").alias("minus_weeks"), periods.alias("periods"))


def _period(first: Column, last: Column, count: Column, score: Column) -> Column:
    return F.array(F.struct(first.alias("first_week"), last.alias("last_week"), count.alias("count"), score.alias("score")))


def best_periods(weeks: str, lift: str, cost: float) -> Column:
    """The hot periods of one phrase from its ``weeks`` in order and ``lift``, ln(1 + usual share)."""
    nothing = F.struct(
        F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("minus_weeks"), F.array().cast(PERIODS).alias("periods")).alias("closed"),
        F.lit(None).cast(CHOICE).alias("open"), F.get(weeks, F.lit(0)).alias("last"))

    def add(state: Column, week: Column) -> Column:
        closed, before, last = F.greatest(state["closed"], state["open"]), state["open"], state["last"]
        gain = week["count"] * math.log(2) - week["total"] * F.col(lift)
        begun = _choice(closed["score"] + gain - cost, closed["minus_weeks"] - 1, F.concat(
            closed["periods"], _period(week["week"], week["week"], week["count"], gain - cost)))
        # The weeks since the phrase was last there belong to the period, too.
        gain += (last["through"] - week["through"] + week["total"]) * F.col(lift)
        period = F.try_element_at(before["periods"], F.lit(-1))
        extended = _choice(
            before["score"] + gain, before["minus_weeks"] - F.datediff(week["week"], last["week"]) / 7,
            F.concat(F.slice(before["periods"], F.lit(1), F.size(before["periods"]) - 1), _period(
                period["first_week"], week["week"], period["count"] + week["count"], period["score"] + gain)))
        open_now = F.greatest(begun, F.when(before.isNotNull() & (week["stretch"] == last["stretch"]), extended))
        return F.struct(closed.alias("closed"), open_now.alias("open"), week.alias("last"))

    return F.aggregate(weeks, nothing, add, lambda state: F.greatest(state["closed"], state["open"])["periods"])


def keyword_bursts(counts: DataFrame, totals: DataFrame, cost: float = 2.0) -> DataFrame:
    """One row for each hot period of each phrase, with its occurrences and score.

    ``counts`` (week_start_date, n, word, count) and ``totals`` (week_start_date, n, total)
    are those of the weekly keywords. A week with a phrase gains count * ln 2 - total *
    ln(1 + p), where p is the phrase's share of all weeks; a phrase's periods are the
    separate ones with the largest summed gain less ``cost`` (above 0) for each. A period
    never spans a week without any phrase. Phrases without a hot period have no row.

    A phrase's list has an entry for each week that has it, so its length is bounded by
    the calendar; the totals, one row for each week and n, are broadcast.
    """
    if cost <= 0:
        raise ValueError("a period must cost more than 0")
    by_n = Window.partitionBy("n")
    calendar = totals.select(
        "week_start_date", "n", "total", F.sum("total").over(by_n.orderBy("week_start_date")).alias("through"),
        F.sum("total").over(by_n).alias("overall"),
        F.date_sub("week_start_date", 7 * F.row_number().over(by_n.orderBy("week_start_date"))).alias("stretch"))
    phrases = counts.join(F.broadcast(calendar), ["week_start_date", "n"]).groupBy("n", "word").agg(
        F.sort_array(F.collect_list(F.struct(F.col("week_start_date").alias("week"), "count", "total", "through", "stretch"))).alias("weeks"),
        F.sum("count").alias("occurrences"), F.first("overall").alias("overall"))
    # Rarer phrases can't earn the cost of a period.
    phrases = phrases.where(F.col("occurrences") * math.log(2) > cost).withColumn(
        "lift", F.log1p(F.col("occurrences") / F.col("overall")))
    return phrases.select(F.col("n").cast("int").alias("n"), "word", F.inline(best_periods("weeks", "lift", cost)))
