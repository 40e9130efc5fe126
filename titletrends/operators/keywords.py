"""Title phrase counting: tokens, n-grams, stop-word filtering, counts and top-k.

The plan is scan -> tokenise -> explode grams -> partial count -> shuffle on
(group, n, word) -> final count -> per-group top k. Hot phrases are combined
map-side before the shuffle, and the top-k runs as a partial per-partition
limit before the second exchange, so no task ever holds a whole week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.fields import half_up_share, week_start
from ..functions.text import gram_arrays, gram_structs, keyword_tokens, stop_mask
from ..sources.landing import WordListTooLarge, all_words, stopword_union, word_lists

ORDERS = (1, 2, 3)
TOP_K = 200


def titled_rows(papers: DataFrame, title: str = "title", date: str = "published_date") -> DataFrame:
    """Papers that count towards keywords: a dated title that is not the literal NaN."""
    return papers.where(F.col(date).isNotNull() & F.col(title).isNotNull()
                        & (F.col(title) != F.lit("NaN")))


def with_week(papers: DataFrame, date: str = "published_date") -> DataFrame:
    return papers.withColumn("week_start_date", week_start(date))


def tokenize_titles(df: DataFrame, title: str = "title", keep: Sequence[str] = ()) -> DataFrame:
    """Keyword tokens of every non-null title."""
    return df.where(F.col(title).isNotNull()).select(
        *keep, keyword_tokens(title).alias("tokens"))


def title_ngrams(df: DataFrame, n: int, title: str = "title",
                 keep: Sequence[str] = ()) -> DataFrame:
    """All contiguous n-token phrases of each title, with their 1-based start."""
    tokens = tokenize_titles(df, title, keep)
    return tokens.select(*keep, F.inline(gram_structs("tokens", F.lit(n)))) \
        .select(*keep, "start", F.lit(n).alias("n"), "gram")


def phrase_grams(df: DataFrame, stop: DataFrame, orders: Sequence[int] = ORDERS,
                 title: str = "title", keep: Sequence[str] = (),
                 key: Sequence[str] | None = None, with_start: bool = True) -> DataFrame:
    """Surviving phrases of every length in ``orders``, tagged by ``n``; titles read once.

    A phrase is dropped when any of its tokens is a stop word of any listed
    language; the test runs after phrases are formed, so words on both sides of
    a stop word never join up. Small stop lists are inlined as a hash set; an
    oversized list is matched with a join instead, which needs ``key`` columns
    that identify a title row. ``with_start=False`` (enough for counting) skips
    the phrase positions and builds phrases by zipping shifted token arrays.
    """
    try:
        words = all_words(word_lists(stop))
    except WordListTooLarge:
        if not key:
            raise
        grams = _phrase_grams_by_join(df, stop, orders, title, keep, key)
        return grams if with_start else grams.drop("start")
    rows = df.where(F.col(title).isNotNull()).select(
        *keep, stop_mask(keyword_tokens(title), words).alias("_masked"))
    if not with_start:
        per_order = rows.select(*keep, F.inline(gram_arrays("_masked", orders)))
        return per_order.select(*keep, "n", F.explode("grams").alias("gram")) \
            .where(F.col("gram").isNotNull())
    by_order = rows.select(*keep, "_masked",
                           F.explode(F.array(*[F.lit(n) for n in orders])).alias("n"))
    return by_order.select(*keep, "n", F.inline(gram_structs("_masked", "n")))


def _phrase_grams_by_join(df: DataFrame, stop: DataFrame, orders: Sequence[int],
                          title: str, keep: Sequence[str], key: Sequence[str]) -> DataFrame:
    cols = list(dict.fromkeys([*key, *keep]))
    rows = df.where(F.col(title).isNotNull()).select(*cols, keyword_tokens(title).alias("_tokens"))
    grams = rows.select(*cols, F.explode(F.array(*[F.lit(n) for n in orders])).alias("n"),
                        "_tokens") \
        .select(*cols, "n", F.inline(gram_structs("_tokens", "n")))
    stops = stopword_union(stop).withColumnRenamed("word", "_tok")
    stop_at = rows.select(*key, F.posexplode("_tokens").alias("_pos", "_tok")) \
        .join(stops, "_tok", "left_semi")
    # A stop word at 1-based position p kills the grams of length n starting in
    # [p - n + 1, p]: a fixed fan-out of at most sum(orders) rows per stop word.
    kills = stop_at.select(*key, F.inline(F.array(*[
        F.struct(F.lit(n).alias("n"), (F.col("_pos") + 1 - d).alias("start"))
        for n in orders for d in range(n)]))).distinct()
    return grams.join(kills, [*key, "n", "start"], "left_anti").select(*keep, "n", "start", "gram")


def ngram_counts(grams: DataFrame, group: Sequence[str] = ("week_start_date",)) -> DataFrame:
    """Occurrences of every surviving phrase per group and length, before any cut."""
    return grams.groupBy(*group, "n", F.col("gram").alias("word")).agg(F.count("*").alias("count"))


def ngram_totals(counts: DataFrame, group: Sequence[str] = ("week_start_date",)) -> DataFrame:
    """All surviving occurrences per group and length: the denominator of every share."""
    return counts.groupBy(*group, "n").agg(F.sum("count").cast("long").alias("total"))


def rank_window(group: Sequence[str], measure: str = "count", label: str = "word") -> Window:
    """Count descending, then the label ascending (code-point order)."""
    return Window.partitionBy(*group).orderBy(F.desc(measure), F.asc(label))


def top_ngrams(counts: DataFrame, k: int = TOP_K,
               group: Sequence[str] = ("week_start_date",)) -> DataFrame:
    """The k most frequent phrases per group and length, ranked from 1 without ties."""
    ranked = counts.withColumn("rank", F.row_number().over(rank_window([*group, "n"])))
    return ranked.where(F.col("rank") <= k)


def keyword_share(counts: DataFrame, totals: DataFrame,
                  group: Sequence[str] = ("week_start_date",)) -> DataFrame:
    """Attach each phrase's total and its half-up share of the group, in percent.

    ``totals`` holds one row per (group, n), so it grows only with the number of
    weeks, never with the corpus; it is broadcast to avoid reshuffling counts.
    """
    joined = counts.join(F.broadcast(totals), [*group, "n"], "inner")
    return joined.withColumn("week_percentage", half_up_share("count", "total"))


def keyword_rows(grams: DataFrame, k: int = TOP_K,
                 group: Sequence[str] = ("week_start_date",)) -> DataFrame:
    """Top-k phrases per group and length with counts and shares: stored keyword rows."""
    counts = ngram_counts(grams, group)
    totals = ngram_totals(counts, group)
    top = top_ngrams(counts, k, group)
    shared = keyword_share(top, totals, group)
    return shared.select(*group, F.col("n").cast("int").alias("n"), "word",
                         F.col("count").cast("long").alias("count"), "week_percentage")


def weekly_keywords(papers: DataFrame, stop: DataFrame, k: int = TOP_K,
                    start: str | None = None, orders: Sequence[int] = ORDERS) -> DataFrame:
    """For every Monday-to-Sunday week, the k most frequent phrases of each length.

    ``papers`` needs ``title`` and ``published_date``; ``start`` keeps only
    weeks whose Monday is on or after it.
    """
    rows = titled_rows(papers)
    if start is not None:
        # The first predicate is implied by the second and prunes the scan.
        rows = rows.where(F.col("published_date") >= F.to_date(F.lit(start)))
    rows = with_week(rows)
    if start is not None:
        rows = rows.where(F.col("week_start_date") >= F.to_date(F.lit(start)))
    grams = phrase_grams(rows, stop, orders, keep=["week_start_date"],
                         key=_key_if_present(papers), with_start=False)
    return keyword_rows(grams, k)


def keyword_papers(papers: DataFrame, stop: DataFrame, k: int = TOP_K) -> DataFrame:
    """The papers behind every week's top phrases, with how often each title has the phrase.

    The phrases are those of :func:`weekly_keywords`; per week, length and phrase the
    occurrences add up to its count. Titles join in at the end, so they aren't copied
    for every phrase.
    """
    top = weekly_keywords(papers, stop, k).select("week_start_date", "n", "word")
    title_hash = F.xxhash64("title").alias("title_hash")
    rows = with_week(titled_rows(papers)).select("*", title_hash)
    row = ["week_start_date", "api_name", "api_id", "title_hash"]
    grams = phrase_grams(rows, stop, keep=row, key=["api_name", "api_id"], with_start=False)
    found = (grams.withColumnRenamed("gram", "word").join(top, ["week_start_date", "n", "word"])
             .groupBy(*row, "n", "word").agg(F.count("*").alias("occurrences")))
    return found.join(rows.select(*row, "title"), row).select(
        "week_start_date", F.col("n").cast("int").alias("n"), "word", "api_name", "api_id", "title", "occurrences")


def keywords_for_range(papers: DataFrame, stop: DataFrame, start: str, end: str,
                       k: int = TOP_K, orders: Sequence[int] = ORDERS) -> DataFrame:
    """Top phrases of one inclusive date interval, labelled with its start date."""
    rows = titled_rows(papers).where(
        F.col("published_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    rows = rows.withColumn("week_start_date", F.to_date(F.lit(start)))
    grams = phrase_grams(rows, stop, orders, keep=["week_start_date"],
                         key=_key_if_present(papers), with_start=False)
    return keyword_rows(grams, k)


def _key_if_present(df: DataFrame) -> list[str] | None:
    return ["api_name", "api_id"] if {"api_name", "api_id"} <= set(df.columns) else None


def approx_top_ngrams(grams: DataFrame, k: int = TOP_K, max_items: int = 20_000,
                      group: Sequence[str] = ("week_start_date",)) -> DataFrame:
    """Approximate heavy hitters per group and length with a mergeable sketch.

    Each task folds its phrases into a frequent-items sketch of ``max_items``
    counters and only sketches are shuffled, so memory per group is fixed no
    matter how many distinct phrases a week has. Counts are estimates; their
    error is at most about 3.5 / (0.75 * max_items) of the group's total.
    """
    tops = grams.groupBy(*group, "n").agg(
        F.expr(f"approx_top_k(gram, {int(k)}, {int(max_items)})").alias("_top"))
    return tops.select(*group, F.col("n").cast("int").alias("n"), F.inline("_top")) \
        .select(*group, "n", F.col("item").alias("word"), F.col("count").cast("long").alias("count"))
