"""Title text expressions: keyword tokens, n-grams, stop-word masks, language rule.

Everything here is a built-in expression (regular expressions, higher-order
array functions), evaluated in the JVM with no Python worker.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .fields import ColumnOrName, _col


def keyword_tokens(title: ColumnOrName) -> Column:
    """Lower-case word tokens of a title, the way the keyword counts need them.

    Each ASCII ``-`` becomes a space; every character that is neither a Unicode
    letter nor U+0020 is deleted (tabs and newlines too, so they never split);
    letters are lower-cased one by one; the rest is split on runs of spaces.
    Capital sigma is mapped to small sigma first, because a whole-string lower
    case would otherwise give a final sigma at word ends.
    """
    cleaned = F.regexp_replace(F.translate(_col(title), "-Σ", " σ"), r"[^\p{L} ]", "")
    return F.filter(F.split(F.lower(cleaned), " "), lambda t: t != F.lit(""))


def letter_runs(title: ColumnOrName) -> Column:
    """Maximal runs of Unicode letters in the lower-cased title."""
    parts = F.split(F.lower(_col(title)), r"\P{L}+")
    return F.filter(parts, lambda t: t != F.lit(""))


def stop_mask(tokens: ColumnOrName, stop_words: Sequence[str]) -> Column:
    """Tokens with every stop word replaced by null, positions kept."""
    words = sorted(set(stop_words))
    if not words:
        return _col(tokens)
    return F.transform(_col(tokens), lambda t: F.when(~t.isin(*words), t))


def gram_structs(tokens: ColumnOrName, n: ColumnOrName) -> Column:
    """Array of ``struct(start, gram)``, one per run of n tokens with no null.

    Starts count from 1. A title with fewer than n tokens gives an empty array
    (guarded, because ``sequence(1, 0)`` would count down).
    """
    t = _col(tokens)
    k = _col(n)
    starts = F.when(F.size(t) >= k, F.sequence(F.lit(1), F.size(t) - k + 1)) \
        .otherwise(F.array().cast("array<int>"))
    grams = F.transform(starts, lambda i: F.struct(
        i.alias("start"),
        F.when(F.forall(F.slice(t, i, k), lambda w: w.isNotNull()),
               F.array_join(F.slice(t, i, k), " ")).alias("gram")))
    return F.filter(grams, lambda g: g["gram"].isNotNull())


def _joined_pair(left: Column, right: Column) -> Column:
    return F.when(left.isNotNull() & right.isNotNull(), F.concat(left, F.lit(" "), right))


def gram_arrays(tokens: ColumnOrName, orders: Sequence[int]) -> Column:
    """For each n in ``orders``, ``struct(n, grams)`` with every run of n tokens joined.

    Grams of length k are the grams of length k - 1 zipped with the tokens
    shifted by k - 1, so each gram costs one concatenation; a run touching a
    null (masked) token is null. Positions are not kept; use
    :func:`gram_structs` when the start of each gram matters.
    """
    t = _col(tokens)
    size = F.size(t)
    by_order = {1: t}
    for k in range(2, max(orders) + 1):
        count = F.greatest(size - k + 1, F.lit(0))
        by_order[k] = F.zip_with(F.slice(by_order[k - 1], 1, count), F.slice(t, k, count),
                                 _joined_pair)
    return F.array(*[F.struct(F.lit(n).alias("n"), by_order[n].alias("grams"))
                     for n in sorted(set(orders))])


ASCII_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def letter_counts(title: ColumnOrName) -> tuple[Column, Column]:
    """Number of Unicode letters and of ASCII letters in the title.

    One regular-expression pass keeps the letters; ``translate`` (a plain
    character map) then deletes the ASCII ones to count them.
    """
    only_letters = F.regexp_replace(_col(title), r"\P{L}+", "")
    letters = F.length(only_letters)
    ascii_letters = letters - F.length(F.translate(only_letters, ASCII_LETTERS, ""))
    return letters, ascii_letters


def mostly_ascii(title: ColumnOrName) -> Column:
    """At least one letter, and more than half of the letters are ASCII a-z/A-Z."""
    letters, ascii_letters = letter_counts(title)
    return F.coalesce((letters > 0) & (ascii_letters * 2 > letters), F.lit(False))


def english_rule(title: ColumnOrName, lists: Mapping[str, Sequence[str]],
                 english: str = "english") -> Column:
    """Fixed English rule for a title, from per-language stop-word lists.

    A title passes when it has a letter, more than half of its letters are
    ASCII, and its English stop-word hits are at least those of every other
    language (ties go to English). Null and letter-free titles fail.

    All languages are counted in a single pass over the title's letter runs
    (one ``aggregate`` with a counter per language, each a hash-set lookup).
    """
    t = _col(title)
    langs = sorted(set(lists) | {english})
    field = {lang: f"c{i}" for i, lang in enumerate(langs)}
    zero = F.struct(*[F.lit(0).alias(field[lang]) for lang in langs])

    def add(acc: Column, token: Column) -> Column:
        return F.struct(*[
            (acc[field[lang]] + (F.when(token.isin(*sorted(set(lists[lang]))), 1).otherwise(0)
                                 if lists.get(lang) else F.lit(0))).alias(field[lang])
            for lang in langs])

    counts = F.aggregate(letter_runs(t), zero, add)
    beats_all = F.lit(True)
    for lang in langs:
        if lang != english:
            beats_all = beats_all & (counts[field[english]] >= counts[field[lang]])
    return F.coalesce(mostly_ascii(t) & beats_all, F.lit(False))
