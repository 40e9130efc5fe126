"""Stretches of a text in which the same words come round again and again.

The words are compressed with Re-Pair, which replaces repeated pairs of symbols by new
ones (Larsson and Moffat, "Offline dictionary-based compression", 1999). A run lies
within the text of some symbol and across the border between its two halves, so it is
looked for once for each symbol, and holds wherever the symbol stands. Pairs are
replaced for all documents of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from titletrends.llm.tasks import map_batches
from titletrends.llm.words import BASE, hash_words, mix, slices

#: A run has this many words and periods at least.
MIN_WORDS = 6
MIN_PERIODS = 4
#: Candidates that are compared at a time.
BLOCK = 1 << 21


class Grammar(NamedTuple):
    """Where each symbol's text starts, divides and ends the first time, and all places of all symbols."""

    start: np.ndarray
    border: np.ndarray
    end: np.ndarray
    symbol: np.ndarray
    place: np.ndarray


def _spread(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, the numbers from first[i] on, counts[i] of them; returns i and the number."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + first[row]


def compress(words: np.ndarray, part: np.ndarray) -> Grammar:
    """Replaces pairs until each part (equal values of ``part`` in a row) is one symbol.

    Each round replaces every pair that is more frequent than all pairs it overlaps with.
    Pairs that don't repeat are joined last, neighbour by neighbour.
    """
    symbols = np.unique(words, return_inverse=True)[1].astype(np.int64)
    place, length, count = np.arange(len(symbols)), np.ones(len(symbols), np.int64), int(symbols.max(initial=-1)) + 1
    rules, uses = [], []

    def replace(at: np.ndarray, kinds: np.ndarray) -> None:
        nonlocal symbols, place, length, part, count
        names, first, new = np.unique(kinds, return_index=True, return_inverse=True)
        one = at[first]
        rules.append((place[one], place[one] + length[one], place[one] + length[one] + length[one + 1]))
        uses.append((sum(len(r[0]) for r in rules[:-1]) + new, place[at]))
        symbols[at] = count + new
        length[at] += length[at + 1]
        count += len(names)
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, place, length, part = symbols[stays], place[stays], length[stays], part[stays]

    while len(symbols) > 1:
        inside = np.flatnonzero(part[1:] == part[:-1])
        _, kind, times = np.unique(symbols[inside] * count + symbols[inside + 1], return_inverse=True, return_counts=True)
        # More frequent pairs first; equally frequent ones in an order that doesn't follow the text.
        rank = np.empty(len(times), np.int64)
        rank[np.lexsort((mix(np.arange(len(times), dtype=np.uint64)), times))] = np.arange(len(times))
        best = times > 1
        touching = np.flatnonzero(np.diff(inside) == 1)
        a, b = kind[touching], kind[touching + 1]
        best[a[rank[a] < rank[b]]] = False
        best[b[rank[b] < rank[a]]] = False
        chosen = best[kind]
        # Of equal pairs that overlap (a a a), every second one from the left.
        fresh = chosen.copy()
        fresh[1:] &= ~(chosen[:-1] & (np.diff(inside) == 1))
        begin = np.maximum.accumulate(np.where(fresh, np.arange(len(inside)), 0))
        chosen &= (np.arange(len(inside)) - begin) % 2 == 0
        if np.count_nonzero(chosen) * 100 <= len(inside):
            break
        replace(inside[chosen], kind[chosen])
    while True:
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
        nth = np.arange(len(part)) - np.repeat(first, np.diff(np.append(first, len(part))))
        at = np.flatnonzero((nth[:-1] % 2 == 0) & (part[1:] == part[:-1]))
        if not len(at):
            break
        replace(at, np.arange(len(at)))
    empty = np.zeros(0, np.int64)
    return Grammar(*(np.concatenate(x) for x in zip(*rules)), *(np.concatenate(x) for x in zip(*uses))) if rules else \
        Grammar(*[empty] * 5)


class _Equal:
    """Compares stretches of a word sequence by hashes of all its beginnings."""

    def __init__(self, words: np.ndarray):
        self.powers = np.full(len(words) + 1, BASE, np.uint64)
        self.powers[0] = 1
        self.powers = np.multiply.accumulate(self.powers)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mix(words) * self.powers[:-1], out=self.sums[1:])

    def __call__(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from a on are those from b on, where a < b."""
        return (self.sums[a + size] - self.sums[a]) * self.powers[b - a] == self.sums[b + size] - self.sums[b]

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words, ``most`` at most, are equal from a and b on, or before them with ``back``."""
        low, high = np.zeros(len(a), np.int64), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            same = self(a - half, b - half, half) if back else self(a, b, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def _border_runs(words: np.ndarray, grammar: Grammar) -> tuple[np.ndarray, ...]:
    """Runs across each symbol's border, as far as they go in it: symbol, start from its place on, length, period.

    At least half of a run lies on one side of the border, so two words there recur one
    period further out.
    """
    equal = _Equal(words)
    pairs = np.unique(words[:-1] * np.uint64(BASE) + words[1:], return_inverse=True)[1].astype(np.int64)
    size = len(words)
    table = np.sort(pairs * size + np.arange(len(pairs)))
    lo, mid, hi = grammar.start, grammar.border, grammar.end
    found = []
    for left in (True, False):
        room = (mid - lo if left else hi - mid)
        able = np.flatnonzero((room > 2) & (hi - lo >= MIN_WORDS))
        here = mid[able] - 2 if left else mid[able]
        base = pairs[here] * size + here
        far = room[able] // 2
        first = np.searchsorted(table, base - far if left else base + 1)
        counts = np.searchsorted(table, base if left else base + far, "left" if left else "right") - first
        cuts = np.searchsorted(np.cumsum(counts), np.arange(BLOCK, counts.sum() + BLOCK, BLOCK), "right")
        at = 0
        for cut in [*cuts.tolist(), len(able)]:
            cut = min(max(cut, at + 1), len(able))
            if at >= len(able):
                break
            row, entry = _spread(first[at:cut], counts[at:cut])
            rule = able[at + row]
            q = np.abs(table[entry] - base[at + row])
            at = cut
            half = np.maximum(MIN_WORDS // 2, MIN_PERIODS // 2 * q)
            fits = half <= room[rule]
            rule, q, half = rule[fits], q[fits], half[fits]
            b = mid[rule]
            same = equal(b - half, b - half + q, half - q) if left else equal(b, b + q, half - q)
            rule, q, b = rule[same], q[same], b[same]
            if left:
                start = b - q - equal.reach(b - q, b, b - q - lo[rule], True)
                end = b + equal.reach(b - q, b, hi[rule] - b, False)
            else:
                start = b - equal.reach(b, b + q, b - lo[rule], True)
                end = b + q + equal.reach(b, b + q, hi[rule] - b - q, False)
            long = (start < b) & (end > b) & (end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * q))
            found.append((rule[long], start[long] - lo[rule[long]], (end - start)[long], q[long]))
    rule, start, length, q = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((q, length, start, rule))
    rule, start, length, q = rule[order], start[order], length[order], q[order]
    # The same stretch also repeats with multiples of its period.
    least = np.ones(len(rule), bool)
    least[1:] = (rule[1:] != rule[:-1]) | (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    return rule[least], start[least], length[least], q[least]


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """All runs of consecutive documents; document i has the word hashes from first[i] to first[i + 1].

    Returns document, start, length and period of each run, in this order. Only
    stretches in which every three words stand three times in the document can hold a run;
    the others are not compressed.
    """
    none = (np.zeros(0, np.int64),) * 4
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if len(words) < MIN_WORDS:
        return none
    triple = mix((words[:-2] * np.uint64(BASE) + words[1:-1]) * np.uint64(BASE) + words[2:]
                 + mix(doc[:-2].astype(np.uint64)))
    _, kind, times = np.unique(triple, return_inverse=True, return_counts=True)
    busy = np.append((times[kind] > 2) & (doc[:-2] == doc[2:]), False)
    begins = np.flatnonzero(busy & ~np.append(False, busy[:-1]))
    ends = np.flatnonzero(busy[:-1] & ~busy[1:]) + 3
    wide = ends - begins >= MIN_WORDS
    part, at = _spread(begins[wide], (ends - begins)[wide])
    if not len(at):
        return none
    grammar = compress(words[at], part)
    rule, start, length, period = _border_runs(words[at], grammar)
    if not len(rule):
        return none
    order = np.argsort(grammar.symbol, kind="stable")
    low = np.searchsorted(grammar.symbol[order], rule)
    run, use = _spread(low, np.searchsorted(grammar.symbol[order], rule, "right") - low)
    start = at[grammar.place[order[use]] + start[run]]
    length, period = length[run], period[run]
    owner = doc[start]
    start = start - first[owner]
    # A run that goes on beyond a symbol is found whole in a larger one: keep what no other contains.
    order = np.lexsort((-length, start, period, owner))
    owner, start, length, period = owner[order], start[order], length[order], period[order]
    group = np.cumsum(np.append(True, (owner[1:] != owner[:-1]) | (period[1:] != period[:-1]))) * (len(words) + 1)
    reach = np.maximum.accumulate(group + start + length)
    whole = np.append(True, (group + start + length)[1:] > reach[:-1])
    owner, start, length, period = owner[whole], start[whole], length[whole], period[whole]
    order = np.lexsort((period, start, owner))
    return owner[order], start[order], length[order], period[order]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = hash_words(batch.column("text"), fold_case=False)
        owner, *columns = find_runs(found.hashes, found.first)
        bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        texts = []
        for i, text in enumerate(batch.column("text")):
            words = (text.as_py() or "").encode().split()
            if bounds[i] < bounds[i + 1]:
                dropped = np.zeros(len(words) + 1, np.int64)
                for start, length, period in zip(*(c[bounds[i]:bounds[i + 1]] for c in columns)):
                    dropped[start + period] += 1
                    dropped[start + length] -= 1
                words = [w for w, d in zip(words, np.cumsum(dropped).tolist()) if not d]
            texts.append(b" ".join(words))
        runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), runs, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Finds where a text repeats the same words over and over, and what is left without the repeats.

    ``documents`` has doc_id and text; other columns are ignored. Returns for each row
    doc_id, ``runs`` (start, length and period in words, from word 0, by start and period)
    and ``collapsed``, the words joined by single spaces with each run cut to its first
    period. A run has MIN_WORDS words and MIN_PERIODS periods at least, goes on as far as
    the period holds, and has the smallest period possible. A null or empty text has no
    runs and an empty ``collapsed``; repeated rows are judged each.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), _batches,
                       f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
