"""Periodic runs against a search over all periods and places."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from titletrends.llm.runs import find_runs, periodic_runs
from titletrends.llm.words import mix


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def runs_of(texts: list[list]) -> list[list[tuple[int, int, int]]]:
    words = mix(np.array([w for t in texts for w in t], np.uint64))
    out = [[] for _ in texts]
    for doc, *run in zip(*(x.tolist() for x in find_runs(words, np.cumsum([0, *map(len, texts)])))):
        out[doc].append(tuple(run))
    return out


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 9)), max_size=5),
                min_size=1, max_size=4))
def test_runs_match_a_plain_search(pieces):
    texts = [[w for words, times in text for w in words * times] for text in pieces]
    assert runs_of(texts) == [plain_runs(t) for t in texts]


def test_long_texts_and_large_periods():
    random = np.random.default_rng(3)
    texts = [random.integers(0, 2, 3000).tolist(), [5] * 4000,
             [*range(700), *list(range(1000, 1400)) * 5, *range(1000, 1100)], random.integers(0, 400, 3000).tolist()]
    assert runs_of(texts) == [plain_runs(t) for t in texts]


def test_texts_are_collapsed(spark):
    # Texts made up for the test: null, empty, other white space, a long repeat, a repeated row.
    rows = [(1, None, 0), (2, "", 0), (3, "a\tb\n c", 0), (4, "x " + "la le " * 50_000 + "la end", 0), (4, "y y", 0),
            (None, "no no no no no no", 0)]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got] == [
        (1, [], ""), (2, [], ""), (3, [], "a b c"), (4, [(1, 100_001, 2)], "x la le end"), (4, [], "y y"),
        (None, [(0, 6, 1)], "no")]
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
