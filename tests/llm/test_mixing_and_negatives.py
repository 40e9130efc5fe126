"""Source mixes and hard negatives against plain models, with odd rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from titletrends.llm import negatives
from titletrends.llm.mixing import fit_counts, mix_sources, subset_sum


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 4), min_size=1, max_size=6), st.integers(0, 120))
def test_subset_sums_are_the_best_possible(items, budget):
    sizes, counts = np.array(list(items)), np.array(list(items.values()))
    taken = subset_sum(sizes, counts, budget)
    reached = {0}
    for size, count in items.items():
        reached |= {s + size * n for s in reached for n in range(count + 1)}
    assert (taken <= counts).all() and (taken >= 0).all()
    assert (sizes * taken).sum() == max(s for s in reached if s <= budget)


def test_counts_fit_large_budgets():
    random = np.random.default_rng(5)
    sizes, counts = np.unique(random.geometric(0.003, 100_000), return_counts=True)
    for share in (0.01, 0.5, 0.999):
        budget = int(share * (sizes * counts).sum())
        taken = fit_counts(sizes, counts, budget)
        assert (taken <= counts).all() and (sizes * taken).sum() == budget


def _targets(sizes: dict, weights=(3, 1, 2), amount=1.5, most=2):
    """Shares out what is over, round by round."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, out = amount * sum(sizes.values()), set(order), {}
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > most * sizes[s]}
        if not full:
            return out | share
        out |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return out


def test_mix_comes_near_its_targets(spark):
    # Documents made up for the test: one source with half of the rows, all of one size; null and empty texts and sources.
    random = np.random.default_rng(2)
    rows = [(i, "a", "w " * 7, 1) for i in range(3000)]
    rows += [(i, s, " ".join(["word"] * int(random.integers(0, 60))), 1) for i, s in
             enumerate(["b", "c", "", None] * 700, 3000)]
    rows += [(9000, "b", None, 1), (9001, "c", "", 1), (9001, "c", "", 1), (None, None, "x\ty", 1), (9002, "tiny", "x y", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    got = mix_sources(docs).collect()
    assert sorted((r.doc_id or -1, r["size"]) for r in got) == sorted((d or -1, len((t or "").split())) for d, _, t, _ in rows)
    source = {d: s for d, s, _, _ in rows}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken in (0, r["size"], 2 * r["size"])
    assert all(r.source_size == sizes[source[r.doc_id]] for r in got)
    expected = _targets(sizes)
    for s in sizes:
        assert abs(target[s] - expected[s]) < 1e-6 and abs(taken[s] - target[s]) <= 7
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    assert mix_sources(docs.limit(0)).count() == 0
    assert {r.taken for r in mix_sources(docs.where("text is null")).collect()} == {0}


def _plain_negatives(rows):
    rows = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for anchor, mine, a in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == mine][:5]:
            fits = [(s, i) for s, i, label in scored if label != mine and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, 1)}
    return out


def test_negatives_match_a_plain_search(spark, monkeypatch):
    # Vectors made up for the test: groups, exact copies for ties, and rows that take no part.
    random = np.random.default_rng(4)
    centres = random.normal(size=(6, 8))
    vectors = [(centres[i % 6] + 0.7 * random.normal(size=8)).tolist() for i in range(300)]
    vectors[40:60] = vectors[20:40]
    rows = [(i, i * 7 % 4, v) for i, v in enumerate(vectors)]
    rows += [(1000, None, vectors[0]), (1010, 1, None), (1020, 1, [None] * 8), (1030, 2, [float("nan")] * 8),
             (1040, 3, [float("inf")] + [0.0] * 7), (1050, 2, [0.0] * 8), (1060, 99, vectors[5]), (1070, 1, vectors[9][:5])]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "vec_id long, label int, embedding array<double>, rank string")
    expected = _plain_negatives(rows)
    assert len(expected) > 500
    assert {tuple(r) for r in negatives.hard_negatives(table, "vec_id % 10 = 0").collect()} == expected
    # The same over many blocks.
    for name, size in (("ANCHORS", 11), ("CANDIDATES", 64), ("CHUNK", 9)):
        monkeypatch.setattr(negatives, name, size)
    assert {tuple(r) for r in negatives.hard_negatives(table, "vec_id % 10 = 0").collect()} == expected
    assert negatives.hard_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0
