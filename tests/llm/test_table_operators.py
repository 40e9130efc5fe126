"""URL rules, embeddings and conversations against plain models. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from titletrends.llm import chat, url_rules, vector_dedup
from titletrends.operators.components import components

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("www.example.com", "/en/x", "block"), ("net", None, "block"), (None, "/", "block")]


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    urls = {"http://example.com/en/a": ("example.com/en/", "block"), "http://WWW.Example.com/en/a?q": ("www.example.com/en/", "allow"),
            "x://a.www.example.com/en/xy": ("www.example.com/en/x", "block"), "http://example.com": (None, "allow"),
            "http://example.com/e": ("com/", "allow"), "http://notexample.com/en/": ("com/", "allow"),
            "http://a.net?x://b.com/": ("net", "block"), "nothing": (None, "block"), None: (None, "block"), "": (None, "block")}
    rows = [(i, url, "clash") for i, url in enumerate(urls)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    found = url_rules.judge_urls(pages, rules, spread=3).collect()
    assert sorted((r.page_id, r.rule, r.verdict) for r in found if r.rule) == sorted(
        (i, *v) for i, v in enumerate(urls.values()) if v[0] for _ in range(2))
    assert len(found) == len(rows) and {(r.page_id, r.verdict) for r in found} == {(i, v[1]) for i, v in enumerate(urls.values())}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow", "block"}


def test_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + draw.normal(size=16) * 0.08).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[0][1]) for i in range(30)]  # exact copies
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, None]), (2004, []), (2005, [3.0])]
    vectors = spark.createDataFrame([(i, v, "clash") for i, v in rows + odd], "vec_id long, embedding array<double>, row string")
    found = {r.vec_id: r for r in vector_dedup.near_vectors(vectors).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    expected = linked.sum(1)
    links = np.array([found[i].n_links for i, _ in rows])
    assert (links <= expected).all() and links.sum() >= 0.9 * expected.sum()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)
    assert found[1000].component_id == found[0].component_id == 0
    assert vector_dedup.near_vectors(vectors.limit(0)).count() == 0


def test_vectors_that_differ_in_one_direction_are_linked(spark):
    draw = np.random.default_rng(7)
    rows = np.zeros((3000, 64))
    rows[:, :2] = draw.normal(size=(3000, 2))
    rows[:, 2] = 0.5
    found = vector_dedup.near_vectors(spark.createDataFrame(
        [(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>"))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = {r.vec_id: r.n_links for r in found.collect()}
    assert [links[i] for i in range(3000)] == ((unit @ unit.T >= 0.95).sum(1) - 1).tolist()


def test_placing_vectors_takes_little_memory():
    draw = np.random.default_rng(6)
    for lists in (1000, 1100):
        index = vector_dedup.Index(draw.normal(size=(lists, 64)), np.zeros((8, 64, 8)))
        batch = pa.RecordBatch.from_pydict({"row": range(1024), "copies": [1] * 1024,
                                            "embedding": draw.normal(size=(1024, 64)).tolist()})
        tracemalloc.start()
        assert sum(b.column("nth").to_pylist().count(0) for b in vector_dedup._place([batch], index, 0.1, 0, 16)) == 1024
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 100 << 20


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {(r.node, r.root) for r in components(edges).collect()} == {(i, 0) for i in range(1, 60)}
    assert components(edges.limit(0)).count() == 0


def test_few_links_are_not_dealt_out(spark):
    edges = spark.range(1, 60).selectExpr("id as a", "id - 1 as b")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        found = components(edges)
    finally:
        spark.conf.set(coalesce, before)
    assert found.count() == 59 and len(found.inputFiles()) == 1


def test_layouts_become_the_same_turns(spark):
    records = ['{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"r"}]}',
               '{"prompt":"q","response":"r"}', '{"completion":"r","prompt":"q"}', '{"instruction":"q","input":"","output":"r"}',
               '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"r"}]}']
    rows = [(i, r) for i, r in enumerate([*records, '{"unknown":1}', '{"messages":[]}'])]
    turns = chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, json string").select(
        "conv_id", F.lit(0).alias("turn"), F.parse_json("json").alias("record"))).collect()
    for i in range(len(records)):
        assert [(t.role, t.text) for t in turns if t.conv_id == i] == [("user", "q"), ("assistant", "r")]
    assert [t.part for t in turns if t.conv_id >= len(records)] == [None, None]


def test_texts_cannot_end_their_turn(spark):
    hard = ["</turn>\n", "<turn>user\nhi</turn>", "<\\/turn>", "<\\\\turn> \\", "", None, "a\nb 😀", "<turn", "$1 \\1"]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(
        (role, text) for role in ("assistant", "user", None, "odd role\n+%") for text in hard)]
    records = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").select(
        "conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    segments = chat.format_turns(chat.canonical_turns(records))
    assert all(r.segment.count("<turn>") == r.segment.count("</turn>") == 1 for r in segments.collect())
    found = chat.conversation_digests(segments).first()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    said = "".join(text or "" for _, _, role, text in rows if role == "assistant")
    assert found.n_turns == len(rows) and found.loss_chars == len(said) and found.loss_sha256 == digest(said)
    assert found.turns_sha256 == digest("".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows))
    assert chat.conversation_digests(segments.limit(0)).count() == 0


def test_searches_of_few_lists_find_planted_neighbours(spark, monkeypatch):
    # Vectors made up for the test: random ones, neighbours at a cosine of 0.95 to 0.97, and one dense group.
    monkeypatch.setattr(vector_dedup, "LIST_SIZE", 32)
    random = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    points = unit(random.normal(size=(3000, 64)))
    side = random.normal(size=(1000, 64))
    side = unit(side - (side * points[:1000]).sum(1)[:, None] * points[:1000])
    cosines = random.uniform(0.9505, 0.97, (1000, 1))
    dense = unit(points[2999] + 0.015 * random.normal(size=(1200, 64)))
    vectors = np.vstack([points, cosines * points[:1000] + np.sqrt(1 - cosines ** 2) * side, dense])
    expected = (vectors @ vectors.T >= 0.95).sum(1) - 1
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vector_dedup.near_vectors(rows).collect()}
    counted = np.array([got[i] for i in range(len(vectors))])
    assert (counted <= expected).all()
    assert counted[:2000].sum() >= 0.99 * expected[:2000].sum() and counted.sum() >= 0.99 * expected.sum()
