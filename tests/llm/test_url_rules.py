"""URL rules against a plain comparison of every URL with every rule."""

from __future__ import annotations

import random

from titletrends.llm.url_rules import judge_urls


def _model(host, path, rules):
    fits = [(len(h + p), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, "allow" if host else "block")


def test_rules_match_a_comparison_with_each(spark):
    draw = random.Random(7)
    label = lambda: draw.choice(["net", "network", "com", "a", "ab", "é"])
    hosts = lambda most: ".".join(label() for _ in range(draw.randint(1, most)))
    paths = lambda: draw.choice(["", "/", "/a", "/a/", "/a/b", "/ab", "/é/"])
    rules = {(hosts(2), paths()): draw.choice(["allow", "block"]) for _ in range(25)}
    rules["net", ""] = "block"
    rules = [(h, p, v) for (h, p), v in rules.items()]
    urls = [(hosts(4), paths() + draw.choice(["", "/c"])) for _ in range(400)]
    urls = [(h, p if p.startswith("/") else "") for h, p in urls] + [("network", "/x"), ("net", ""), ("", "")]
    pages = spark.createDataFrame([(i, f"http://{h}{p}?q=net#net") for i, (h, p) in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(
        pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert got == {i: _model(h, p, rules) for i, (h, p) in enumerate(urls)}
    assert got[len(urls) - 3] != ("net", "block")
