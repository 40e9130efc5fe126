"""Hot periods of phrases and linked author names, against plain models."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import re
import unicodedata
from collections import defaultdict

import pytest

from conftest import data_root
from titletrends.operators import bursts, people
from titletrends.plans import keyword_jobs

MONDAY = dt.date(2024, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request) -> str:
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {request.param}")
    return path


def _model_bursts(counts, totals, cost):
    """Tries every first week for every last week, calendar week by calendar week."""
    found = {}
    for (n, word), per_week in counts.items():
        weeks = totals[n]
        lift = math.log1p(sum(per_week.values()) / sum(weeks.values()))
        day, last = min(weeks), max(weeks)
        best = [(0.0, 0, ())]
        days = []
        while day <= last:
            days.append(day)
            choices = [best[-1]]
            gain = 0.0
            for first in range(len(days) - 1, -1, -1):
                if days[first] not in weeks:
                    break
                gain += per_week.get(days[first], 0) * math.log(2) - weeks[days[first]] * lift
                score, spared, periods = best[first]
                choices.append((score + gain - cost, spared - len(days) + first, (*periods, (
                    days[first], day, sum(per_week.get(d, 0) for d in days[first:]), round(gain - cost, 6)))))
            best.append(max(choices))
            day += dt.timedelta(7)
        found |= {(n, word, *p[:3]): p[3] for p in best[-1][2]}
    return found


def _check_bursts(result, counts, totals, cost):
    rows = result.collect()
    expected = _model_bursts(counts, totals, cost)
    got = {(r.n, r.word, r.first_week, r.last_week, r["count"]): r.score for r in rows}
    assert len(got) == len(rows)
    assert got == pytest.approx(expected, abs=1e-5)
    return got


def test_bursts_of_made_up_counts(spark):
    draw = random.Random(4)
    counts, totals = defaultdict(dict), defaultdict(lambda: defaultdict(int))
    for n in (1, 2):
        for word in range(30):
            hot = draw.randrange(40)
            for week in range(40):
                count = draw.choice([0, 0, 1, 2]) + (draw.randrange(12) if hot <= week < hot + 5 else 0)
                if count and week not in (11, 12, 30):  # weeks without any phrase
                    counts[n, f"w{word}"][MONDAY + dt.timedelta(7 * week)] = count
    for (n, _), weeks in counts.items():
        for week, count in weeks.items():
            totals[n][week] += count
    frame = spark.createDataFrame([(w, n, word, c) for (n, word), x in counts.items() for w, c in x.items()],
                                  "week_start_date date, n int, word string, count long")
    total = spark.createDataFrame([(w, n, c) for n, x in totals.items() for w, c in x.items()],
                                  "week_start_date date, n int, total long")
    for cost in (0.5, 2.0):
        assert len(_check_bursts(bursts.keyword_bursts(frame, total, cost), counts, totals, cost)) > 20
    assert bursts.keyword_bursts(frame.limit(0), total.limit(0)).collect() == []
    with pytest.raises(ValueError):
        bursts.keyword_bursts(frame, total, 0)


def test_bursts_of_stored_titles(spark, folder):
    counts, totals = defaultdict(dict), defaultdict(dict)
    for r in keyword_jobs.ngram_counts(spark, folder).collect():
        counts[r.n, r.word][r.week_start_date] = r["count"]
    for r in keyword_jobs.ngram_totals(spark, folder).collect():
        totals[r.n][r.week_start_date] = r.total
    often = {key: weeks for key, weeks in counts.items() if sum(weeks.values()) > 2}  # others can't earn the cost
    _check_bursts(keyword_jobs.keyword_bursts(spark, folder), often, totals, 2.0)


def _words(name):
    given = name.split(",")
    text = f"{given[1]},{given[0]}" if len(given) == 2 else name
    words = ("".join(c.lower() for c in unicodedata.normalize("NFD", w) if unicodedata.category(c)[0] == "L")
             for w in re.split(r"[\s,.\-]+", text))
    return tuple(w for w in words if w)


def _model_authors(credits):
    names = {c[0]: _words(c[0]) for c in credits
             if c[0] not in (None, "NaN") and any(unicodedata.category(x)[0] == "L" for x in c[0])}
    full = {w for w in names.values() if all(len(x) > 1 for x in w)}
    by_size = defaultdict(list)
    for w in full:
        by_size[len(w), w[-1]].append(w)

    def person(words):
        fits = [f for f in by_size[len(words), words[-1]]
                if all(a == b or len(a) == 1 and b[0] == a for a, b in zip(words[:-1], f))]
        return fits[0] if words not in full and len(fits) == 1 else words

    persons = {words: person(words) for words in set(names.values())}
    members, papers = defaultdict(set), defaultdict(set)
    for name, source, paper in credits:
        if name in names:
            members[persons[names[name]]].add(name)
            papers[persons[names[name]]] |= {(source, paper)} if paper is not None else set()
    return sorted((name, min(members[persons[w]]), len(papers[persons[w]])) for name, w in names.items())


def test_made_up_author_names(spark):
    credits = [("Sørland, Ida Maria", "core", "1"), ("Ida Maria Sørland", "arxiv", "x1"), ("I. M. Sørland", "core", "2"),
               ("Ida M. Sørland", "core", "2"), ("I. Sørland", "core", "3"), ("J. Okoye", "core", "4"),
               ("Joy Okoye", "core", "5"), ("John Okoye", "core", "6"), ("JOY OKOYE", "core", "5"),
               ("Zoé-Ann Lúcz", "core", "7"), ("Z A Lucz", "arxiv", "x2"), ("Li", "core", "8"), ("L", "core", "9"),
               ("Ann, B, Cole", "core", None), ("NaN", "core", "1"), (None, "core", "1"), ("--7", "core", "1"),
               ("ΝΙΚΟΣ ΠΑΠΠΑΣ", "core", "10"), ("Ν. Παππας", "core", "11"), (", Ek", "core", "12"), ("Ek", "core", "12")]
    frame = spark.createDataFrame(credits * 2, "name string, api_name string, api_id string")
    got = sorted(map(tuple, people.link_authors(frame).collect()))
    assert got == _model_authors(credits)
    authors = {name: (author, n) for name, author, n in got}
    assert authors["I. M. Sørland"] == ("I. M. Sørland", 3)
    assert authors["I. M. Sørland"] == authors["Sørland, Ida Maria"]
    assert authors["J. Okoye"] == ("J. Okoye", 1)  # Joy or John
    assert people.link_authors(frame.limit(0)).collect() == []
