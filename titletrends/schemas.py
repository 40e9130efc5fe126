"""Explicit schemas of the landed tables, the work record and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
TS = T.TimestampType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AUTHOR_ENTRY = _struct(("name", S))
IDENTIFIER = _struct(("identifier", S), ("type", S))
LANDED_JOURNAL = _struct(("title", S), ("identifiers", T.ArrayType(S)))
LANGUAGE = _struct(("code", S))
STORED_JOURNAL = _struct(("issn", S), ("name", S))

# One row per hit of a landed aggregator search page.
CORE_HITS = _struct(
    ("page_id", L), ("position", I), ("id", L), ("title", S), ("abstract", S),
    ("doi", S), ("publishedDate", S), ("publisher", S),
    ("authors", T.ArrayType(AUTHOR_ENTRY)),
    ("identifiers", T.ArrayType(IDENTIFIER)),
    ("journals", T.ArrayType(LANDED_JOURNAL)),
    ("language", LANGUAGE),
)

# One row per landed search page (the page header).
CORE_PAGES = _struct(
    ("page_id", L), ("landing_id", L), ("scroll_id", S), ("page_no", I),
    ("query", S), ("total_hits", L), ("fetched_at", TS), ("elapsed_s", T.DoubleType()),
)

# One row per fetched Atom feed page.
ARXIV_FEEDS = _struct(
    ("feed_id", L), ("landing_id", L), ("start_date", S), ("end_date", S),
    ("request", S), ("start", I), ("fetched_at", TS), ("body", S),
)

# The children of <feed> that the Atom parser reads; everything else is ignored.
ATOM_ENTRY = _struct(
    ("id", S), ("published", S), ("updated", S), ("title", S),
    ("author", T.ArrayType(AUTHOR_ENTRY)),
)
ATOM_FEED = _struct(("entry", T.ArrayType(ATOM_ENTRY)))

# The common work record both sources are normalised to.
WORK = _struct(
    ("id", S), ("title", S), ("doi", S), ("publishedDate", S), ("publisher", S),
    ("authors", T.ArrayType(S)),
    ("identifiers", T.ArrayType(IDENTIFIER)),
    ("journals", T.ArrayType(LANDED_JOURNAL)),
)

# Flat stored tables.
PAPER = _struct(("api_name", S), ("api_id", S), ("title", S), ("doi", S),
                ("published_date", D), ("publisher", S))
AUTHOR = _struct(("api_name", S), ("api_id", S), ("name", S))
JOURNAL = _struct(("api_name", S), ("api_id", S), ("issn", S), ("name", S))
KEYWORD = _struct(("week_start_date", D), ("n", I), ("word", S), ("count", L),
                  ("week_percentage", T.DoubleType()))
STOP_WORDS = _struct(("language", S), ("word", S))

# The paper store's nested papers, and its log of landing runs. ``n_records`` is the sum of the
# counts after it; a run that was loaded without an account has nulls.
STORE_PAPER = _struct(
    *((f.name, f.dataType) for f in PAPER), ("is_paper", B), ("authors", T.ArrayType(S)),
    ("journals", T.ArrayType(STORED_JOURNAL)), ("landing_id", L), ("week_start_date", D))
LANDING_LOG = _struct(("landing_id", L), ("api_name", S), ("n_records", L), ("n_filtered", L),
                      ("n_known_key", L), ("n_known_title", L), ("n_accepted", L))

LANDED = {
    "core_hits": CORE_HITS,
    "core_pages": CORE_PAGES,
    "arxiv_feeds": ARXIV_FEEDS,
    "stored_papers": PAPER,
    "stored_authors": AUTHOR,
    "stored_journals": JOURNAL,
    "stored_keywords": KEYWORD,
    "stop_words": STOP_WORDS,
}
