"""Weekly title-phrase trends over scholarly-paper metadata, as Spark jobs.

Landed aggregator search pages and preprint Atom feeds are filtered to English,
deduplicated first-wins against a nested paper store, and turned into weekly
top one-, two- and three-word title phrases with their share of the week.
Report functions answer keyword-trend and journal/author leaderboard questions
over the stored tables.

Layout:
    functions/  Column -> Column expressions (dates, identifiers, tokens).
    operators/  DataFrame -> DataFrame steps (normalise, filter, dedup, count).
    sources/    Readers and writers: landed tables, JSON/CSV/JDBC, the store.
    plans/      Named jobs that take (spark, tables_dir) and return a DataFrame.
    streaming/  Structured Streaming versions of the same jobs.
"""

__version__ = "0.1.0"
