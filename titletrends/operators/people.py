"""Which author names mean the same person.

Sources write ``Family, Given``, ``Given Family`` or initials. Names with the same words
are one author. A name with initials joins the only author whose full words fit it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fields import ColumnOrName, _col, decimal_key, extract_arxiv_id
from ..session import materialize
from ..sources.landing import scan_arxiv_feed
from .works import without_version


def decomposed(text: ColumnOrName) -> Column:
    """Canonical decomposition, which Spark has no function for: letters first, then their accents."""
    def normalize(batch: pd.Series) -> pd.Series:
        return batch.str.normalize("NFD")

    return F.pandas_udf(normalize, "string")(_col(text))


def name_words(text: ColumnOrName) -> Column:
    """Lower-case words of a decomposed name, given names first, without accents and other signs."""
    parts = F.split(_col(text), ",")
    ordered = F.when(F.size(parts) == 2, F.concat_ws(",", F.get(parts, F.lit(1)), F.get(parts, F.lit(0)))).otherwise(_col(text))
    letters = F.transform(F.split(ordered, r"(?U)[\s,.\-]+"), lambda w: F.regexp_replace(w, r"\P{L}+", ""))
    return F.filter(F.transform(letters, lambda w: F.lower(F.translate(w, "Σ", "σ"))), lambda w: w != "")


def core_credits(hits: DataFrame) -> DataFrame:
    """(name, api_name, api_id) of every author entry of the aggregator's hits."""
    return hits.select(F.explode("authors.name").alias("name"), F.lit("core").alias("api_name"),
                       decimal_key("id").alias("api_id"))


def arxiv_credits(feeds: DataFrame) -> DataFrame:
    """The same of every preprint entry; all versions of a preprint are one paper."""
    return scan_arxiv_feed(feeds).select(F.explode("authors").alias("name"), F.lit("arxiv").alias("api_name"),
                                         without_version(extract_arxiv_id("id")).alias("api_id"))


def _shortened(words: Column, short: Column) -> Column:
    """``words`` with only the first letter of those that ``short``, which lacks the last word, marks."""
    leading = F.slice(words, F.lit(1), F.size(words) - 1)
    return F.concat(F.zip_with(leading, short, lambda w, s: F.when(s, F.substring(w, 1, 1)).otherwise(w)),
                    F.slice(words, -1, 1))


def _full_names(words: DataFrame) -> DataFrame:
    """(words, full) for each word list with initials that exactly one list of full words fits.

    Initials and last word lead a full list to the ways in which names like it are
    shortened; it is then shortened in each of these ways and compared for equality, so
    names that share initials are never paired with one another.
    """
    leading = F.slice("words", F.lit(1), F.size("words") - 1)
    marked = words.select("words", F.transform(leading, lambda w: F.length(w) == 1).alias("short"),
                          _shortened(F.col("words"), F.transform(leading, lambda w: F.lit(True))).alias("initials"),
                          F.exists("words", lambda w: F.length(w) == 1).alias("is_short"))
    ways = marked.where("is_short").select("initials", "short").distinct()
    return (marked.where("not is_short").select("words", "initials").join(ways, "initials")
            .groupBy(_shortened(F.col("words"), F.col("short")).alias("shortened"))
            .agg(F.min("words").alias("full"), F.max("words").alias("other")).where("full = other")
            .select(F.col("shortened").alias("words"), "full"))


def link_authors(credits: DataFrame) -> DataFrame:
    """One row for each different name in ``credits`` (name, api_name, api_id), with its author.

    ``author`` is the smallest of the author's names, and ``n_papers`` counts the different
    papers under any of them; credits without an api_id add no paper. Nulls, ``NaN`` and
    names without a letter are left out. Repeated rows and their order change nothing.
    """
    credits = materialize(credits.where((F.col("name") != "NaN") & F.col("name").rlike(r"\p{L}")).distinct(), "credits")
    plain = credits.select("name").distinct().withColumn("plain", decomposed("name"))
    names = materialize(plain.select("name", name_words("plain").alias("words")), "author-names")
    full = _full_names(names.select("words").distinct())
    people = names.join(full, "words", "left").select("name", F.coalesce("full", "words").alias("person"))
    papers = (credits.where("api_id is not null").join(people, "name").select("person", "api_name", "api_id").distinct()
              .groupBy("person").agg(F.count("*").alias("n_papers")))
    authors = people.groupBy("person").agg(F.min("name").alias("author")).join(papers, "person", "left")
    return people.join(authors, "person").select("name", "author", F.coalesce("n_papers", F.lit(0)).alias("n_papers"))
