"""Which landed records are the same work, under whatever id or source they came.

Records of both sources are linked when they share a DOI, a preprint id or a
title. Each shared key links its records to the smallest one among them, a star
in place of all pairs, so a title that a third of the records carry costs one
link a record. Works are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fields import ColumnOrName, _col, decimal_key, extract_arxiv_id
from ..session import materialize
from ..sources.landing import scan_arxiv_feed
from .components import components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def doi_key(text: ColumnOrName) -> Column:
    """A DOI from its first ``10.`` on, without white space and in lower case; null if there is none.

    URL forms and prefixes such as ``doi:`` fall away.
    """
    found = F.regexp_extract(_col(text), r"(?s)10\..*", 0)
    return F.nullif(F.translate(F.regexp_replace(found, r"(?U)\s+", ""), UPPER, LOWER), F.lit(""))


def without_version(preprint_id: ColumnOrName) -> Column:
    """A preprint id without its final ``v`` and digits."""
    return F.regexp_replace(_col(preprint_id), r"v[0-9]+\z", "")


def title_key(title: ColumnOrName) -> Column:
    """Letters and digits of a title, lower-cased one by one; null for a title without letters."""
    kept = F.translate(F.regexp_replace(_col(title), r"[^\p{L}\p{Nd}]+", ""), "Σİ", "σi")
    return F.when(kept.rlike(r"\p{L}"), F.lower(kept))


def _keyed(kind: str, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), value.alias("value"))


def core_keys(hits: DataFrame) -> DataFrame:
    """(api_name, api_id, keys) of every aggregator hit; a key without value links nothing."""
    typed = lambda test, key, kind: F.transform(
        F.filter("identifiers", lambda x: F.coalesce(test(x["type"]), F.lit(False))),
        lambda x: _keyed(kind, key(x["identifier"])))
    return hits.select(F.lit("core").alias("api_name"), decimal_key("id").alias("api_id"), F.concat(
        F.array(_keyed("doi", doi_key("doi")), _keyed("title", title_key("title"))),
        F.coalesce(typed(lambda t: F.upper(t) == "DOI", doi_key, "doi"), F.array()),
        F.coalesce(typed(lambda t: t == "ARXIV_ID", without_version, "preprint"), F.array())).alias("keys"))


def arxiv_keys(feeds: DataFrame) -> DataFrame:
    """The same of every preprint entry with an id; all versions of a preprint are one record."""
    api_id = without_version(extract_arxiv_id("id"))
    return scan_arxiv_feed(feeds).where("id is not null").select(
        F.lit("arxiv").alias("api_name"), api_id.alias("api_id"),
        F.array(_keyed("preprint", api_id), _keyed("title", title_key("title"))).alias("keys"))


def link_works(records: DataFrame) -> DataFrame:
    """One row for each distinct record of ``records`` (api_name, api_id, keys), with its work.

    ``work_id`` is the smallest ``api_name:api_id`` that a chain of shared keys reaches,
    the record's own if it shares none. Repeated rows and their order change nothing.
    """
    name = F.concat_ws(":", "api_name", "api_id")
    # A record without any key still has a row here, with a null key.
    keyed = materialize(records.select("api_name", "api_id", F.explode_outer("keys").alias("key"))
                        .select("api_name", "api_id", F.when(F.col("key.value").isNotNull(), F.col("key")).alias("key"))
                        .distinct(), "work-keys")
    held = keyed.where("key is not null").select("key", name.alias("record"))
    first = held.groupBy("key").agg(F.min("record").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = held.join(first, "key").select(F.col("record").alias("a"), F.col("first").alias("b"))
    works = components(links)
    return keyed.select("api_name", "api_id", name.alias("node")).distinct().join(works, "node", "left").select(
        "api_name", "api_id", F.coalesce("root", "node").alias("work_id"))
