"""Column expressions for record fields: dates, identifiers, keys and shares.

All are built-in Spark expressions, so they stay inside whole-stage codegen and
never fail a batch: malformed input gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_published_date(text: ColumnOrName) -> Column:
    """Calendar date as written at the start of a date or timestamp string.

    The first ten characters must be a valid ``yyyy-MM-dd`` date and be followed
    by nothing, ``T`` or a space; the time of day and any zone suffix are
    ignored, so the day never shifts with the session time zone. Year 0000 is
    not a calendar year here (it has no common-era date).
    """
    s = _col(text)
    head = F.substring(s, 1, 10)
    well_formed = head.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & ~head.startswith("0000") & (
        (F.length(s) == 10) | F.substring(s, 11, 1).isin("T", " "))
    return F.when(well_formed, F.try_to_date(head, "yyyy-MM-dd"))


def extract_doi(doi: ColumnOrName = "doi", identifiers: ColumnOrName = "identifiers") -> Column:
    """The doi field when not null (even if empty), else the last DOI-typed identifier.

    The type must be exactly ``DOI``; the value is returned as landed.
    """
    typed = F.filter(_col(identifiers), lambda x: x["type"] == F.lit("DOI"))
    last = F.try_element_at(typed, F.lit(-1))
    return F.coalesce(_col(doi), last["identifier"])


def extract_issn(identifiers: ColumnOrName) -> Column:
    """Second colon-separated field of the last identifier containing ``issn``.

    Case-sensitive, so ``eissn:`` matches and ``ISSN:`` does not. Null when no
    identifier matches or the match has no second field.
    """
    matching = F.filter(_col(identifiers), lambda x: x.contains("issn"))
    last = F.try_element_at(matching, F.lit(-1))
    return F.get(F.split(last, ":"), 1)


def extract_arxiv_id(entry_id: ColumnOrName) -> Column:
    """Text after the last ``/abs/`` of an entry id URL (the whole text if none)."""
    return F.substring_index(_col(entry_id), "/abs/", -1)


def decimal_key(id_col: ColumnOrName) -> Column:
    """A numeric id as the text key used by the store (plain decimal digits)."""
    return _col(id_col).cast("string")


def week_start(date_col: ColumnOrName) -> Column:
    """Monday of the Monday-to-Sunday week containing the date."""
    return F.trunc(_col(date_col), "week")


def week_bounds(date_col: ColumnOrName) -> tuple[Column, Column]:
    """Monday and Sunday of the date's week, formatted ``yyyy-MM-dd``."""
    monday = week_start(date_col)
    return (F.date_format(monday, "yyyy-MM-dd"),
            F.date_format(F.date_add(monday, 6), "yyyy-MM-dd"))


def query_range(query: ColumnOrName) -> tuple[Column, Column]:
    """Start and end dates of an aggregator search query.

    The query names its range as ``publishedDate>=YYYY-MM-DD AND
    publishedDate<=YYYY-MM-DD``; both ends are inclusive.
    """
    q = _col(query)
    start = F.regexp_extract(q, r"publishedDate\s*>=\s*([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    end = F.regexp_extract(q, r"publishedDate\s*<=\s*([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return (F.try_to_date(F.nullif(start, F.lit("")), "yyyy-MM-dd"),
            F.try_to_date(F.nullif(end, F.lit("")), "yyyy-MM-dd"))


def half_up_share(count: ColumnOrName, total: ColumnOrName) -> Column:
    """100 * count / total rounded half up to 5 decimals, in exact integer arithmetic.

    ``floor((20000000 * count + total) / (2 * total)) / 100000``, computed on
    38-digit decimals so large counts cannot overflow. Count 1 of 256 gives 0.39063.
    """
    c = _col(count).cast("decimal(38,0)")
    t = _col(total).cast("decimal(38,0)")
    num = F.lit(20000000).cast("decimal(38,0)") * c + t
    den = F.lit(2).cast("decimal(38,0)") * t
    # Subtracting the remainder first makes the division exact, so no rounding
    # of the quotient can push it past an integer.
    quotient = ((num - F.pmod(num, den)) / den).cast("long")
    return quotient.cast("double") / F.lit(100000.0)


def previous_month(date_col: ColumnOrName) -> tuple[Column, Column]:
    """Year and month of the calendar month before the date's month."""
    prev = F.add_months(F.trunc(_col(date_col), "month"), -1)
    return F.year(prev), F.month(prev)


def month_range(year: int, month: int) -> tuple[Column, Column]:
    """Half-open ``[first day, first day of next month)`` as date literals.

    A range on the raw date column pushes down into Parquet scans, which a
    ``year() = y AND month() = m`` test does not.
    """
    first = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    return first, F.add_months(first, 1)
