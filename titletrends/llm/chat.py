"""Turns conversation records of many layouts into one chat format with a loss mask.

The nested field paths of a record make its fingerprint. The fingerprint selects
a declarative mapping to canonical turns (role, text), and a template turns
these into training text that can be read back exactly.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"
TURN = "struct<role:string,text:string>"


class Layout(NamedTuple):
    """A record's shape (fields by name, as ``shape`` prints them) and the SQL that makes its array of turns."""

    shape: str
    turns: str


def _field(path: str, kind: str = "string") -> str:
    return f"variant_get(record, '$.{path}', '{kind}')"


def _pair(*turns: tuple[str, str]) -> str:
    return f"array({', '.join(f"named_struct('role', {role}, 'text', {text})" for role, text in turns)})"


#: Names that other layouts use for the two speakers.
SPEAKERS = "map('human', 'user', 'gpt', 'assistant', 'bot', 'assistant', 'model', 'assistant')"

LAYOUTS = [
    Layout("{role,text}", _pair((_field("role"), _field("text")))),
    Layout("{content,role}", _pair((_field("role"), _field("content")))),
    Layout("{messages:[{content,role}]}",
           f"transform({_field('messages', 'array<struct<role string, content string>>')}, "
           "m -> named_struct('role', m.role, 'text', m.content))"),
    Layout("{conversations:[{from,value}]}",
           f"transform({_field('conversations', 'array<struct<`from` string, value string>>')}, "
           f"m -> named_struct('role', coalesce({SPEAKERS}[m.`from`], m.`from`), 'text', m.value))"),
    Layout("{prompt,response}", _pair(("'user'", _field("prompt")), ("'assistant'", _field("response")))),
    Layout("{completion,prompt}", _pair(("'user'", _field("prompt")), ("'assistant'", _field("completion")))),
    Layout("{instruction,output}", _pair(("'user'", _field("instruction")), ("'assistant'", _field("output")))),
    Layout("{input,instruction,output}", _pair(
        ("'user'", f"concat_ws('\\n', {_field('instruction')}, nullif({_field('input')}, ''))"),
        ("'assistant'", _field("output")))),
]


def shape(record: Column) -> Column:
    """The nested field paths of a variant, without types: ``{messages:[{content,role}]}``."""
    paths = F.schema_of_variant(record)
    for pattern, plain in [(r"OBJECT<", "{"), (r"ARRAY<", "["), (r"(: )?\b(STRING|VOID|BOOLEAN|BIGINT|DOUBLE|FLOAT|"
                           r"DATE|TIMESTAMP|TIMESTAMP_NTZ|BINARY|UUID|VARIANT|DECIMAL\(\d+,\d+\))(?=[,>]|$)", ""),
                           (r": ", ":"), (r", ", ",")]:
        paths = F.regexp_replace(paths, pattern, plain)
    # Each closing sign follows its opening one: brackets around a brace or nothing, else braces.
    paths = F.regexp_replace(paths, r"\[>", "[]")
    for _ in range(4):
        paths = F.regexp_replace(paths, r"\{([^{}<>\[]*(?:\[[^<>\[]*\][^{}<>\[]*)*)>", "{$1}")
        paths = F.regexp_replace(paths, r"\[(\{[^<>]*\})>", "[$1]")
    return paths


def canonical_turns(records: DataFrame, layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """One row for each turn of ``records`` (conv_id, turn, record), where record is a variant.

    Returns conv_id, turn (a record's own place in its conversation, or null), part (the
    turn's place in the record), role, text and fingerprint (a hash of the record's
    field paths). A null role or text is empty. A record whose fingerprint has no
    mapping gives one row with a null part, so that it can be found; a record without
    turns gives the same. Other columns are ignored.
    """
    fingerprint = F.xxhash64(shape(F.col("record")))
    turns = F.lit(None).cast(f"array<{TURN}>")
    for layout in layouts:
        turns = F.when(F.col("fingerprint") == F.xxhash64(F.lit(layout.shape)), F.expr(layout.turns)).otherwise(turns)
    known = F.col("part").isNotNull()
    return (records.select("conv_id", "turn", "record", fingerprint.alias("fingerprint"))
            .select("conv_id", "turn", "fingerprint", F.posexplode_outer(turns).alias("part", "said"))
            .select("conv_id", "turn", "part", F.when(known, F.coalesce("said.role", F.lit(""))).alias("role"),
                    F.when(known, F.coalesce("said.text", F.lit(""))).alias("text"), "fingerprint"))


def format_turns(turns: DataFrame) -> DataFrame:
    """Adds the training text of each turn, and which part of it counts for the loss.

    ``segment`` is OPEN, the role, a line break, the text and CLOSE; a conversation is its
    segments joined in the order of turn and part. A turn mark inside a text gets a
    backslash after its ``<``, and one that has backslashes there gets one more, so no
    text can end its turn and ``read_segments`` restores it. The loss covers what an
    assistant says: ``loss_length`` characters from ``loss_start`` (from 0) of the segment.
    """
    role = F.regexp_replace(F.url_encode("role"), r"\+", "%20")
    said = F.regexp_replace("text", r"<(\\*/?turn>)", r"<\\$1")
    return (turns.where("part is not null").withColumns({"_role": role, "_said": said})
            .select("conv_id", "turn", "part", F.concat(F.lit(OPEN), "_role", F.lit("\n"), "_said", F.lit(CLOSE)).alias("segment"),
                    (F.length("_role") + len(OPEN) + 1).alias("loss_start"),
                    F.when(F.col("role") == "assistant", F.length("_said")).otherwise(0).alias("loss_length")))


def _plain(said: Column) -> Column:
    return F.regexp_replace(said, r"<\\(\\*/?turn>)", "<$1")


def read_segments(segments: DataFrame) -> DataFrame:
    """Reads role, text and loss_text (what lies under the loss mask) back from formatted turns."""
    line = F.instr("segment", "\n")
    role = F.url_decode(F.substring("segment", len(OPEN) + 1, line - len(OPEN) - 1))
    said = F.substring("segment", line + 1, F.length("segment") - line - len(CLOSE))
    masked = F.substring("segment", F.col("loss_start") + 1, F.col("loss_length"))
    return segments.withColumns({"role": role, "text": _plain(said), "loss_text": _plain(masked)})


def conversation_digests(segments: DataFrame) -> DataFrame:
    """One row for each conversation, read back from its formatted turns.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text and line break for
    each turn), loss_chars and loss_sha256 (of all text under the loss mask), and
    formatted_chars. Turns with equal places are taken in the order of role and text.
    """
    said = F.struct("turn", "part", "role", "text", "loss_text")
    joined = lambda part: F.array_join(F.transform("said", part), "")
    return (read_segments(segments).groupBy("conv_id")
            .agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list(said)).alias("said"),
                 F.sum(F.length("loss_text")).alias("loss_chars"), F.sum(F.length("segment")).alias("formatted_chars"))
            .select("conv_id", "n_turns",
                    F.sha2(joined(lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), 256).alias("turns_sha256"),
                    "loss_chars", F.sha2(joined(lambda t: t.loss_text), 256).alias("loss_sha256"), "formatted_chars"))
