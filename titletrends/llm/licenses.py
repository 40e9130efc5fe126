"""Licence notices in documents: identifier tags and the phrases that name a licence.

One Aho-Corasick pass over a text's words finds every phrase. Where it meets an
identifier tag, the licence expression behind the tag is parsed with the
shunting-yard algorithm and evaluated: ``or`` lets the reader choose, ``and``
binds to both sides, ``with`` adds an exception to one licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from titletrends.llm.tasks import map_batches
from titletrends.llm.words import slices

#: Phrases whose places are counted, with their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further notices that add a label.
NOTICES = {
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons": "cc",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"

#: Families that allow use in training data without conditions on the result.
PERMISSIVE = {"mit", "apache", "bsd", "isc", "cc0", "cc-by", "public-domain", "unlicense", "zlib"}
FAMILIES = PERMISSIVE | {*NAMES.values(), *NOTICES.values()}
#: Exceptions that lift a copyleft licence's condition for works that only link.
LINKING = {"classpath-exception", "gcc-exception", "linux-syscall-note"}

#: What follows a tag, up to the next tag or the end of the line.
TAG_LINE = re.compile(r"spdx-license-identifier\s*:((?:(?!spdx-license-identifier)[^\r\n])*)", re.I)
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]*[A-Za-z0-9+]")
BINDING = {"or": 1, "and": 2, "with": 3}
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class Terms(NamedTuple):
    """What an expression comes to: its licence families, and whether a reader may take it as permissive."""

    families: frozenset[str]
    permissive: bool


def family(identifier: str) -> str:
    """A licence identifier without its version, as ``gpl`` for ``GPL-3.0-or-later``."""
    return re.sub(r"-v?\d.*$|-(clause|only|or-later)$|\+$", "", identifier.lower())


def evaluate(expression: str) -> Terms | None:
    """Evaluates a licence expression; None if it is empty or malformed."""
    values: list[Terms] = []
    waiting: list[str] = []
    operand_next = True

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(Terms(left.families, left.permissive or bool(right.families & LINKING)))
        else:
            choose = any if operator == "or" else all
            values.append(Terms(left.families | right.families, choose((left.permissive, right.permissive))))

    for token in (match[0] for match in TOKEN.finditer(expression)):
        word = token.lower()
        if word in BINDING:
            if operand_next:
                return None
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[word]:
                apply()
            waiting.append(word)
            operand_next = True
        elif token == ")":
            if operand_next:
                return None
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                return None
            waiting.pop()
        elif not operand_next:
            return None
        elif token == "(":
            waiting.append(token)
        else:
            name = family(token)
            values.append(Terms(frozenset([name]), name in PERMISSIVE))
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


def leading_expression(text: str) -> str:
    """The longest valid expression that ``text`` starts with, whatever follows it; empty if there is none.

    After an operator in lower case, a plain lower-case word continues the expression
    only if it names a known family: ``MIT and this file`` is ``MIT``.
    """
    start = end = at = depth = 0
    operand_next, before = True, ""
    for match in TOKEN.finditer(text):
        token, word = match[0], match[0].lower()
        if before and text[at:match.start()].strip():
            break
        if word in BINDING or token == ")":
            if operand_next or token == ")" and not depth:
                break
            depth -= token == ")"
            operand_next = token != ")"
        elif not operand_next:
            break
        elif token == "(":
            depth += 1
        elif before in BINDING and token.isalpha() and token.islower() and token not in FAMILIES:
            break
        else:
            operand_next = False
        start = start if before else match.start()
        before, at = token, match.end()
        if not operand_next and not depth:
            end = at
    return text[start:end]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in [*NAMES.items(), *NOTICES.items(), (TAG, "")]:
        found.add_word(f" {phrase} ", (phrase, label, phrase.count(" ") + 1))
    found.make_automaton()
    return found


def _scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple:
    words = text.encode().translate(WORD_BYTES).split()
    joined = f" {b' '.join(words).decode()} "
    starts, base, labels, tagged, permissive, at, passed = [], set(), set(), False, None, 0, 0
    for end, (phrase, label, size) in automaton.iter(joined):
        passed += joined.count(" ", at, end)
        at = end
        if phrase in NAMES:
            starts.append(passed - size)
            base.add(label)
        elif label:
            labels.add(label)
        else:
            tagged = True
    if tagged:
        for match in TAG_LINE.finditer(text):
            terms = evaluate(match[1]) or evaluate(leading_expression(match[1]))
            if terms:
                labels |= terms.families
                permissive = terms.permissive and permissive is not False
    labels |= base
    if permissive is None and labels:
        permissive = labels <= PERMISSIVE
    score = 0.0 if not labels else 1.0 if tagged else 0.9
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score, permissive)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    for batch in slices(batches):
        rows = [_scan_text(text or "", automaton) for text in batch.column("text").to_pylist()]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.bool_()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(zip(*rows), kinds))],
            ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "permissive"])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Finds licence notices in every whole text of ``documents`` (doc_id, text; other columns are ignored).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased; a null text has none. Returns one row for each input row:
    n_words; n_base, first_word and last_word, the number of places that name one
    of NAMES and the smallest and largest word index among them; base_labels;
    labels, with those of other notices and tags; score, 1 with an identifier tag,
    0.9 with other notices only, 0 without any; permissive, whether every notice
    can be read as a permissive licence (null without notices).
    """
    return map_batches(documents.select("doc_id", "text"), _scan,
                       "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                       "base_labels string, labels string, score double, permissive boolean")
