"""Language identification with string kernels.

The kernel of two texts is the number of character runs (one to three letters,
word edges included) present in both, divided by the geometric mean of each
text's own number. A bounded sample of landmark texts stands in for the whole
training set (the Nystroem method), and one kernel ridge regression for each
language, against all others, scores a text. The kernel with the landmarks is a
product of presence matrices, so a batch of texts is scored by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titletrends.llm.tasks import columns_of, map_batches
from titletrends.llm.words import slices

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 60
MAX_LANGUAGES = 200
MAX_LETTERS = 100
RIDGE = 0.1
CODE_POINTS = 0x110000
PIECE = 1 << 20


class Model(NamedTuple):
    """``runs`` are codes over ``letters``; ``weights`` has a row for each run and a column for each language."""

    languages: list[str]
    letters: str
    runs: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


@lru_cache(maxsize=2)
def _letter_codes(letters: str) -> np.ndarray:
    """For every code point: 0 for no letter, 1 for a letter outside ``letters``, else its place there plus 2."""
    codes = np.fromiter((chr(i).isalpha() for i in range(CODE_POINTS)), np.uint8, CODE_POINTS)
    for place, letter in enumerate(letters):
        for form in {letter, letter.upper(), letter.title()}:
            if len(form) == 1:
                codes[ord(form)] = place + 2
    return codes


def _runs(text: str, letters: str) -> Iterator[np.ndarray]:
    """Codes of the text's one- to three-letter runs, piece by piece; no word edge is lost between pieces."""
    base = len(letters) + 2
    for at in range(0, len(text), PIECE):
        points = np.frombuffer(text[max(at - 2, 0):at + PIECE].encode("utf-32-le", "replace"), np.uint32)
        one = np.zeros(len(points) + 2, np.int64)
        one[1:-1] = _letter_codes(letters)[points]
        two = one[:-1] * base + one[1:]
        yield np.concatenate([one[1:-1], base + two, base + base * base + two[:-1] * base + one[2:]])


def _presence(texts: list[str], letters: str, lookup: np.ndarray, width: int) -> np.ndarray:
    """A row for each text with 1 at the runs it holds."""
    out = np.zeros((len(texts), width + 1), np.float32)
    for row, text in zip(out, texts):
        for codes in _runs(text, letters):
            row[lookup[codes]] = 1
    return out[:, :width]


def _lookup(runs: np.ndarray, letters: str) -> np.ndarray:
    base = len(letters) + 2
    out = np.full(base + base ** 2 + base ** 3, len(runs), np.int32)
    out[runs] = np.arange(len(runs))
    return out


def training_sample(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """About ``per_language`` texts (text, lang) of each language, chosen by a hash of the text.

    A language's share comes from its number of different texts, so no language is
    gathered in one task and one with many copies is sampled like any other.
    """
    usable = labelled.where("text is not null and lang is not null")
    texts = usable.groupBy("lang", F.xxhash64("text").alias("text")).count()
    shares = (texts.groupBy("lang").agg(F.sum("count").alias("rows"), F.count("*").alias("texts"))
              .orderBy(F.desc("rows"), "lang").limit(MAX_LANGUAGES)
              .select("lang", (F.lit(float(per_language)) / F.col("texts")).alias("share")))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return usable.join(F.broadcast(shares), "lang").where(draw < F.col("share")).select("text", "lang").distinct()


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE,
        landmarks: int = LANDMARKS_PER_LANGUAGE) -> Model | None:
    """Learns from ``labelled`` (text, lang); None if it has no usable row.

    At most ``2 * per_language`` texts of each of the MAX_LANGUAGES most frequent
    languages are read by the model, ``landmarks`` of them as landmarks.
    """
    sample = training_sample(labelled, per_language)
    rows = sample.limit(2 * per_language * MAX_LANGUAGES).toLocalIterator()
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row.lang, []).append(row.text)
    if not texts:
        return None
    languages = sorted(texts)
    pairs = [(text, k) for k, lang in enumerate(languages) for text in sorted(texts[lang])[:2 * per_language]]
    counts: dict[str, int] = {}
    for text, _ in pairs:
        for letter in set(text.lower()):
            if letter.isalpha():
                counts[letter] = counts.get(letter, 0) + 1
    letters = "".join(sorted(sorted(counts, key=lambda c: (-counts[c], c))[:MAX_LETTERS]))
    marks, seen = [], dict.fromkeys(range(len(languages)), 0)
    for text, k in pairs:
        if seen[k] < landmarks:
            seen[k] += 1
            marks.append(text)
    runs = np.unique(np.concatenate([np.unique(c) for text in marks for c in _runs(text, letters)] or [[0]]))
    lookup = _lookup(runs, letters)
    landmark = _unit(_presence(marks, letters, lookup, len(runs)))
    gram = (landmark @ landmark.T).astype(np.float64)
    values, vectors = np.linalg.eigh(gram)
    good = values > 1e-6 * values[-1] if len(values) else values > 0
    root = vectors[:, good] / np.sqrt(values[good])
    features = np.concatenate([
        _unit(_presence([t for t, _ in pairs[i:i + 256]], letters, lookup, len(runs))) @ landmark.T
        for i in range(0, len(pairs), 256)]) @ root
    targets = np.eye(len(languages))[[k for _, k in pairs]]
    balance = 1 / targets.sum(0)[[k for _, k in pairs]][:, None]
    total = balance.sum()
    centre, offsets = (features * balance).sum(0) / total, (targets * balance).sum(0) / total
    moved = features - centre
    solved = np.linalg.solve(moved.T @ (moved * balance) + RIDGE / len(pairs) * total * np.eye(moved.shape[1]),
                             moved.T @ ((targets - offsets) * balance))
    weights = landmark.T @ (root @ solved).astype(np.float32)
    return Model(languages, letters, runs, weights.astype(np.float32), offsets - centre @ solved)


def _unit(presence: np.ndarray) -> np.ndarray:
    return presence / np.sqrt(np.maximum(presence.sum(1, keepdims=True), 1))


def predict(texts: DataFrame, model: Model | None, keep: list[str] | None = None) -> DataFrame:
    """Adds lang_pred and score (0 to 1) to the columns ``keep`` of ``texts`` (all, unless given).

    ``texts`` has the column text; columns named lang_pred or score are replaced.

    The whole text counts, whatever its length. A text that is null or has no
    letter is ``und`` with score 0, and so is every text if there is no model. A
    text whose runs are all unknown takes the language with the largest offset.
    """
    kept = texts.select(*(keep or texts.columns)).drop("lang_pred", "score")
    if model is None:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    names = kept.columns
    return map_batches(texts.select(*names, *({"text"} - set(names))), lambda batches: _predict(batches, model, names),
                       f"{columns_of(kept)}, lang_pred string, score double")


def _predict(batches: Iterator[pa.RecordBatch], model: Model, keep: list[str]) -> Iterator[pa.RecordBatch]:
    lookup = _lookup(model.runs, model.letters)
    codes = _letter_codes(model.letters)
    for wide in slices(batches):
        for at in range(0, wide.num_rows, 256):
            batch = wide.slice(at, 256)
            texts = [t or "" for t in batch.column("text").to_pylist()]
            values = _unit(_presence(texts, model.letters, lookup, len(model.runs))) @ model.weights + model.offsets
            best = values.argmax(1)
            found = [any(codes[np.frombuffer(t[i:i + PIECE].encode("utf-32-le", "replace"), np.uint32)].any()
                         for i in range(0, len(t), PIECE)) for t in texts]
            names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, found)]
            scores = np.where(found, np.clip(values[np.arange(len(best)), best], 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keep), pa.array(names, pa.string()), pa.array(scores)],
                [*keep, "lang_pred", "score"])
