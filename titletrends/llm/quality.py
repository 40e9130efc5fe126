"""Quality rules: statistics of whole texts and a decision list learned from labels.

Sequential covering learns the list: it grows a conjunction of thresholds that
picks out low-quality documents, prunes it on held-back rows, keeps it if it is
precise there, takes away what it covers and starts again (Fuernkranz and
Widmer, "Incremental Reduced Error Pruning", ICML 1994). The list is applied as
one Spark conditional expression, which a reader can check.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titletrends.llm.tasks import columns_of, map_batches
from titletrends.llm.words import hash_words, shingles, slices

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
WINDOW = 5
SAMPLE_ROWS = 20_000
MIN_PRECISION = 0.95
MIN_COVER = 5

#: Ratios that the rules compare with thresholds; none depends on a text's length alone.
FEATURES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}


class Condition(NamedTuple):
    """``feature`` is at least (``above``) or at most ``threshold``."""

    feature: str
    above: bool
    threshold: float


def text_counts(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds the COUNTS of every whole text to the columns ``keep`` (all, unless given).

    A null text counts as empty; columns with the names of COUNTS are replaced.

    Words are runs of characters other than ASCII white space. word_chars counts
    their characters, n_symbols those of SYMBOLS, n_dup_lines the lines with a word
    that equal an earlier line, n_repeat_words the words inside five-word windows
    that the text holds twice or more.
    """
    kept = documents.select(*(keep or documents.columns)).drop(*COUNTS)
    names, schema = kept.columns, ", ".join([columns_of(kept), *(f"{name} long" for name in COUNTS)])
    return map_batches(documents.select(*names, *({"text"} - set(names))), lambda batches: _count(batches, names), schema)


def _count(batches: Iterator[pa.RecordBatch], keep: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = hash_words(batch.column("text"), fold_case=False)
        rows = []
        for text, a, b in zip(batch.column("text").to_pylist(), found.first[:-1], found.first[1:]):
            text = text or ""
            rows.append((b - a, len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
                         _duplicate_lines(text), _repeated_words(found.hashes[a:b])))
        columns = np.array(rows, np.int64).reshape(-1, len(COUNTS)).T
        yield pa.RecordBatch.from_arrays([*map(batch.column, keep), *map(pa.array, columns)], [*keep, *COUNTS])


def _duplicate_lines(text: str) -> int:
    lines = text.split("\n")
    if len(lines) == len(set(lines)):
        return 0
    lines = [line for line in lines if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def _repeated_words(hashes: np.ndarray) -> int:
    if len(hashes) <= WINDOW:
        return 0
    windows = shingles(hashes, WINDOW)
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return 0
    edge = np.zeros(len(hashes) + 1, np.int64)
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    edge[:len(windows)] += repeated
    edge[WINDOW:len(windows) + WINDOW] -= repeated
    return int((np.cumsum(edge) > 0).sum())


def learn_rules(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[list[Condition]]:
    """Learns when a document is of low quality from ``labels`` (doc_id, quality 0 or 1).

    At most ``sample_rows`` labelled documents are used, chosen by a hash of their
    doc_id. A doc_id labelled both ways counts as good. Without labels of both
    kinds the list is empty.
    """
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.max("quality").alias("quality")))
    total = known.count()
    share = sample_rows / max(total, 1)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = known.where(draw < share).limit(sample_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = (text_counts(texts, ["doc_id", "quality"]).select("quality", F.xxhash64("doc_id").alias("draw"),
                                      *(F.expr(e).alias(n) for n, e in FEATURES.items()))
            .limit(2 * sample_rows).toPandas())
    return cover(rows[list(FEATURES)].to_numpy(float), rows["quality"].to_numpy() == 0,
                 rows["draw"].to_numpy() % 3 == 0)


def cover(values: np.ndarray, bad: np.ndarray, held: np.ndarray) -> list[list[Condition]]:
    """Sequential covering of the ``bad`` rows; rules are pruned and judged on the ``held`` ones."""
    names, rules = list(FEATURES), []
    left = np.ones(len(bad), bool)
    while (bad & left & ~held).sum() >= MIN_COVER:
        rule: list[tuple[int, bool, float]] = []
        inside = left & ~held
        while (inside & ~bad).any():
            best = _best_condition(values[inside], bad[inside])
            if best is None:
                break
            rule.append(best)
            inside &= _holds(values, best)
        judged = left & held
        rated = [(_worth(judged & _all_hold(values, rule[:n]), bad), -n) for n in range(1, len(rule) + 1)]
        if not rated:
            break
        worth, size = max(rated)
        rule = rule[:-size]
        hit = left & _all_hold(values, rule)
        test = hit & held
        if test.sum() < MIN_COVER or (test & bad).sum() < MIN_PRECISION * test.sum():
            break
        rules.append([Condition(names[f], above, threshold) for f, above, threshold in rule])
        left &= ~hit
    return rules


def _holds(values: np.ndarray, condition: tuple[int, bool, float]) -> np.ndarray:
    feature, above, threshold = condition
    return values[:, feature] >= threshold if above else values[:, feature] <= threshold


def _all_hold(values: np.ndarray, rule: list) -> np.ndarray:
    return np.logical_and.reduce([_holds(values, c) for c in rule])


def _worth(covered: np.ndarray, bad: np.ndarray) -> float:
    good, wrong = (covered & bad).sum(), (covered & ~bad).sum()
    return (good - wrong) / max(good + wrong, 1)


def _best_condition(values: np.ndarray, bad: np.ndarray) -> tuple[int, bool, float] | None:
    """The threshold with the largest information gain for the covered bad rows (FOIL's measure)."""
    before, best, gain = np.log2(bad.mean()) if bad.any() else 0.0, None, 1e-9
    for feature in range(values.shape[1]):
        order = np.argsort(values[:, feature], kind="stable")
        column, hits = values[order, feature], np.cumsum(bad[order])
        cuts = np.flatnonzero(column[1:] > column[:-1])
        middle = (column[cuts] + column[cuts + 1]) / 2
        for above in (True, False):
            p = hits[-1] - hits[cuts] if above else hits[cuts]
            n = len(bad) - cuts - 1 if above else cuts + 1
            gains = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - before), 0)
            if len(gains) and gains.max() > gain:
                gain = gains.max()
                best = (feature, above, float(middle[gains.argmax()]))
    return best


def rule_verdict(rules: list[list[Condition]]) -> Column:
    """The learned list as one conditional: the number of the first rule that rejects a row, from 1, else null."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        test = F.lit(True)
        for feature, above, threshold in rule:
            value = F.expr(FEATURES[feature])
            test = test & (value >= threshold if above else value <= threshold)
        verdict = F.when(test, F.lit(number)).otherwise(verdict)
    return verdict


def judge(counted: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Adds base_failed, rule (the learned rule that rejects, else null) and kept to rows with COUNTS.

    A text with under ten words, or with over a fifth of its words in repeated
    windows, fails whatever the learned rules say.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (counted.withColumns({"base_failed": failed, "rule": rule_verdict(rules)})
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
