"""Operators on document texts against plain models, on small rows that hold odd cases.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from titletrends.llm import key_filter, language_id, licenses, near_dedup, packing, pieces, quality, words
from titletrends.session import materialize

SCHEMA = "doc_id long, text string, n_words string, score string, row string"
LOWER = {i: i + 32 for i in range(65, 91)}


def prose(seed: int, size: int, vocabulary: int = 5000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(size))


ODD_TEXTS = [None, "", " \n\t ", "one", "One", "é\u00a0ß", "x" * 5000, "12 34", "a b c d e f g h i j k\n" * 40,
             "\n lead  two  spaces ", "▁ literal", "<|endoftext|> don't 'S"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "clash", "clash", "clash") for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, "one", None, None, None), (None, "no id", None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_word_hashes_follow_documents_and_blocks(monkeypatch):
    monkeypatch.setattr(words, "BLOCK_BYTES", 64)
    texts = ["Ab cd", None, "", "ab", " cd\nAB ", "x" * 300 + " ab", "cd"]
    found = words.hash_words(pa.array(texts))
    names = [w for t in texts for w in (t or "").lower().split()]
    assert np.diff(found.first).tolist() == [len((t or "").split()) for t in texts]
    codes = dict(zip(names, found.hashes.tolist()))
    assert [codes[n] for n in names] == found.hashes.tolist() and len(set(codes.values())) == len(codes)


def shingle_groups(rows, size, percent):
    """All pairs compared on their full shingle sets; rows that share a doc_id are one document."""
    sets = []
    for doc, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set())
    root = list(range(len(rows)))

    def top(i):
        return i if root[i] == i else top(root[i])
    for i, a in enumerate(sets):
        for j in range(i):
            linked = a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j])
            if rows[i][0] is not None and rows[j][0] is not None and (linked or rows[i][0] == rows[j][0]):
                root[top(i)] = top(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least.setdefault(top(i), []).append(doc)
    return sorted(((doc, len(s), min(least[top(i)], key=lambda d: (d is None, d)))
                   for i, ((doc, _), s) in enumerate(zip(rows, sets))), key=str)


def test_near_duplicates_match_all_pairs(spark, odd, empty):
    base = prose(1, 200).split()
    rows = [(r.doc_id, r.text) for r in odd.collect()]
    for i in range(40):  # one group of changed copies, some of them similar to few others only
        copy = list(base)
        for place in random.Random(i).sample(range(200), i % 9):
            copy[place] = f"new{i}"
        rows.append((100 + i, " ".join(copy)))
    rows += [(200 + i, " ".join(base[:90]) + " " + prose(50 + i, 60)) for i in range(20)]  # a common passage
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for size, percent in ((3, 85), (5, 80)):
        found = near_dedup.near_duplicates(documents, size, percent).collect()
        assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == shingle_groups(rows, size, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_rare_shingles_propose_every_similar_pair(spark):
    draw = random.Random(5)
    bases = [draw.sample(range(400), draw.randrange(1, 40)) for _ in range(12)]
    held = [sorted({*draw.sample(b, draw.randrange(int(0.8 * len(b)), len(b)) + 1), *draw.sample(range(400), draw.randrange(4))})
            for b in bases for _ in range(8)]
    sets = spark.createDataFrame(list(enumerate(held)), "node long, shingles array<long>")
    nodes = sets.select("node", F.col("node").alias("root"))
    for percent in (80, 85, 100):
        found = {frozenset(r) for r in near_dedup._rare_pairs(nodes, sets, percent).collect()}
        similar = {frozenset((i, j)) for i, a in enumerate(held) for j, b in enumerate(held[:i])
                   if 100 * len({*a} & {*b}) >= percent * len({*a} | {*b})}
        assert similar and similar <= found


def test_rows_are_split_by_keys_without_loss(spark):
    rows = spark.range(20000).selectExpr("if(id % 100 = 7, null, cast(id as int)) as doc_id", "id as map", "'x' as bits")
    keys = spark.range(0, 40000, 20).selectExpr("id as doc_id")
    possible, others = key_filter.split_by_keys(rows, keys)
    assert possible.schema == others.schema == rows.schema
    assert others.where("doc_id % 20 = 0").isEmpty() and possible.count() < 4000
    assert sorted(r.map for r in possible.union(others).collect()) == list(range(20000))
    assert key_filter.split_by_keys(rows, keys.limit(0))[0].isEmpty()


def test_quality_counts_and_rules(spark, odd, empty):
    rows = quality.text_counts(odd, ["doc_id", "text"]).collect()
    assert len(rows) == odd.count()
    for row in rows:
        text = row.text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert tuple(row)[2:] == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
                                  len(lines) - len(set(lines)), len(repeated))
    documents = spark.createDataFrame(
        [(i, prose(i, 50) if i % 3 else prose(i, 50).replace(" ", " #$ ")) for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    rules = quality.learn_rules(documents, labels)
    wrong = (quality.judge(quality.text_counts(documents, ["doc_id"]), rules)
             .where(F.col("kept") != (F.col("doc_id") % 3 > 0)).count())
    assert rules and wrong == 0
    assert quality.learn_rules(documents, labels.limit(0)) == []
    assert quality.judge(quality.text_counts(empty), []).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, odd, empty):
    sounds = {"aa": "kato mira solu tena", "bb": "xyrk wolf qurt zzub", "cc": "ñandú çelik été über"}
    rows = [(lang, " ".join(random.Random(i).choices(said.split(), k=12)))
            for lang, said in sounds.items() for i in range(60)]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    model = language_id.fit(labelled)
    unseen = [("aa", "TENA tena solu"), ("bb", "wolf\nxyrk"), ("cc", "été çelik"), ("und", None), ("und", "12 !")]
    found = language_id.predict(spark.createDataFrame(unseen, "lang string, text string"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    assert language_id.predict(odd, model).count() == odd.count()
    assert language_id.fit(labelled.limit(0)) is None
    assert {r.lang_pred for r in language_id.predict(odd, None).collect()} == {"und"}
    assert language_id.predict(empty, model).count() == 0


def test_language_of_many_copies_is_sampled(spark):
    texts = spark.createDataFrame([("aa", prose(i, 12)) for i in range(20)], "lang string, text string")
    labelled = texts.crossJoin(spark.range(1000)).select("lang", "text")
    assert language_id.training_sample(labelled).count() == 20


def test_license_notices(spark, odd, empty):
    texts = ["The MIT  License. MIT-license; mit\nlicense", "SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND BSD-3-Clause",
             "GNU General Public License", "submit license", None]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].labels) == (3, 1, 5, "mit")
    assert rows[1].labels == "bsd,gpl,mit" and rows[1].permissive
    assert (rows[2].base_labels, rows[2].permissive) == ("gpl", False)
    assert rows[3].n_base == 0 and rows[3].first_word is None and rows[4].n_words == 0
    assert licenses.scan_licenses(odd).count() == odd.count() and licenses.scan_licenses(empty).count() == 0


@pytest.mark.parametrize("expression, permissive", [
    ("MIT", True), ("GPL-2.0-only WITH Classpath-exception-2.0", True), ("MIT AND GPL-3.0-only", False),
    ("GPL-3.0-only OR MIT AND ISC", True), ("(GPL-3.0-only OR MIT) AND LGPL-2.1-only", False),
    ("MIT OR", None), ("(MIT", None), ("MIT)", None), ("", None), ("MIT GPL", None)])
def test_license_expressions(expression, permissive):
    terms = licenses.evaluate(expression)
    assert (terms and terms.permissive) == permissive


@pytest.mark.parametrize("text, labels", [
    ("/* SPDX-License-Identifier: MIT */ int main", "mit"),
    ("SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND ISC -- and more (text", "gpl,isc,mit"),
    ("# SPDX-License-Identifier: MIT and this file # SPDX-License-Identifier: Zlib import os", "mit,zlib"),
    ("SPDX-License-Identifier: MIT OR (ISC int main", "mit"), ("SPDX-License-Identifier: ) MIT", "")])
def test_text_may_follow_an_identifier_tag(text, labels):
    assert licenses._scan_text(text, licenses._automaton())[5] == labels


def test_packing_keeps_every_token(spark, odd, empty):
    from tokenizers import Tokenizer
    definition = open(os.path.join(tokenizer_dir(), "word_bpe_49k.json"), encoding="utf-8").read()
    tokenizer = Tokenizer.from_str(definition)
    documents = odd.select("doc_id", "text").where("doc_id is not null").dropDuplicates(["doc_id"]).union(
        spark.createDataFrame([(50 + i, prose(i, 900).replace("7 ", ". ")) for i in range(30)], "doc_id long, text string"))
    rows = packing.pack(documents, definition).collect()
    for doc_id, text in documents.collect():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        at = 0
        for piece in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids) // 4)
            assert piece.ids_crc32 == zlib.crc32(ids[4 * at:4 * (at + piece.length)])
            at += piece.length
        assert at == len(ids) // 4
    sequences = {}
    for row in sorted(rows, key=lambda r: r.offset):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= packing.WIDTH
    assert packing.pack(empty, definition).count() == 0


def test_cuts_cost_the_least():
    draw = random.Random(3)
    for _ in range(30):
        places = np.array(sorted({0, *draw.sample(range(1, 60), 20), 60}))
        costs = np.array([draw.randrange(6) for _ in places])
        price = lambda cuts: sum(16 - (b - a) + costs[list(places).index(b)] for a, b in zip(cuts, cuts[1:]))
        best = {0: 0}
        for b in places[1:]:
            best[b] = min((best[a] + 16 - (b - a) + costs[list(places).index(b)] for a in places
                           if a < b <= a + 16 and a in best), default=10 ** 6)
        if max(np.diff(places)) <= 16:
            assert price(packing.plan_cuts(places, costs, 16)) == best[60]


def test_pieces_round_trip_and_best_score(spark, odd, empty):
    model = pieces.load_pieces(os.path.join(tokenizer_dir(), "piece_bpe_32k.model"))
    encoded = pieces.encode_texts(odd, model)
    texts = sorted(r.text for r in pieces.decode_ids(encoded, model).collect())
    assert texts == sorted(r.text or "" for r in odd.collect())
    assert pieces.encode_texts(empty, model).count() == 0
    codec, scores = pieces.Codec(model), {t: s for t, s in zip(model.texts, model.scores) if t}
    for text in (" theater", " winnowing", " aaaa"):
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[a] + scores[text[a:end]] for a in range(end) if text[a:end] in scores))
        ids = np.frombuffer(codec.best_pieces(text), "<u4")
        assert sum(model.scores[i] for i in ids) == best[-1]


def test_words_in_use_outlast_a_full_store(monkeypatch):
    definition = open(os.path.join(tokenizer_dir(), "word_bpe_49k.json"), encoding="utf-8").read()
    encode = packing.Encoder(definition)
    monkeypatch.setattr(packing, "CACHED_WORDS", 3)
    made, split = [], encode.split
    encode.split = lambda run: made.append(run) or split(run)
    texts = ["often one two three", "often four, Five", "often six seven eight", "often \u00c9t\u00e9 nine's"]
    for text in texts:
        ids = encode.tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text) == np.array(ids, "<u4").tobytes()
    assert made.count("often") == 1
