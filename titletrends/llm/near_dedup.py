"""Near-duplicate documents by circulant MinHash.

Two permutations make a whole signature: the first spreads a document's
shingles over the 32-bit ring, the second is shifted round the ring by one more
step for every coordinate (Li and Li, "C-MinHash", ICML 2022). Equal bands of
the signature propose pairs, and full shingle sets confirm them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from titletrends.llm.tasks import map_batches
from titletrends.llm.words import hash_words, mix, shingles, slices
from titletrends.operators.components import components
from titletrends.session import discard, materialize

BAND_ROWS = 5
MISS_RATE = 5e-4
STEP = 0x9E3779B1


def band_count(percent: int) -> int:
    """Bands needed to miss a pair at the threshold with a probability of MISS_RATE at most."""
    return math.ceil(math.log(MISS_RATE) / math.log(1 - (percent / 100) ** BAND_ROWS))


def signatures(sets: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash values, one row for each non-empty run of shingles in ``sets``."""
    ring = (mix(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first), size), np.uint32)
    for k in range(size):
        x = ring + np.uint32(k * STEP & 0xFFFFFFFF)
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        out[:, k] = np.minimum.reduceat(x, first)
    return out


def _sign(batches: Iterator[pa.RecordBatch], words: int, bands: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = hash_words(batch.column("text"))
        sets = [np.unique(shingles(found.hashes[a:b], words))
                for a, b in zip(found.first[:-1], found.first[1:])]
        counts = np.array([len(s) for s in sets])
        full = np.flatnonzero(counts)
        keys: list = [None] * len(sets)
        if len(full):
            starts = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
            rows = signatures(np.concatenate([sets[i] for i in full]), starts, bands * BAND_ROWS)
            band = np.tile(np.arange(bands, dtype=np.uint64), (len(full), 1))
            for r in range(BAND_ROWS):
                band = mix(band + rows[:, r::BAND_ROWS])
            for i, key in zip(full, band.view(np.int64)):
                keys[i] = key
        prints = np.frombuffer(b"".join(hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                                        for s in sets), np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(prints[::2]),
             pa.array(prints[1::2]), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "print_a", "print_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = hash_words(batch.column("text"))
        sets = [np.unique(shingles(found.hashes[a:b], words)).view(np.int64)
                for a, b in zip(found.first[:-1], found.first[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``documents`` has doc_id (long) and text; other columns are ignored. Words are
    compared with A-Z lower-cased. A text shorter than a shingle is one shingle;
    a null text or one without words links with nothing. Rows that share a doc_id
    count as one document. Returns one row for each input row: doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links) and kept (doc_id is
    component_id); a null doc_id is its own component.

    Documents with equal sets are folded before pairs are sought, and a bucket never
    lists all its pairs. Its most central member is compared with every other one; where
    a bucket is then not a single component, its members are compared if they share a
    rare shingle. So a bucket may hold any share of the rows, and no link is lost in it.
    """
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bands = band_count(percent)
    signed = materialize(map_batches(
        source, lambda batches: _sign(batches, shingle_words, bands),
        "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"), "signatures")
    copies = signed.where("doc_id is not null and n_shingles > 0")
    # Equal sets have equal bands, so only one signature of each class goes into the buckets.
    classes = materialize(copies.groupBy("print_a", "print_b").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes")
    members = classes.select(F.explode("bands").alias("bucket"), "node", "n_shingles")
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    open_members = materialize(members.join(shared, "bucket").select("bucket", "node", "n_shingles", "size"), "buckets")
    wanted = open_members.select(F.col("node").alias("doc_id")).distinct()
    sets = materialize(map_batches(
        source.join(wanted, "doc_id", "left_semi").distinct(),
        lambda batches: _sets(batches, shingle_words), "node long, shingles array<long>"), "sets")
    folded = classes.select("print_a", "print_b", "node")
    roots = _confirmed_components(open_members, sets, percent)
    discard(open_members, sets)
    # Copies reach their class's node, and the node its component's root; a doc_id with
    # several texts ties their classes together.
    placed = (copies.select("doc_id", "print_a", "print_b").distinct().join(folded, ["print_a", "print_b"])
              .select("doc_id", "node"))
    several = placed.groupBy("doc_id").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo != hi")
    if not several.isEmpty():
        ties = placed.join(several.select("doc_id"), "doc_id").select(
            F.col("doc_id").alias("a"), F.col("node").alias("b"))
        roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(ties))
    named = folded.join(roots, "node", "left").select(
        "print_a", "print_b", F.coalesce("root", "node").alias("component"))
    alone = F.col("n_shingles") == 0
    component = F.when(alone, F.col("doc_id")).otherwise(F.coalesce("component", "doc_id"))
    return (signed.drop("bands").join(named, ["print_a", "print_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (leader, node) pairs whose full sets are similar enough, as links (a, b)."""
    common = F.size(F.array_intersect("shingles", "others"))
    union = F.size("shingles") + F.size("others") - common
    return (pairs.join(sets, "node")
            .join(sets.select(F.col("node").alias("leader"), F.col("shingles").alias("others")), "leader")
            .where(100 * common >= percent * union)
            .select(F.col("leader").alias("a"), F.col("node").alias("b")))


def _confirmed_components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, root) of the links between bucket members that the full sets confirm."""
    # The text that others were made from shares more buckets than any of them, so it leads.
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    first = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("weight"), "node"))
    leaders = (members.join(weights, "node").withColumn("place", first).where("place = 1")
               .select("bucket", F.col("node").alias("leader"), F.col("n_shingles").alias("others")))
    smaller, larger = F.least("others", "n_shingles"), F.greatest("others", "n_shingles")
    led = (members.join(leaders, "bucket").where((F.col("leader") != F.col("node")) & (100 * smaller >= percent * larger))
           .select("leader", "node").distinct())
    roots = components(_confirm(led, sets, percent))
    named = members.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    mixed = (named.groupBy("bucket").agg(F.min("root").alias("lo"), F.max("root").alias("hi"))
             .where("lo != hi").select("bucket"))
    rest = materialize(named.join(mixed, "bucket").select("node", "root").distinct(), "rest")
    more = _confirm(_rare_pairs(rest, sets, percent), sets, percent)
    found = components(roots.select(F.col("root").alias("a"), F.col("node").alias("b")).union(more))
    discard(rest)
    return found


def _held(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The shingles of ``nodes`` (node, root), one a row."""
    # Hashed in a step before the explode, so once for each text and not for each shingle.
    texts = sets.join(nodes, "node").withColumn("text", F.xxhash64("shingles"))
    return materialize(texts.select("node", "root", "text", F.size("shingles").alias("size"),
                                    F.explode("shingles").alias("shingle")), "held")


def _rare(held: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each text that others have, too, with how many of its shingles are ``left`` from there on.

    With n shingles, those are among the n - ceil(n * percent / 100) + 1 rarest. Shingles of
    no other text are the rarest, so they are counted and need not be sorted.
    """
    common = held.groupBy("shingle").count().where("count > 1")
    text = Window.partitionBy("node", "text")  # a doc_id can have several texts; each is ranked by itself
    place = (F.col("size") - F.count("*").over(text)
             + F.row_number().over(text.orderBy("count", "shingle")))
    return materialize(held.join(common, "shingle").withColumn("place", place)
                       .where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1)
                       .select("node", "root", "size", "shingle", (F.col("size") - F.col("place") + 1).alias("left")), "rare")


def _rare_pairs(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``nodes`` (node, root) in different components that can still be similar enough.

    Two such sets share one of the rarest shingles of each (Chaudhuri, Ganti and Kaushik,
    ICDE 2006). So documents that only share a common passage never meet. All shared
    shingles lie from the first shared one on, so a pair whose sets have too few left there
    is not proposed either (Xiao and others, "PPJoin", WWW 2008).
    """
    held = _held(nodes, sets)
    rare = _rare(held, percent)
    discard(held)
    # Of two sets the smaller one needs the larger part of itself to be shared.
    smaller = rare.where((100 + percent) * F.col("left") >= 2 * percent * F.col("size")).select(
        "shingle", F.col("node").alias("leader"), F.col("root").alias("led"), F.col("size").alias("others"),
        F.col("left").alias("others_left"))
    return (rare.join(smaller, "shingle")
            .where((F.struct("others", "leader") < F.struct("size", "node")) & (F.col("led") != F.col("root"))
                   & (100 * F.col("others") >= percent * F.col("size"))
                   & ((100 + percent) * F.least("left", "others_left") >= percent * (F.col("size") + F.col("others"))))
            .select("leader", "node").distinct())
