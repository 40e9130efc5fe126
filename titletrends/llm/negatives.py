"""Hard negatives: for an anchor, vectors of other labels that score almost like its positives.

Scores are inner products. The anchors of a block form a spanning tree of short edges. A
candidate's score at an anchor differs from that at the parent by the edge's length
times the candidate's norm at most, so only candidates that may fall into the wanted
window are scored again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from titletrends.llm.tasks import package_on_executors
from titletrends.session import materialize

ANCHORS = 1024
CANDIDATES = 16_384
CHUNK = 2048
#: Components beyond this count as this, which keeps scores exact in double precision.
LIMIT = 1 << 21


def spanning_tree(anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """Prim's algorithm: (anchor, parent, distance), parents first; the first anchor has parent -1."""
    squares = (anchors ** 2).sum(1)
    near, parent = np.full(len(anchors), np.inf), np.full(len(anchors), -1)
    near[0], tree = 0, []
    for _ in range(len(anchors)):
        at = int(near.argmin())
        tree.append((at, int(parent[at]), float(near[at]) ** 0.5))
        apart = np.maximum(squares + squares[at] - 2 * anchors @ anchors[at], 0)
        closer = apart < near
        closer[[a for a, _, _ in tree]] = False
        near[closer], parent[closer] = apart[closer], at
        near[at] = np.inf
    return tree


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, the shorter ones filled up with zeros."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(sizes), sizes.max(initial=1)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _best(table: pa.Table, most: int, same_label: bool) -> pa.Table:
    """The ``most`` best candidates of a block in each window of each anchor of a block."""
    is_anchor = table.column("is_anchor").combine_chunks().to_numpy(zero_copy_only=False)
    ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
    vectors = _matrix(table.column("vector"))
    mine, theirs = np.flatnonzero(is_anchor), np.flatnonzero(~is_anchor)
    windows = table.column("windows").take(pa.array(mine)).to_pylist()
    found = {}
    if len(mine) and len(theirs):
        anchors, tree = vectors[mine], spanning_tree(vectors[mine])
        for at in range(0, len(theirs), CHUNK):
            block = theirs[at:at + CHUNK]
            points = vectors[block]
            norms = np.linalg.norm(points, axis=1)
            low, high = np.empty((len(mine), len(block))), np.empty((len(mine), len(block)))
            for a, parent, edge in tree:
                if parent < 0:
                    low[a] = high[a] = points @ anchors[a]
                else:
                    slack = edge * norms * (1 + 1e-9) + 1e-3
                    low[a], high[a] = low[parent] - slack, high[parent] + slack
                wanted = [(w["key"], max(w["low"], found[a, w["key"]][0][-1] if len(found.get((a, w["key"]), [[]])[0]) == most
                                         else w["low"]), w["high"]) for w in windows[a]]
                if not wanted:
                    continue
                fits = (labels[block] == labels[mine[a]]) == same_label
                fits &= (ids[block] != ids[mine[a]]) & (high[a] >= min(w[1] for w in wanted)) & (
                    low[a] <= max(w[2] for w in wanted))
                near = np.flatnonzero(fits)
                exact = points[near] @ anchors[a]
                low[a, near] = high[a, near] = exact
                for key, least, top in wanted:
                    inside = (exact >= least) & (exact <= top)
                    if inside.any():
                        scores, names = found.get((a, key), (np.zeros(0), np.zeros(0, np.int64)))
                        scores = np.append(scores, exact[inside])
                        names = np.append(names, ids[block[near[inside]]])
                        first = np.lexsort((names, -scores))[:most]
                        found[a, key] = scores[first], names[first]
    rows = [(ids[mine[a]], key, name, int(score)) for (a, key), best in found.items() for score, name in zip(*best)]
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 4)],
                    ["anchor_id", "key", "vec_id", "score"])


def _search(anchors: DataFrame, vectors: DataFrame, sizes: tuple[int, int], most: int, same_label: bool) -> DataFrame:
    """The best ``most`` vectors for each anchor and window, ranked.

    Every block of anchors meets every block of vectors; a task holds one of each.
    """
    n_anchors, n_vectors = (max(-(-n // size), 1) for n, size in zip(sizes, (ANCHORS, CANDIDATES)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["vec_id", "label", "vector", "windows"]
    both = anchors.select(*columns, F.lit(True).alias("is_anchor"), block(n_anchors).alias("anchors"),
                          every(n_vectors).alias("candidates")).unionByName(
        vectors.select(*columns[:3], F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"),
                       F.lit(False).alias("is_anchor"), every(n_anchors).alias("anchors"),
                       block(n_vectors).alias("candidates")))
    found = both.groupBy("anchors", "candidates").applyInArrow(
        lambda table: _best(table, most, same_label), "anchor_id long, key long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def _window(key, low, high):
    return F.struct(key.cast("long").alias("key"), low.cast("double").alias("low"), high.cast("double").alias("high"))


def hard_negatives(vectors: DataFrame, is_anchor: str, scale: int = 256, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its positives, the best negatives that score clearly below the positive.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is an SQL condition on them.
    Components are multiplied by ``scale`` and rounded down, so that scores are whole
    numbers. An anchor's positives are the best other rows of its label, its negatives the
    best rows of other labels whose score lies within ``percent`` of the positive's. Higher
    scores come first, then smaller ids. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows with a null id, label or vector, or a null or non-finite component, take no part.
    Shorter vectors count as filled up with zeros. Rows that repeat a vec_id are candidates
    each, but one anchor and one positive, and never their own positive.
    """
    spark = vectors.sparkSession
    package_on_executors(spark)
    usable = """vec_id is not null and label is not null and coalesce(
        forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')), false)"""
    whole = f"transform(embedding, x -> double(floor(least(greatest(double(x) * {scale}, -{LIMIT}), {LIMIT}))))"
    rows = materialize(vectors.where(usable).select(
        F.col("vec_id").cast("long"), F.xxhash64("label").alias("label"),
        F.expr(whole).alias("vector"), F.coalesce(F.expr(is_anchor), F.lit(False)).alias("chosen")), "vectors")
    anchors = rows.where("chosen").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "vec_id", "row.*")
    sizes = rows.agg(F.count_if("chosen"), F.count("*")).first()
    anywhere = F.array(_window(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    best = materialize(_search(anchors.withColumn("windows", anywhere), rows, sizes, positives, True)
                       .groupBy("anchor_id", "vec_id").agg(F.max("score").alias("score")), "positives")
    least, top = F.ceil(F.col("score") * percent[0] / 100), F.floor(F.col("score") * percent[1] / 100)
    # At most ``positives`` windows for each anchor.
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(_window(F.col("vec_id"), least, top)).alias("windows"))
    found = _search(anchors.join(windows, "vec_id"), rows, sizes, negatives, False)
    known = best.select("anchor_id", F.col("vec_id").alias("key"), F.col("score").alias("positive_score"))
    return found.join(known, ["anchor_id", "key"]).select(
        "anchor_id", F.col("key").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
