"""Near-duplicate embeddings through a product-quantised inverted file.

A coarse codebook puts each vector into an inverted list, and a code for each
subspace keeps what the list's centre leaves over (Jegou, Douze and Schmid,
"Product Quantization for Nearest Neighbor Search", 2011). A search looks into
the nearest lists, and into farther ones for as long as they hold linked vectors. It rules
members out by distances from lookup tables, and computes the cosine in double precision
for the rest.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titletrends.llm.tasks import map_batches, package_on_executors
from titletrends.operators.components import components
from titletrends.session import materialize

SAMPLE = 20_000
LIST_SIZE = 256
MAX_LISTS = 4096
#: Lists that a search looks into first; each further round takes WIDER times as many.
PROBES = 16
WIDER = 4
SUBSPACES = 8
CODES = 64
BLOCK = 4096


class Index(NamedTuple):
    """Coarse centres, and a codebook of residuals for each subspace (subspace, code, value)."""

    centres: np.ndarray
    books: np.ndarray


def _means(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Lloyd's algorithm from evenly spaced rows; an empty cluster keeps its centre."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        order = np.argsort(nearest, kind="stable")
        used, first = np.unique(nearest[order], return_index=True)
        sizes = np.diff([*first, len(points)])
        centres[used] = np.add.reduceat(points[order], first) / sizes[:, None]
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)


def _unit(rows: list, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for line, row in zip(out, rows):
        line[:len(row)] = row
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def fit(sample: np.ndarray, lists: int) -> Index:
    """Learns an index from unit vectors (rows of ``sample``)."""
    centres = _means(sample, lists)
    rest = sample - centres[_nearest(sample, centres)]
    return Index(centres, np.stack([_means(part, CODES) if len(part) >= CODES else
                                    np.resize(part, (CODES, part.shape[1]))
                                    for part in np.split(rest, SUBSPACES, axis=1)]))


def _place(batches, index: Index, reach: float, start: int, stop: int):
    """A row for each list that a vector searches: its nearest ones from ``start`` to ``stop``, home first.

    Lists that can't hold a vector within ``reach`` are left out.
    """
    width = index.centres.shape[1]
    norms = (index.centres ** 2).sum(1)
    apart = np.sqrt(np.maximum(norms[:, None] + norms - 2 * index.centres @ index.centres.T, 0))
    for whole in batches:
        for at in range(0, whole.num_rows, 1024):
            batch = whole.slice(at, 1024)
            vectors = _unit(batch.column("embedding").to_pylist(), width)
            squares = norms - 2 * vectors @ index.centres.T
            home = squares.argmin(1)
            gaps = squares - squares[np.arange(len(home)), home][:, None]
            near = np.argsort(gaps, axis=1, kind="stable")[:, start:stop]
            query, place = np.nonzero(np.take_along_axis(gaps <= 2 * reach * apart[home], near, 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(near[query, place], pa.int32()), pa.array(place + start, pa.int32()),
                 *(batch.column(c).take(pa.array(query)) for c in ("row", "copies", "embedding"))],
                ["list", "nth", "row", "copies", "embedding"])


def _search(table: pa.Table, index: Index, cosine: float) -> pa.Table:
    """Links between one block of queries and one block of a list's members."""
    width = index.centres.shape[1]
    member = table.column("member").combine_chunks().to_numpy(zero_copy_only=False)
    rows = table.column("row").to_numpy()
    copies = table.column("copies").to_numpy()
    vectors = _unit(table.column("embedding").to_pylist(), width)
    members, queries = np.flatnonzero(member), np.flatnonzero(~member)
    n_links = np.zeros(len(rows), np.int64)
    label = np.arange(len(rows))
    if len(members) and len(queries):
        centre = index.centres[table.column("list")[0].as_py()]
        rest = np.split(vectors[members] - centre, SUBSPACES, axis=1)
        codes = [_nearest(part, book) for part, book in zip(rest, index.books)]
        decoded = np.hstack([book[code] for book, code in zip(index.books, codes)])
        slack = np.linalg.norm(vectors[members] - centre - decoded, axis=1) + np.sqrt(2 - 2 * cosine) + 1e-6
        # |query - decoded| <= slack, written as a bound on their inner product
        least = (1 + ((centre + decoded) ** 2).sum(1) - slack ** 2) / 2
        pairs = []
        for at in range(0, len(queries), 512):
            block = queries[at:at + 512]
            near = np.repeat((vectors[block] @ centre)[:, None], len(members), axis=1)
            for part, book, code in zip(np.split(vectors[block], SUBSPACES, axis=1), index.books, codes):
                near += (part @ book.T)[:, code]
            q, m = np.nonzero(near >= least)
            exact = np.einsum("ij,ij->i", vectors[block[q]], vectors[members[m]]) >= cosine
            q, m = block[q[exact]], members[m[exact]]
            other = rows[q] != rows[m]
            np.add.at(n_links, q[other], copies[m[other]])
            pairs.append((q, m))
        q, m = map(np.concatenate, zip(*pairs))
        while True:  # the smallest place that each row reaches over the block's links
            least_label = np.minimum(label[q], label[m])
            before = label.copy()
            np.minimum.at(label, q, least_label)
            np.minimum.at(label, m, least_label)
            if (label == before).all():
                break
    told = np.flatnonzero((n_links > 0) | (label != np.arange(len(label))))
    return pa.table({"row": rows[told], "nth": table.column("nth").to_numpy()[told], "n_links": n_links[told],
                     "root": rows[label[told]]})


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links vectors whose cosine is ``cosine`` or more, and groups them.

    ``vectors`` has vec_id and embedding (array of float or double); other columns
    are ignored. A vector that is null, zero, or holds a null or non-finite value
    links with nothing; a shorter vector counts as filled up with zeros. Returns one
    row for each input row: vec_id, n_links (other rows linked directly),
    component_id (smallest vec_id reachable, itself included) and kept (vec_id is
    component_id).

    Equal vectors are folded first, and a list's members and queries are dealt out in
    blocks of BLOCK rows, so no task holds a whole list. The codebooks are learned
    from SAMPLE vectors at most; every vector is indexed and searched for.
    """
    spark = vectors.sparkSession
    source = vectors.select("vec_id", "embedding")
    usable = F.expr("""coalesce(forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))
                                and exists(embedding, x -> x != 0), false)""")
    folded = materialize(source.where(usable).groupBy("embedding")
                         .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                         .withColumn("row", F.monotonically_increasing_id()), "vectors")
    size = folded.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    if not size.n:
        return source.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                             F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    draw = F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = [r.embedding for r in folded.where(draw < SAMPLE / size.n).limit(SAMPLE).select("embedding").collect()]
    sample = sample or [folded.select("embedding").first().embedding]
    width = -(-size.width // SUBSPACES) * SUBSPACES
    index = fit(_unit(sample, width), min(max(size.n // LIST_SIZE, 1), MAX_LISTS, max(len(sample) // 16, 1)))
    shared = spark.sparkContext.broadcast(index)
    reach = np.sqrt(2 - 2 * cosine) + 1e-6  # the farthest that linked vectors can lie apart
    kind = folded.schema["embedding"].dataType.simpleString()
    package_on_executors(spark)

    def lists_of(vectors: DataFrame, start: int, stop: int) -> DataFrame:
        return materialize(map_batches(vectors.select("row", "copies", "embedding"),
                                       lambda batches: _place(batches, shared.value, reach, start, stop),
                                       f"list int, nth int, row long, copies long, embedding {kind}"), "placed")

    # One row for each list, MAX_LISTS at most.
    blocks = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    mine = lambda blocks: F.pmod(F.xxhash64("row"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    columns = ["list", "nth", "row", "copies", "embedding"]
    found, start, stop, searching, members = None, 0, PROBES, folded, None
    while start < len(index.centres):
        asked = lists_of(searching, start, stop)
        members = members or asked.where("nth = 0")
        both = F.broadcast(blocks(members, "m").join(blocks(asked, "q"), "list"))
        asked, held = asked.join(both, "list"), members.join(both, "list")
        new = materialize(
            asked.select(*columns, F.lit(False).alias("member"), mine("q").alias("query_block"), every("m").alias("member_block"))
            .union(held.select(*columns, F.lit(True).alias("member"), every("q").alias("query_block"),
                               mine("m").alias("member_block")))
            .groupBy("list", "query_block", "member_block").applyInArrow(
                lambda table: _search(table, shared.value, cosine), "row long, nth int, n_links long, root long"), "links")
        found = new if found is None else found.union(new)
        # Where the farthest lists still gave a link, farther ones may.
        further = new.where((F.col("n_links") > 0) & (F.col("nth") >= start + (stop - start) * 3 // 4)).select("row").distinct()
        if further.isEmpty():
            break
        searching = materialize(folded.join(further, "row", "left_semi"), "searching")
        start, stop = stop, stop * WIDER
    counts = found.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    roots = components(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    named = materialize(folded.join(counts, "row", "left")
                        .join(roots.withColumnRenamed("node", "row"), "row", "left")
                        .select("embedding", "first_id", "copies", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                F.coalesce("root", "row").alias("root")), "named")
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = named.join(smallest, "root").select(
        "embedding", (F.col("n_links") + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return source.join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
