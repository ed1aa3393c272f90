"""Exact search for the highest inner products with M-trees.

Vectors are dealt into shards of a bounded size, each indexed by an M-tree: pages
of vectors around a centre, with the covering radius and every member's distance
to the centre. For a query q and a member x of a page with centre c, the triangle
inequality bounds the score: q·x <= q·c + |q| d(x, c). Pages are opened from the
highest bound down until no bound reaches the worst score held, and within a page
only members whose own bound reaches it are compared. Queries travel in blocks,
each of which searches every shard.

Vectors that are null or hold null, NaN or infinite components take no part.
Vectors of different lengths don't meet. A vector isn't a candidate for a query
with the same id. Ties go to the smaller id.

Rows that repeat an id and its vector count once, as a candidate and as a query.
An id with several vectors is a candidate with each, and each that asks gets its
own ranks.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_path
from .arrow import map_batches

SHARD_ROWS = 8192
QUERY_ROWS = 2048
PAGE_ROWS = 512
FAN_OUT = 32
#: Bounds are rounded; scores are whole numbers, so this much is safe.
SLACK = 0.5


class Page:
    """A node: members are vectors (in a leaf) or the centres of child pages."""

    __slots__ = ("distances", "children", "ids", "radii", "vectors")

    def __init__(self, vectors, distances, ids=None, children=None, radii=None):
        self.vectors, self.distances, self.ids, self.children, self.radii = vectors, distances, ids, children, radii


def build(ids: np.ndarray, vectors: np.ndarray, centre: np.ndarray) -> Page:
    """The tree of the vectors below a page with this centre."""
    if len(ids) <= PAGE_ROWS:
        return Page(vectors, np.linalg.norm(vectors - centre, axis=1), ids=ids)
    fan_out = min(FAN_OUT, -(-2 * len(ids) // PAGE_ROWS))
    picked = vectors[np.linspace(0, len(ids) - 1, fan_out).astype(int)]
    squares = (picked**2).sum(axis=1) - 2 * vectors @ picked.T
    nearest = squares.argmin(axis=1)
    if (nearest == nearest[0]).all():  # copies of one vector: any split will do
        nearest = np.arange(len(ids)) * fan_out // len(ids)
    centres, children, radii = [], [], []
    for i in np.unique(nearest):
        rows = nearest == i
        centres.append(picked[i])
        children.append(build(ids[rows], vectors[rows], picked[i]))
        radii.append(np.linalg.norm(vectors[rows] - picked[i], axis=1).max())
    centres = np.array(centres)
    return Page(centres, np.linalg.norm(centres - centre, axis=1), children=children, radii=np.array(radii))


def search(root: Page, centre: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of the k best members, best first."""
    norm = np.linalg.norm(query)
    scores, ids, worst = np.empty(0), np.empty(0, np.int64), -np.inf
    pages = [(-np.inf, 0, root, query @ centre)]
    entered = 1
    while pages and -pages[0][0] + SLACK >= worst:
        _, _, page, centre_score = heapq.heappop(pages)
        reach = page.distances if page.children is None else page.distances + page.radii
        near = np.flatnonzero(centre_score + norm * reach + SLACK >= worst)
        # Copying most of a page to leave out a few members costs more than comparing them.
        found = page.vectors[near] @ query if 4 * len(near) < len(reach) else (page.vectors @ query)[near]
        if page.children is None:
            good = np.flatnonzero(found >= worst)
            if not len(good):
                continue
            members = page.ids[near[good]]
            other = members != query_id
            scores, ids = np.concatenate([scores, found[good][other]]), np.concatenate([ids, members[other]])
            best = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[best], ids[best]
            worst = scores[-1] if len(scores) == k else -np.inf
            continue
        bounds = found + norm * page.radii[near]
        for i, bound, score in zip(near.tolist(), bounds.tolist(), found.tolist(), strict=True):
            if bound + SLACK >= worst:
                heapq.heappush(pages, (-bound, entered, page.children[i], score))
                entered += 1
    return scores, ids


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def top_products(
    vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64
) -> DataFrame:
    """(query_id, rank, id, score): the k highest inner products of each query with all other vectors.

    Components are first turned into floor(scale * x); ``is_query`` is a
    condition on the table's columns.
    """
    spark, path = vectors.sparkSession, work_path(vectors.sparkSession, "vectors")
    vector = F.col(vector_col)
    usable = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.coalesce(usable, F.lit(False)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.size(vector).alias("length"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    rows = rows.groupBy("id", "length", "vector").agg(F.max("asks").alias("asks"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    n_shards, n_blocks = -(-total // SHARD_ROWS) or 1, -(-asking // QUERY_ROWS) or 1

    def dealt(df: DataFrame, groups: int, seed: int) -> DataFrame:
        """One row per length and group, with about as many vectors each."""
        group = F.expr(f"pmod(xxhash64(id, {seed}), {groups})").alias("part")
        members = F.collect_list(F.struct("row", "id", "vector")).alias("members")
        return df.select("length", group, "row", "id", "vector").groupBy("length", "part").agg(members)

    def tree(batch: pa.RecordBatch) -> list:
        trees = []
        for members in batch.column(2):
            _, ids, found = members.values.flatten()
            matrix = _matrix(found)
            centre = matrix.mean(axis=0)
            trees.append(pickle.dumps((build(ids.to_numpy(), matrix, centre), centre), protocol=5))
        return [batch.column(0), batch.column(1), trees]

    trees_path = work_path(spark, "vector-trees")
    trees = map_batches(dealt(rows, n_shards, 1), {"length": "int", "shard": "bigint", "tree": "binary"}, tree)
    trees.write.parquet(trees_path)
    trees = spark.read.schema(trees.schema).parquet(trees_path)
    blocks = dealt(rows.filter("asks"), n_blocks, 2)
    shards = F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long"))
    blocks = blocks.select("length", "members", F.explode(shards).alias("shard"))

    def look(batch: pa.RecordBatch) -> list:
        out = [], [], [], []
        for packed, members in zip(batch.column(0), batch.column(1), strict=True):
            root, centre = pickle.loads(packed.as_py())
            rows, ids, found = members.values.flatten()
            for row, query_id, query in zip(rows.to_pylist(), ids.to_pylist(), _matrix(found), strict=True):
                scores, near = search(root, centre, query_id, query, k)
                out[0].append(np.full(len(near), row))
                out[1].append(np.full(len(near), query_id))
                out[2].append(near)
                out[3].append(scores.astype(np.int64))
        return [np.concatenate(c) for c in out]

    columns = {"query": "bigint", "query_id": "bigint", "id": "bigint", "score": "bigint"}
    hits = map_batches(blocks.join(trees, ["length", "shard"]).select("tree", "members"), columns, look)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
