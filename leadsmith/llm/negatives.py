"""Hard negatives: rows of other labels that score nearly as high with an anchor as its best positives.

Vectors are sorted by length and cut into parts, and these into buckets, each with
a sorted list of every coordinate of its directions. A bucket is left out if even
its longest vector can't reach the score asked for. Otherwise that score bounds
the angle to the anchor, and the angle bounds the values a candidate may have in
the anchor's largest coordinates (its focus). Only members inside all these ranges
are compared exactly. Ranges that hold most of a bucket don't narrow it; there the
whole bucket is compared.

Anchors first search the part that holds themselves. The worst score kept there is
the one to reach in all others.

Scores are inner products of whole numbers, floor(scale * x) of each component x.
Rows whose id, label or vector is null, or that hold null, NaN or infinite
components, take no part. Vectors of different dimensions don't meet. Rows that
repeat id, label and vector count once; an id with several vectors or labels is an
anchor with each, and never its own positive or negative. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import with_position
from ..session import store
from .arrow import map_task

PART_ROWS = 8192
BUCKET_ROWS = 1024
ANCHOR_ROWS = 1024
FOCUS = 4
#: Angles are rounded; ranges are widened by this much.
SLACK = 1e-6


class Bucket:
    """Vectors of similar length with sorted lists of the coordinates of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max()
        directions = (vectors / np.maximum(lengths, 1)[:, None]).T
        self.order = directions.argsort(axis=1)
        self.sorted = np.take_along_axis(directions, self.order, axis=1)

    def feasible(self, anchor: np.ndarray, length: float, score: float) -> np.ndarray | slice:
        """Members that may reach the score, by the ranges of the anchor's focus coordinates."""
        if score <= 0:
            return slice(None)
        angle = np.arccos(min(1.0, score / (length * self.longest)))
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        own = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        lows, highs = np.cos(np.minimum(np.pi, own + angle)) - SLACK, np.cos(np.maximum(0, own - angle)) + SLACK
        ranges = [
            self.order[f, np.searchsorted(self.sorted[f], low) : np.searchsorted(self.sorted[f], high, "right")]
            for f, low, high in zip(focus, lows, highs, strict=True)
        ]
        if 4 * min(map(len, ranges)) > len(self.ids):
            return slice(None)
        return np.flatnonzero(np.bincount(np.concatenate(ranges), minlength=len(self.ids)) == len(focus))


def cut(members: pa.StructArray) -> list[Bucket]:
    """The buckets of a part, longest vectors first."""
    ids, labels, vectors = members.flatten()
    ids, labels = ids.to_numpy(), labels.to_numpy(zero_copy_only=False)
    vectors = vectors.flatten().to_numpy().reshape(len(ids), -1)
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    rows = (order[i : i + BUCKET_ROWS] for i in range(0, len(order), BUCKET_ROWS))
    return [Bucket(ids[r], labels[r], vectors[r], lengths[r]) for r in rows]


def best_in_windows(
    buckets: list[Bucket], anchor_id: int, label, anchor: np.ndarray, windows: np.ndarray, k: int, same_label: bool
) -> list[tuple[np.ndarray, np.ndarray]]:
    """(scores, ids) of the k best members inside each window, a row (lowest, highest score)."""
    length = np.linalg.norm(anchor)
    held = [(np.empty(0), np.empty(0, np.int64))] * len(windows)
    reach = windows[:, 0].copy()
    for bucket in buckets:  # from the longest vectors to the shortest
        least = reach.min()
        if least > length * bucket.longest + SLACK * (1 + abs(least)):
            break
        near = bucket.feasible(anchor, length, least)
        ids = bucket.ids[near]
        scores = bucket.vectors[near] @ anchor
        good = ((bucket.labels[near] == label) == same_label) & (ids != anchor_id) & (scores >= least)
        ids, scores = ids[good], scores[good]
        for i, (_, highest) in enumerate(windows):
            inside = (scores >= reach[i]) & (scores <= highest)
            if inside.any():
                both = np.concatenate([held[i][0], scores[inside]]), np.concatenate([held[i][1], ids[inside]])
                best = np.lexsort((both[1], -both[0]))[:k]
                held[i] = both[0][best], both[1][best]
                if len(best) == k:
                    reach[i] = held[i][0][-1]
    return held


def _search(anchors: DataFrame, parts: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(anchor, window, id, score, rank): the k best rows in each window of the anchors, over the parts each is sent to."""
    blocks = anchors.groupBy("dimensions", "part", "block").agg(
        F.collect_list(F.struct("anchor", "id", "label", "vector", "windows")).alias("asking")
    )

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        last, buckets = None, []
        for *part, members, asking in (row for b in batches for row in zip(*b.columns, strict=True)):
            if part != last:  # the join puts out a part's blocks one after the other
                last, buckets = part, cut(members.values)
            out = [], [], [], []
            for row in asking.as_py():
                windows = np.array([(w["low"], w["high"]) for w in row["windows"]])
                found = best_in_windows(buckets, row["id"], row["label"], np.array(row["vector"]), windows, k, same_label)
                for i, (scores, near) in enumerate(found):
                    out[0].append(np.full(len(near), row["anchor"]))
                    out[1].append(np.full(len(near), i))
                    out[2].append(near)
                    out[3].append(scores.astype(np.int64))
            yield [np.concatenate(c) for c in out]

    columns = {"anchor": "bigint", "window": "int", "id": "bigint", "score": "bigint"}
    met = parts.join(blocks, ["dimensions", "part"]).select("dimensions", "part", "members", "asking")
    found = map_task(met, columns, look)
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the best rows of its label. A negative of a
    positive scores at most as high, and at least ``percent`` of it.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = finite & (F.size(vector) > 0) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()
    rows = vectors.filter(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).alias("label"),
        F.size(vector).alias("dimensions"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    rows = rows.groupBy("id", "label", "dimensions", "vector").agg(F.max("asks").alias("asks"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    placed = with_position(rows.withColumn("square", square), [F.desc("square"), F.col("id"), F.col("label"), F.col("vector")], "anchor", base=0)
    rows = placed.frame.withColumn("part", F.expr(f"anchor div {PART_ROWS}"))
    parts = rows.groupBy("dimensions", "part").agg(F.collect_list(F.struct("id", "label", "vector")).alias("members"))
    parts = store(parts, "length-parts")
    anchors = rows.filter("asks").select("anchor", "id", "label", "dimensions", "vector", "part")
    blocks = F.expr(f"pmod(xxhash64(anchor), {-(-anchors.count() // ANCHOR_ROWS) or 1})")
    all_parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(placed.total - 1, 0) // PART_ROWS).cast("long")))

    def window(low: Column, high: Column) -> Column:
        return F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))

    anything = window(F.lit(float("-inf")), F.lit(float("inf")))
    own = _search(anchors.withColumns({"windows": F.array(anything), "block": F.lit(0)}), parts, positives, same_label=True)
    reached = own.filter(F.col("rank") == positives).select("anchor", F.col("score").alias("low"))
    asking = anchors.join(reached, "anchor", "left").withColumn("block", blocks).withColumn("part", all_parts)
    lowest = F.coalesce(F.col("low").cast("double"), F.lit(float("-inf")))
    asking = asking.withColumn("windows", F.array(window(lowest, F.lit(float("inf")))))
    best = _search(asking, parts, positives, same_label=True)

    # At most as many rows to an anchor as it has positives.
    best = best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("best"))
    best = store(best, "positives")
    near = F.transform("best", lambda p: window(F.ceil(p["score"] * percent / 100), p["score"]))
    asking = anchors.join(best, "anchor").withColumn("windows", near).drop("best")
    asking = asking.withColumn("block", blocks).withColumn("part", all_parts)
    found = _search(asking, parts, negatives, same_label=False).withColumnRenamed("id", "negative_id")
    named = found.join(best, "anchor").join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor")
    positive = F.element_at("best", F.col("window") + 1)
    return named.select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        "rank",
        "negative_id",
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
