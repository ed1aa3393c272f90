"""Near duplicates by SimHash: fingerprints a few bits apart, found with trees over Hamming distance.

A text's fingerprint has a bit set where more than half of its word shingles'
hashes have it set. Two fingerprints at most ``max_bits`` apart agree on at
least one of ``max_bits`` + 1 bands, so each band value is a shard of its own: a
BK-tree (children keyed by their distance to the parent) holds the shard's
fingerprints, and a search follows only edges within the radius. Trees travel to
the tasks of their shard rather than to all tasks, since together they grow with
the corpus. A shard with more than TREE_SIZE fingerprints is dealt into blocks,
and each pair of blocks is searched by a task of its own.

Shards put out one link from each fingerprint to the smallest of its local
group, never all pairs; components over all shards follow from these links.

Null and blank texts have fingerprint zero and link like any other. Copies share
a fingerprint and so a component. A row without an id gets its component too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.clusters import connected_components
from ..session import work_path
from .arrow import map_batches, map_task

SHINGLE_WORDS = 3
MAX_BITS = 3
TREE_SIZE = 2048
_SEED = 42
_WEIGHTS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    tails = [words[i:] for i in range(min(shingle_words, len(words)))]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), _SEED) for s in zip(*tails, strict=False)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(_WEIGHTS[2 * ones > len(hashes)].sum().astype(np.int64))


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every whole text."""

    def work(batch: pa.RecordBatch) -> list:
        return [batch.column(0), [fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]]

    columns = {"id": docs.schema[id_col].dataType, "fingerprint": "bigint"}
    return map_batches(docs.select(F.col(id_col), F.col(text_col)), columns, work)


class BKTree:
    """Integers under Hamming distance; a node's children are keyed by their distance to it."""

    def __init__(self):
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> int:
        """Insert a value and return its node; a value that is there keeps its node."""
        node = 0
        while self.values:
            distance = (value ^ self.values[node]).bit_count()
            if not distance:
                return node
            child = self.children[node].get(distance)
            if child is None:
                self.children[node][distance] = len(self.values)
                break
            node = child
        self.values.append(value)
        self.children.append({})
        return len(self.values) - 1

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Nodes at most ``radius`` from the value."""
        open_nodes = [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (value ^ self.values[node]).bit_count()
            if distance <= radius:
                yield node
            for edge, child in self.children[node].items():
                if distance - radius <= edge <= distance + radius:
                    open_nodes.append(child)


def local_links(members: list[int], searchers: list[int], radius: int) -> list[tuple[int, int]]:
    """Links (value, smallest value of its group) among a tree's members and those who search it.

    Without searchers, the members search their own tree.
    """
    mask = (1 << 64) - 1
    tree, values = BKTree(), []
    group: list[int] = []

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    def enter(value: int) -> int:
        values.append(value)
        group.append(len(group))
        return len(group) - 1

    def link(i: int) -> None:
        for j in tree.near(values[i] & mask, radius):
            a, b = root(i), root(j)
            if a != b:
                low, high = (a, b) if values[a] < values[b] else (b, a)
                group[high] = low

    for value in members:
        i = enter(value)
        if not searchers:
            link(i)
        tree.add(value & mask)
    for value in searchers:
        link(enter(value))
    return [(values[i], values[root(i)]) for i in range(len(values)) if root(i) != i]


def shard_links(distinct: DataFrame, max_bits: int = MAX_BITS, tree_size: int = TREE_SIZE) -> DataFrame:
    """(src, dst): links that connect all fingerprints at most ``max_bits`` apart.

    ``distinct`` has each fingerprint once.
    """
    bands = max_bits + 1
    edges = [64 * i // bands for i in range(bands + 1)]
    values = [
        F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:], strict=False)
    ]
    shards = distinct.select("fingerprint", F.posexplode(F.array(*values)).alias("band", "value"))
    sizes = shards.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    sizes = sizes.select("band", "value", F.ceil(F.col("n") / tree_size).cast("int").alias("blocks"))
    placed = shards.join(sizes, ["band", "value"]).withColumn("own", F.expr("cast(pmod(xxhash64(fingerprint), blocks) as int)"))
    # Blocks i <= j meet in task (i, j): i gives the tree, j searches it.
    tasks = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "band",
        "value",
        F.least("own", "other").alias("tree"),
        F.greatest("own", "other").alias("search"),
        (F.col("own") > F.col("other")).alias("searches"),
        "fingerprint",
    )
    keys = ["band", "value", "tree", "search"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        found: list[tuple[int, int]] = []
        for _, group in groupby(rows, key=lambda r: r[:4]):
            sides: tuple[list[int], list[int]] = ([], [])
            for row in group:
                sides[row[4]].append(row[5])
            found += local_links(*sides, max_bits)
            if len(found) >= 10_000:
                yield [list(c) for c in zip(*found, strict=True)]
                found = []
        if found:
            yield [list(c) for c in zip(*found, strict=True)]

    dealt = tasks.repartition(*keys).sortWithinPartitions(*keys, "searches")
    return map_task(dealt, {"src": "bigint", "dst": "bigint"}, work)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: id, fingerprint, component_id (the smallest id that links lead to)."""
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "fingerprints")
    found = fingerprints(docs, id_col, text_col, shingle_words)
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    distinct = found.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    links = connected_components(shard_links(distinct.select("fingerprint"), max_bits))
    groups = distinct.join(links.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
    groups = groups.select("fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label"))
    first = groups.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return found.join(groups.join(first, "label").select("fingerprint", "component_id"), "fingerprint")
