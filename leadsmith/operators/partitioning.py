"""Sizes of work: tasks for CPU-heavy steps over inputs that scan as few partitions, and batches within a task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = 4 << 20


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BATCH_BYTES, or of one row if that is larger."""
    for batch in batches:
        rows = batch.num_rows
        step = max(1, int(rows * BATCH_BYTES / max(batch.nbytes, 1)))
        for start in range(0, rows, step):
            yield batch.slice(start, step)


def _shuffles(node) -> bool:
    """Whether a physical plan has a shuffle in it."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return _shuffles(node.initialPlan())
    children = node.children()
    return node.nodeName() == "Exchange" or any(_shuffles(children.apply(i)) for i in range(children.size()))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy work at least one task per core.

    A table stored as a few large row groups scans as a few partitions; such an
    input is spread round-robin before the expensive per-row work. Inputs that
    already have enough partitions (any large table) are left alone, so no
    extra shuffle happens at scale. Streams are left alone too, and so are
    inputs that already contain a shuffle: counting their partitions would make
    adaptive execution run that shuffle early, and its output is sized already.
    """
    if df.isStreaming:
        return df
    if _shuffles(df._jdf.queryExecution().executedPlan()):
        return df
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
