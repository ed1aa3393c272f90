"""Packing documents into training sequences: concatenate all ids and cut.

Two passes give every document its place in one long row of ids. The first
encodes the texts, stores the ids and counts the ids before each document
within its partition; the second adds the prefix sums over the partitions'
totals and cuts the row at every multiple of the sequence length. Only the last
sequence can be short. A document that crosses a cut has a piece on each side.

Null texts are empty; an empty text is its end id alone. Repeated rows are
packed each time they occur. An empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_path
from .arrow import map_task
from .token_ids import ID, word_ids

SEQUENCE_LENGTH = 4096


def encode_documents(docs: DataFrame, spec: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, part, before, n, ids): stored ids of each text with the end id, and the ids before it in its partition."""

    def work(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[list]:
        part, before, end = TaskContext.get().partitionId(), 0, np.array([end_id], ID).tobytes()
        words = word_ids(spec, False)
        for batch in batches:
            ids = [x + end for x in words.texts(batch.column(1).to_pylist())]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // ID.itemsize
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield [batch.column(0), np.full(len(ids), part), starts, sizes, ids]

    columns = {"id": docs.schema[id_col].dataType, "part": "bigint", "before": "bigint", "n": "bigint", "ids": "binary"}
    path = work_path(docs.sparkSession, "packed-ids")
    encoded = map_task(docs.select(F.col(id_col), F.col(text_col)), columns, work, spec)
    encoded.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(encoded.schema).parquet(path)


def cut(encoded: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece: id, start, length, doc_tokens, sequence_id, offset and the piece's ids."""
    totals = encoded.groupBy("part").agg(F.sum("n").alias("total"))
    # One row per partition of the first pass, so one task can add them up and every task can hold them.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = encoded.join(F.broadcast(offsets), "part").withColumn("at", F.col("base") + F.col("before"))
    sequences = F.sequence(F.expr(f"at div {length}"), F.expr(f"(at + n - 1) div {length}"))
    pieces = placed.select("id", "at", "n", "ids", F.explode(sequences).alias("sequence_id"))
    pieces = pieces.withColumn("start", F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("at")))
    pieces = pieces.withColumn("length", F.least("n", (F.col("sequence_id") + 1) * length - F.col("at")) - F.col("start"))
    return pieces.select(
        "id",
        "start",
        "length",
        F.col("n").alias("doc_tokens"),
        "sequence_id",
        (F.col("at") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
        F.expr(f"substring(ids, cast(start * {ID.itemsize} + 1 as int), cast(length * {ID.itemsize} as int))").alias("ids"),
    )


def sequences(pieces: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """(sequence_id, ids): whole sequences as little-endian ids.

    The last sequence is padded to ``length`` unless its size is a power of two.
    """
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])
    joined = pieces.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b"").cast("binary"), lambda a, b: F.concat(a, b)).alias("ids")
    )
    size = F.expr(f"octet_length(ids) div {ID.itemsize}")
    whole = size.bitwiseAND(size - 1) == 0
    padding = F.unhex(F.repeat(F.lit(np.array([pad_id], ID).tobytes().hex()), (length - size).cast("int")))
    return joined.select("sequence_id", F.when(whole, F.col("ids")).otherwise(F.concat("ids", padding)).alias("ids"))


def pack(docs: DataFrame, spec: str, end_id: int, length: int = SEQUENCE_LENGTH, **columns: str) -> DataFrame:
    """Pieces of all documents in sequences of ``length`` ids; see ``cut``."""
    return cut(encode_documents(docs, spec, end_id, **columns), length)
