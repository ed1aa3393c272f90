"""Idempotent micro-batch sinks and stream start-up helpers.

``foreachBatch`` may run the same epoch twice after a failure, so every sink
here gives the same stored table when a batch is applied twice: the keyed
snapshot replaces the rows of the keys a batch carries, and the ingest stores
overwrite their own epoch's partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources.leads import path_exists

DEFAULT_REFRESH = "30 seconds"


def trigger_options(trigger: str | None) -> dict:
    """``None`` or 'available_now' processes everything available, then stops; else a processing interval."""
    if trigger in (None, "available_now"):
        return {"availableNow": True}
    return {"processingTime": trigger}


class KeyedSnapshot:
    """The current rows per key, kept up to date from micro-batches of updated rows.

    Each update batch carries every current row of the keys it touches (a run's
    status row, all of a run's city rows, a run's whole log tail). Rows are
    stored in hash buckets of the key; a batch rewrites only the buckets it
    touches, replacing the rows of its keys and keeping the others, so the table
    holds the current state only. Applying the same batch twice gives the same
    table, so a replayed epoch is harmless.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], buckets: int = 64):
        self.spark, self.path, self.keys, self.buckets = spark, path, list(keys), buckets

    def write(self, df: DataFrame, epoch_id: int) -> None:
        from ..session import cut_lineage

        bucket = F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")
        updates = cut_lineage(df.withColumn("_bucket", bucket))
        # At most one entry per bucket, so the list is bounded by the bucket count.
        touched = [r[0] for r in updates.select("_bucket").distinct().collect()]
        if not touched:
            return
        if path_exists(self.spark, self.path):
            current = self.spark.read.parquet(self.path).filter(F.col("_bucket").isin(touched))
            kept = current.join(updates.select(*self.keys).distinct(), self.keys, "left_anti")
            merged = kept.unionByName(updates)
        else:
            merged = updates
        # The touched buckets are read and rewritten: materialise before overwriting them.
        # Gathered by bucket first, or every task would write a file into every bucket.
        (
            cut_lineage(merged)
            .hint("rebalance", F.col("_bucket"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_bucket")
            .parquet(self.path)
        )

    def read(self, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.path).select(*[f.name for f in schema.fields])


def start_stream(
    df: DataFrame, sink, checkpoint: str, trigger: str | None = None, output_mode: str = "update", name: str | None = None
) -> StreamingQuery:
    """Start ``df`` into ``sink(batch_df, epoch_id)`` with a checkpoint and the chosen trigger."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**trigger_options(trigger)).start()


def run_to_completion(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination(timeout_s)
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
