"""Continuous ingestion of raw leads with per-run re-cleaning and live dashboard figures.

Every cleaning key includes the run (spin), so a run's scored rows depend on
that run's raw rows alone; late rows of an old run are handled exactly by
cleaning that run again. Each micro-batch (epoch E):

1. appends its raw rows to the raw store, partitioned by ``spin_bucket`` (a hash
   of the normalised spin) and ``_epoch``, in about one file per bucket;
2. re-cleans only the runs the batch touched: the raw store is pruned to the
   touched buckets and semi-joined with the batch's runs (no run list passes
   through the driver);
3. appends those runs' scored rows, tagged with E, and one version row per
   touched run (E plus the run's lead counts and score sums).

Readers take each run's latest version: the scored table is the scored rows
whose (spin, epoch) is their run's latest, and the live figures are sums over
the latest version rows, never a rescan of the scored table. All writes
overwrite their own epoch's partitions, so a replayed epoch replaces itself.

Every ``compact_every`` epochs the stores are rewritten into a new generation,
which holds each run once, so neither files nor superseded versions pile up. The
generations take turns in two folders. A generation counts once its row is in the
``generations`` table; until then readers and batches use the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import normalize_text, round_half_up
from ..operators.history import DEFAULT_SPIN_BUCKETS, spin_bucket
from ..plans.clean_and_score import SCORED_COLUMNS, scored_leads
from ..schemas import RAW_LEADS_SCHEMA, SCORED_LEADS_SCHEMA
from ..session import store
from ..sources.leads import path_exists
from .sinks import DEFAULT_REFRESH, start_stream

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("spin", T.StringType()),
        T.StructField("spin_bucket", T.IntegerType()),
        T.StructField("leads", T.LongType()),
        T.StructField("hot", T.LongType()),
        T.StructField("warm", T.LongType()),
        T.StructField("cold", T.LongType()),
        T.StructField("score_sum", T.DoubleType()),
        T.StructField("completeness_sum", T.DoubleType()),
        T.StructField("_epoch", T.LongType()),
    ]
)

LIVE_STATS_SCHEMA = T.StructType(
    [
        T.StructField("total_leads", T.LongType()),
        T.StructField("hot_leads", T.LongType()),
        T.StructField("warm_leads", T.LongType()),
        T.StructField("cold_leads", T.LongType()),
        T.StructField("avg_score", T.DoubleType()),
        T.StructField("avg_completeness", T.DoubleType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_LEADS_SCHEMA.fields]
FIGURES = ("leads", "hot", "warm", "cold", "score_sum", "completeness_sum")


GENERATION_SCHEMA = T.StructType([T.StructField("generation", T.LongType()), T.StructField("through", T.LongType())])
TABLES = {"raw": ["spin_bucket", "_epoch"], "scored": ["spin_bucket", "_epoch"], "versions": ["_epoch"]}


def _by_bucket(df: DataFrame) -> DataFrame:
    """Rows gathered by bucket, or every task would write a file into every bucket.

    A bucket that holds a very large run is still split over several tasks.
    """
    return df.hint("rebalance", F.col("spin_bucket"))


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


class LeadIngest:
    """Stores of one ingestion pipeline: raw rows, scored rows and per-run versions.

    They belong to one stream checkpoint, whose epochs they count.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_SPIN_BUCKETS, compact_every: int = 100):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets, self.compact_every = buckets, compact_every

    def generation(self) -> tuple[int, int]:
        """The current generation and the last epoch that it was compacted from."""
        path = f"{self.root}/generations"
        if not path_exists(self.spark, path):
            return 0, -1
        row = self.spark.read.schema(GENERATION_SCHEMA).parquet(path).agg(F.max(F.struct("generation", "through"))).first()[0]
        return row["generation"], row["through"]

    def _path(self, table: str, generation: int | None = None) -> str:
        number = self.generation()[0] if generation is None else generation
        return f"{self.root}/{table}" if number == 0 else f"{self.root}/compacted-{number % 2}/{table}"

    # -- the micro-batch step -------------------------------------------
    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        generation, through = self.generation()
        if epoch_id <= through:  # a repeated epoch that was complete before the stores were compacted
            return
        raw_path, scored_path, versions_path = (self._path(t, generation) for t in TABLES)
        epoch = F.lit(int(epoch_id)).cast("long")
        if batch.isEmpty():
            return
        arrived = batch.select(*RAW_COLUMNS).withColumn("spin_bucket", spin_bucket(normalize_text("spin"), self.buckets))
        _overwrite_partitions(_by_bucket(arrived.withColumn("_epoch", epoch)), raw_path, *TABLES["raw"])
        stored = self.spark.read.parquet(raw_path).withColumn("spin_key", normalize_text("spin"))
        # Stored as a table, the runs have a known size: where it is small, the join leaves the history in place.
        runs = store(stored.filter(F.col("_epoch") == epoch).select("spin_key", "spin_bucket").distinct(), "runs")
        # At most one entry per bucket, so the list is bounded by the bucket count.
        buckets = [r[0] for r in runs.select("spin_bucket").distinct().collect()]
        touched = stored.filter(F.col("spin_bucket").isin(buckets)).join(runs.select("spin_key"), "spin_key", "left_semi")
        cleaned = (
            scored_leads(touched.select(*RAW_COLUMNS))
            .withColumn("spin_bucket", spin_bucket("spin", self.buckets))
            .withColumn("_epoch", epoch)
        )
        _overwrite_partitions(_by_bucket(cleaned), scored_path, *TABLES["scored"])
        scored = self.spark.read.schema(cleaned.schema).parquet(scored_path).filter(F.col("_epoch") == epoch)
        figures = scored.groupBy("spin").agg(
            F.count(F.lit(1)).alias("leads"),
            F.count_if(F.col("priority") == "Hot").alias("hot"),
            F.count_if(F.col("priority") == "Warm").alias("warm"),
            F.count_if(F.col("priority") == "Cold").alias("cold"),
            F.sum(F.col("lead_score").cast("double")).alias("score_sum"),
            F.sum("contact_completeness").alias("completeness_sum"),
        )
        # A touched run whose rows all fall out of cleaning still gets a (zero) version.
        versions = runs.select(F.col("spin_key").alias("spin")).join(figures, "spin", "left").select(
            "spin",
            spin_bucket("spin", self.buckets).alias("spin_bucket"),
            *[F.coalesce(F.col(c), F.lit(0)).cast(VERSION_SCHEMA[c].dataType).alias(c) for c in FIGURES],
            epoch.alias("_epoch"),
        )
        _overwrite_partitions(versions, versions_path, *TABLES["versions"])
        if epoch_id - through >= self.compact_every:
            self.compact()

    def compact(self) -> bool:
        """Rewrite the stores with each run once, in its latest version; False if no epoch was added since.

        Not to be called while a batch is being processed. Stopped half-way, the
        stores read as before, and the next call does it all.
        """
        generation, before = self.generation()
        versions = self.latest_versions()
        through = versions.agg(F.max("_epoch")).first()[0]
        if through is None or through <= before:
            return False
        # Raw rows of a later epoch are those of a batch that didn't finish; it will be repeated.
        raw = self.spark.read.parquet(self._path("raw", generation)).filter(F.col("_epoch") <= through)
        rows = {"raw": raw, "scored": self._current_rows(), "versions": versions}
        for table, keys in TABLES.items():
            dealt = rows[table] if table == "versions" else _by_bucket(rows[table])
            dealt = dealt.withColumn("_epoch", F.lit(through).cast("long"))
            self._replace(dealt, self._path(table, generation + 1), keys)
        done = self.spark.createDataFrame([(generation + 1, through)], GENERATION_SCHEMA)
        done.coalesce(1).write.mode("append").parquet(f"{self.root}/generations")
        for table, keys in TABLES.items():  # earlier generations give up their rows
            for earlier in {self._path(table, 0), self._path(table, generation)}:
                if path_exists(self.spark, earlier):
                    self._replace(self.spark.read.parquet(earlier).limit(0), earlier, [])
        return True

    def _replace(self, df: DataFrame, path: str, keys: list[str]) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*keys).parquet(path)

    # -- running it ------------------------------------------------------
    def start(self, source: str, checkpoint: str, trigger: str | None = DEFAULT_REFRESH, files_per_batch: int | None = None):
        """Start ingesting Parquet files arriving in ``source``.

        The default refreshes on a fixed processing-time interval; pass
        ``trigger="available_now"`` to process everything available, then stop.
        """
        reader = self.spark.readStream.schema(RAW_LEADS_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return start_stream(reader.parquet(source), self.process_batch, checkpoint, trigger, output_mode="append")

    # -- reading the results ----------------------------------------------
    def latest_versions(self) -> DataFrame:
        """One row per run ingested so far: its latest epoch and figures."""
        path = self._path("versions")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        v = self.spark.read.parquet(path)
        newest = F.max("_epoch").over(Window.partitionBy("spin"))
        return v.withColumn("_newest", newest).filter(F.col("_epoch") == F.col("_newest")).drop("_newest")

    def scored(self) -> DataFrame:
        """Scored rows of every run ingested so far (each run as of its latest re-clean)."""
        if not path_exists(self.spark, self._path("scored")):
            return self.spark.createDataFrame([], SCORED_LEADS_SCHEMA)
        return self._current_rows().select(*SCORED_COLUMNS)

    def _current_rows(self) -> DataFrame:
        current = self.latest_versions().select("spin", "_epoch")
        return self.spark.read.parquet(self._path("scored")).join(current, ["spin", "_epoch"], "left_semi")

    def live_stats(self) -> DataFrame:
        """The dashboard headline figures of everything ingested so far (zeros before any row)."""
        total = self.latest_versions().agg(
            F.coalesce(F.sum("leads"), F.lit(0)).alias("n"),
            F.coalesce(F.sum("hot"), F.lit(0)).alias("hot"),
            F.coalesce(F.sum("warm"), F.lit(0)).alias("warm"),
            F.coalesce(F.sum("cold"), F.lit(0)).alias("cold"),
            F.sum("score_sum").alias("ss"),
            F.sum("completeness_sum").alias("cs"),
        )
        n = F.col("n")
        return total.select(
            n.cast("long").alias("total_leads"),
            F.col("hot").cast("long").alias("hot_leads"),
            F.col("warm").cast("long").alias("warm_leads"),
            F.col("cold").cast("long").alias("cold_leads"),
            F.when(n > 0, round_half_up(F.col("ss") / n)).otherwise(F.lit(0.0)).alias("avg_score"),
            F.when(n > 0, round_half_up(F.col("cs") / n)).otherwise(F.lit(0.0)).alias("avg_completeness"),
        )
