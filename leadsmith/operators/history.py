"""Lead history: merging a run into the stored raw history, and merging exports.

The stored raw history is Parquet partitioned by ``spin_bucket``, a hash of the
spin. Spins are free text (blank, slashes, any script), so they cannot be
partition directory names themselves; a hash bucket holds many spins and
replacing one spin rewrites only its bucket through dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import LEAD_TEXT_COLUMNS
from ..session import cut_lineage
from ..sources.leads import path_exists
from .clean import dedupe_name_in_run, normalize_leads

DEFAULT_SPIN_BUCKETS = 64
RAW_COLUMNS = ["seq", *LEAD_TEXT_COLUMNS]


def spin_bucket(spin, buckets: int = DEFAULT_SPIN_BUCKETS):
    return F.pmod(F.xxhash64(F.col(spin) if isinstance(spin, str) else spin), F.lit(buckets)).cast("int")


def upsert_run(history: DataFrame, run: DataFrame, spin: str, *, normalized: bool = False) -> DataFrame:
    """History minus the rows of ``spin``, plus the run's rows of that spin, first row per (name, spin).

    Unless ``normalized``, both inputs are normalised first (a history without a
    spin column reads as ``Legacy Run``); normalising twice would turn a kept
    ``'0'`` into ''. A run with no rows removes nothing.
    """
    prep = (lambda df: df) if normalized else normalize_leads
    hist = prep(history).select(*RAW_COLUMNS)
    new = prep(run).select(*RAW_COLUMNS).filter(F.col("spin") == F.lit(spin))
    has_rows = new.limit(1).count() > 0
    kept = hist.filter(F.col("spin") != F.lit(spin)) if has_rows else hist
    return dedupe_name_in_run(kept.unionByName(new))


def upsert_from_table(raw: DataFrame, spin: str) -> DataFrame:
    """Upsert where the run is the rows of ``raw`` whose normalised spin is ``spin``."""
    norm = normalize_leads(raw).select(*RAW_COLUMNS)
    return upsert_run(
        norm.filter(F.col("spin") != F.lit(spin)), norm.filter(F.col("spin") == F.lit(spin)), spin, normalized=True
    )


class LeadHistoryStore:
    """Raw lead history stored as Parquet partitioned by a hash bucket of the spin."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_SPIN_BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """All stored rows; raises if the store exists but cannot be read."""
        from ..schemas import RAW_LEADS_SCHEMA

        if not self.exists():
            return self.spark.createDataFrame([], RAW_LEADS_SCHEMA)
        return self.spark.read.parquet(self.path).select(*RAW_COLUMNS)

    def import_table(self, raw: DataFrame, *, keep_repeats: bool = False) -> None:
        """Replace the store with a normalised copy of ``raw``, first row per (name, spin) unless ``keep_repeats``."""
        df = normalize_leads(raw).select(*RAW_COLUMNS)
        self._write(df if keep_repeats else dedupe_name_in_run(df), mode="overwrite_all")

    def upsert_run(self, run: DataFrame, spin: str) -> None:
        """Replace the stored rows of ``spin`` with the run's rows; other spins are untouched.

        Only the spin's bucket is read and rewritten. Re-running the same run
        leaves the store unchanged.
        """
        bucket = self.spark.range(1).select(spin_bucket(F.lit(spin), self.buckets)).first()[0]
        new = normalize_leads(run).select(*RAW_COLUMNS).filter(F.col("spin") == F.lit(spin))
        if self.exists():
            current = self.spark.read.parquet(self.path).filter(F.col("spin_bucket") == bucket).select(*RAW_COLUMNS)
        else:
            current = self.spark.createDataFrame([], new.schema)
        if new.limit(1).count() == 0:
            return
        merged = dedupe_name_in_run(current.filter(F.col("spin") != F.lit(spin)).unionByName(new))
        # The bucket is read and rewritten: materialise before overwriting it.
        self._write(cut_lineage(merged), mode="dynamic")

    def replace_cities(self, rows: DataFrame) -> None:
        """Replace the stored rows of every (spin, city) in ``rows``, then keep the first row per (name, spin).

        Cities without new rows keep theirs, so a resumed run loses no earlier
        city. Only the buckets of the runs in ``rows`` are read and rewritten.
        """
        new = cut_lineage(normalize_leads(rows).select(*RAW_COLUMNS).withColumn("spin_bucket", spin_bucket("spin", self.buckets)))
        touched = [r[0] for r in new.select("spin_bucket").distinct().collect()]
        if not touched:
            return
        merged = new.drop("spin_bucket")
        if self.exists():
            current = self.spark.read.parquet(self.path).filter(F.col("spin_bucket").isin(touched))
            kept = current.join(new.select("spin", "city").distinct(), ["spin", "city"], "left_anti")
            merged = kept.select(*RAW_COLUMNS).unionByName(merged)
        self._write(cut_lineage(dedupe_name_in_run(merged)), mode="dynamic")

    def max_seq(self) -> int:
        if not self.exists():
            return 0
        return self.spark.read.parquet(self.path).agg(F.max("seq")).first()[0] or 0

    def replace_buckets(self, df: DataFrame) -> None:
        """Overwrite exactly the buckets present in ``df`` (already de-duplicated rows)."""
        self._write(cut_lineage(df), mode="dynamic")

    def _write(self, df: DataFrame, mode: str) -> None:
        out = df.withColumn("spin_bucket", spin_bucket("spin", self.buckets))
        # Adaptive execution splits a large bucket over as many writers as its size needs.
        writer = out.hint("rebalance", F.col("spin_bucket")).write.partitionBy("spin_bucket")
        if mode == "dynamic":
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)


def keep_first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """First row per ``key`` by ``order``; a hot key is reduced map-side by the group limit."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def merge_with_history(history: DataFrame, new: DataFrame) -> DataFrame:
    """Earlier export first, then new leads; keep the first row per business_name.

    ``history`` is a conformed export and ``new`` scored leads; both carry
    seq, business_name, spin, lead_score and priority.
    """
    cols = ["seq", "business_name", "spin", "lead_score", "priority"]
    both = history.select(F.lit("history").alias("source"), F.lit(0).alias("_rank"), *cols).unionByName(
        new.select(F.lit("new").alias("source"), F.lit(1).alias("_rank"), *cols)
    )
    both = both.withColumn("lead_score", F.col("lead_score").cast("double"))
    return keep_first_per_key(both, "business_name", ["_rank", "seq"]).select("source", *cols)
