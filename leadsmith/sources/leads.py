"""Lead table sources and sinks.

Raw and scored lead tables are stored as Parquet. Reads use a declared
schema, never inference, and a missing or empty dataset reads as an empty,
correctly typed frame instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import RAW_LEADS_SCHEMA


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read ``path`` with ``schema``; an absent dataset gives an empty frame of that schema."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_raw_leads(spark: SparkSession, path: str) -> DataFrame:
    """Raw lead history with every lead column as text and ``seq`` as a 64-bit integer."""
    return read_parquet_or_empty(spark, path, RAW_LEADS_SCHEMA)


def write_table(df: DataFrame, path: str) -> None:
    """Replace the dataset at ``path`` with ``df`` (atomic per the output committer)."""
    df.write.mode("overwrite").parquet(path)
