"""Reading the stored tables of a lead workspace.

A workspace is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Columns are pruned and filters pushed down by Catalyst,
so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))
