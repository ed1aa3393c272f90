"""Reading an earlier scored export the way the dashboard does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dashboard import CONFORMED_COLUMNS, conform_scored, number_rows
from ..schemas import CONFORMED_TEXT_COLUMNS, LEGACY_SPIN, SCORED_CSV_HEADERS, SCORED_HISTORY_SCHEMA
from ..session import work_path
from .csv import read_headed_csv
from .leads import path_exists


def read_scored_export(spark: SparkSession, path: str) -> DataFrame:
    """The stored columns as written; an absent dataset reads as an empty frame of the export schema.

    The file's own schema is kept (no declared override) so that missing
    columns can be told apart from empty ones and filled by conforming.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCORED_HISTORY_SCHEMA)
    return spark.read.parquet(path)


def load_scored_history(spark: SparkSession, path: str) -> DataFrame:
    """Conformed export with ``id``, the 0-based row number in ``seq`` order."""
    return number_rows(conform_scored(read_scored_export(spark, path))).select(*CONFORMED_COLUMNS)


_NUMBERED: dict[tuple, str] = {}


def numbered_export(spark: SparkSession, path: str) -> DataFrame:
    """``load_scored_history``, stored for the session: rows are numbered once for each version of the files."""
    if not path_exists(spark, path):
        return load_scored_history(spark, path)
    files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    version = files.agg(F.count(F.lit(1)), F.max("file_modification_time"), F.sum("file_size")).first()
    key = (spark.sparkContext.applicationId, path, *version)
    if key not in _NUMBERED or not path_exists(spark, _NUMBERED[key]):
        stored = work_path(spark, "conformed")
        store_conformed(load_scored_history(spark, path), stored)
        _NUMBERED[key] = stored
    return spark.read.parquet(_NUMBERED[key])


def load_scored_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scored exports delivered as CSV files, with display or column-name headers, as ``load_scored_history`` gives them.

    Files from before runs were recorded have no spin column; their run is ``Legacy Run``.
    """
    columns = ["seq", *CONFORMED_TEXT_COLUMNS, "contact_completeness", "lead_score"]
    table = read_headed_csv(spark, path, {c: [c, SCORED_CSV_HEADERS.get(c, c)] for c in columns}, {"spin": LEGACY_SPIN})
    return number_rows(conform_scored(table)).select(*CONFORMED_COLUMNS)


def store_conformed(df: DataFrame, path: str) -> None:
    """Store the conformed table with its ids, so list queries filter and page without renumbering."""
    df.write.mode("overwrite").parquet(path)
