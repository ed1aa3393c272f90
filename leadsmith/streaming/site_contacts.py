"""Website contact extraction as pages arrive in the archive.

Stateless: each arriving page is tokenized once and its contact row appended
to the contacts table; the stream checkpoint records which files were read,
so a restart neither repeats nor skips pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.extract import site_contacts
from ..schemas import SITE_PAGES_SCHEMA
from ..sources.leads import read_parquet_or_empty
from .sinks import trigger_options

CONTACT_COLUMNS = ["page_id", "url", "email", "instagram", "facebook", "linkedin"]


def contacts_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SITE_PAGES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Pages often arrive in a few large files, which only as many tasks could read.
    pages = reader.parquet(source).repartition(spark.sparkContext.defaultParallelism)
    return site_contacts(pages).select(*CONTACT_COLUMNS)


def start_site_contacts(spark: SparkSession, source: str, out: str, checkpoint: str, trigger=None, files_per_batch=None):
    """Append contact rows to the Parquet table ``out`` (file sink: exactly once per file)."""
    return (
        contacts_stream(spark, source, files_per_batch)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger_options(trigger))
        .start()
    )


def read_contacts(spark: SparkSession, out: str) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.LongType() if c == "page_id" else T.StringType()) for c in CONTACT_COLUMNS])
    return read_parquet_or_empty(spark, out, schema).select(*CONTACT_COLUMNS)
