"""Announce each business once, as soon as a streamed raw lead makes it Hot.

Rows are scored one by one, without waiting for de-duplication. Each micro-batch
takes the first Hot row of every name that no earlier batch announced and writes
them as its own partition, so a batch that is repeated after a restart replaces
its announcements: none is repeated or missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.clean import normalize_leads
from ..operators.history import keep_first_per_key
from ..operators.score import score_leads
from ..schemas import RAW_LEADS_SCHEMA
from ..sources.leads import read_parquet_or_empty
from .sinks import start_stream

ALERT_COLUMNS = ["seq", "business_name", "city", "spin", "phone", "website", "email", "lead_score"]
ANNOUNCED_NAMES = T.StructType([T.StructField("business_name", T.StringType()), T.StructField("_epoch", T.LongType())])


def hot_rows(raw: DataFrame) -> DataFrame:
    """Named rows that are Hot on their own."""
    scored = score_leads(normalize_leads(raw))
    return scored.filter("priority = 'Hot' AND business_name <> ''").select(*ALERT_COLUMNS)


def announce(hot: DataFrame, out: str, epoch_id: int) -> None:
    """Write the first row, by ``seq``, of each name in ``hot`` that no epoch before announced, ignoring case."""
    earlier = read_parquet_or_empty(hot.sparkSession, out, ANNOUNCED_NAMES).filter(F.col("_epoch") < epoch_id)
    known = earlier.select(F.lower("business_name").alias("name"))
    first = keep_first_per_key(hot.withColumn("name", F.lower("business_name")), "name", ["seq"])
    first.join(known, "name", "left_anti").select(*ALERT_COLUMNS).write.mode("overwrite").parquet(f"{out}/_epoch={epoch_id}")


def start_alerts(spark: SparkSession, source: str, out: str, checkpoint: str, trigger=None, files_per_batch=None):
    """Append the announcements of the raw leads that arrive in ``source`` to the Parquet table ``out``."""
    reader = spark.readStream.schema(RAW_LEADS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    hot = hot_rows(reader.parquet(source))
    return start_stream(hot, lambda batch, epoch: announce(batch, out, epoch), checkpoint, trigger, output_mode="append")


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    schema = hot_rows(spark.createDataFrame([], RAW_LEADS_SCHEMA)).schema
    return read_parquet_or_empty(spark, out, schema).select(*ALERT_COLUMNS)
