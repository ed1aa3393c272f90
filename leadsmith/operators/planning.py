"""Collection planning: job validation, one search per (job, city), resume, checkpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import py_strip, strip_text
from ..sources.leads import path_exists

DEFAULT_MAX_CITIES = 30
MAX_CITIES_LIMIT = 200

# Map-search address around '<type> in <city>' (spaces as '+', no percent-encoding).
SEARCH_PREFIX = "https://maps.lookup.test/maps/search/"
SEARCH_SUFFIX = "?hl=en&gl=in"

PLAN_COLUMNS = ["job_id", "city_pos", "city", "url"]


def valid_jobs(jobs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """job_id, stripped type and country, max_cities (null as 30), valid, reject_reason, and the columns ``keep``."""
    bt, country = strip_text("business_type"), strip_text("country")
    mc = F.coalesce(F.col("max_cities"), F.lit(DEFAULT_MAX_CITIES))
    reason = (
        F.when(bt == "", F.lit("blank business_type"))
        .when(country == "", F.lit("blank country"))
        .when((mc < 1) | (mc > MAX_CITIES_LIMIT), F.lit("max_cities out of range"))
    )
    return jobs.select(
        "job_id",
        bt.alias("business_type"),
        country.alias("country"),
        mc.cast("int").alias("max_cities"),
        reason.isNull().alias("valid"),
        reason.alias("reject_reason"),
        *keep,
    )


def search_url(business_type, city, prefix: str = SEARCH_PREFIX, suffix: str = SEARCH_SUFFIX):
    query = py_strip(F.concat(business_type, F.lit(" in "), city))
    return F.concat(F.lit(prefix), F.replace(query, F.lit(" "), F.lit("+")), F.lit(suffix))


def plan_searches(
    validated: DataFrame, chosen_cities: DataFrame, prefix: str = SEARCH_PREFIX, suffix: str = SEARCH_SUFFIX
) -> DataFrame:
    """One search per valid job and city (first max_cities of its country's list, else the country)."""
    jobs = validated.filter("valid").withColumn("_ckey", F.lower("country"))
    cities = chosen_cities.select(
        "country", F.lower("country").alias("_ckey"), F.col("city_pos").alias("_pos"), F.col("city").alias("_city")
    )
    # Countries that differ only in case share a key: the smallest spelling's list is used.
    cities = cities.withColumn("_first", F.min("country").over(Window.partitionBy("_ckey")))
    cities = cities.filter(F.col("country") == F.col("_first")).drop("country", "_first")
    joined = jobs.join(cities, "_ckey", "left")
    pos = F.coalesce(F.col("_pos"), F.lit(1)).cast("int")
    city = F.coalesce(F.col("_city"), F.col("country"))
    planned = joined.select("job_id", "business_type", "max_cities", pos.alias("city_pos"), city.alias("city"))
    planned = planned.filter(F.col("city_pos") <= F.col("max_cities"))
    return planned.select(
        "job_id", "city_pos", "city", search_url(F.col("business_type"), F.col("city"), prefix, suffix).alias("url")
    )


def checkpoint_cities(completed: DataFrame) -> DataFrame:
    """One row per (job_id, stripped city): first completion time and how many lines gave it."""
    lines = completed.select("job_id", py_strip("city").alias("city"), "completed_at").filter(
        F.col("city").isNotNull() & (F.col("city") != "")
    )
    return lines.groupBy("job_id", "city").agg(
        F.min("completed_at").alias("first_completed_at"), F.count(F.lit(1)).alias("lines")
    )


def read_checkpoint_lines(spark: SparkSession, path: str, job_id: int) -> DataFrame:
    """A plain-text checkpoint file (one finished city per line) as (job_id, city, completed_at) rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], CHECKPOINT_LOG_SCHEMA).drop("kind")
    lines = spark.read.text(path)
    return lines.select(
        F.lit(job_id).cast("long").alias("job_id"), F.col("value").alias("city"),
        F.lit(None).cast("timestamp").alias("completed_at"),
    )


def remaining_cities(plan: DataFrame, completed: DataFrame) -> DataFrame:
    """Planned cities that no checkpoint of the same job marks finished (exact, case-sensitive)."""
    done = checkpoint_cities(completed).select("job_id", "city")
    return plan.join(done, ["job_id", "city"], "left_anti").select(*PLAN_COLUMNS)


CHECKPOINT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType(), False),
        T.StructField("city", T.StringType(), True),
        T.StructField("completed_at", T.TimestampType(), False),
        T.StructField("kind", T.StringType(), False),
    ]
)


class CheckpointLog:
    """Append-only city checkpoints of all jobs, in as few files as their size needs.

    ``done`` lines are appended after a city's leads are written; ending a job
    appends one ``cleared`` line, and readers ignore every line of the job up
    to its latest clear. Nothing is ever deleted or rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def mark_done(self, done: DataFrame) -> None:
        """Append (job_id, city, completed_at) lines."""
        rows = done.select("job_id", "city", "completed_at", F.lit("done").alias("kind"))
        rows.write.mode("append").parquet(self.path)

    def clear(self, job_ids: DataFrame, at) -> None:
        """Mark every checkpoint of these jobs as cleared (the jobs finished all their cities)."""
        rows = job_ids.select(
            "job_id", F.lit(None).cast("string").alias("city"), F.lit(at).cast("timestamp").alias("completed_at"),
            F.lit("cleared").alias("kind"),
        )
        rows.write.mode("append").parquet(self.path)

    def _lines(self) -> DataFrame:
        log = self.spark.read.schema(CHECKPOINT_LOG_SCHEMA).option("recursiveFileLookup", True).parquet(self.path)
        # Logs of earlier versions have a folder per job, and only its name tells the job.
        folder = F.regexp_extract("_metadata.file_path", r"/job_id=(-?\d+)/[^/]*$", 1).try_cast("long")
        return log.withColumn("job_id", F.coalesce("job_id", folder))

    def active(self) -> DataFrame:
        """The checkpoint lines still in force: (job_id, city, completed_at)."""
        if not self.exists():
            return self.spark.createDataFrame([], CHECKPOINT_LOG_SCHEMA).drop("kind")
        log = self._lines()
        cleared = log.filter(F.col("kind") == "cleared").groupBy("job_id").agg(F.max("completed_at").alias("_clr"))
        done = log.filter(F.col("kind") == "done").join(cleared, "job_id", "left")
        return done.filter(F.col("_clr").isNull() | (F.col("completed_at") > F.col("_clr"))).select(
            "job_id", "city", "completed_at"
        )
