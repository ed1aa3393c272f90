"""A collection run over the page archive, written the way the collector keeps its files.

For all valid jobs at once: plan the remaining cities (finished ones come from
the checkpoint log), turn the archived pages into lead rows, number the new
rows after the stored history in (job, city, link) order, replace the stored
rows of the cities just read, then, and only then, checkpoint those cities,
clear the checkpoints of jobs that have finished every city, and append the
run's progress events. A job whose pages are missing yields no rows. One that
meets a search page which can't be parsed ends there in state error, keeps its
cities so far and does not stop the others. Nothing is looped per job on the
driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import extract as ex
from ..operators import planning as pl
from ..operators.history import LeadHistoryStore
from ..schemas import PROGRESS_EVENTS_SCHEMA
from ..session import cut_lineage
from ..sources.tables import read_table
from . import pages_to_leads as e3

EVENT_COLUMNS = [
    "job_id", "event_seq", "event_type", "state", "city", "city_index", "total_cities", "business_index",
    "total_businesses", "city_leads_count",
]


@dataclass
class CollectionResult:
    rows_written: int
    cities_checkpointed: int
    jobs_finished: int


def run_events(plan: DataFrame, searches: DataFrame, rows: DataFrame) -> DataFrame:
    """Progress events of one run per job of ``plan``, numbered from 1, and ``total_leads`` at each finished city.

    A run starts, and for each city starts it, reports the number of listings
    found and every listing, and finishes it; then the run ends. A city whose
    search page is missing, empty or without a feed only starts and finishes.
    One whose page can't be parsed starts and ends the run in state error, with
    the reason as its message.
    """
    found = searches.select("url", F.when(F.col("has_feed"), F.size("links")).alias("links"), "error")
    leads = rows.groupBy("job_id", "city_pos").agg(F.count(F.lit(1)).cast("int").alias("leads"))
    # A job has at most MAX_CITIES_LIMIT cities, so its windows are small.
    job = Window.partitionBy("job_id")
    so_far = job.orderBy("city_pos")
    cities = plan.join(found, "url", "left").join(leads, ["job_id", "city_pos"], "left").select(
        "job_id", "city", "city_pos", "links", F.coalesce("leads", F.lit(0)).alias("leads"), "error",
        F.row_number().over(so_far).alias("index"), F.count(F.lit(1)).over(job).cast("int").alias("cities"),
        F.count("error").over(so_far.rowsBetween(Window.unboundedPreceding, -1)).alias("failed"),
    ).filter("failed = 0")

    def event(kind: str, place=None):
        return F.struct(F.lit(kind).alias("kind"), (F.lit(None) if place is None else place).cast("int").alias("place"))

    def where(condition, events):
        return F.when(condition, events).otherwise(F.array().cast("array<struct<kind:string,place:int>>"))

    events = F.concat(
        where(F.col("index") == 1, F.array(event("run_start"))),
        F.array(event("city_start")),
        where(F.col("links").isNotNull(), F.array(event("businesses_found"))),
        where(F.col("links") > 0, F.transform(F.sequence(F.lit(1), "links"), lambda i: event("business_progress", i))),
        where(F.col("error").isNull(), F.array(event("city_done"))),
        where((F.col("index") == F.col("cities")) | F.col("error").isNotNull(), F.array(event("run_end"))),
    )
    earlier = F.coalesce(F.sum(F.size("events")).over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cities = cities.withColumn("events", events).select(
        "*", earlier.alias("earlier"), F.sum("leads").over(so_far).cast("int").alias("total")
    )
    kind = F.col("e.kind")
    of_city, of_listing = kind.isin("city_start", "city_done"), kind.isin("businesses_found", "business_progress")
    return cities.select("*", F.posexplode("events").alias("at", "e")).select(
        "job_id",
        (F.col("earlier") + F.col("at") + 1).cast("long").alias("event_seq"),
        kind.alias("event_type"),
        F.when(kind == "run_start", "running").when(kind == "run_end", F.when(F.col("error").isNull(), "completed").otherwise("error")).alias("state"),
        F.when(of_city | of_listing, F.col("city")).alias("city"),
        F.when(of_city, F.col("index")).alias("city_index"),
        F.when(of_city, F.col("cities")).alias("total_cities"),
        F.col("e.place").alias("business_index"),
        F.when(of_listing, F.col("links")).alias("total_businesses"),
        F.when(kind == "city_done", F.col("leads")).alias("city_leads_count"),
        F.when(kind == "city_done", F.col("total")).alias("total_leads"),
        F.when(kind == "run_end", F.col("error")).alias("message"),
    )


def pages_to_fetch(
    plan: DataFrame, searches: DataFrame, rows: DataFrame, search_pages: DataFrame, listing_pages: DataFrame, site_pages: DataFrame
) -> DataFrame:
    """(kind, url, reason, jobs): addresses that the planned cities need and the archive lacks.

    An address is missing, or its latest page has no html (failed) or is a consent page instead of a listing.
    """
    needed = plan.select(F.lit("search").alias("kind"), "url", "job_id")
    links = plan.join(searches, "url").select(F.lit("listing").alias("kind"), F.explode("links").alias("url"), "job_id")
    sites = rows.filter("website <> ''").select(F.lit("site").alias("kind"), F.col("website").alias("url"), "job_id")
    needed = needed.unionByName(links).unionByName(sites).groupBy("kind", "url").agg(F.count_distinct("job_id").alias("jobs"))

    def latest(kind: str, pages: DataFrame, consent) -> DataFrame:
        reason = F.when(F.col("html").isNull(), "failed").when(consent, "consent").otherwise("")
        states = pages.select("page_id", "url", "fetched_at", reason.alias("reason"))
        return ex.latest_per_url(states, ["page_id", "url", "fetched_at", "reason"]).select(F.lit(kind).alias("kind"), "url", "reason")

    never = F.lit(False)
    stored = (
        latest("search", search_pages, never)
        .unionByName(latest("listing", listing_pages, F.lower("final_url").contains(ex.CONSENT_HOST_MARK)))
        .unionByName(latest("site", site_pages, never))
    )
    reason = F.coalesce("reason", F.lit("missing"))
    return needed.join(stored, ["kind", "url"], "left").select("kind", "url", reason.alias("reason"), "jobs").filter("reason <> ''")


@dataclass
class Collected:
    """What a run reads: its remaining searches, their latest pages and the lead rows (all stored)."""

    plan: DataFrame
    searches: DataFrame
    rows: DataFrame


def read_archive(spark: SparkSession, archive: str, finished: DataFrame) -> Collected:
    """Plan and read the cities of ``archive`` (a folder of page tables) that ``finished`` does not list."""

    def t(name: str) -> DataFrame:
        return read_table(spark, archive, name)

    jobs = t("scrape_jobs")
    plan = cut_lineage(e3.planned_searches(jobs, t("city_pages"), finished))
    searches = cut_lineage(e3.planned_pages(plan, t("search_pages")))
    rows = cut_lineage(e3.collected_leads(plan, searches, jobs, t("listing_pages"), t("site_pages")))
    return Collected(plan, searches, rows)


def collect(
    spark: SparkSession,
    archive: str,
    history: LeadHistoryStore,
    checkpoints: pl.CheckpointLog,
    events_path: str,
    at: dt.datetime,
) -> CollectionResult:
    """Run every valid job of ``archive`` (a folder of page tables) and write the results."""
    if not checkpoints.exists():  # lines from before this log are taken over once, so a finished job can clear them
        checkpoints.mark_done(read_table(spark, archive, "completed_cities"))
    run = read_archive(spark, archive, checkpoints.active())
    numbered = e3.number_new_rows(run.rows, history.max_seq())
    history.replace_cities(numbered.drop("job_id", "city_pos", "link_pos"))
    # Checkpoints only after the rows are stored, and only for search pages that could be read.
    readable = run.searches.filter("has_feed IS NOT NULL").select("url")
    read = e3.reached_searches(run.plan, run.searches).join(readable, "url", "left_semi")
    checkpoints.mark_done(read.select("job_id", "city", F.lit(at).cast("timestamp").alias("completed_at")))
    left = run.plan.join(read, ["job_id", "city_pos"], "left_anti")
    complete_jobs = run.plan.select("job_id").distinct().join(left, "job_id", "left_anti")
    checkpoints.clear(complete_jobs, at)
    run_base = int(at.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    events = run_events(run.plan, run.searches, run.rows).select(
        "*",
        (F.lit(run_base) + F.col("job_id")).cast("long").alias("run_id"),
        F.lit(at).cast("timestamp").alias("ts"),
    )
    events.select(*PROGRESS_EVENTS_SCHEMA.names).write.mode("append").parquet(events_path)
    return CollectionResult(run.rows.count(), read.count(), complete_jobs.count())
