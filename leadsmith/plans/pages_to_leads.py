"""From archived pages to raw leads, for every valid collection job, as one plan.

Plan cities per country from the list pages, one search per (job, city), skip
cities a checkpoint marks done, read each search page's feed links, pair them
with their listing pages, extract and filter the listing fields, attach the
website contacts, and tag the rows with their job's run. Each page table is
tokenized once, where it is scanned, so no shuffle carries raw HTML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_text
from ..operators import cities as ct
from ..operators import extract as ex
from ..operators import planning as pl
from ..operators.ordering import with_position
from ..session import cut_lineage

LEAD_ROW_COLUMNS = [
    "job_id", "city_pos", "link_pos", "business_name", "phone", "website", "address", "instagram", "facebook",
    "linkedin", "email", "city", "spin", "scraped_at", "business_type", "country",
]


def chosen_cities(city_pages: DataFrame) -> DataFrame:
    return ct.first_city_table(ct.valid_city_names(ct.city_candidates(city_pages)), city_pages)


def planned_searches(jobs: DataFrame, city_pages: DataFrame, completed: DataFrame, **url_parts) -> DataFrame:
    """Remaining (job, city) searches of the valid jobs."""
    plan = pl.plan_searches(pl.valid_jobs(jobs), chosen_cities(city_pages), **url_parts)
    return pl.remaining_cities(plan, completed)


def utc_text(ts, fmt: str):
    """Render a timestamp as UTC wall-clock text whatever the session time zone is."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


def planned_pages(plan: DataFrame, search_pages: DataFrame) -> DataFrame:
    """page_id, url, has_feed, links and error of the latest page of each planned search."""
    read = ex.feed_links(search_pages.select("page_id", "url", "fetched_at", "html"))
    latest = ex.latest_per_url(read, ["page_id", "url", "fetched_at", "has_feed", "links", "error"])
    return latest.join(plan.select("url").distinct(), "url", "left_semi").drop("fetched_at")


def reached_searches(plan: DataFrame, searches: DataFrame) -> DataFrame:
    """The planned searches that jobs get to: a job fails at its first search page that can't be parsed.

    The cities before stay, and so do all other jobs.
    """
    failed = searches.filter(F.col("error").isNotNull()).select("url")
    if failed.isEmpty():
        return plan
    first = plan.join(failed, "url").groupBy("job_id").agg(F.min("city_pos").alias("failed_at"))
    reached = plan.join(first, "job_id", "left").filter("failed_at IS NULL OR city_pos < failed_at")
    return reached.select(*plan.columns)


def leads_with_contacts(searches: DataFrame, listing_pages: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Kept listing leads of the search pages with their website contacts."""
    attached = ex.attach_listing_pages(ex.link_rows(searches), listing_pages)
    leads = cut_lineage(ex.city_listing_leads(attached, ex.usable_listings(listing_pages)))
    return ex.attach_site_contacts(leads, ex.site_contacts(site_pages))


def run_spin(business_type, country, requested_at):
    """'<type> in <country> (YYYY-MM-DD HH:MM)' with the request time in UTC."""
    return F.format_string("%s in %s (%s)", business_type, country, utc_text(requested_at, "yyyy-MM-dd HH:mm"))


def collected_leads(
    plan: DataFrame, searches: DataFrame, jobs: DataFrame, listing_pages: DataFrame, site_pages: DataFrame
) -> DataFrame:
    """One raw lead row per (job_id, city_pos, link_pos) of the plan, read from its ``planned_pages``.

    A job that fails has the rows of the cities before.
    """
    plan = reached_searches(plan, searches)
    with_contacts = leads_with_contacts(searches, listing_pages, site_pages)
    rows = plan.join(searches.select(F.col("page_id").alias("search_page_id"), "url"), "url").join(
        with_contacts, "search_page_id"
    )
    job_cols = jobs.select(
        "job_id",
        strip_text("business_type").alias("business_type"),
        strip_text("country").alias("country"),
        "requested_at",
    )
    tagged = rows.join(job_cols, "job_id")
    return tagged.select(
        "job_id", "city_pos", "link_pos", "business_name", "phone", "website", "address", "instagram", "facebook",
        "linkedin", "email", "city",
        run_spin(F.col("business_type"), F.col("country"), F.col("requested_at")).alias("spin"),
        utc_text(F.col("requested_at"), "yyyy-MM-dd HH:mm:ss").alias("scraped_at"),
        "business_type", "country",
    )


def pages_to_leads(
    jobs: DataFrame,
    city_pages: DataFrame,
    search_pages: DataFrame,
    listing_pages: DataFrame,
    site_pages: DataFrame,
    completed: DataFrame,
    **url_parts,
) -> DataFrame:
    """Raw lead rows of all valid jobs. The plan and its search pages' links are stored once."""
    plan = cut_lineage(planned_searches(jobs, city_pages, completed, **url_parts))
    return collected_leads(plan, cut_lineage(planned_pages(plan, search_pages)), jobs, listing_pages, site_pages)


def number_new_rows(rows: DataFrame, after_seq: int) -> DataFrame:
    """Give collected rows ``seq`` after ``after_seq`` in (job, city_pos, link_pos) order."""
    return with_position(rows, [F.col("job_id"), F.col("city_pos"), F.col("link_pos")], "seq", base=after_seq + 1).frame
