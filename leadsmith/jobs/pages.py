"""Jobs over the page archive: extraction, city lists, planning and collection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import emails as em
from ..functions.sql_text import WS_SQL
from ..operators import cities as ct
from ..operators import extract as ex
from ..operators import planning as pl
from ..operators.clean import dedupe_name_in_run
from ..operators.history import LeadHistoryStore
from ..plans import collection
from ..plans import multi_job as e4
from ..plans import pages_to_leads as e3
from ..session import cut_lineage, work_path
from ..sources import archive
from ..sources.scored import read_scored_export
from ..sources.tables import read_table, table_path


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# -- listings ---------------------------------------------------------------

def listing_fields(spark: SparkSession, base: str) -> DataFrame:
    """Name, phone, address and website of every archived listing page."""
    return ex.listing_fields(_t(spark, base, "listing_pages")).select(*ex.LISTING_FIELD_COLUMNS)


def drop_interstitials(spark: SparkSession, base: str) -> DataFrame:
    """Listing fields with consent, sign-in and cookie pages removed."""
    return ex.drop_interstitials(ex.listing_fields(_t(spark, base, "listing_pages"))).select(*ex.LISTING_FIELD_COLUMNS)


def drop_empty_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listing fields of real listings that yielded at least one field."""
    return ex.usable_listings(_t(spark, base, "listing_pages"))


def listing_links(spark: SparkSession, base: str) -> DataFrame:
    """Ordered, distinct listing links of each search page's result feed."""
    return ex.listing_links(_t(spark, base, "search_pages"))


def sample_links(spark: SparkSession, base: str) -> DataFrame:
    """Quick mode: the first three listing links of each search page."""
    return ex.sample_links(listing_links(spark, base))


def attach_listing_pages(spark: SparkSession, base: str) -> DataFrame:
    """Each feed link paired with its archived listing page (latest fetch)."""
    return ex.attach_listing_pages(listing_links(spark, base), _t(spark, base, "listing_pages"))


def city_listing_leads(spark: SparkSession, base: str) -> DataFrame:
    """Listing leads of each search page: linked, extracted, interstitials and empty ones removed."""
    # Over the whole archive nearly every listing page is linked, so every page is tokenized once, unpruned.
    return ex.city_listing_leads(attach_listing_pages(spark, base), ex.usable_listings(_t(spark, base, "listing_pages")))


def attach_site_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Listing leads with email and social links from their website page."""
    leads = city_listing_leads(spark, base)
    return ex.attach_site_contacts(leads, ex.site_contacts(_t(spark, base, "site_pages")))


# -- websites ---------------------------------------------------------------

def first_contact_email(spark: SparkSession, base: str) -> DataFrame:
    """First non-placeholder email on each archived website."""
    return ex.first_contact_email(_t(spark, base, "site_pages"))


def first_social_links(spark: SparkSession, base: str) -> DataFrame:
    """First Instagram, Facebook and LinkedIn link on each archived website."""
    return ex.first_social_link_table(_t(spark, base, "site_pages"))


def last_site_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Variant contacts: last link per network and first email of any kind."""
    return ex.last_site_contacts(_t(spark, base, "site_pages"))


def all_emails(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct valid-looking email address per archived website."""
    return ex.all_emails(_t(spark, base, "site_pages"))


def email_count_tier(spark: SparkSession, base: str) -> DataFrame:
    """Distinct emails per website and its High/Medium/Low tier."""
    return ex.email_count_tier(_t(spark, base, "site_pages"))


def page_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per archived website: host, title, emails, link count and fetch time."""
    return ex.page_summary(_t(spark, base, "site_pages"))


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Store every page under its file key in an archive table in the work folder; what it holds, without the pages."""
    path = work_path(spark, "page-archive")
    for source, table in (("search", "search_pages"), ("listing", "listing_pages"), ("site", "site_pages")):
        archive.write_archive(archive.archive_rows(_t(spark, base, table), source), path)
    return spark.read.parquet(path).select("source", "page_id", "key", F.col("html").isNotNull().alias("has_html"))


# -- city lists -------------------------------------------------------------

def city_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Linked city-cell texts of every list table on the city-list pages."""
    return ct.city_candidates(_t(spark, base, "city_pages"))


def valid_city_names(spark: SparkSession, base: str) -> DataFrame:
    """City candidates filtered to plausible, first-in-table names."""
    return ct.valid_city_names(city_candidates(spark, base))


def first_city_table(spark: SparkSession, base: str) -> DataFrame:
    """Per country, the valid cities of the first list table with at least five."""
    return e3.chosen_cities(_t(spark, base, "city_pages"))


def resolve_cities(spark: SparkSession, base: str) -> DataFrame:
    """Ordered city list per country, the country itself when no table qualifies."""
    pages = _t(spark, base, "city_pages")
    return ct.resolve_cities(pages, e3.chosen_cities(pages))


def city_page_titles(spark: SparkSession, base: str) -> DataFrame:
    """Guessed list-page titles and the search phrase per country."""
    return ct.city_page_titles(_t(spark, base, "city_pages"))


def article_links(spark: SparkSession, base: str) -> DataFrame:
    """Encyclopedia article links of the city-list pages, namespace links left out."""
    return ct.article_links(_t(spark, base, "city_pages"))


def city_slugs(spark: SparkSession, base: str) -> DataFrame:
    """File-name slugs of the planned cities."""
    return ct.city_slugs(resolve_cities(spark, base))


# -- planning ---------------------------------------------------------------

def valid_jobs(spark: SparkSession, base: str) -> DataFrame:
    """Job requests validated, each rejected one with its reason."""
    return pl.valid_jobs(_t(spark, base, "scrape_jobs"))


def plan_searches(spark: SparkSession, base: str) -> DataFrame:
    """One map search per valid job and city, with its address."""
    return pl.plan_searches(pl.valid_jobs(_t(spark, base, "scrape_jobs")), e3.chosen_cities(_t(spark, base, "city_pages")))


def remaining_cities(spark: SparkSession, base: str) -> DataFrame:
    """Planned searches not yet checkpointed as finished."""
    return pl.remaining_cities(plan_searches(spark, base), _t(spark, base, "completed_cities"))


def checkpoint_cities(spark: SparkSession, base: str) -> DataFrame:
    """Checkpoint lines cleaned into one record per job and finished city."""
    return pl.checkpoint_cities(_t(spark, base, "completed_cities"))


def pages_to_leads(spark: SparkSession, base: str) -> DataFrame:
    """Raw lead rows of every valid job, from plan to website contacts, tagged with their run."""
    return e3.pages_to_leads(
        _t(spark, base, "scrape_jobs"),
        _t(spark, base, "city_pages"),
        _t(spark, base, "search_pages"),
        _t(spark, base, "listing_pages"),
        _t(spark, base, "site_pages"),
        _t(spark, base, "completed_cities"),
    )


def collection_run(spark: SparkSession, base: str) -> DataFrame:
    """The lead history after a collection run over the archive, kept with its checkpoints and events in the work folder."""
    history = LeadHistoryStore(spark, work_path(spark, "history"))
    # Names are compared only after the run has replaced its cities' rows.
    history.import_table(_t(spark, base, "raw_leads"), keep_repeats=True)
    checkpoints = pl.CheckpointLog(spark, work_path(spark, "checkpoints"))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    collection.collect(spark, base, history, checkpoints, work_path(spark, "events"), now)
    return dedupe_name_in_run(history.read())


def collection_events(spark: SparkSession, base: str) -> DataFrame:
    """The progress events of a collection run over the archive, numbered within each job."""
    run = collection.read_archive(spark, base, _t(spark, base, "completed_cities"))
    return collection.run_events(run.plan, run.searches, run.rows).select(*collection.EVENT_COLUMNS)


def pages_to_fetch(spark: SparkSession, base: str) -> DataFrame:
    """Addresses that open jobs need and the archive lacks, with the reason and the number of jobs."""
    run = collection.read_archive(spark, base, _t(spark, base, "completed_cities"))
    pages = [_t(spark, base, name) for name in ("search_pages", "listing_pages", "site_pages")]
    return collection.pages_to_fetch(run.plan, run.searches, run.rows, *pages)


def multi_job_leads(spark: SparkSession, base: str) -> DataFrame:
    """All jobs' collected leads merged with the earlier export, de-duplicated by name, scored."""
    collected = cut_lineage(pages_to_leads(spark, base))
    export = read_scored_export(spark, table_path(base, "scored_history"))
    return e4.multi_job_leads(export, collected)


_EMAILS_SQL = f"list_filter(regexp_extract_all(coalesce(html, ''), '{em.EMAIL_PATTERN}'), lambda x: true)"
_BLOCK = " OR ".join(f"contains(lower(x), '{m}')" for m in em.PLACEHOLDER_MARKERS)
_IMAGE = " OR ".join(f"ends_with(trim(lower(x), {WS_SQL}), '{s}')" for s in em.IMAGE_SUFFIXES)
_VALID = f"list_distinct_ordered(list_filter({_EMAILS_SQL}, lambda x: contains(trim(lower(x), {WS_SQL}), '@') AND contains(trim(lower(x), {WS_SQL}), '.') AND NOT ({_IMAGE})))"

# first_contact_email: first regex match that is not a placeholder address.
FIRST_CONTACT_EMAIL_SQL = f"""
SELECT page_id, url, coalesce(list_filter({_EMAILS_SQL}, lambda x: NOT ({_BLOCK}))[1], '') AS email FROM site_pages
"""

# all_emails: distinct valid-looking matches per page.
ALL_EMAILS_SQL = f"""
SELECT DISTINCT page_id, email FROM (
  SELECT page_id, unnest(list_filter({_EMAILS_SQL}, lambda x: contains(trim(lower(x), {WS_SQL}), '@')
    AND contains(trim(lower(x), {WS_SQL}), '.') AND NOT ({_IMAGE}))) AS email FROM site_pages)
"""

# email_count_tier: distinct valid addresses per page and the tier they give.
EMAIL_COUNT_TIER_SQL = f"""
WITH e AS ({ALL_EMAILS_SQL}), c AS (SELECT page_id, count(*) AS n FROM e GROUP BY page_id)
SELECT s.page_id, s.url, CAST(coalesce(c.n, 0) AS BIGINT) AS email_count,
  CASE WHEN coalesce(c.n, 0) >= 5 THEN 'High' WHEN coalesce(c.n, 0) >= 2 THEN 'Medium' ELSE 'Low' END AS tier
FROM site_pages s LEFT JOIN c ON c.page_id = s.page_id
"""

# valid_jobs: stripped requests, defaulted max_cities and the first reason to reject.
VALID_JOBS_SQL = f"""
WITH j AS (
  SELECT job_id, trim(coalesce(business_type, ''), {WS_SQL}) AS business_type,
    trim(coalesce(country, ''), {WS_SQL}) AS country, CAST(coalesce(max_cities, 30) AS INTEGER) AS max_cities
  FROM scrape_jobs
), r AS (
  SELECT *, CASE WHEN business_type = '' THEN 'blank business_type' WHEN country = '' THEN 'blank country'
    WHEN max_cities < 1 OR max_cities > 200 THEN 'max_cities out of range' END AS reject_reason FROM j
)
SELECT job_id, business_type, country, max_cities, reject_reason IS NULL AS valid, reject_reason FROM r
"""

# checkpoint_cities: one record per job and stripped, non-empty city.
CHECKPOINT_CITIES_SQL = f"""
SELECT job_id, trim(city, {WS_SQL}) AS city, min(completed_at) AS first_completed_at, CAST(count(*) AS BIGINT) AS lines
FROM completed_cities WHERE trim(coalesce(city, ''), {WS_SQL}) <> '' GROUP BY 1, 2
"""

# archive_pages: file keys of every archived page.
ARCHIVE_PAGES_SQL = """
SELECT source, page_id, replace(replace(replace(replace(replace(url, 'https://', ''), 'http://', ''), '/', '_'), '?', '_'), '&', '_') AS key,
  html IS NOT NULL AS has_html
FROM (SELECT 'search' AS source, page_id, url, html FROM search_pages
      UNION ALL SELECT 'listing', page_id, url, html FROM listing_pages
      UNION ALL SELECT 'site', page_id, url, html FROM site_pages)
"""
