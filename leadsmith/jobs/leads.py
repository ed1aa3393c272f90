"""Jobs over the raw lead history: cleaning, scoring and per-run reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx, classify, clusters, enrich, history, profiles, webhook
from ..operators import contact_history as periods
from ..operators import dashboard as d
from ..operators.clean import cleaning_report, normalize_leads
from ..plans import clean_and_score as e1
from ..plans import coverage
from ..plans.backfill import FILLED_FIELDS, run_backfill
from ..plans.refresh import refresh
from ..functions.sql_text import norm_sql
from ..schemas import LEAD_TEXT_COLUMNS, LEGACY_SPIN
from ..session import cut_lineage, work_path
from ..sources.leads import read_raw_leads
from ..sources.scored import read_scored_export
from ..sources.tables import read_table, table_path
from .pages import resolve_cities


def raw_leads(spark: SparkSession, base: str) -> DataFrame:
    """The raw lead history with its declared text schema."""
    return read_raw_leads(spark, table_path(base, "raw_leads"))


def clean_and_score(spark: SparkSession, base: str) -> DataFrame:
    """Every surviving lead of the raw history, scored and ranked."""
    return e1.clean_and_score(raw_leads(spark, base))


def spin_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run: Hot/Warm/Cold counts and mean score and completeness of the surviving leads."""
    return e1.spin_summary(e1.scored_leads(raw_leads(spark, base)))


def spin_cleaning_report(spark: SparkSession, base: str) -> DataFrame:
    """Per run: rows left after each cleaning stage."""
    return cleaning_report(raw_leads(spark, base)).select(
        "spin", "raw_rows", "after_name", "after_email", "after_phone", "kept"
    )


def _survivors(spark: SparkSession, base: str) -> DataFrame:
    return e1.scored_leads(raw_leads(spark, base))


def upsert_run(spark: SparkSession, base: str, spin: str = LEGACY_SPIN) -> DataFrame:
    """The raw history after merging in the run ``spin`` taken from the same table."""
    return history.upsert_from_table(raw_leads(spark, base), spin)


def merge_with_history(spark: SparkSession, base: str) -> DataFrame:
    """Earlier scored export first, then newly scored leads; one lead per business name."""
    old = d.conform_scored(read_scored_export(spark, table_path(base, "scored_history")))
    return history.merge_with_history(old, _survivors(spark, base))


def backfill_contacts(spark: SparkSession, base: str) -> DataFrame:
    """The scored leads with missing emails and social links filled from their websites, stored in the work folder."""
    filled = run_backfill(spark, _survivors(spark, base), read_table(spark, base, "site_pages"), work_path(spark, "filled-leads"))
    return filled.select(
        "seq", "business_name", "spin", "phone", "website", *FILLED_FIELDS, "filled", "old_score", "lead_score", "priority"
    )


def contact_history(spark: SparkSession, base: str) -> DataFrame:
    """The periods in which each business had a phone, website, email and address."""
    return periods.contact_history(raw_leads(spark, base))


def market_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Leads, Hot leads and latest request of every requested type in every listed city."""
    return coverage.market_coverage(read_table(spark, base, "scrape_jobs"), resolve_cities(spark, base), _survivors(spark, base))


def full_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The scored list after the whole chain has run on the archive, with its files in the work folder."""
    folder = work_path(spark, "refresh")
    refresh(spark, base, folder, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return spark.read.parquet(f"{folder}/scored").select(*e1.SCORED_COLUMNS, "score_rank", "source")


def business_profiles(spark: SparkSession, base: str) -> DataFrame:
    """One contact record per business over all runs, gaps filled from its other rows, scored anew."""
    return profiles.business_profiles(raw_leads(spark, base))


def lead_changes(spark: SparkSession, base: str) -> DataFrame:
    """Businesses that are new, changed or gone in the cleaned leads since the earlier scored export."""
    old = d.conform_scored(read_scored_export(spark, table_path(base, "scored_history")))
    return profiles.lead_changes(old, _survivors(spark, base))


def webhook_payloads(spark: SparkSession, base: str, batch_size: int = webhook.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Notification payloads of the scored leads in batches of consecutive ranks."""
    return webhook.webhook_payloads(clean_and_score(spark, base), batch_size)


def deliver_payloads(spark: SparkSession, base: str, url: str | None = None, secret: str | None = None,
                     enabled: bool = False) -> DataFrame:
    """Delivery outcome per payload batch; delivery is off unless an endpoint is configured."""
    return webhook.deliver_payloads(webhook_payloads(spark, base), url, secret, enabled=enabled)


def enrich_leads(spark: SparkSession, base: str) -> DataFrame:
    """Clean leads with the constant industry and quality labels."""
    return enrich.enrich_leads(_survivors(spark, base))


def outreach_text(spark: SparkSession, base: str) -> DataFrame:
    """One outreach message per clean lead from the default template."""
    return enrich.outreach_text(_survivors(spark, base))


def country_type_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per country and business type: clean leads, Hot leads, leads with email, mean score."""
    return enrich.country_type_summary(_survivors(spark, base))


def contact_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per run: clean leads and how many carry each contact channel."""
    return enrich.contact_coverage(_survivors(spark, base))


def new_leads_per_run(spark: SparkSession, base: str) -> DataFrame:
    """Per run: clean leads and how many are businesses not seen in any earlier row."""
    raw = raw_leads(spark, base)
    return enrich.new_leads_per_run(e1.scored_leads(raw), normalize_leads(raw))


def approx_distinct_phones(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct phone numbers per run (HyperLogLog), before de-duplication."""
    return approx.approx_distinct_phones(raw_leads(spark, base))


def approx_top_email_domains(spark: SparkSession, base: str) -> DataFrame:
    """The 20 most frequent email domains in the raw history."""
    return approx.top_email_domains(raw_leads(spark, base))


def lead_entity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Clusters of clean leads sharing a phone, email or website (smallest seq as id)."""
    return clusters.lead_entity_clusters(cut_lineage(_survivors(spark, base)))


def industry_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Predicted business type for every clean lead whose run did not record one."""
    return classify.classify_missing_types(cut_lineage(_survivors(spark, base)))


_RAW_COLS = ", ".join(["seq", *LEAD_TEXT_COLUMNS])
_NORMALISED_RAW = "SELECT seq, " + ", ".join(f"{norm_sql(c)} AS {c}" for c in LEAD_TEXT_COLUMNS) + " FROM raw_leads"

# upsert_run with the Legacy Run spin: every normalised row that is first of its (name, spin).
UPSERT_RUN_SQL = f"""
SELECT {_RAW_COLS} FROM ({_NORMALISED_RAW})
QUALIFY row_number() OVER (PARTITION BY business_name, spin ORDER BY seq) = 1
"""

# merge_with_history: export rows first, then new leads; first row per business name.
MERGE_WITH_HISTORY_SQL = f"""
WITH h AS (
  SELECT 'history' AS source, 0 AS r, seq, business_name, spin, lead_score, priority FROM ({d.CONFORMED_SQL})
), n AS (
  SELECT 'new' AS source, 1 AS r, seq, business_name, spin, CAST(lead_score AS DOUBLE) AS lead_score, priority
  FROM ({e1.SCORED_LEADS_SQL})
)
SELECT source, seq, business_name, spin, lead_score, priority
FROM (SELECT * FROM h UNION ALL SELECT * FROM n)
QUALIFY row_number() OVER (PARTITION BY business_name ORDER BY r, seq) = 1
"""

# enrich_leads with the default labels.
ENRICH_LEADS_SQL = f"""
SELECT seq, business_name AS company_name, '{enrich.DEFAULT_INDUSTRY}' AS industry, '{enrich.DEFAULT_QUALITY}' AS quality
FROM ({e1.SCORED_LEADS_SQL})
"""

_TEMPLATE_SQL = "'" + enrich.DEFAULT_TEMPLATE.replace("'", "''") + "'"

# outreach_text with the default template.
OUTREACH_TEXT_SQL = f"""
SELECT seq, email, replace({_TEMPLATE_SQL}, '{{company}}', business_name) AS message
FROM ({e1.SCORED_LEADS_SQL})
"""

# country_type_summary: per market, clean leads, Hot leads, leads with email and mean score.
COUNTRY_TYPE_SUMMARY_SQL = f"""
SELECT country, business_type, CAST(count(*) AS BIGINT) AS leads,
       CAST(count(*) FILTER (WHERE priority = 'Hot') AS BIGINT) AS hot_leads,
       CAST(count(*) FILTER (WHERE email <> '') AS BIGINT) AS with_email,
       round(avg(lead_score), 1) AS mean_score
FROM ({e1.SCORED_LEADS_SQL})
GROUP BY country, business_type
"""

# approx_top_email_domains, counted exactly: the 20 most frequent domains.
TOP_EMAIL_DOMAINS_SQL = f"""
SELECT lower(regexp_extract(email, '[^@]*$')) AS domain, CAST(count(*) AS BIGINT) AS rows
FROM ({_NORMALISED_RAW}) WHERE email <> '' AND contains(email, '@')
GROUP BY 1 QUALIFY count(*) >= 0.0005 * sum(count(*)) OVER () ORDER BY rows DESC, domain LIMIT 20
"""

# contact_coverage: per run, leads with each contact channel and the email share.
CONTACT_COVERAGE_SQL = f"""
SELECT spin, CAST(count(*) AS BIGINT) AS leads,
  CAST(count(*) FILTER (WHERE phone <> '') AS BIGINT) AS with_phone,
  CAST(count(*) FILTER (WHERE website <> '') AS BIGINT) AS with_website,
  CAST(count(*) FILTER (WHERE email <> '') AS BIGINT) AS with_email,
  CAST(count(*) FILTER (WHERE instagram <> '' OR facebook <> '' OR linkedin <> '') AS BIGINT) AS with_social,
  round(count(*) FILTER (WHERE email <> '') * 100.0 / count(*), 1) AS email_share
FROM ({e1.SCORED_LEADS_SQL})
GROUP BY spin
"""

# new_leads_per_run: per run, clean leads and those whose name first appears there.
NEW_LEADS_PER_RUN_SQL = f"""
WITH s AS ({e1.SCORED_LEADS_SQL}), f AS (SELECT business_name, min(seq) AS seq FROM ({_NORMALISED_RAW}) GROUP BY business_name)
SELECT s.spin, CAST(count(*) AS BIGINT) AS leads,
  CAST(count(*) FILTER (WHERE s.seq = f.seq) AS BIGINT) AS new_businesses
FROM s JOIN f USING (business_name)
GROUP BY s.spin
"""
