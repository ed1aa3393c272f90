"""Lead enrichment and outreach text, and per-market summaries of clean leads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import round_half_up

DEFAULT_INDUSTRY = "Ecommerce"
DEFAULT_QUALITY = "High"

DEFAULT_TEMPLATE = (
    "Hello {company} team,\n"
    "\n"
    "We help local businesses like {company} reach more customers online.\n"
    "Would you be open to a short call this week?\n"
    "\n"
    "Best regards"
)


def enrich_leads(leads: DataFrame, industry: str = DEFAULT_INDUSTRY, quality: str = DEFAULT_QUALITY) -> DataFrame:
    """seq, company_name and the constant industry and quality labels (no model is consulted)."""
    return leads.select(
        "seq",
        F.col("business_name").alias("company_name"),
        F.lit(industry).alias("industry"),
        F.lit(quality).alias("quality"),
    )


def outreach_text(leads: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """seq, email and the template with every ``{company}`` replaced by the business name."""
    return leads.select(
        "seq", "email", F.replace(F.lit(template), F.lit("{company}"), F.col("business_name")).alias("message")
    )


def country_type_summary(leads: DataFrame) -> DataFrame:
    """Per (country, business_type): clean leads, Hot leads, leads with email, mean score (1 dp)."""
    return leads.groupBy("country", "business_type").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("priority") == "Hot").alias("hot_leads"),
        F.count_if(F.col("email") != "").alias("with_email"),
        round_half_up(F.avg("lead_score")).alias("mean_score"),
    )


def contact_coverage(leads: DataFrame) -> DataFrame:
    """Per run: clean leads and how many carry a phone, website, email or any social link.

    ``email_share`` is the percentage of leads with an email (1 dp), the field
    that decides whether a lead can reach Hot.
    """
    social = (F.col("instagram") != "") | (F.col("facebook") != "") | (F.col("linkedin") != "")
    agg = leads.groupBy("spin").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("phone") != "").alias("with_phone"),
        F.count_if(F.col("website") != "").alias("with_website"),
        F.count_if(F.col("email") != "").alias("with_email"),
        F.count_if(social).alias("with_social"),
    )
    return agg.withColumn("email_share", round_half_up(F.col("with_email") * 100.0 / F.col("leads")))


def new_leads_per_run(leads: DataFrame, history: DataFrame) -> DataFrame:
    """Per run: clean leads, and how many are businesses whose name no earlier row (lower seq) had.

    ``history`` holds all normalised rows, also those that cleaning drops. The first row of each name is found with a partial aggregate (min seq per
    name) and joined back on the unique seq, so a very common name never
    gathers all its rows in one task.
    """
    firsts = history.groupBy("business_name").agg(F.min("seq").alias("seq")).select("seq")
    new = leads.join(firsts, "seq", "left_semi").groupBy("spin").agg(F.count(F.lit(1)).alias("new_businesses"))
    every = leads.groupBy("spin").agg(F.count(F.lit(1)).alias("leads"))
    return every.join(new, "spin", "left").select(
        "spin", "leads", F.coalesce(F.col("new_businesses"), F.lit(0)).cast("long").alias("new_businesses")
    )
