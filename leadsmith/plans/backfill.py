"""Fill missing contacts of stored leads from the archived websites and score the leads anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.emails import first_business_email
from ..functions.text import non_blank
from ..operators.extract import latest_per_url, site_contacts
from ..operators.score import score_leads
from ..schemas import LEAD_TEXT_COLUMNS, SCORE_COLUMNS
from ..sources.leads import write_table
from .clean_and_score import rank_by_score

FILLED_FIELDS = ["email", "instagram", "facebook", "linkedin"]


def backfill_contacts(leads: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Scored leads with empty contacts taken from their website's latest page.

    Adds ``filled``, the names of the fields that were filled, and ``old_score``. Values that a lead has stay.
    """
    contacts = site_contacts(site_pages, first_business_email)
    site = latest_per_url(contacts, ["page_id", "url", "fetched_at", *FILLED_FIELDS])
    site = site.select(F.col("url").alias("_site"), F.struct(*FILLED_FIELDS).alias("_found"))
    gaps = F.lit(False)
    for c in FILLED_FIELDS:
        gaps = gaps | ~non_blank(c)
    # Leads that need no page get a key of their own that matches none, so they don't form one large group.
    key = F.when(non_blank("website") & gaps, F.col("website")).otherwise(F.concat(F.lit("\0"), F.col("seq")))
    joined = leads.withColumn("_site", key).join(site, "_site", "left")

    def found(c: str):
        return F.coalesce(F.col("_found")[c], F.lit(""))

    new = {c: ~non_blank(c) & (found(c) != "") for c in FILLED_FIELDS}
    names = F.concat_ws(",", *[F.when(new[c], F.lit(c)) for c in FILLED_FIELDS])
    texts = [F.when(new[c], found(c)).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in LEAD_TEXT_COLUMNS]
    filled = score_leads(joined.select("seq", *texts, names.alias("filled"), F.col("lead_score").alias("old_score")))
    return filled.select("seq", *LEAD_TEXT_COLUMNS, *SCORE_COLUMNS, "filled", "old_score")


def run_backfill(spark: SparkSession, leads: DataFrame, site_pages: DataFrame, out_path: str) -> DataFrame:
    """Replace the scored table at ``out_path`` with the filled leads, ranked anew, and return it."""
    write_table(rank_by_score(backfill_contacts(leads, site_pages)), out_path)
    return spark.read.parquet(out_path)
