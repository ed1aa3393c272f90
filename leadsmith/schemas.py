"""Declared schemas and column lists of the lead tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The text columns of a raw lead, in stored order.
LEAD_TEXT_COLUMNS = [
    "business_name",
    "phone",
    "website",
    "address",
    "instagram",
    "facebook",
    "linkedin",
    "email",
    "city",
    "spin",
    "scraped_at",
    "business_type",
    "country",
]

SOCIAL_COLUMNS = ["instagram", "facebook", "linkedin"]

# Contact fields counted by completeness, in the order they are weighed.
CONTACT_COLUMNS = ["phone", "website", "email", "instagram", "facebook", "linkedin"]

LEGACY_SPIN = "Legacy Run"

RAW_LEADS_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), False)] + [T.StructField(c, T.StringType(), True) for c in LEAD_TEXT_COLUMNS]
)

SCORE_COLUMNS = [
    "has_website",
    "has_email",
    "has_social_media",
    "contact_completeness",
    "lead_score",
    "priority",
]

SCORED_LEADS_SCHEMA = T.StructType(
    RAW_LEADS_SCHEMA.fields
    + [
        T.StructField("has_website", T.StringType(), False),
        T.StructField("has_email", T.StringType(), False),
        T.StructField("has_social_media", T.StringType(), False),
        T.StructField("contact_completeness", T.DoubleType(), False),
        T.StructField("lead_score", T.IntegerType(), False),
        T.StructField("priority", T.StringType(), False),
    ]
)

# Text columns of an earlier scored export that the dashboard conforms
# (null to '', strip; no sentinel step).
CONFORMED_TEXT_COLUMNS = [
    "business_name",
    "phone",
    "website",
    "address",
    "instagram",
    "facebook",
    "linkedin",
    "email",
    "city",
    "has_website",
    "has_email",
    "has_social_media",
    "priority",
    "spin",
    "scraped_at",
]

SCORED_HISTORY_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in LEAD_TEXT_COLUMNS]
    + [
        T.StructField(c, T.StringType(), True)
        for c in ["has_website", "has_email", "has_social_media", "contact_completeness", "lead_score", "priority"]
    ]
)

PRIORITIES = ["Hot", "Warm", "Cold"]

# Display headers of the scored CSV, keyed by column.
SCORED_CSV_HEADERS = {
    "has_website": "Has Website",
    "has_email": "Has Email",
    "has_social_media": "Has Social Media",
    "contact_completeness": "Contact Completeness %",
    "lead_score": "Lead Score",
    "priority": "Priority",
}

# The eleven exported columns and their display headers, in export order.
EXPORT_HEADERS = [
    ("business_name", "Business Name"),
    ("phone", "Phone"),
    ("email", "Email"),
    ("website", "Website"),
    ("instagram", "Instagram"),
    ("facebook", "Facebook"),
    ("linkedin", "LinkedIn"),
    ("city", "City"),
    ("lead_score", "Lead Score"),
    ("priority", "Priority"),
    ("contact_completeness", "Contact Completeness %"),
]

PROGRESS_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("job_id", T.LongType(), False),
        T.StructField("event_seq", T.LongType(), False),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("event_type", T.StringType(), False),
        T.StructField("state", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("message", T.StringType(), True),
        T.StructField("city_index", T.IntegerType(), True),
        T.StructField("total_cities", T.IntegerType(), True),
        T.StructField("business_index", T.IntegerType(), True),
        T.StructField("total_businesses", T.IntegerType(), True),
        T.StructField("city_leads_count", T.IntegerType(), True),
        T.StructField("total_leads", T.IntegerType(), True),
    ]
)

SITE_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), False),
        T.StructField("url", T.StringType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("html", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)
