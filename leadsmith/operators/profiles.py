"""One contact record per business over all runs, and what changed since an earlier export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_text, strip_text
from ..schemas import CONTACT_COLUMNS
from .history import keep_first_per_key
from .score import score_leads

PROFILE_COLUMNS = [
    "first_seq", "business_name", "city", "phone", "website", "address", "instagram", "facebook", "linkedin", "email",
    "lead_rows", "runs", "contact_completeness", "lead_score", "priority",
]

#: What a receiver of leads is told about, in this order.
COMPARED_COLUMNS = ["phone", "website", "email", "instagram", "facebook", "linkedin", "lead_score", "priority"]


def business_profiles(raw: DataFrame) -> DataFrame:
    """Rows of one name (in any case) as one record: each field from the first row that has it, scored anew.

    Sentinels count as missing with white space around them too. Rows without a name are left out.
    """
    fields = [*CONTACT_COLUMNS, "address", "city"]
    texts = [normalize_text(strip_text(c)).alias(c) for c in ["business_name", "spin", *fields]]
    leads = raw.select("seq", *texts).filter("business_name <> ''")

    def first_filled(c: str):
        return F.coalesce(F.min_by(c, F.when(F.col(c) != "", F.col("seq"))), F.lit("")).alias(c)

    merged = leads.groupBy(F.lower("business_name").alias("_name")).agg(
        F.min("seq").alias("first_seq"),
        F.min_by("business_name", "seq").alias("business_name"),
        *[first_filled(c) for c in fields],
        F.count(F.lit(1)).alias("lead_rows"),
        F.count_distinct("spin").alias("runs"),
    )
    return score_leads(merged).select(*PROFILE_COLUMNS)


def lead_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Businesses that are new, changed or gone between two scored lead tables, compared by exact name.

    Of several rows of a name the first by ``seq`` counts; rows without a name are left out.
    """

    def side(df: DataFrame, name: str) -> DataFrame:
        named = df.select("seq", "business_name", *COMPARED_COLUMNS).filter("business_name <> ''")
        first = keep_first_per_key(named.withColumn("lead_score", F.col("lead_score").cast("double")), "business_name", ["seq"])
        return first.select("business_name", F.struct("seq", *COMPARED_COLUMNS).alias(name))

    both = side(old, "old").join(side(new, "new"), "business_name", "full")
    differing = [F.when(F.col(f"old.{c}") != F.col(f"new.{c}"), c) for c in COMPARED_COLUMNS]
    fields = F.concat_ws(",", *differing)
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").when(fields != "", "changed")
    return both.select(
        "business_name",
        change.alias("change"),
        fields.alias("changed_fields"),
        *[F.col(f"{s}.{c}").alias(f"{s}_{c.removeprefix('lead_')}") for c in ("seq", "lead_score", "priority") for s in ("old", "new")],
    ).filter("change IS NOT NULL")
