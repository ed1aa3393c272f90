"""Cheap, bounded-error summaries over the raw history and the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .clean import normalize_leads

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Domains with fewer of the emails are noise, not chains or placeholders.
MIN_DOMAIN_SHARE = 0.0005


def approx_distinct_phones(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per normalised spin: estimated distinct non-empty phones (exact text), before de-duplication.

    One sketch per spin, merged map-side, so a run holding most rows costs no
    more than its share of the scan.
    """
    norm = normalize_leads(raw)
    phone = F.when(F.col("phone") != "", F.col("phone"))
    return norm.groupBy("spin").agg(F.approx_count_distinct(phone, rsd).cast("long").alias("distinct_phones"))


def top_email_domains(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent email domains (text after the last '@', lower-cased) with a share of MIN_DOMAIN_SHARE.

    Counting is a partial (map-side) aggregation, so the shuffle carries one
    row per domain per task; counts are exact, which is within any error bound.
    """
    norm = normalize_leads(raw).select("email")
    mails = norm.filter((F.col("email") != "") & F.col("email").contains("@"))
    domains = mails.select(F.lower(F.substring_index("email", "@", -1)).alias("domain"))
    counted = domains.groupBy("domain").agg(F.count(F.lit(1)).alias("rows"))
    total = counted.agg(F.sum("rows").alias("n"))
    common = counted.join(F.broadcast(total), F.col("rows") >= F.col("n") * MIN_DOMAIN_SHARE).select("domain", "rows")
    return common.orderBy(F.desc("rows"), F.asc("domain")).limit(k)


def interval_quantiles(intervals: DataFrame, column: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """One row per q: q and the approximate q-quantile of ``column`` (rank error about 1/accuracy)."""
    agg = intervals.agg(F.percentile_approx(column, list(qs), accuracy).alias("_q"))
    return agg.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_q").alias("v"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.v").cast("double").alias("interval_s"))
