"""Clean and score the raw lead history.

Normalise text, run the three in-run de-duplications, drop blank names,
score every survivor and rank by score (then ``seq``). Ranks come from a
distributed sort, so no step runs in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.sql_text import norm_sql
from ..functions.text import round_half_up
from ..operators.clean import clean_leads
from ..operators.ordering import with_position
from ..operators.score import score_leads
from ..schemas import LEAD_TEXT_COLUMNS, PRIORITIES
from ..sources.leads import read_raw_leads, write_table

SCORED_COLUMNS = ["seq", *LEAD_TEXT_COLUMNS, "has_website", "has_email", "has_social_media",
                  "contact_completeness", "lead_score", "priority"]


def scored_leads(raw: DataFrame) -> DataFrame:
    """Cleaned and scored leads, unranked (one row per surviving lead)."""
    return clean_leads(raw).transform(score_leads).select(*SCORED_COLUMNS)


def rank_by_score(scored: DataFrame, name: str = "score_rank") -> DataFrame:
    """Add the 1-based place by lead_score descending, then seq."""
    return with_position(scored, [F.desc("lead_score"), F.col("seq")], name).frame


def clean_and_score(raw: DataFrame) -> DataFrame:
    """The scored lead table with ``score_rank``."""
    return rank_by_score(scored_leads(raw)).select(*SCORED_COLUMNS, "score_rank")


def write_ranked(scored: DataFrame, path: str) -> dict[str, int]:
    """Replace the table at ``path`` with the ranked leads; returns rows_after, hot, warm and cold, counted while writing."""
    counts = Observation()
    priorities = [F.count_if(F.col("priority") == p).alias(p.lower()) for p in PRIORITIES]
    write_table(rank_by_score(scored).observe(counts, F.count(F.lit(1)).alias("rows_after"), *priorities), path)
    return counts.get


def run_clean_and_score(spark: SparkSession, raw_path: str, out_path: str) -> DataFrame:
    """Read the raw history (declared text schema), replace the scored table at ``out_path``, report the counts.

    An absent or empty history writes an empty, typed scored table. Returns the
    one-row summary: rows before (from the files' footers), rows after, Hot, Warm and Cold.
    """
    raw = read_raw_leads(spark, raw_path)
    counts = write_ranked(scored_leads(raw), out_path)
    return spark.range(1).select(*[F.lit(n).cast("long").alias(c) for c, n in {"rows_before": raw.count(), **counts}.items()])


def spin_summary(scored: DataFrame) -> DataFrame:
    """Per spin: surviving leads, Hot/Warm/Cold counts, mean score and completeness (1 dp)."""
    return scored.groupBy("spin").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("priority") == "Hot").alias("hot_leads"),
        F.count_if(F.col("priority") == "Warm").alias("warm_leads"),
        F.count_if(F.col("priority") == "Cold").alias("cold_leads"),
        round_half_up(F.avg("lead_score")).alias("mean_score"),
        round_half_up(F.avg("contact_completeness")).alias("mean_completeness"),
    )


_NORMALISED = ",\n       ".join(f"{norm_sql(c)} AS {c}" for c in LEAD_TEXT_COLUMNS)

_SCORED = """  SELECT *,
    CASE WHEN website <> '' THEN 'Yes' ELSE 'No' END AS has_website,
    CASE WHEN email <> '' THEN 'Yes' ELSE 'No' END AS has_email,
    CASE WHEN instagram <> '' OR facebook <> '' OR linkedin <> '' THEN 'Yes' ELSE 'No' END AS has_social_media,
    round(CAST((phone <> '')::INT + (website <> '')::INT + (email <> '')::INT + (instagram <> '')::INT
          + (facebook <> '')::INT + (linkedin <> '')::INT AS DOUBLE) / 6 * 100, 2) AS contact_completeness,
    CAST(20 * (phone <> '')::INT + 20 * (website <> '')::INT + 40 * (email <> '')::INT
          + 10 * (instagram <> '')::INT + 5 * (facebook <> '')::INT + 5 * (linkedin <> '')::INT AS INTEGER) AS lead_score"""

# Every normalised raw lead with its own score, as SQL over ``raw_leads``.
ROWS_SCORED_SQL = f"""
WITH k AS (
  SELECT seq,
       {_NORMALISED}
  FROM raw_leads
)
{_SCORED} FROM k
"""

# The surviving, scored leads of the raw history, as SQL over ``raw_leads``.
SCORED_LEADS_SQL = f"""
WITH n AS (
  SELECT seq,
       {_NORMALISED}
  FROM raw_leads
), w1 AS (
  SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY business_name, spin ORDER BY seq) = 1
), w2 AS (
  SELECT * FROM w1 QUALIFY email = '' OR row_number() OVER (PARTITION BY email, spin ORDER BY seq) = 1
), w3 AS (
  SELECT * FROM w2 QUALIFY phone = '' OR row_number() OVER (PARTITION BY phone, spin ORDER BY seq) = 1
), k AS (
  SELECT * FROM w3 WHERE business_name <> ''
), s AS (
{_SCORED}
  FROM k
)
SELECT *, CASE WHEN lead_score >= 70 THEN 'Hot' WHEN lead_score >= 40 THEN 'Warm' ELSE 'Cold' END AS priority
FROM s
"""

# clean_and_score: every surviving lead with its rank by score, then seq.
CLEAN_AND_SCORE_SQL = f"""
SELECT seq, {", ".join(LEAD_TEXT_COLUMNS)}, has_website, has_email, has_social_media,
       contact_completeness, lead_score, priority,
       CAST(row_number() OVER (ORDER BY lead_score DESC, seq) AS BIGINT) AS score_rank
FROM ({SCORED_LEADS_SQL})
"""

# spin_summary: per spin, counts per priority and rounded means.
SPIN_SUMMARY_SQL = f"""
SELECT spin, CAST(count(*) AS BIGINT) AS leads,
       CAST(count(*) FILTER (WHERE priority = 'Hot') AS BIGINT) AS hot_leads,
       CAST(count(*) FILTER (WHERE priority = 'Warm') AS BIGINT) AS warm_leads,
       CAST(count(*) FILTER (WHERE priority = 'Cold') AS BIGINT) AS cold_leads,
       round(avg(lead_score), 1) AS mean_score,
       round(avg(contact_completeness), 1) AS mean_completeness
FROM ({SCORED_LEADS_SQL})
GROUP BY spin
"""

# spin_cleaning_report: rows left per spin after each cleaning stage.
SPIN_CLEANING_REPORT_SQL = f"""
WITH n AS (
  SELECT seq,
       {_NORMALISED}
  FROM raw_leads
), w1 AS (
  SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY business_name, spin ORDER BY seq) = 1
), w2 AS (
  SELECT * FROM w1 QUALIFY email = '' OR row_number() OVER (PARTITION BY email, spin ORDER BY seq) = 1
), w3 AS (
  SELECT * FROM w2 QUALIFY phone = '' OR row_number() OVER (PARTITION BY phone, spin ORDER BY seq) = 1
), c AS (
  SELECT spin, 0 AS s FROM n
  UNION ALL SELECT spin, 1 FROM w1
  UNION ALL SELECT spin, 2 FROM w2
  UNION ALL SELECT spin, 3 FROM w3
  UNION ALL SELECT spin, 4 FROM w3 WHERE business_name <> ''
)
SELECT spin,
       CAST(count(*) FILTER (WHERE s = 0) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE s = 1) AS BIGINT) AS after_name,
       CAST(count(*) FILTER (WHERE s = 2) AS BIGINT) AS after_email,
       CAST(count(*) FILTER (WHERE s = 3) AS BIGINT) AS after_phone,
       CAST(count(*) FILTER (WHERE s = 4) AS BIGINT) AS kept
FROM c GROUP BY spin
"""
