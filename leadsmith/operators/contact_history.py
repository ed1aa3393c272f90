"""How the contact details of each business changed over time.

A period is a stretch of sightings with the same value. A business that is seen
very often is split by day first: each day's rows shrink to one row per stretch,
and only those meet in the window that joins the stretches of all days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sql_text import WS_SQL, norm_sql
from ..functions.text import PY_WHITESPACE
from .clean import normalize_leads
from .partitioning import spread

TRACKED_FIELDS = ["phone", "website", "email", "address"]
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
#: Rows without a time form one day, which is split by this many places of the history.
UNTIMED_STRETCH = 100_000

_BUSINESS = ["business_name", "city", "field"]


def sighting_time(c: str) -> Column:
    """The text as 'YYYY-MM-DD HH:MM:SS', or '' if it is no valid time."""
    text = F.replace(F.col(c), F.lit("T"), F.lit(" "))
    valid = text.rlike(TIME_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()
    return F.when(valid, text).otherwise("")


def _stretches(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Number the stretches of equal ``same`` within each group, in order of time and seq."""
    group = Window.partitionBy(*keys).orderBy("time", "seq")
    changed = ~F.col("same").eqNullSafe(F.lag("same").over(group))
    return rows.withColumn("changed", changed.cast("int")).withColumn("stretch", F.sum("changed").over(group)).drop("changed")


def contact_history(raw: DataFrame) -> DataFrame:
    """One row per business, field and period: its value, first time, the next period's first time and its sightings.

    Values are compared without regard to case and to the amount of white space. Rows without a name are left out.
    """
    rows = normalize_leads(spread(raw)).filter("business_name <> ''")
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in TRACKED_FIELDS])
    seen = rows.select(
        F.lower("business_name").alias("business_name"), F.lower("city").alias("city"), "seq",
        sighting_time("scraped_at").alias("time"), F.inline(fields),
    ).filter("value <> ''")
    day = F.when(F.col("time") == "", F.floor(F.col("seq") / UNTIMED_STRETCH).cast("string")).otherwise(F.substring("time", 1, 10))
    seen = seen.select(
        "*", F.regexp_replace(F.lower("value"), f"[{PY_WHITESPACE}]+", " ").alias("same"),
        F.struct((F.col("time") != "").alias("timed"), day.alias("day")).alias("part"),
    )
    first = F.min(F.struct("time", "seq", "value", "same")).alias("first")
    daily = _stretches(seen, [*_BUSINESS, "part"]).groupBy(*_BUSINESS, "part", "stretch").agg(first, F.count(F.lit(1)).alias("sightings"))
    periods = _stretches(daily.select(*_BUSINESS, "first.*", "sightings"), _BUSINESS)
    periods = periods.groupBy(*_BUSINESS, F.col("stretch").alias("period_no")).agg(first, F.sum("sightings").alias("sightings"))
    following = F.lead("first.time").over(Window.partitionBy(*_BUSINESS).orderBy("period_no"))
    return periods.select(
        *_BUSINESS, "period_no", F.col("first.value").alias("value"), F.col("first.time").alias("valid_from"),
        following.alias("valid_to"), "sightings",
    )


# contact_history: periods of equal values per business and field.
CONTACT_HISTORY_SQL = f"""
WITH n AS (
  SELECT seq, lower({norm_sql("business_name")}) AS business_name, lower({norm_sql("city")}) AS city,
         replace({norm_sql("scraped_at")}, 'T', ' ') AS scraped,
         {", ".join(f"{norm_sql(c)} AS {c}" for c in TRACKED_FIELDS)}
  FROM raw_leads
), f AS (
  {" UNION ALL ".join(f"SELECT seq, business_name, city, scraped, '{c}' AS field, {c} AS value FROM n" for c in TRACKED_FIELDS)}
), v AS (
  SELECT * EXCLUDE (scraped),
         CASE WHEN regexp_matches(scraped, '{TIME_PATTERN}') AND try_cast(scraped AS TIMESTAMP) IS NOT NULL THEN scraped ELSE '' END AS time,
         regexp_replace(lower(value), '[' || {WS_SQL} || ']+', ' ', 'g') AS same
  FROM f WHERE value <> '' AND business_name <> ''
), c AS (
  SELECT *, CASE WHEN same IS DISTINCT FROM lag(same) OVER (PARTITION BY business_name, city, field ORDER BY time, seq) THEN 1 ELSE 0 END AS new
  FROM v
), p AS (
  SELECT *, sum(new) OVER (PARTITION BY business_name, city, field ORDER BY time, seq ROWS UNBOUNDED PRECEDING) AS period_no FROM c
), g AS (
  SELECT business_name, city, field, CAST(period_no AS BIGINT) AS period_no, arg_min(value, (time, seq)) AS value,
         min(time) AS valid_from, count(*) AS sightings
  FROM p GROUP BY business_name, city, field, p.period_no
)
SELECT business_name, city, field, period_no, value, valid_from,
       lead(valid_from) OVER (PARTITION BY business_name, city, field ORDER BY period_no) AS valid_to, sightings
FROM g
"""
