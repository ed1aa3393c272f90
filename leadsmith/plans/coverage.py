"""Where leads exist and where they are missing, per requested business type and listed city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.planning import valid_jobs
from .pages_to_leads import run_spin


def market_coverage(jobs: DataFrame, cities: DataFrame, leads: DataFrame) -> DataFrame:
    """One row per requested type and city row, with its leads, Hot leads and latest request.

    ``cities`` has country, city_pos and city; ``leads`` are scored. A lead belongs to the valid jobs whose run
    name it carries. Types, countries and cities are compared without regard to case.
    """
    runs = valid_jobs(jobs, ["requested_at"]).filter("valid").select(
        run_spin(F.col("business_type"), F.col("country"), F.col("requested_at")).alias("spin"),
        F.lower("business_type").alias("business_type"), F.lower("country").alias("_country"), "requested_at",
    ).groupBy("spin", "business_type", "_country").agg(F.max("requested_at").alias("requested_at"))
    # Counted per run and city before the join, so a run with very many leads is small there.
    counts = leads.groupBy("spin", F.lower("city").alias("_city")).agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(F.col("priority") == "Hot").alias("hot_leads")
    )
    place = ["business_type", "_country", "_city"]
    found = runs.join(counts, "spin").groupBy(*place).agg(
        F.sum("leads").alias("leads"), F.sum("hot_leads").alias("hot_leads"), F.max("requested_at").alias("last_requested")
    )
    # The report itself has a row for each type and city.
    report = runs.select("business_type").distinct().crossJoin(cities.select("country", "city_pos", "city"))
    report = report.withColumns({"_country": F.lower("country"), "_city": F.lower("city")})
    none = F.lit(0).cast("long")
    return report.join(found, place, "left").select(
        "business_type", "country", "city_pos", "city",
        F.coalesce("leads", none).alias("leads"), F.coalesce("hot_leads", none).alias("hot_leads"), "last_requested",
    )
