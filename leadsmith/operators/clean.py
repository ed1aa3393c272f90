"""Lead cleaning: text normalisation and the three keep-first de-duplications.

"First" always means the lowest ``seq`` (the row's place in the collected
history). The stages are sequential on purpose: a row removed by an earlier
stage cannot evict a later row, and a blank-named row can still evict a
named one before blank names are dropped.

Each stage is a window partitioned by its key and the run (spin), ordered by
``seq``, keeping ``row_number() == 1``; Spark plans that as a
``WindowGroupLimit`` both before and after the shuffle, so a hot key is cut
down on the map side. Blank emails and phones never collide, so they get
``seq`` as an extra partition key instead of all landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_text
from ..schemas import LEAD_TEXT_COLUMNS, LEGACY_SPIN
from .partitioning import spread

def normalize_leads(df: DataFrame) -> DataFrame:
    """Normalise the text columns and fill the run columns.

    Present text columns: null and the whole values nan, 0, 0.0, None become
    '', then Python whitespace is stripped. An absent ``spin`` column means
    rows collected before runs were recorded (``Legacy Run``); other absent
    text columns become ''. Other columns pass through with text nulls as ''
    and other nulls as 0.
    """
    present = set(df.columns)
    exprs: list[Column] = []
    for c in df.columns:
        if c in LEAD_TEXT_COLUMNS:
            exprs.append(normalize_text(c).alias(c))
        elif c == "seq":
            exprs.append(F.col(c))
        else:
            dtype = df.schema[c].dataType.simpleString()
            fill = F.lit("") if dtype == "string" else F.lit(0).cast(dtype)
            exprs.append(F.coalesce(F.col(c), fill).alias(c))
    for c in LEAD_TEXT_COLUMNS:
        if c not in present:
            exprs.append((F.lit(LEGACY_SPIN) if c == "spin" else F.lit("")).alias(c))
    out = df.select(*exprs)
    ordered = ["seq"] + LEAD_TEXT_COLUMNS
    return out.select(*ordered, *[c for c in out.columns if c not in ordered])


def _first_per_key(key: str, salt_blank: bool) -> Column:
    parts = [F.col(key), F.col("spin")]
    if salt_blank:
        parts.append(F.when(F.col(key) == "", F.col("seq")))
    return F.row_number().over(Window.partitionBy(*parts).orderBy("seq"))


def dedupe_name_in_run(df: DataFrame) -> DataFrame:
    """First row per (business_name, spin); a blank name is an ordinary key."""
    return df.withColumn("_rn", _first_per_key("business_name", False)).filter("_rn = 1").drop("_rn")


def dedupe_email_in_run(df: DataFrame) -> DataFrame:
    """First row per (email, spin) among the rows given; blank emails all stay."""
    return df.withColumn("_rn", _first_per_key("email", True)).filter("_rn = 1").drop("_rn")


def dedupe_phone_in_run(df: DataFrame) -> DataFrame:
    """First row per (phone, spin) among the rows given; blank phones all stay. Digits are not normalised."""
    return df.withColumn("_rn", _first_per_key("phone", True)).filter("_rn = 1").drop("_rn")


def drop_blank_names(df: DataFrame) -> DataFrame:
    return df.filter(F.col("business_name") != "")


def drop_repeats(normalized: DataFrame) -> DataFrame:
    """The three in-run de-duplications of normalised leads, then drop blank names."""
    return (
        normalized.transform(dedupe_name_in_run)
        .transform(dedupe_email_in_run)
        .transform(dedupe_phone_in_run)
        .transform(drop_blank_names)
    )


def clean_leads(raw: DataFrame) -> DataFrame:
    """Normalise, then drop repeated leads and blank names."""
    return spread(raw).transform(normalize_leads).transform(drop_repeats)


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Per normalised spin: rows entering cleaning and rows left after each stage.

    Each stage is one aggregation to the first row per key that also adds up the
    counts of the stages before, so a key with very many rows shrinks before the shuffle.
    """
    blank_apart = F.when(F.col("key") == "", F.col("seq"))

    def stage(df: DataFrame, key: str, counts: list[str], keep: list[str]) -> DataFrame:
        first = F.min_by(F.struct(*keep), "seq").alias("first")
        salt = [] if key == "business_name" else [blank_apart.alias("apart")]
        grouped = df.withColumn("key", F.col(key)).groupBy("spin", "key", *salt).agg(
            F.min("seq").alias("seq"), first, *[F.sum(c).alias(c) for c in counts]
        )
        return grouped.select("spin", "seq", "first.*", *counts, F.lit(1).alias("left"))

    rows = spread(raw).transform(normalize_leads).withColumn("raw_rows", F.lit(1))
    named = stage(rows, "business_name", ["raw_rows"], ["business_name", "email", "phone"]).withColumnRenamed("left", "after_name")
    mailed = stage(named, "email", ["raw_rows", "after_name"], ["business_name", "phone"]).withColumnRenamed("left", "after_email")
    phoned = stage(mailed, "phone", ["raw_rows", "after_name", "after_email"], ["business_name"])
    return phoned.groupBy("spin").agg(
        *[F.sum(c).alias(c) for c in ("raw_rows", "after_name", "after_email")],
        F.count(F.lit(1)).alias("after_phone"),
        F.count_if(F.col("business_name") != "").alias("kept"),
    )
