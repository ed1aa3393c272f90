"""Every job from pages to leads, merged with the earlier scored export, then cleaned and scored.

Earlier export rows come first, then the new rows in (job, city, link) order;
the first row per business name (compared as cleaned text) is kept across all
runs, so chain branches collapse and existing rows win, and the survivors go
through clean-and-score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_text
from ..operators.history import keep_first_per_key
from ..schemas import LEAD_TEXT_COLUMNS
from ..session import cut_lineage
from . import clean_and_score as e1
from .pages_to_leads import number_new_rows


def multi_job_leads(history_export: DataFrame, collected: DataFrame) -> DataFrame:
    """Scored, ranked leads of the earlier export plus all newly collected rows, one per name."""
    known = set(history_export.columns)
    text = [(F.col(c) if c in known else F.lit(None)).cast("string").alias(c) for c in LEAD_TEXT_COLUMNS]
    old = history_export.select("seq", *text)
    max_seq = old.agg(F.max("seq")).first()[0] or 0
    new = number_new_rows(collected, int(max_seq)).select("seq", *LEAD_TEXT_COLUMNS)
    both = old.select(F.lit(0).alias("_src"), "*").unionByName(new.select(F.lit(1).alias("_src"), "*"))
    # Names are compared in their cleaned form (as a key only: the values are
    # normalised once, by clean-and-score), so padded or sentinel variants collapse.
    keyed = both.withColumn("_name", normalize_text("business_name"))
    merged = keep_first_per_key(keyed, "_name", ["_src", "seq"]).drop("_src", "_name")
    return e1.clean_and_score(cut_lineage(merged))
