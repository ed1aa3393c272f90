"""Lead scoring: contact flags, completeness, score and priority.

Weights and thresholds are parameters; the defaults are the scoring rules of
the lead cleaner this library replaces.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import non_blank, yes_no
from ..schemas import CONTACT_COLUMNS, SOCIAL_COLUMNS

# Points a lead earns for each non-empty contact field.
DEFAULT_WEIGHTS = {"phone": 20, "website": 20, "email": 40, "instagram": 10, "facebook": 5, "linkedin": 5}

# Lowest score of a Hot lead, and of a Warm lead.
HOT_AT = 70
WARM_AT = 40


def priority_of(score: Column, hot_at: int = HOT_AT, warm_at: int = WARM_AT) -> Column:
    return F.when(score >= hot_at, "Hot").when(score >= warm_at, "Warm").otherwise("Cold")


def score_leads(
    df: DataFrame,
    weights: Mapping[str, int] = DEFAULT_WEIGHTS,
    hot_at: int = HOT_AT,
    warm_at: int = WARM_AT,
) -> DataFrame:
    """Add has_website, has_email, has_social_media, contact_completeness, lead_score, priority."""
    filled = sum((F.when(non_blank(c), 1).otherwise(0) for c in CONTACT_COLUMNS), F.lit(0))
    score = sum((F.when(non_blank(c), w).otherwise(0) for c, w in weights.items()), F.lit(0)).cast("int")
    social = None
    for c in SOCIAL_COLUMNS:
        social = non_blank(c) if social is None else social | non_blank(c)
    return df.select(
        "*",
        yes_no(non_blank("website")).alias("has_website"),
        yes_no(non_blank("email")).alias("has_email"),
        yes_no(social).alias("has_social_media"),
        F.round(filled.cast("double") / F.lit(len(CONTACT_COLUMNS)) * F.lit(100.0), 2).alias("contact_completeness"),
        score.alias("lead_score"),
        priority_of(score, hot_at, warm_at).alias("priority"),
    )
