"""Dashboard queries over a scored lead table.

The stored scored table is conformed once (text stripped, score columns made
numeric, unknown priorities defaulted, rows numbered in file order) and the
list, page, export and chart queries read it. Filters are plain column
predicates over the conformed table, so Catalyst pushes the comparisons on
``lead_score`` and ``id`` to the Parquet scan when the table is stored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sql_text import strip_sql
from ..functions.text import absolute_link, py_strip, round_half_up, strip_text
from ..operators.ordering import Positioned, stretch, with_position
from ..schemas import CONFORMED_TEXT_COLUMNS, EXPORT_HEADERS, LEGACY_SPIN, PRIORITIES, SCORED_CSV_HEADERS

CONFORMED_COLUMNS = [
    "id",
    "seq",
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
    "contact_completeness",
    "lead_score",
    "priority",
    "spin",
    "scraped_at",
]

LIST_COLUMNS = [
    "position",
    "id",
    "business_name",
    "phone",
    "email",
    "website",
    "city",
    "lead_score",
    "priority",
    "contact_completeness",
    "spin",
    "scraped_at",
]

# Fields that a search term is looked for in.
SEARCH_FIELDS = ["business_name", "phone", "email", "website", "city"]

SORTABLE = ["business_name", "phone", "email", "website", "lead_score", "priority", "contact_completeness"]
TEXT_SORTABLE = {"business_name", "phone", "email", "website", "priority"}

# Closed score ranges of the score chart, and completeness ranges of the completeness chart.
SCORE_BUCKETS = [("0-20", 0, 20), ("21-40", 21, 40), ("41-60", 41, 60), ("61-80", 61, 80), ("81-100", 81, 100)]
COMPLETENESS_BUCKETS = [("0-25%", 0, 25), ("26-50%", 26, 50), ("51-75%", 51, 75), ("76-100%", 76, 100)]

MAX_PAGE_SIZE = 500
DEFAULT_PAGE_SIZE = 25


NUMBER = r"(?i)^[+-]?(\d+\.?\d*(e[+-]?\d+)?|\.\d+(e[+-]?\d+)?|inf|infinity)$"


def coerce_number(c: str) -> Column:
    """The number the text spells (infinities kept); null, blank, NaN or junk give 0."""
    text = py_strip(F.col(c).cast("string"))
    # Spark's cast also takes Java's own forms, such as 85d and 0x1p3.
    v = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)


def conform_scored(df: DataFrame, more_text: Sequence[str] = ()) -> DataFrame:
    """Conform an earlier scored export without numbering it.

    The 15 text fields: null to '' and strip (no sentinel step). Score and
    completeness to numbers. A priority other than exactly Hot, Warm or Cold
    becomes Cold. Score columns may carry their display headers. Missing columns are added: spin as ``Legacy Run``, text as '',
    numbers as 0. ``more_text`` names further text columns to keep.
    """
    df = df.withColumnsRenamed({header: c for c, header in SCORED_CSV_HEADERS.items()})
    present = set(df.columns)
    out = []
    for c in ["seq", *CONFORMED_TEXT_COLUMNS, *more_text, "contact_completeness", "lead_score"]:
        if c == "seq":
            out.append(F.col("seq").cast("long").alias("seq") if "seq" in present else F.lit(None).cast("long").alias("seq"))
        elif c in ("contact_completeness", "lead_score"):
            out.append(coerce_number(c).alias(c) if c in present else F.lit(0.0).alias(c))
        elif c in present:
            out.append(strip_text(c).alias(c))
        else:
            out.append(F.lit(LEGACY_SPIN if c == "spin" else "").alias(c))
    conformed = df.select(*out)
    conformed = conformed.withColumn(
        "priority", F.when(F.col("priority").isin(*PRIORITIES), F.col("priority")).otherwise(F.lit("Cold"))
    )
    return conformed


def number_rows(conformed: DataFrame) -> DataFrame:
    """Add ``id``, the 0-based place of each row in ``seq`` order."""
    numbered = with_position(conformed, [F.col("seq")], "id", base=0).frame
    return numbered.select(*CONFORMED_COLUMNS)


@dataclass
class LeadFilter:
    """Optional, AND-ed lead list filters; an unset field filters nothing."""

    search: str | None = None
    priority: str | None = None
    min_score: float | None = None
    max_score: float | None = None
    spin: str | None = None
    start_date: str | None = None
    end_date: str | None = None
    regex: bool = False

    def condition(self) -> Column | None:
        parts: list[Column] = []
        term = (self.search or "").strip()
        if term:
            term = term.lower()
            if self.regex:
                parts.append(_any(F.lower(F.col(c)).rlike(term) for c in SEARCH_FIELDS))
            else:
                parts.append(_any(F.lower(F.col(c)).contains(F.lit(term)) for c in SEARCH_FIELDS))
        for col, value in (("priority", self.priority), ("spin", self.spin)):
            if value and value.lower() != "all":
                parts.append(F.lower(F.col(col)) == F.lit(value.lower()))
        if self.min_score is not None:
            parts.append(F.col("lead_score") >= F.lit(float(self.min_score)))
        if self.max_score is not None:
            parts.append(F.col("lead_score") <= F.lit(float(self.max_score)))
        day = F.substring(F.col("scraped_at"), 1, 10)
        if self.start_date:
            parts.append(day >= F.lit(self.start_date))
        if self.end_date:
            parts.append(day <= F.lit(self.end_date))
        return _all(parts)


def _any(cols) -> Column:
    out = None
    for c in cols:
        out = c if out is None else out | c
    return out


def _all(cols) -> Column | None:
    out = None
    for c in cols:
        out = c if out is None else out & c
    return out


def filter_leads(conformed: DataFrame, flt: LeadFilter | None) -> DataFrame:
    cond = flt.condition() if flt else None
    return conformed if cond is None else conformed.filter(cond)


def sort_spec(sort_by: str | None, sort_order: str | None) -> tuple[str, bool]:
    """(column, ascending) of the list order; unknown columns sort by score, descending unless 'asc'."""
    col = sort_by if sort_by in SORTABLE else "lead_score"
    return col, (sort_order or "").lower() == "asc"


def _sort_key(column: str) -> Column:
    return F.lower(F.col(column)) if column in TEXT_SORTABLE else F.col(column)


def _list_order(sort_by: str | None, sort_order: str | None) -> list[Column]:
    col, asc = sort_spec(sort_by, sort_order)
    key = _sort_key(col)
    return [key.asc() if asc else key.desc(), F.col("id").asc()]


def _sorted_positions(filtered: DataFrame, sort_by: str | None, sort_order: str | None) -> Positioned:
    return with_position(filtered, _list_order(sort_by, sort_order), "position")


def query_leads(
    conformed: DataFrame, flt: LeadFilter | None = None, sort_by: str | None = None, sort_order: str | None = None
) -> DataFrame:
    """Matching leads with their 1-based list position."""
    positioned = _sorted_positions(filter_leads(conformed, flt), sort_by, sort_order)
    return positioned.frame.select(*LIST_COLUMNS)


def paginate_leads(
    conformed: DataFrame,
    flt: LeadFilter | None = None,
    sort_by: str | None = None,
    sort_order: str | None = None,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """One page of the list, with total, page, page_size and total_pages on every row.

    No table is sorted or stored for it: late pages are found by counting ranges of the list.
    """
    size = max(1, min(MAX_PAGE_SIZE, int(page_size)))
    filtered = filter_leads(conformed, flt)
    total = filtered.count()
    spark = conformed.sparkSession
    page_schema = T.StructType(
        [f for f in _list_schema(conformed).fields]
        + [
            T.StructField("total", T.LongType()),
            T.StructField("page", T.IntegerType()),
            T.StructField("page_size", T.IntegerType()),
            T.StructField("total_pages", T.IntegerType()),
        ]
    )
    if total == 0:
        any_rows = conformed.limit(1).count() > 0
        pages = 1 if any_rows else 0
        return spark.createDataFrame([(None,) * 12 + (0, 1, size, pages)], page_schema)
    total_pages = math.ceil(total / size)
    p = max(1, min(int(page), total_pages))
    before = (p - 1) * size
    order = _list_order(sort_by, sort_order)
    column, ascending = sort_spec(sort_by, sort_order)
    keyed = filtered.withColumn("_key", _sort_key(column))
    rows = stretch(keyed, [("_key", ascending), ("id", True)], before, size)
    # At most one page of rows is left to number.
    place = F.row_number().over(Window.orderBy(*order)) + F.lit(before).cast("long")
    return rows.withColumn("position", place).select(
        *LIST_COLUMNS,
        F.lit(total).cast("long").alias("total"),
        F.lit(p).cast("int").alias("page"),
        F.lit(size).cast("int").alias("page_size"),
        F.lit(total_pages).cast("int").alias("total_pages"),
    )


def _list_schema(conformed: DataFrame) -> T.StructType:
    types = {f.name: f.dataType for f in conformed.schema.fields}
    types["position"] = T.LongType()
    return T.StructType([T.StructField(c, types[c]) for c in LIST_COLUMNS])


EXPORT_COLUMNS = ["position"] + [c for c, _ in EXPORT_HEADERS]


def export_rows(
    conformed: DataFrame,
    flt: LeadFilter | None = None,
    sort_by: str | None = None,
    sort_order: str | None = None,
    all_on_empty: bool = False,
) -> DataFrame:
    """Export rows in list order; with ``all_on_empty`` an empty match exports every lead in id order."""
    positioned = _sorted_positions(filter_leads(conformed, flt), sort_by, sort_order)
    if positioned.total == 0 and all_on_empty:
        everything = with_position(conformed, [F.col("id")], "position")
        return everything.frame.select(*EXPORT_COLUMNS)
    return positioned.frame.select(*EXPORT_COLUMNS)


def absolute_links(conformed: DataFrame) -> DataFrame:
    """id and the website and social links made absolute (blank becomes null)."""
    return conformed.select("id", *[absolute_link(c).alias(c) for c in ["website", "instagram", "facebook", "linkedin"]])


def figure_aggregates() -> list[Column]:
    """Every headline figure and chart count of the dashboard."""
    score, comp = F.col("lead_score"), F.col("contact_completeness")
    return [
        F.count("lead_score").alias("total_leads"),
        *[F.count_if(F.col("priority") == p).alias(f"{p.lower()}_leads") for p in PRIORITIES],
        F.avg(score).alias("_avg_score"),
        F.avg(comp).alias("_avg_completeness"),
        *[F.count_if(score.between(lo, hi)).alias(f"score_{i}") for i, (_, lo, hi) in enumerate(SCORE_BUCKETS)],
        *[F.count_if(comp.between(lo, hi)).alias(f"comp_{i}") for i, (_, lo, hi) in enumerate(COMPLETENESS_BUCKETS)],
    ]


def dashboard_figures(conformed: DataFrame) -> DataFrame:
    return conformed.agg(*figure_aggregates())


def _headline() -> list[Column | str]:
    means = [F.coalesce(round_half_up(f"_{c}"), F.lit(0.0)).alias(c) for c in ("avg_score", "avg_completeness")]
    return ["total_leads", *[f"{p.lower()}_leads" for p in PRIORITIES], *means]


def lead_stats(conformed: DataFrame) -> DataFrame:
    return dashboard_figures(conformed).select((F.col("total_leads") > 0).alias("has_data"), *_headline())


def _bucket_column(chart: str, label: str) -> str:
    return f"{chart}_{label.rstrip('%').replace('-', '_')}"


def figures_by_group(conformed: DataFrame, groups: Sequence[str] = ("spin", "country")) -> DataFrame:
    """The headline figures and both charts for all leads and for each value of every group column, in one pass.

    ``level`` is ``all`` or the column, ``value`` its value. Without leads only the row for all is left, with zeros.
    """
    # A row of nulls counts nowhere, but gives an empty table its row for all.
    nothing = conformed.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in conformed.schema])
    rows = conformed.unionByName(nothing)
    level, value = F.lit("all"), F.lit("")
    for c in groups:
        level, value = F.when(F.grouping(c) == 0, F.lit(c)).otherwise(level), F.when(F.grouping(c) == 0, F.col(c)).otherwise(value)
    figures = rows.groupingSets([[], *[[F.col(c)] for c in groups]], *[F.col(c) for c in groups]).agg(
        level.alias("level"), value.alias("value"), *figure_aggregates()
    )
    charts = [("score", SCORE_BUCKETS, "score"), ("comp", COMPLETENESS_BUCKETS, "completeness")]
    counts = [
        F.col(f"{short}_{i}").alias(_bucket_column(chart, b[0])) for short, buckets, chart in charts for i, b in enumerate(buckets)
    ]
    return figures.filter("level = 'all' OR total_leads > 0").select("level", "value", *_headline(), *counts)


def _unpivot(figures: DataFrame, labels: list[str], cols: list[str], name: str) -> DataFrame:
    pairs = [F.struct(F.lit(lbl).alias(name), F.col(c).cast("long").alias("leads")) for lbl, c in zip(labels, cols)]
    return figures.select(F.explode(F.array(*pairs)).alias("_r")).select(f"_r.{name}", "_r.leads")


def priority_distribution(conformed: DataFrame) -> DataFrame:
    return _unpivot(dashboard_figures(conformed), PRIORITIES, [f"{p.lower()}_leads" for p in PRIORITIES], "priority")


def score_histogram(conformed: DataFrame) -> DataFrame:
    labels = [b[0] for b in SCORE_BUCKETS]
    return _unpivot(dashboard_figures(conformed), labels, [f"score_{i}" for i in range(len(labels))], "bucket")


def completeness_histogram(conformed: DataFrame) -> DataFrame:
    labels = [b[0] for b in COMPLETENESS_BUCKETS]
    return _unpivot(dashboard_figures(conformed), labels, [f"comp_{i}" for i in range(len(labels))], "bucket")


def distinct_spins(conformed: DataFrame) -> DataFrame:
    """Distinct non-empty spins, case-sensitive, with their 1-based place in code-point order."""
    spins = conformed.select("spin").filter(F.col("spin") != "").distinct()
    return with_position(spins, [F.col("spin")], "position").frame.select("spin", "position")


def _strip_all_sql() -> str:
    cols = []
    for c in CONFORMED_TEXT_COLUMNS:
        if c == "priority":
            p = strip_sql("priority")
            cols.append(f"CASE WHEN {p} IN ('Hot', 'Warm', 'Cold') THEN {p} ELSE 'Cold' END AS priority")
        else:
            cols.append(f"{strip_sql(c)} AS {c}")
    nums = []
    for c in ("contact_completeness", "lead_score"):
        v = f"TRY_CAST({strip_sql(c)} AS DOUBLE)"
        nums.append(f"coalesce(CASE WHEN isnan({v}) THEN NULL ELSE {v} END, 0.0) AS {c}")
    return ",\n  ".join(cols + nums)


# The conformed export with row ids, as SQL over ``scored_history``.
CONFORMED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY seq) - 1 AS BIGINT) AS id, {", ".join(CONFORMED_COLUMNS[1:])}
FROM (SELECT seq,
  {_strip_all_sql()}
  FROM scored_history)
"""

LOAD_SCORED_HISTORY_SQL = CONFORMED_SQL

# query_leads with no filters: score descending, ties by id.
QUERY_LEADS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lead_score DESC, id) AS BIGINT) AS position,
       {", ".join(LIST_COLUMNS[1:])}
FROM ({CONFORMED_SQL})
"""

# paginate_leads, first page of 25 with no filters.
PAGINATE_LEADS_SQL = f"""
WITH q AS ({QUERY_LEADS_SQL}), t AS (SELECT count(*) AS n FROM q)
SELECT q.*, CAST(t.n AS BIGINT) AS total, CAST(1 AS INTEGER) AS page, CAST(25 AS INTEGER) AS page_size,
       CAST(greatest(ceil(t.n / 25.0), 1) AS INTEGER) AS total_pages
FROM q, t WHERE q.position <= 25
"""

# export_leads_csv with no filters: every lead in list order.
EXPORT_LEADS_CSV_SQL = f"""
SELECT position, business_name, phone, email, website, instagram, facebook, linkedin, city,
       lead_score, priority, contact_completeness
FROM (SELECT CAST(row_number() OVER (ORDER BY lead_score DESC, id) AS BIGINT) AS position, *
      FROM ({CONFORMED_SQL}))
"""


def _abs_sql(c: str) -> str:
    v = f"trim({c})"
    return (
        f"CASE WHEN {v} IS NULL OR {v} = '' THEN NULL WHEN regexp_matches({v}, '^(?i)https?://') THEN {v} "
        f"ELSE 'https://' || {v} END AS {c}"
    )


# absolute_links: website and social values as openable links.
ABSOLUTE_LINKS_SQL = f"""
SELECT id, {", ".join(_abs_sql(c) for c in ["website", "instagram", "facebook", "linkedin"])}
FROM ({CONFORMED_SQL})
"""

# lead_stats: headline figures over the whole conformed table.
LEAD_STATS_SQL = f"""
SELECT count(*) > 0 AS has_data, CAST(count(*) AS BIGINT) AS total_leads,
       CAST(count(*) FILTER (WHERE priority = 'Hot') AS BIGINT) AS hot_leads,
       CAST(count(*) FILTER (WHERE priority = 'Warm') AS BIGINT) AS warm_leads,
       CAST(count(*) FILTER (WHERE priority = 'Cold') AS BIGINT) AS cold_leads,
       coalesce(round(avg(lead_score), 1), 0.0) AS avg_score,
       coalesce(round(avg(contact_completeness), 1), 0.0) AS avg_completeness
FROM ({CONFORMED_SQL})
"""

_COUNTS_SQL = ", ".join(
    f"CAST(count(*) FILTER (WHERE {c} BETWEEN {lo} AND {hi}) AS BIGINT) AS {_bucket_column(chart, label)}"
    for c, chart, buckets in (("lead_score", "score", SCORE_BUCKETS), ("contact_completeness", "completeness", COMPLETENESS_BUCKETS))
    for label, lo, hi in buckets
)

# figures_by_group: the headline figures and charts for all leads, each run and each country.
FIGURES_BY_GROUP_SQL = f"""
WITH c AS (SELECT c.*, h.country FROM ({CONFORMED_SQL}) c JOIN (SELECT seq, {strip_sql("country")} AS country FROM scored_history) h USING (seq)),
g AS (SELECT 'all' AS level, '' AS value, * FROM c UNION ALL SELECT 'spin', spin, * FROM c UNION ALL SELECT 'country', country, * FROM c)
SELECT level, value, CAST(count(*) AS BIGINT) AS total_leads,
       CAST(count(*) FILTER (WHERE priority = 'Hot') AS BIGINT) AS hot_leads,
       CAST(count(*) FILTER (WHERE priority = 'Warm') AS BIGINT) AS warm_leads,
       CAST(count(*) FILTER (WHERE priority = 'Cold') AS BIGINT) AS cold_leads,
       round(avg(lead_score), 1) AS avg_score, round(avg(contact_completeness), 1) AS avg_completeness, {_COUNTS_SQL}
FROM g GROUP BY level, value
"""

# priority_distribution: the three priorities with their counts, zeros kept.
PRIORITY_DISTRIBUTION_SQL = f"""
SELECT p.priority, CAST(count(c.priority) AS BIGINT) AS leads
FROM (VALUES ('Hot'), ('Warm'), ('Cold')) AS p(priority)
LEFT JOIN ({CONFORMED_SQL}) c ON c.priority = p.priority
GROUP BY p.priority
"""


def _bucket_sql(col: str, buckets) -> str:
    values = ", ".join(f"('{lbl}', {lo}, {hi})" for lbl, lo, hi in buckets)
    return f"""
SELECT b.bucket, CAST(count(c.{col}) AS BIGINT) AS leads
FROM (VALUES {values}) AS b(bucket, lo, hi)
LEFT JOIN ({CONFORMED_SQL}) c ON c.{col} BETWEEN b.lo AND b.hi
GROUP BY b.bucket
"""


# score_histogram and completeness_histogram: closed buckets, empty ones kept.
SCORE_HISTOGRAM_SQL = _bucket_sql("lead_score", SCORE_BUCKETS)
COMPLETENESS_HISTOGRAM_SQL = _bucket_sql("contact_completeness", COMPLETENESS_BUCKETS)

# distinct_spins: non-empty spins in code-point order.
DISTINCT_SPINS_SQL = f"""
SELECT spin, CAST(row_number() OVER (ORDER BY spin COLLATE C) AS BIGINT) AS position
FROM (SELECT DISTINCT spin FROM ({CONFORMED_SQL}) WHERE spin <> '')
"""
