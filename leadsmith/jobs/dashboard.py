"""Dashboard jobs over the earlier scored export (``scored_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dashboard as d
from ..operators.search import LeadSearch
from ..session import work_path
from ..sources.csv import export_lines
from ..sources.scored import numbered_export, read_scored_export
from ..sources.tables import table_path


def load_scored_history(spark: SparkSession, base: str) -> DataFrame:
    """The conformed export with row ids."""
    return numbered_export(spark, table_path(base, "scored_history"))


def _conformed(spark: SparkSession, base: str) -> DataFrame:
    return d.conform_scored(read_scored_export(spark, table_path(base, "scored_history")))


def query_leads(spark: SparkSession, base: str, flt: d.LeadFilter | None = None,
                sort_by: str | None = None, sort_order: str | None = None) -> DataFrame:
    """The lead list (no filters, by score) with list positions."""
    return d.query_leads(load_scored_history(spark, base), flt, sort_by, sort_order)


def indexed_search(spark: SparkSession, base: str, term: str = "coffee") -> DataFrame:
    """The lead list for a search term, found through an index that is built in the work folder."""
    index = LeadSearch(spark, work_path(spark, "lead-search"))
    index.build(load_scored_history(spark, base))
    return d.query_leads(index.find(term))


def paginate_leads(spark: SparkSession, base: str, flt: d.LeadFilter | None = None,
                   sort_by: str | None = None, sort_order: str | None = None,
                   page: int = 1, page_size: int = d.DEFAULT_PAGE_SIZE) -> DataFrame:
    """First page of the lead list with totals."""
    return d.paginate_leads(load_scored_history(spark, base), flt, sort_by, sort_order, page, page_size)


def export_leads_csv(spark: SparkSession, base: str, flt: d.LeadFilter | None = None,
                     sort_by: str | None = None, sort_order: str | None = None,
                     all_on_empty: bool = False) -> DataFrame:
    """The exported rows in position order (write them with ``sources.csv.write_export_csv``)."""
    return d.export_rows(load_scored_history(spark, base), flt, sort_by, sort_order, all_on_empty)


def export_csv_text(spark: SparkSession, base: str) -> DataFrame:
    """The export's CSV records as text, numbered from the header on."""
    lines = export_lines(export_leads_csv(spark, base))
    return lines.select((F.col("position") + 1).alias("line_no"), "line")


def absolute_links(spark: SparkSession, base: str) -> DataFrame:
    """Website and social links of the conformed export made openable (https:// added, blanks null)."""
    return d.absolute_links(load_scored_history(spark, base))


def lead_stats(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures over the conformed export."""
    return d.lead_stats(_conformed(spark, base))


def priority_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Leads per priority, all three labels present."""
    return d.priority_distribution(_conformed(spark, base))


def score_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Leads per lead-score bucket, empty buckets kept."""
    return d.score_histogram(_conformed(spark, base))


def completeness_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Leads per contact-completeness bucket, empty buckets kept."""
    return d.completeness_histogram(_conformed(spark, base))


def dashboard_by_group(spark: SparkSession, base: str) -> DataFrame:
    """The headline figures and both charts for all leads, each run and each country."""
    export = read_scored_export(spark, table_path(base, "scored_history"))
    return d.figures_by_group(d.conform_scored(export, ["country"]))


def distinct_spins(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-blank run names, in code-point order."""
    return d.distinct_spins(_conformed(spark, base))
