"""The page archive table: key, url and html of every archived page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import url_file_key


def archive_rows(pages: DataFrame, source: str) -> DataFrame:
    return pages.select(
        F.lit(source).alias("source"), "page_id", url_file_key("url").alias("key"), "url", "html"
    )


def write_archive(rows: DataFrame, path: str) -> None:
    """Append archived pages, partitioned by source so each kind of page is read alone."""
    rows.write.mode("append").partitionBy("source").parquet(path)
