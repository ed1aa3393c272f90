"""CSV interchange: raw lead files in and out, and the dashboard export.

Lead CSVs are read with every column as text (no inference, no token read as
missing), quotes escaped by doubling, and newlines inside quoted fields kept;
a missing folder or an empty or header-only file reads as no rows.

The export is written by many tasks in list order: rows are range-partitioned
by position and each part file holds consecutive positions, with the header
line only in the first part, so the part files concatenated in name order are
one CSV. Small exports (the usual dashboard case) are a single file.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import csv_field, python_float_text
from ..schemas import EXPORT_HEADERS, LEAD_TEXT_COLUMNS
from ..session import store
from .leads import path_exists

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

#: Columns read at first; files that have more are read wider.
CSV_COLUMNS = 64

RAW_CSV_COLUMNS = ["seq", *LEAD_TEXT_COLUMNS]


def write_leads_csv(df: DataFrame, path: str) -> None:
    """A folder of headed UTF-8 CSV parts; every field quoted, quotes doubled, null as an empty field."""
    df.select(*[F.col(c).cast("string") for c in df.columns]).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_leads_csv(
    spark: SparkSession, path: str, columns: list[str] = RAW_CSV_COLUMNS, na_tokens: list[str] | None = None
) -> DataFrame:
    """Raw leads from headed CSV files: ``seq`` as BIGINT, everything else exactly as written.

    ``na_tokens`` optionally names whole-field values to read as missing (for
    files whose producer wrote placeholders such as ``NA``); by default no
    value is treated as missing, so a business named ``NA`` survives.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).withColumn("seq", F.col("seq").cast("long"))
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    if na_tokens:
        df = df.select(*[F.when(F.col(c).isin(*na_tokens), None).otherwise(F.col(c)).alias(c) for c in columns])
    return df.withColumn("seq", F.col("seq").cast("long")).select(*columns)


def read_headed_csv(
    spark: SparkSession, path: str, columns: Mapping[str, Sequence[str]], missing: Mapping[str, str]
) -> DataFrame:
    """CSV files whose headers differ, as one text table matched by each file's own header.

    ``columns`` gives the headers that each column may have. A file without one
    of the ``missing`` columns gives its value there; any other absent column is
    null. Absent, empty and header-only files give no rows. Files may lie in
    folders below ``path``.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    if not path_exists(spark, path):
        return spark.createDataFrame([], text)
    width, cut = CSV_COLUMNS, True
    while cut:
        rows = _csv_cells(spark, path, width)
        headers = store(rows.groupBy("file").agg(F.min("at").alias("first"), F.min_by("cells", "at").alias("header")), "csv-headers")
        # A header that ends in the first half of the cells read is whole.
        cut = not headers.filter(F.exists(F.slice("header", width // 2 + 1, width), F.isnotnull)).isEmpty()
        width *= 2
    body = rows.join(headers, "file").filter("at > first")

    def value(c: str, names: Sequence[str]) -> Column:
        place = F.greatest(*[F.array_position("header", n) for n in names], F.lit(0)).cast("int")
        absent = F.lit(missing.get(c)).cast("string")
        return F.when(place > 0, F.element_at("cells", F.greatest(place, F.lit(1)))).otherwise(absent).alias(c)

    return body.select(*[value(c, names) for c, names in columns.items()])


def _csv_cells(spark: SparkSession, path: str, width: int) -> DataFrame:
    """(file, at, cells): the first ``width`` fields of every record."""
    cells = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    options = CSV_READ_OPTIONS | {"header": "false", "mode": "PERMISSIVE", "lineSep": "\n", "recursiveFileLookup": "true"}
    # A file with quoted line breaks is read by one task, so its header has the file's lowest id.
    return spark.read.schema(cells).options(**options).csv(path).select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"), F.array(*cells.names).alias("cells")
    )


def export_lines(rows: DataFrame) -> DataFrame:
    """(position, line): the header as position 0, then one CSV line per exported row."""
    numbers = {f.name for f in rows.schema.fields if isinstance(f.dataType, T.DoubleType)}
    fields = [python_float_text(c) if c in numbers else csv_field(c) for c, _ in EXPORT_HEADERS]
    header = ",".join(h for _, h in EXPORT_HEADERS)
    head = rows.sparkSession.createDataFrame([(0, header)], "position long, line string")
    return head.unionByName(rows.select("position", F.concat_ws(",", *fields).alias("line")))


def write_export_csv(rows: DataFrame, path: str, total: int | None = None, rows_per_file: int = 1_000_000) -> None:
    """Write the export (rows with ``position``) as CSV text in position order."""
    n = total if total is not None else rows.count()
    parts = max(1, math.ceil((n + 1) / rows_per_file))
    lines = export_lines(rows).repartitionByRange(parts, "position").sortWithinPartitions("position")
    lines.select("line").write.mode("overwrite").option("lineSep", "\n").text(path)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back. Only its first part has the header, so that line is taken out as a row."""
    headers = [h for _, h in EXPORT_HEADERS]
    schema = T.StructType([T.StructField(h, T.StringType(), True) for h in headers])
    rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS | {"mode": "PERMISSIVE", "header": "false"}).csv(path)
    is_header = F.lit(True)
    for h in headers:
        is_header = is_header & F.col(f"`{h}`").eqNullSafe(h)
    return rows.filter(~is_header)
