"""Exact duplicates across deliveries, by an index of text digests that persists between runs.

The index is a table bucketed and sorted by digest, one row per distinct text. A
new delivery is reduced to one row per text, anti-joined with the index and the
rest appended; the index itself is never shuffled. Texts are equal when they
differ only in white space.

Of equal texts in one delivery the longest stays, then the one with the smallest
id, then any one row. A text that an earlier delivery brought keeps the row of
that delivery. Adding a delivery again gives the same result again. Null texts
are empty and equal each other; a row without an id stays only if no other has
its text. An empty delivery gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import store

WHITE_SPACE = " \t\n\v\f\r"
#: A text held by more than this share of a delivery's rows is joined by broadcast; there can't be more such texts.
MOST_HOT = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without white space."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256))


class DigestIndex:
    """The digests of all texts seen so far, as a bucketed table in the session's catalog.

    ``folder`` holds the table's files. A catalog that persists remembers the
    table; in others it is declared again over the same folder, with the same
    number of buckets and type of id. One delivery is added at a time.
    """

    def __init__(self, spark: SparkSession, table: str, folder: str, buckets: int = 256, id_type: str = "bigint"):
        self.spark, self.table, self.buckets = spark, table, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'"
        )

    def unseen(self, texts: DataFrame) -> DataFrame:
        """The rows of ``texts`` whose digest the index lacks."""
        return self._met(texts, "left_anti")

    def _met(self, texts: DataFrame, how: str) -> DataFrame:
        """Join texts with the index bucket by bucket."""
        return texts.repartition(self.buckets, "digest").join(self.spark.table(self.table).hint("merge"), "digest", how)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(id, keep_id, group_size, kept, digest) of every row, after appending the texts that are new.

        ``group_size`` counts the delivery's rows with the text, and ``kept``
        marks the one that stays.
        """
        text = F.coalesce(F.col(text_col), F.lit(""))
        rows = docs.select(F.col(id_col).alias("id"), text_digest(text).alias("digest"), F.char_length(text).alias("length"))
        rows = store(rows.withColumn("row", F.monotonically_increasing_id()), "text-digests")
        order = F.struct((-F.col("length")).alias("shorter"), F.col("id").isNull().alias("unnamed"), "id", "row")
        texts = rows.groupBy("digest").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
        texts = store(texts.select("digest", "best.id", "best.row", "group_size"), "distinct-texts")

        # Each task holds the texts of one bucket, so an append adds one file to each.
        self.unseen(texts).select("digest", F.col("id").alias("keep_id")).write.insertInto(self.table)
        decided = self._met(texts, "inner").select(
            "digest", "keep_id", "group_size", F.when(F.col("id").eqNullSafe(F.col("keep_id")), F.col("row")).alias("keep_row")
        )
        return self._per_row(rows, store(decided, "kept-texts"))

    def _per_row(self, rows: DataFrame, decided: DataFrame) -> DataFrame:
        """Join texts back to rows; the few texts that many rows share don't meet in one task each."""
        least = rows.count() // MOST_HOT
        hot = F.broadcast(decided.filter(F.col("group_size") > least))
        spread = rows.join(hot, "digest")
        rest = rows.join(hot.select("digest"), "digest", "left_anti").join(decided.filter(F.col("group_size") <= least), "digest")
        kept = F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept")
        return spread.unionByName(rest).select("id", "keep_id", "group_size", kept, "digest")
