"""Turning collected documents into packed training sequences.

STAGES run in order; each gets what the one before kept. ``run`` stores every
stage's result in the shared work folder and returns the last one.

All columns of the documents pass through unchanged, whatever their names; only
``text`` and, where there is one, its length ``n_chars`` change with the secrets.
Null texts are empty: the quality rules drop them. Repeated rows are copies. An
empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.llm import packing, quality, secrets, simhash
from leadsmith.llm.arrow import stored
from leadsmith.llm.queries import END_ID, WORD_VOCABULARY
from leadsmith.llm.token_ids import tokenizer_json
from leadsmith.session import work_path
from leadsmith.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that fail the corpus quality policy."""
    rows = quality.ledger(docs.select(F.struct("*").alias("document"), "text"))
    return rows.filter(~quality.rejected(quality.CORPUS_POLICY)).select("document.*")


def unused_name(name: str, docs: DataFrame) -> str:
    """The name, made longer until no column has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest id.

    Rows are told apart by a number of their own, so ids may be missing or
    repeat. A row without an id is kept if no row of its group has one.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    name = unused_name("key", docs)
    keyed = stored(docs.withColumn(name, key), "numbered-documents")
    groups = simhash.near_duplicates(keyed, id_col=name)
    first = groups.filter("id.row = component_id.row").select(F.col("id.row").alias("kept"))
    return keyed.alias("d").join(first.alias("f"), F.col(f"d.{name}.row") == F.col("f.kept"), "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    ledger = secrets.ScanLedger(spark, work_path(spark, "secret-ledger"))
    clean = secrets.redact(docs, ledger.scan(docs, secrets.CREDENTIALS))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pieces of the documents in sequences of 4096 token ids."""
    return packing.pack(docs, tokenizer_json(WORD_VOCABULARY), END_ID).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
