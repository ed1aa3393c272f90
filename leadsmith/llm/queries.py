"""Data preparation jobs over a folder of tables; each takes (spark, base) and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import read_table
from . import bpe, exact, mtree, packing, quality, secrets, simhash, token_files, warc, wrappers
from .token_ids import tokenizer_json

END_ID = 2
SPACED_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def token_file_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write every document's ids to token files and read them back with positions and checksums."""
    docs = read_table(spark, base, "documents")
    return token_files.round_trip(docs, tokenizer_json(SPACED_VOCABULARY), END_ID).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into sequences of 4096 ids; one row per piece."""
    pieces = packing.pack(read_table(spark, base, "documents"), tokenizer_json(WORD_VOCABULARY), END_ID)
    return pieces.select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    return bpe.token_digests(read_table(spark, base, "documents"), tokenizer_json(WORD_VOCABULARY))


def simhash_components(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Every document's measurements and failure bits, and whether the corpus policy keeps it."""
    rows = quality.ledger(read_table(spark, base, "documents").select("doc_id", "text"))
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality.rejected(quality.BASE_POLICY).alias("base_failed"),
        (~quality.rejected(quality.CORPUS_POLICY)).alias("kept"),
        "n_lines",
        "failed",
    )


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts per kind, all spans, and a digest of them."""
    ledger = secrets.ScanLedger(spark, work_path(spark, "secret-ledger"))
    found = ledger.scan(read_table(spark, base, "documents"), secrets.CREDENTIALS)
    found = found.withColumn("text", secrets.span_text(F.col("spans")))
    return found.select(
        F.col("id").alias("doc_id"),
        *[secrets.count_kind(F.col("spans"), rule.kind).alias(f"n_{rule.kind}") for rule in secrets.CREDENTIALS.rules],
        F.sha2("text", 256).alias("base_sha256"),
        F.col("text").alias("spans"),
        F.lower(F.hex("content")).alias("content_sha256"),
    )


def archived_records(spark: SparkSession, base: str) -> DataFrame:
    """Write every page to WARC archives and read the records back."""
    found = warc.round_trip(read_table(spark, base, "pages"))
    return found.select(
        F.col("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 highest inner products for every 20th vector id."""
    found = mtree.top_products(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")


def page_text(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    found = wrappers.extract_text(read_table(spark, base, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the one that stays of its exact copies, found with a new index."""
    name = f"text_digests_{uuid.uuid4().hex[:12]}"
    index = exact.DigestIndex(spark, name, work_path(spark, name), buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = index.add(read_table(spark, base, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
