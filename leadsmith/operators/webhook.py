"""Webhook notification payloads and their delivery.

Scored leads are cut into batches of ``batch_size`` consecutive ranks, so every
payload is bounded in size no matter how large the table grows, and each batch
is built by its own group. Delivery runs on the executors, one request per
payload, and never raises: every outcome is returned as a row.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import json_safe_number
from ..schemas import LEAD_TEXT_COLUMNS, SCORED_CSV_HEADERS
from ..session import cut_lineage, ship_library

DEFAULT_BATCH_SIZE = 500
DEFAULT_TIMEOUT_S = 30
SUCCESS_CODES = (200, 201)
OUTCOME_SCHEMA = pa.schema([("batch_no", pa.int64()), ("status", pa.string()), ("http_status", pa.int32()), ("error", pa.string())])


def _record(x) -> F.Column:
    fields = [x[c].alias(c) for c in LEAD_TEXT_COLUMNS]
    for c, header in SCORED_CSV_HEADERS.items():
        v = json_safe_number(x[c]) if c == "contact_completeness" else x[c]
        fields.append(v.alias(header))
    return F.struct(*fields)


def webhook_payloads(ranked: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """One row per non-empty batch: batch_no, counts, and the JSON payload.

    ``ranked`` is the output of clean-and-score (it needs ``score_rank``).
    """
    batched = ranked.withColumn("batch_no", F.floor((F.col("score_rank") - 1) / F.lit(batch_size)).cast("long"))
    rec = F.struct(F.col("score_rank").alias("r"), F.struct(*[F.col(c) for c in LEAD_TEXT_COLUMNS + list(SCORED_CSV_HEADERS)]).alias("v"))
    grouped = batched.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("total_leads"),
        F.count_if(F.col("priority") == "Hot").alias("hot_leads"),
        F.count_if(F.col("priority") == "Warm").alias("warm_leads"),
        F.count_if(F.col("priority") == "Cold").alias("cold_leads"),
        F.array_sort(F.collect_list(rec)).alias("_recs"),
    )
    leads = F.transform(F.col("_recs"), lambda x: _record(x["v"]))
    payload = F.to_json(
        F.struct("total_leads", "hot_leads", "warm_leads", "cold_leads", leads.alias("leads")),
        {"ignoreNullFields": "false"},
    )
    return grouped.select("batch_no", "total_leads", "hot_leads", "warm_leads", "cold_leads", payload.alias("payload"))


def http_post(url: str, body: str, headers: dict[str, str], timeout: float) -> int:
    """POST ``body`` as JSON and return the HTTP status."""
    req = urllib.request.Request(url, data=body.encode("utf-8"), method="POST", headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return int(resp.status)
    except urllib.error.HTTPError as err:
        return int(err.code)


def deliver_payloads(
    payloads: DataFrame,
    url: str | None,
    secret: str | None = None,
    *,
    enabled: bool = True,
    send: Callable[[str, str, dict[str, str], float], int] | None = None,
    timeout: float = DEFAULT_TIMEOUT_S,
    secret_header: str = "X-Webhook-Secret",
) -> DataFrame:
    """Post each payload; one result row per batch: batch_no, status, http_status, error.

    ``status`` is ``sent`` (200/201), ``failed`` (other status or an error, which
    is logged in ``error`` and never raised) or ``disabled`` (no endpoint, or
    delivery switched off). ``send`` replaces the HTTP client, for example in tests.
    """
    post = send or http_post
    active = bool(enabled and url)

    def outcome(batch_no: int, body: pa.StringScalar) -> tuple:
        if not active:
            return batch_no, "disabled", None, None
        headers = {"Content-Type": "application/json"}
        if secret:
            headers[secret_header] = secret
        try:
            code = post(url, body.as_py(), headers, timeout)
            ok = code in SUCCESS_CODES
            return batch_no, "sent" if ok else "failed", code, None if ok else f"HTTP {code}"
        except Exception as exc:  # delivery failures are reported, not raised
            return batch_no, "failed", None, repr(exc)

    def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Payloads are long texts, so each is made a Python value only while it is sent.
        for batch in batches:
            rows = [outcome(n, body) for n, body in zip(batch.column("batch_no").to_pylist(), batch.column("payload"))]
            yield pa.RecordBatch.from_pylist([dict(zip(OUTCOME_SCHEMA.names, row)) for row in rows], OUTCOME_SCHEMA)

    ship_library(payloads.sparkSession)
    outcomes = payloads.select("batch_no", "payload").mapInArrow(
        deliver, "batch_no long, status string, http_status int, error string"
    )
    # Stored at once: reading the outcomes again must not post again.
    return cut_lineage(outcomes) if active else outcomes

