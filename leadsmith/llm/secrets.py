"""Secret scans with a ledger of text versions that were scanned before.

Each version of a text is addressed by the SHA-256 of its content. The ledger
keeps the findings per content and rule version, so a run scans only pairs it
has not seen, copies once, and joins the findings back to every path that holds
the content. A new rule version scans everything again; a new document scans
only itself.

Null texts are empty. Several versions of one path, and repeated rows, each get
a result row. An empty table gives none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from .arrow import map_batches, stored

#: The longest list of new contents, of about 100 bytes each, that is sent to all tasks.
MOST_BROADCAST = 1_000_000
SPANS = "array<struct<kind:string,start:int,end:int>>"
_ASCII = re.ASCII | re.IGNORECASE


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches are found first, then those whose ``group`` is too short are dropped."""

    kind: str
    pattern: re.Pattern
    min_length: int
    group: int = 0

    def find(self, text: str) -> Iterator[tuple[int, str, int]]:
        for match in self.pattern.finditer(text):
            if len(match[self.group]) >= self.min_length:
                yield match.start(), self.kind, match.end()


@dataclass(frozen=True)
class RuleSet:
    version: str
    rules: tuple[Rule, ...]

    def spans(self, text: str) -> list[dict]:
        """Spans by start, then in the order of the rules; positions count code points."""
        found = [(start, i, rule.kind, end) for i, rule in enumerate(self.rules) for start, _, end in rule.find(text)]
        return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


#: Values assigned to a telling name, cloud access key ids, and long hexadecimal strings.
CREDENTIALS = RuleSet(
    "credentials-1",
    (
        Rule(
            "assign",
            re.compile(
                r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _ASCII
            ),
            12,
            group=2,
        ),
        Rule("access", re.compile("AKIA[A-Z0-9]+"), 18),
        Rule("hex", re.compile("[0-9a-f]{16,}"), 16),
    ),
)


def content_id(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def new_texts(texts: DataFrame, unseen: DataFrame, rows: int) -> DataFrame:
    """(id, text, content) of the texts that ``unseen`` lists by id and content; ``rows`` counts all texts.

    Where little is new, the list goes to the texts, which stay where they are. Otherwise the texts are
    dealt anew, which spreads the scan evenly.
    """
    few = unseen.count() <= min(MOST_BROADCAST, rows // 10)
    same = F.col("t.id").eqNullSafe(F.col("u.id")) & (F.col("t.content") == F.col("u.content"))
    listed = unseen.hint("broadcast" if few else "shuffle_hash").alias("u")
    return texts.withColumn("content", content_id(F.col("text"))).alias("t").join(listed, same, "left_semi")


class ScanLedger:
    """Findings per content and rule version, stored below a folder and appended by each scan."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.path = spark, f"{folder.rstrip('/')}/findings.parquet"
        self.schema = f"content binary, rules string, spans {SPANS}"

    def findings(self, rules: RuleSet) -> DataFrame:
        """(content, spans) of all contents scanned with this rule version."""
        try:
            rows = self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            columns = (part.split(" ", 1) for part in self.schema.split(", "))
            rows = self.spark.range(0).select(*[F.lit(None).cast(kind).alias(name) for name, kind in columns])
        return rows.filter(F.col("rules") == rules.version).select("content", "spans")

    def scan(self, docs: DataFrame, rules: RuleSet, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(id, content, spans) of every row, after scanning the contents that the ledger lacks."""
        addressed = docs.select(F.col(id_col).alias("id"), content_id(F.col(text_col)).alias("content"))
        paths_file = work_path(self.spark, "scanned-paths")
        addressed.write.parquet(paths_file)
        paths = self.spark.read.schema(addressed.schema).parquet(paths_file)
        # One path stands for each unseen content, so a text is scanned once.
        unseen = paths.groupBy("content").agg(F.min("id").alias("id")).join(self.findings(rules), "content", "left_anti")
        texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        todo = new_texts(texts, stored(unseen, "unseen-contents"), paths.count())

        def work(batch: pa.RecordBatch) -> list:
            contents, found = batch.columns
            return [contents, [rules.version] * len(contents), [rules.spans(t.as_py() or "") for t in found]]

        columns = {"content": "binary", "rules": "string", "spans": SPANS}
        scanned = map_batches(todo.select("content", "text"), columns, work)
        scanned.write.mode("append").parquet(self.path)
        # A row that was there twice was scanned twice; one finding of each content is enough.
        return paths.join(self.findings(rules).dropDuplicates(["content"]), "content").select("id", "content", "spans")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, found: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The table with each secret in its texts replaced by ``mark``; touching spans get one.

    ``found`` has (content, spans) rows, as ``scan`` returns them.
    """
    secrets = found.filter(F.size("spans") > 0).groupBy("content").agg(F.first("spans").alias("spans"))
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), content_id(F.col(text_col)).alias("content"))
    empty = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def replace(done: Column, span: Column) -> Column:
        between = F.col("text").substr(done["at"] + 1, span["start"] - done["at"])
        fresh = (span["start"] > done["at"]) | (done["at"] == 0)
        text = F.when(fresh, F.concat(done["text"], between, F.lit(mark))).otherwise(done["text"])
        return F.struct(text.alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    def rest(done: Column) -> Column:
        return F.concat(done["text"], F.col("text").substr(done["at"] + 1, F.char_length("text")))

    clean = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.aggregate("spans", empty, replace, rest))
    columns = [clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    return rows.join(secrets, "content", "left").select(*columns)
