"""Text quality as a ledger of measurements and failure bits.

Every rule is evaluated once per document: the ledger keeps the measurements
and one bit per failed rule. A policy is a named, versioned set of rules, so
trying another one, or asking what each rule removes by itself, reads the ledger
and no text. Everything is built from Spark's own functions.

Words are runs without ASCII white space. Null and blank texts have no words and
fail the word count. Repeated rows are judged each time; an empty table gives an
empty ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WINDOW_WORDS = 5

#: Rule -> SQL condition under which a document fails it; the position in this list is the rule's bit.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars > 25 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A version of the decision which rules reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE_POLICY = Policy("base-1", ("few_words", "repeated_words"))
CORPUS_POLICY = Policy("corpus-1", tuple(RULES))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The table with its MEASURES, which replace columns of the same names."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    step = docs.select(
        F.struct("*").alias("row"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+")).alias("_words"),
        lines.alias("_lines"),
        F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    starts = F.sequence(F.lit(1), F.size("_words") - (WINDOW_WORDS - 1))
    window = F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, WINDOW_WORDS)))
    step = step.select(
        "row",
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") >= WINDOW_WORDS, window).otherwise(F.array().cast("array<bigint>")).alias("_windows"),
    )
    # Sorted by hash, equal windows are neighbours. Most texts repeat none and skip the sort.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    numbered = F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
    step = step.withColumn("_sorted", F.when(repeats, F.array_sort(numbered)))
    again = F.filter(
        "_sorted", lambda x, i: x["hash"].eqNullSafe(F.get("_sorted", i - 1)["hash"]) | x["hash"].eqNullSafe(F.get("_sorted", i + 1)["hash"])
    )
    step = step.withColumn("_starts", F.sort_array(F.transform(again, lambda x: x["start"])))
    # A start covers the words up to the next start, a whole window at most.
    covered = F.transform("_starts", lambda s, i: F.least(F.lit(WINDOW_WORDS), F.get("_starts", i + 1) - s))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    # Unpacking them from an array keeps filters on measurements from being evaluated inside the steps above.
    named = F.struct(*MEASURES[:-1], F.coalesce(total, F.lit(0)).alias(MEASURES[-1]))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in MEASURES]
    return step.select("row", F.inline(F.array(named))).select(*kept, *MEASURES)


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The table with its measurements and ``failed``, the bits of the rules that each document fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, condition in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured(docs, text_col).withColumn("failed", failed)


def rejected(policy: Policy) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) != 0


def ablations(ledger_rows: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    Documents are first counted by their failure bits, so the rules are compared
    on a few rows.
    """
    failed = F.col("failed").bitwiseAND(F.lit(policy.mask))
    patterns = ledger_rows.groupBy(failed.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in policy.rules])
    each = patterns.select("bits", "n", F.explode(rules).alias("r")).select("bits", "n", "r.rule", "r.bit")
    return each.groupBy(F.lit(policy.version).alias("policy"), "rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only_this"),
    )
