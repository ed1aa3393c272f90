"""Lead search that reads only the leads that can match.

The index lists, for every three letters in a row, the leads that hold them. A
term's rarest letters give the candidates, which are then compared exactly, so
results equal those of the plain search. Texts end in two extra characters, so
that terms of one or two letters begin some entry, too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .dashboard import CONFORMED_COLUMNS, SEARCH_FIELDS, LeadFilter, filter_leads

GRAM = 3
END = "\0" * (GRAM - 1)
#: So many of a term's rarest entries are looked up.
RAREST = 3
#: Leads with neighbouring ids that are stored, and read, together.
STRETCH = 100_000

_NUMBERS = {"id": "long", "seq": "long", "contact_completeness": "double", "lead_score": "double"}
#: Declared, as a table without rows may have no file that says it.
SCHEMAS = {
    "leads": ", ".join(f"{c} {_NUMBERS.get(c, 'string')}" for c in CONFORMED_COLUMNS) + ", stretch long",
    "grams": "gram string, id long",
    "counts": "gram string, count long",
}


def lead_grams(leads: DataFrame) -> DataFrame:
    """(gram, id): each lead's distinct runs of three letters, in lower case."""
    def grams(text):
        padded = F.concat(text, F.lit(END))
        return F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda at: F.substring(padded, at, GRAM))

    # Repeats go within each lead's own list: ids are distinct, so no two rows can give the same pair.
    texts = F.filter(F.array(*[F.lower(F.col(c)) for c in SEARCH_FIELDS]), lambda text: text != "")
    return leads.select(F.explode(F.array_distinct(F.flatten(F.transform(texts, grams)))).alias("gram"), "id")


class LeadSearch:
    """The index of a conformed lead table, and the table itself, below a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def build(self, leads: DataFrame) -> None:
        """Replace the index by one of ``leads``, which have distinct ids."""
        place = F.floor(F.col("id") / STRETCH).alias("stretch")
        leads.select(*CONFORMED_COLUMNS, place).write.mode("overwrite").partitionBy("stretch").parquet(f"{self.folder}/leads")
        # Sorted by gram, so a lookup reads few row groups; a frequent gram lies in several files.
        grams = lead_grams(leads).repartitionByRange("gram", "id").sortWithinPartitions("gram", "id")
        grams.write.mode("overwrite").parquet(f"{self.folder}/grams")
        counts = self._read("grams").groupBy("gram").count().repartitionByRange("gram").sortWithinPartitions("gram")
        counts.write.mode("overwrite").parquet(f"{self.folder}/counts")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(f"{self.folder}/{table}")

    def candidates(self, term: str) -> DataFrame:
        """Ids of the leads that hold the term's rarest letters."""
        grams = self._read("grams")
        if len(term) < GRAM:
            return grams.filter(F.col("gram").startswith(term)).select("id").distinct()
        wanted = sorted({term[i : i + GRAM] for i in range(len(term) - GRAM + 1)})
        known = self._read("counts").filter(F.col("gram").isin(wanted)).orderBy("count", "gram").collect()
        if len(known) < len(wanted):
            return grams.select("id").limit(0)
        rarest = [r["gram"] for r in known[:RAREST]]
        found = grams.filter(F.col("gram").isin(rarest)).groupBy("id").count()
        return found.filter(F.col("count") == len(rarest)).select("id")

    def find(self, term: str) -> DataFrame:
        """The leads that hold the term in one of the searched fields; all for a blank term."""
        leads = self._read("leads")
        plain = term.strip().lower()
        if plain:
            held = self.candidates(plain).withColumn("stretch", F.floor(F.col("id") / STRETCH))
            leads = leads.join(held, ["stretch", "id"], "left_semi")
        return filter_leads(leads, LeadFilter(search=term)).drop("stretch")
