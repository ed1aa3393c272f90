"""Page tokenizing as a Spark operator.

``parse_pages`` runs the HTML tokenizer over a page table with
``mapInArrow`` (one parse per page, few pages at once) and returns the page's
other columns plus the requested facts. Everything downstream is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ..functions.html import PARSED_FIELDS, page_facts
from ..session import ship_library
from .partitioning import small_batches, spread


def parsed_batches(
    batches: Iterator[pa.RecordBatch], facts: Sequence[str], html_col: str, keep: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """The columns ``keep`` and the facts of each page.

    The facts take several times the room of the text, so only those of a few pages are held at once.
    """
    types = {f: to_arrow_type(PARSED_FIELDS[f]) for f in facts}
    for batch in small_batches(batches):
        parsed = [page_facts(html) for html in batch.column(html_col).to_pylist()]
        columns = {name: batch.column(name) for name in keep}
        columns |= {f: pa.array([p[f] for p in parsed], t) for f, t in types.items()}
        yield pa.RecordBatch.from_pydict(columns)


def parse_pages(pages: DataFrame, facts: Sequence[str], html_col: str = "html", keep_html: bool = False) -> DataFrame:
    """Pages with ``facts`` (see ``functions.html.PARSED_FIELDS``) added; null html gives null facts.

    So does a page that can't be parsed, whose fact ``error`` says why.
    """
    pages = spread(pages)
    passthrough = [f for f in pages.schema.fields if keep_html or f.name != html_col]
    out_schema = T.StructType(passthrough + [T.StructField(f, PARSED_FIELDS[f], True) for f in facts])
    keep, wanted = [f.name for f in passthrough], list(facts)

    ship_library(pages.sparkSession)
    return pages.mapInArrow(lambda batches: parsed_batches(batches, wanted, html_col, keep), out_schema)
