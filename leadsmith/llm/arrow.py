"""Running Python over a table's Arrow batches with bounded memory, and files in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from ..operators.partitioning import BATCH_BYTES, small_batches
from ..session import ship_library, work_path


def struct_of(columns: dict) -> StructType:
    """A schema from column names and types, given as type objects or as text."""
    return StructType(
        [StructField(n, _parse_datatype_string(t) if isinstance(t, str) else t) for n, t in columns.items()]
    )


def map_task(df: DataFrame, columns: dict, work: Callable, shared: str | None = None) -> DataFrame:
    """Each task calls ``work(batches[, shared])``, which yields lists of the new columns in order.

    ``shared`` is a text that all tasks read, such as a tokenizer file. It is
    broadcast once, so its size must not depend on the data.
    """
    ship_library(df.sparkSession)
    schema = struct_of(columns)
    target = to_arrow_schema(schema)
    text = None if shared is None else df.sparkSession.sparkContext.broadcast(shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        more = () if text is None else (text.value,)
        for columns in work(small_batches(batches), *more):
            arrays = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, target, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [a if a.type == f.type else pc.cast(a, f.type) for a, f in zip(arrays, target, strict=True)], schema=target
            )

    return df.mapInArrow(run, schema)


def map_batches(df: DataFrame, columns: dict, function: Callable, shared: str | None = None) -> DataFrame:
    """Like map_task for work without state: ``function(batch[, shared])`` returns the new columns."""

    def work(batches, *more):
        for batch in batches:
            yield function(batch, *more)

    return map_task(df, columns, work, shared)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table written once to the shared work folder and read back."""
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(uri: str) -> fs.SubTreeFileSystem:
    """The folder at a path or URI, made if missing; tasks read and write files in it."""
    system, path = fs.FileSystem.from_uri(uri) if ":" in uri else (fs.LocalFileSystem(), uri)
    system.create_dir(path, recursive=True)
    return fs.SubTreeFileSystem(path, system)
