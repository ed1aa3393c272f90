"""Token files: the ids of all documents in order, entropy-coded for parallel reading.

Documents are dealt into ranges of their id, so the files follow each other in
ascending id. A file holds some million ids in blocks that share one frequency
table. Its layout:

    8 bytes     the mark TOKENS01
    4 + n       size, then an Arrow stream (zstd) of the documents: id, n_tokens
    4 + n       size, then an Arrow stream (zstd) of the table: token, freq
    4 + n       size, then an Arrow stream of the blocks: n_tokens, n_states, n_words, crc32
    the blocks  each the lane states (64 bits) and then the words (32 bits)

The list of blocks lets a reader start at any of them; the checksum covers the
block's ids as little-endian 32-bit integers. A list of the finished files is
written by Spark, so files of failed or repeated tasks are never read.

Null texts are empty; an empty text is its end id alone. A null id comes first,
and repeated rows are written each time they occur.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_path
from . import rans
from .arrow import map_task, open_folder
from .token_ids import ID, word_ids

MARK = b"TOKENS01"
FILE_TOKENS = 4 << 20
BLOCK_TOKENS = 1 << 20


def _put_table(out, columns: dict, compression: str | None = "zstd") -> None:
    batch = pa.RecordBatch.from_pydict(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=compression)) as writer:
        writer.write_batch(batch)
    data = sink.getvalue()
    out.write(np.array([data.size], ID).tobytes())
    out.write(data)


def _take_table(source) -> pa.Table:
    size = int(np.frombuffer(source.read(4), ID)[0])
    return pa.ipc.open_stream(source.read(size)).read_all()


def write_token_file(folder: fs.FileSystem, name: str, doc_ids: pa.Array, ids: list[bytes], block_tokens: int) -> None:
    """One file from documents' ids and their tokens."""
    tokens = np.frombuffer(b"".join(ids), ID)
    counts = np.bincount(tokens)
    used = np.flatnonzero(counts)
    freq = rans.scaled_counts(counts[used])
    symbol = np.zeros(len(counts), np.uint32)
    symbol[used] = np.arange(len(used))
    blocks, about = [], {"n_tokens": [], "n_states": [], "n_words": [], "crc32": []}
    for start in range(0, len(tokens), block_tokens):
        block = tokens[start : start + block_tokens]
        states, words = rans.encode(symbol[block], freq)
        blocks.append((states, words))
        for key, value in zip(about, (len(block), len(states), len(words), zlib.crc32(block)), strict=True):
            about[key].append(value)
    with folder.open_output_stream(name) as out:
        out.write(MARK)
        _put_table(out, {"id": doc_ids, "n_tokens": pa.array([len(x) // ID.itemsize for x in ids], pa.int64())})
        _put_table(out, {"token": pa.array(used, pa.int64()), "freq": pa.array(freq, pa.int64())})
        _put_table(out, about, None)
        for states, words in blocks:
            out.write(states.astype("<u8").tobytes())
            out.write(words.tobytes())


def read_token_file(folder: fs.FileSystem, name: str) -> tuple[pa.Table, Iterator[np.ndarray]]:
    """The documents (id, n_tokens) of a file, and its ids block by block."""
    source = folder.open_input_stream(name)
    if source.read(len(MARK)) != MARK:
        raise ValueError(f"{name} is not a token file")
    docs, table, blocks = _take_table(source), _take_table(source), _take_table(source)

    def ids() -> Iterator[np.ndarray]:
        token, freq = table["token"].to_numpy().astype(ID), table["freq"].to_numpy()
        slot_symbol = rans.slots(freq)
        with source:
            for block in blocks.to_pylist():
                states = np.frombuffer(source.read(8 * block["n_states"]), "<u8")
                words = np.frombuffer(source.read(4 * block["n_words"]), "<u4")
                found = token[rans.decode(block["n_tokens"], states, words, freq, slot_symbol)]
                if zlib.crc32(found) != block["crc32"]:
                    raise ValueError(f"{name}: a block's ids don't match its checksum")
                yield found

    return docs, ids()


def write_tokens(
    docs: DataFrame, spec: str, end_id: int, folder: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write token files below ``folder``; returns the stored list of files: part, number, file, n_tokens."""

    def work(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[list]:
        part, end = TaskContext.get().partitionId(), np.array([end_id], ID).tobytes()
        words, target, number = word_ids(spec, True), open_folder(folder), 0
        doc_ids, ids, size = [], [], 0

        def finish() -> list:
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.tokens"
            write_token_file(target, name, pa.concat_arrays(doc_ids), ids, BLOCK_TOKENS)
            return [[part], [number], [name], [size // ID.itemsize]]

        for batch in batches:
            found = [x + end for x in words.texts(batch.column(1).to_pylist())]
            doc_ids.append(batch.column(0))
            ids += found
            size += sum(map(len, found))
            if size >= FILE_TOKENS * ID.itemsize:
                yield finish()
                doc_ids, ids, size, number = [], [], 0, number + 1
        if ids:
            yield finish()

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col)).repartitionByRange("id").sortWithinPartitions("id")
    files = map_task(ordered, {"part": "bigint", "number": "bigint", "file": "string", "n_tokens": "bigint"}, work, spec)
    files.write.parquet(f"{folder}/files.parquet")
    return docs.sparkSession.read.schema(files.schema).parquet(f"{folder}/files.parquet")


def read_tokens(files: DataFrame, folder: str, id_type="bigint") -> DataFrame:
    """One row per document of the listed files: id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        source = open_folder(folder)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                docs, blocks = read_token_file(source, name)
                sizes = docs["n_tokens"].to_numpy()
                yield [docs["id"].combine_chunks(), start + np.cumsum(sizes) - sizes, sizes, _crcs(blocks, sizes)]

    # One row per file: a single task can add up their sizes.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    tasks = files.sparkSession.sparkContext.defaultParallelism * 2
    columns = {"id": id_type, "start": "bigint", "n_tokens": "bigint", "ids_crc32": "bigint"}
    return map_task(placed.repartition(tasks), columns, work)


def _crcs(blocks: Iterator[np.ndarray], sizes: np.ndarray) -> list[int]:
    """Checksum of each document's ids; documents may cross blocks."""
    out, block, at = [], np.empty(0, ID), 0
    for size in sizes.tolist():
        crc = 0
        while size:
            if at == len(block):
                block, at = next(blocks), 0
            piece = block[at : at + size]
            crc, at, size = zlib.crc32(piece, crc), at + len(piece), size - len(piece)
        out.append(crc)
    return out


def round_trip(docs: DataFrame, spec: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the documents' tokens to the shared work folder and read them back; see ``read_tokens``."""
    folder = work_path(docs.sparkSession, "token-files")
    files = write_tokens(docs, spec, end_id, folder, id_col, text_col)
    return read_tokens(files, folder, docs.schema[id_col].dataType)
