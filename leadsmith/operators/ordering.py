"""Dense global positions without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. A global
sort deals the rows over many tasks instead, each with the next stretch of the
order. The sorted rows are stored with their task and place in it, so a repeated
task can't change them; adding the row counts of the tasks before gives positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import store

#: monotonically_increasing_id keeps the row's place in its task in the lower bits.
_PLACE_BITS = 33


@dataclass
class Positioned:
    """Result of :func:`with_position`: the numbered rows and the total row count."""

    frame: DataFrame
    total: int


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", *, base: int = 1) -> Positioned:
    """Add ``name``, the row's place in ``order`` counted from ``base``.

    ``order`` must be total (end with a unique column) for the numbers to be
    well defined. The result is a stored table, so reading it again is cheap.
    """
    stored = store(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("_at", _PLACE_BITS)
    # One row per task of the sort, however many rows the table has.
    counts = stored.groupBy(task.alias("_task")).count().orderBy("_task").collect()
    shifts, total = [], 0
    for r in counts:
        shifts.append((r["_task"], total - (r["_task"] << _PLACE_BITS) + base))
        total += r["count"]
    if len(shifts) > 1:
        table = df.sparkSession.createDataFrame(shifts, "_task long, _shift long")
        placed = stored.withColumn("_task", task).join(F.broadcast(table), "_task")
    else:
        placed = stored.withColumn("_shift", F.lit(shifts[0][1] if shifts else 0))
    return Positioned(placed.withColumn(name, F.col("_at") + F.col("_shift")).select(*df.columns, name), total)


#: Random rows that split a range, and the most rows that are sorted to find a stretch.
MARKS = 48
FEW_ROWS = 10_000


def _from(mark: Sequence, order: Sequence[tuple[str, bool]]) -> Column:
    """Whether a row is at or behind a mark, which has a value for each column of the order."""
    (name, ascending), value = order[0], F.lit(mark[0])
    behind = F.col(name) > value if ascending else F.col(name) < value
    same = F.col(name) == value
    return behind | (same & _from(mark[1:], order[1:])) if len(order) > 1 else behind | same


def stretch(df: DataFrame, order: Sequence[tuple[str, bool]], start: int, count: int, few: int = FEW_ROWS) -> DataFrame:
    """The ``count`` rows behind the first ``start`` of the order, without sorting the table.

    ``order`` names columns without nulls and whether they ascend; the last is
    unique. Random rows split the range that holds the start, and one pass counts
    the rows between them, until few rows lie before the start in its range. Only
    those and the stretch are sorted.
    """
    names = [name for name, _ in order]
    sort = [F.col(name).asc() if ascending else F.col(name).desc() for name, ascending in order]
    lower, upper = F.lit(True), F.lit(True)
    skipped, turn = 0, 0
    while start - skipped > few:
        held = df.filter(lower & upper).select(*names)
        marks = held.orderBy(F.xxhash64(*names, F.lit(turn)), *names).limit(MARKS).orderBy(*sort).collect()
        slot = reduce(add, [_from(mark, order).cast("int") for mark in marks], F.lit(0))  # marks up to the row
        sizes = dict(held.groupBy(slot.alias("slot")).count().collect())
        if sum(sizes.values()) <= few:  # the start is behind the last row
            break
        at = 0
        while at < len(marks) and skipped + sizes.get(at, 0) <= start:
            skipped += sizes.get(at, 0)
            at += 1
        lower = _from(marks[at - 1], order) if at else lower
        upper = ~_from(marks[at], order) if at < len(marks) else upper
        turn += 1
    return df.filter(lower).orderBy(*sort).offset(start - skipped).limit(count)
