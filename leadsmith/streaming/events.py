"""Run monitoring while progress events stream in.

One stateful step per run keeps the events that decide its result (the latest of
each kind for the status, the last 100 lines for the log, the city events for the
yields) and the numbers of all events seen, as ranges. The batch functions of
``operators.events`` then turn the kept events into rows, so streams and batches
share every rule; late events land in order and redelivered ones change nothing.

Once a run has ended and been quiet for a day, its events and numbers leave the
state. What arrives for it after that is ignored.

Every query keeps a keyed snapshot: each micro-batch replaces the rows of the runs
it updated, so the stored table always holds the current state.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators import events as ev
from ..schemas import PROGRESS_EVENTS_SCHEMA
from ..session import ship_library
from .sinks import KeyedSnapshot, start_stream, trigger_options

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("current_city", T.StringType()),
        T.StructField("current_city_index", T.IntegerType()),
        T.StructField("total_cities", T.IntegerType()),
        T.StructField("current_business_index", T.IntegerType()),
        T.StructField("total_businesses", T.IntegerType()),
        T.StructField("cities_completed", T.IntegerType()),
        T.StructField("leads_found", T.IntegerType()),
        T.StructField("progress_pct", T.IntegerType()),
        T.StructField("log_lines", T.LongType()),
    ]
)

CITY_YIELD_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("city_index", T.IntegerType()),
        T.StructField("listings_found", T.LongType()),
        T.StructField("leads_kept", T.LongType()),
        T.StructField("done", T.BooleanType()),
    ]
)

LOG_TAIL_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("event_seq", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
EVENT_FIELDS = [f for f in PROGRESS_EVENTS_SCHEMA.fields if f.name not in ("run_id", "ts")]
EVENT_NAMES = [f.name for f in EVENT_FIELDS]
#: Kept events, numbers seen as [first, last, first, last, ...], lines counted, and how far the run is.
RUN_STATE_SCHEMA = T.StructType(
    [
        T.StructField("kept", T.ArrayType(T.StructType(EVENT_FIELDS))),
        T.StructField("seen", T.ArrayType(T.LongType())),
        T.StructField("counted", T.LongType()),
        T.StructField("phase", T.StringType()),
    ]
)
KEPT_EVENTS_SCHEMA = T.StructType([PROGRESS_EVENTS_SCHEMA["run_id"], *EVENT_FIELDS, T.StructField("counted", T.LongType())])
RUNNING, ENDED, CLOSED = "running", "ended", "closed"
QUIET_MS = 24 * 3600 * 1000


def read_event_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Progress events arriving as Parquet files in ``folder``, oldest file first."""
    reader = spark.readStream.schema(PROGRESS_EVENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def add_number(seen: list[int], number: int) -> bool:
    """Add a number to sorted ranges [first, last, ...] in place; False if they hold it."""
    at = bisect_left(seen, number)
    if at % 2 or (at < len(seen) and seen[at] == number):
        return False
    joins_left, joins_right = at > 0 and seen[at - 1] == number - 1, at < len(seen) and seen[at] == number + 1
    if joins_left and joins_right:
        del seen[at - 1 : at + 1]
    elif joins_left:
        seen[at - 1] = number
    elif joins_right:
        seen[at] = number
    else:
        seen[at:at] = [number, number]
    return True


def _records(pdf: pd.DataFrame) -> list[dict]:
    """Events with whole numbers, which pandas gives as floats where some are missing."""
    columns = []
    for field in EVENT_FIELDS:
        whole = not isinstance(field.dataType, T.StringType)
        values = pdf[field.name].tolist()
        columns.append([None if v is None or v != v else int(v) if whole else v for v in values])
    return [dict(zip(EVENT_NAMES, row, strict=True)) for row in zip(*columns, strict=True)]


def deciding_events(events: list[dict]) -> list[dict]:
    """Of a run's events in order, those that its status depends on: the latest of each kind, every end and the first stop."""
    latest = {e["event_type"]: e["event_seq"] for e in events}
    stops = [e["event_seq"] for e in events if e["event_type"] == "stop_requested"]
    needed = {*latest.values(), *stops[:1]}
    return [e for e in events if e["event_seq"] in needed or e["event_type"] == "run_end"]


def last_lines(events: list[dict]) -> list[dict]:
    return [e for e in events if e["event_type"] in ev.LINE_EVENTS][-ev.LOG_TAIL :]


def city_events(events: list[dict]) -> list[dict]:
    return [e for e in events if e["event_type"] in ev.CITY_EVENTS]


def kept_events(events: DataFrame, keep: Callable[[list[dict]], list[dict]], quiet_ms: int = QUIET_MS) -> DataFrame:
    """The events that ``keep`` picks of every run with news, and how many counted log lines the run has."""

    def fold(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept, seen, counted, phase = state.get if state.exists else ([], [], 0, RUNNING)
        if state.hasTimedOut:
            state.update(([], [], 0, CLOSED))
            return
        if phase == CLOSED:
            return
        events, seen, news = [dict(zip(EVENT_NAMES, e, strict=True)) for e in kept], list(seen), False
        for pdf in batches:
            for row in _records(pdf):
                if add_number(seen, row["event_seq"]):
                    events.append(row)
                    news = True
                    counted += row["event_type"] in ev.COUNTED_LINE_EVENTS
                    phase = ENDED if row["event_type"] == "run_end" else phase
            events = keep(sorted(events, key=lambda e: e["event_seq"]))
        state.update(([tuple(e.values()) for e in events], seen, counted, phase))
        if phase == ENDED:
            state.setTimeoutDuration(quiet_ms)
        if news and events:
            yield pd.DataFrame(events, dtype=object).assign(run_id=key[0], counted=counted)[KEPT_EVENTS_SCHEMA.names]

    ship_library(events.sparkSession)
    return events.groupBy("run_id").applyInPandasWithState(
        fold, KEPT_EVENTS_SCHEMA, RUN_STATE_SCHEMA, "update", GroupStateTimeout.ProcessingTimeTimeout
    )


def _start(spark: SparkSession, source: str, out: str, checkpoint: str, trigger, files_per_batch, keep, result):
    """Keep the rows that ``result`` makes of the kept events up to date in the snapshot at ``out``."""
    snap = KeyedSnapshot(spark, out, ["run_id"])
    kept = kept_events(read_event_stream(spark, source, files_per_batch), keep)
    # Timers ask for batches without data for ever; a query that is to stop can't run those.
    idle_batches = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(idle_batches)
    spark.conf.set(idle_batches, str("availableNow" not in trigger_options(trigger)).lower())
    try:
        return start_stream(kept, lambda batch, epoch: snap.write(result(batch), epoch), checkpoint, trigger)
    finally:
        spark.conf.set(idle_batches, before)


def kept_status(kept: DataFrame) -> DataFrame:
    return ev.finish_status(kept.groupBy("run_id").agg(*ev.status_aggregates(F.max("counted"))))


def start_status(spark: SparkSession, source: str, out: str, checkpoint: str, trigger=None, files_per_batch=None):
    return _start(spark, source, out, checkpoint, trigger, files_per_batch, deciding_events, kept_status)


def start_city_yield(spark: SparkSession, source: str, out: str, checkpoint: str, trigger=None, files_per_batch=None):
    return _start(spark, source, out, checkpoint, trigger, files_per_batch, city_events, ev.city_yield)


def start_log_tail(spark: SparkSession, source: str, out: str, checkpoint: str, trigger=None, files_per_batch=None):
    return _start(spark, source, out, checkpoint, trigger, files_per_batch, last_lines, ev.run_log_tail)


def current_status(spark: SparkSession, out: str) -> DataFrame:
    return KeyedSnapshot(spark, out, ["run_id"]).read(STATUS_SCHEMA)


def current_city_yield(spark: SparkSession, out: str) -> DataFrame:
    return KeyedSnapshot(spark, out, ["run_id"]).read(CITY_YIELD_SCHEMA)


def current_log_tail(spark: SparkSession, out: str) -> DataFrame:
    return KeyedSnapshot(spark, out, ["run_id"]).read(LOG_TAIL_SCHEMA)
