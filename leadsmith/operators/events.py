"""Run monitoring over the progress event log.

Events carry ``(run_id, event_seq)``; arrival order is not event order, and a
redelivered event is an identical copy. Every fold here is order-independent:
"the last event that sets a field" is ``max_by(value, event_seq)`` restricted to
the events that set it, so late events land in the right place and copies change
nothing. The same aggregate expressions run in batch and in streaming update
mode. Per-run state is one aggregate row (plus the few per-city events a run
has), never the run's whole event list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import elapsed_text, progress_percent, strip_text

RUN_STATE_EVENTS = ["run_start", "stop_requested", "run_end"]
LINE_EVENTS = ["city_start", "businesses_found", "city_done", "log", "stop_requested"]
#: A run's status counts the lines of all but finished cities, which it reports as such.
COUNTED_LINE_EVENTS = [e for e in LINE_EVENTS if e != "city_done"]
CITY_EVENTS = ["city_start", "businesses_found", "city_done"]
DEFAULT_MAX_CITIES = 30
LOG_TAIL = 100

# Dashboard log lines, one per kind of logging event.
CITY_START_LINE = "📍 Starting city %s/%s: %s"
BUSINESSES_FOUND_LINE = "🔍 Found %s businesses in %s"
CITY_DONE_LINE = "✅ Completed %s — %s leads found (total: %s)"
STOP_REQUESTED_LINE = "⛔ Cancellation requested — stopping after current operation…"

STATUS_COLUMNS = [
    "run_id",
    "job_id",
    "state",
    "current_city",
    "current_city_index",
    "total_cities",
    "current_business_index",
    "total_businesses",
    "cities_completed",
    "leads_found",
    "progress_pct",
    "log_lines",
]


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per (run_id, event_seq); copies are identical, so any one will do."""
    return events.dropDuplicates(["run_id", "event_seq"])


def _t() -> Column:
    return F.col("event_type")


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def _last(value: Column, when: Column) -> Column:
    return F.max_by(value, F.when(when, F.col("event_seq")))


def status_aggregates(log_lines: Column | None = None) -> list[Column]:
    """Aggregates folding a run's distinct events into its status (see :func:`finish_status`).

    ``log_lines`` gives their number where the events at hand aren't all.
    """
    t, seq = _t(), F.col("event_seq")
    pct = F.when(t == "city_start", progress_percent(_z("city_index") - 1, _z("total_cities"))).otherwise(
        progress_percent(_z("city_index"), _z("total_cities"))
    )
    return [
        F.max("job_id").alias("job_id"),
        _last(F.col("state"), t.isin(*RUN_STATE_EVENTS)).alias("_state"),
        F.max(F.when(t.isin(*RUN_STATE_EVENTS), seq)).alias("_state_seq"),
        _last(F.struct(F.col("city").alias("city"), _z("city_index").alias("idx"), _z("total_cities").alias("tot")),
              t == "city_start").alias("_cs"),
        _last(F.when(t == "city_start", F.lit(0)).otherwise(_z("business_index")),
              t.isin("city_start", "business_progress")).alias("_bi"),
        _last(F.when(t == "city_start", F.lit(0)).otherwise(_z("total_businesses")),
              t.isin("city_start", "businesses_found", "business_progress")).alias("_tb"),
        _last(F.struct(_z("city_index").alias("idx"), _z("total_leads").alias("leads")), t == "city_done").alias("_cd"),
        _last(pct, t.isin("city_start", "city_done")).alias("_pct"),
        F.max(F.when(t.isin("city_start", "city_done"), seq)).alias("_pct_seq"),
        F.min(F.when(t == "stop_requested", seq)).alias("_stop_seq"),
        F.collect_set(F.when((t == "run_end") & (F.col("state") == "completed"), seq)).alias("_ends"),
        (F.count_if(t.isin(*COUNTED_LINE_EVENTS)) if log_lines is None else log_lines).alias("log_lines"),
    ]


def finish_status(agg: DataFrame) -> DataFrame:
    """Turn the folded aggregates into the status row."""
    stop = F.col("_stop_seq")
    ok_end = F.array_max(F.filter(F.col("_ends"), lambda e: stop.isNull() | (e < stop)))
    pct = F.when(ok_end.isNotNull() & (F.col("_pct_seq").isNull() | (ok_end > F.col("_pct_seq"))), F.lit(100)).otherwise(
        F.coalesce(F.col("_pct"), F.lit(0))
    )
    return agg.select(
        "run_id",
        "job_id",
        F.when(F.col("_state_seq").isNull(), F.lit("idle")).otherwise(F.col("_state")).alias("state"),
        F.coalesce(F.col("_cs.city"), F.lit("")).alias("current_city"),
        F.coalesce(F.col("_cs.idx"), F.lit(0)).cast("int").alias("current_city_index"),
        F.coalesce(F.col("_cs.tot"), F.lit(0)).cast("int").alias("total_cities"),
        F.coalesce(F.col("_bi"), F.lit(0)).cast("int").alias("current_business_index"),
        F.coalesce(F.col("_tb"), F.lit(0)).cast("int").alias("total_businesses"),
        F.coalesce(F.col("_cd.idx"), F.lit(0)).cast("int").alias("cities_completed"),
        F.coalesce(F.col("_cd.leads"), F.lit(0)).cast("int").alias("leads_found"),
        pct.cast("int").alias("progress_pct"),
        F.col("log_lines").cast("long").alias("log_lines"),
    )


def run_status(events: DataFrame) -> DataFrame:
    """Current status of every run, in batch or while events stream in."""
    agg = dedupe_events(events).groupBy("run_id").agg(*status_aggregates())
    return finish_status(agg)


def log_lines(events: DataFrame) -> DataFrame:
    """(run_id, event_seq, line) for every event that writes a dashboard log line."""
    t = _t()

    def q(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("?"))

    line = (
        F.when(t == "city_start", F.format_string(CITY_START_LINE, q("city_index"), q("total_cities"), q("city")))
        .when(t == "businesses_found", F.format_string(BUSINESSES_FOUND_LINE, _z("total_businesses").cast("string"), q("city")))
        .when(t == "city_done", F.format_string(
            CITY_DONE_LINE, q("city"), _z("city_leads_count").cast("string"), _z("total_leads").cast("string")))
        .when(t == "log", F.coalesce(F.col("message"), F.lit("")))
        .when(t == "stop_requested", F.lit(STOP_REQUESTED_LINE))
    )
    return events.filter(t.isin(*LINE_EVENTS)).select("run_id", "event_seq", line.alias("line"))


def run_log_tail(events: DataFrame, keep: int = LOG_TAIL) -> DataFrame:
    """The last ``keep`` log lines of every run with their 1-based line number.

    The per-run top-k is planned as a group limit before the shuffle, so a run
    with a very long log sends at most ``keep`` lines per task.
    """
    lines = log_lines(dedupe_events(events))
    newest = Window.partitionBy("run_id").orderBy(F.desc("event_seq"))
    tail = lines.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") <= keep)
    oldest = Window.partitionBy("run_id").orderBy("event_seq")
    return tail.select("run_id", "event_seq", F.row_number().over(oldest).cast("long").alias("line_no"), "line")


def run_history(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per run: job, start, final state, leads and duration."""
    t, seq = _t(), F.col("event_seq")
    agg = dedupe_events(events).groupBy("run_id").agg(
        F.max("job_id").alias("job_id"),
        F.coalesce(F.min_by("ts", F.when(t == "run_start", seq)), F.min_by("ts", seq)).alias("started_at"),
        F.coalesce(F.max_by("state", F.when(F.col("state").isNotNull(), seq)), F.lit("running")).alias("status"),
        F.coalesce(F.max_by("total_leads", F.when(t == "city_done", seq)), F.lit(0)).cast("long").alias("leads_found"),
        F.coalesce(F.max_by("ts", F.when(t == "run_end", seq)), F.max_by("ts", seq)).alias("_ended_at"),
    )
    dur = F.expr("(unix_micros(_ended_at) - unix_micros(started_at)) div 1000000")
    job_cols = jobs.select(
        "job_id",
        strip_text("business_type").alias("business_type"),
        strip_text("country").alias("country"),
        F.coalesce(F.col("max_cities"), F.lit(DEFAULT_MAX_CITIES)).cast("int").alias("max_cities"),
    )
    out = agg.join(job_cols, "job_id", "left").withColumn("duration_s", dur.cast("long"))
    return out.select(
        "run_id", "job_id", "business_type", "country", "max_cities", "started_at", "status", "leads_found",
        "duration_s", elapsed_text("duration_s").alias("duration"),
    )


def city_event_aggregates() -> list[Column]:
    """Per run: the set of its city events, for :func:`finish_city_yield`.

    A run has a few of them per city and at most ``planning.MAX_CITIES_LIMIT`` cities.
    """
    t = _t()
    ev = F.struct(
        F.col("event_seq").alias("seq"),
        t.alias("type"),
        F.col("city").alias("city"),
        F.col("city_index").alias("idx"),
        F.col("total_businesses").alias("found"),
        F.col("city_leads_count").alias("leads"),
    )
    return [F.max("job_id").alias("job_id"), F.collect_set(F.when(t.isin(*CITY_EVENTS), ev)).alias("_ev")]


def finish_city_yield(agg: DataFrame) -> DataFrame:
    """One row per (run_id, city_index) that has a city_start; the last start of an index wins."""
    ev = F.array_sort(F.col("_ev"))
    starts = F.filter(ev, lambda e: e["type"] == "city_start")
    founds = F.filter(ev, lambda e: e["type"] == "businesses_found")
    dones = F.filter(ev, lambda e: e["type"] == "city_done")
    per_run = agg.select("run_id", "job_id", starts.alias("_s"), founds.alias("_f"), dones.alias("_d"))
    rows = per_run.select("run_id", "job_id", "_f", "_d", "_s", F.posexplode("_s").alias("_i", "s"))
    # Keep the last start per index: no later start with the same index.
    later_same = F.exists("_s", lambda o: (o["seq"] > F.col("s.seq")) & o["idx"].eqNullSafe(F.col("s.idx")))
    rows = rows.filter(~later_same)
    next_seq = F.try_element_at(F.filter("_s", lambda o: o["seq"] > F.col("s.seq")), F.lit(1))["seq"]
    between = F.filter(
        "_f", lambda f: (f["seq"] > F.col("s.seq")) & (next_seq.isNull() | (f["seq"] < next_seq))
    )
    last_found = F.try_element_at(between, F.lit(-1))["found"]
    done_for = F.filter("_d", lambda d: d["idx"].eqNullSafe(F.col("s.idx")))
    return rows.select(
        "run_id",
        "job_id",
        F.col("s.city").alias("city"),
        F.col("s.idx").cast("int").alias("city_index"),
        F.coalesce(F.when(F.size(between) > 0, F.coalesce(last_found, F.lit(0))), F.lit(0)).cast("long").alias("listings_found"),
        F.coalesce(F.try_element_at(done_for, F.lit(-1))["leads"], F.lit(0)).cast("long").alias("leads_kept"),
        (F.size(done_for) > 0).alias("done"),
    )


def city_yield(events: DataFrame) -> DataFrame:
    """Per run and started city: listings found, leads kept, and whether it finished."""
    city_events = events.filter(_t().isin(*CITY_EVENTS))
    return finish_city_yield(city_events.groupBy("run_id").agg(*city_event_aggregates()))


def running_lead_total(events: DataFrame) -> DataFrame:
    """Each city_done's reported running total against base + cumulative per-city leads."""
    done = dedupe_events(events.filter(_t() == "city_done"))
    w = Window.partitionBy("run_id").orderBy("event_seq")
    first = Window.partitionBy("run_id").orderBy("event_seq").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    leads, total = _z("city_leads_count"), _z("total_leads")
    out = done.select(
        "run_id",
        "event_seq",
        "city",
        F.col("total_leads").cast("long").alias("reported"),
        (F.first(total - leads).over(first) + F.sum(leads).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .cast("long")
        .alias("computed"),
    )
    return out.withColumn("consistent", F.col("reported") == F.col("computed"))


def job_progress(jobs: DataFrame, events: DataFrame, completed: DataFrame) -> DataFrame:
    """Per job: runs, checkpointed cities, and the latest run's state and leads."""
    hist = run_history(events, jobs)
    per_job_runs = hist.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max_by(F.struct("status", "leads_found"), F.struct("started_at", "run_id")).alias("_last"),
    )
    cities = completed.select("job_id", strip_text("city").alias("city")).filter(F.col("city") != "")
    checkpointed = cities.groupBy("job_id").agg(F.count_distinct("city").alias("checkpointed"))
    return (
        jobs.select("job_id")
        .join(per_job_runs, "job_id", "left")
        .join(checkpointed, "job_id", "left")
        .select(
            "job_id",
            F.coalesce(F.col("runs"), F.lit(0)).cast("long").alias("runs"),
            F.coalesce(F.col("checkpointed"), F.lit(0)).cast("long").alias("checkpointed"),
            F.col("_last.status").alias("last_status"),
            F.col("_last.leads_found").cast("long").alias("last_leads"),
        )
    )


def listing_intervals(events: DataFrame, block: int = 100_000) -> DataFrame:
    """Seconds from the previous event of the run (by event_seq) to each business_progress event.

    The previous event is found inside blocks of ``block`` consecutive event
    numbers; the first event of a block looks up the last event of the nearest
    earlier non-empty block of its run. So no task holds more than one block of
    one run, however long the run.
    """
    ev = dedupe_events(events).select(
        "run_id", "event_seq", "ts", "event_type", F.floor(F.col("event_seq") / block).alias("_blk")
    )
    w = Window.partitionBy("run_id", "_blk").orderBy("event_seq")
    ev = ev.withColumn("_prev_ts", F.lag("ts").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    blocks = ev.groupBy("run_id", "_blk").agg(F.max_by("ts", "event_seq").alias("_last_ts"))
    bw = Window.partitionBy("run_id").orderBy("_blk")
    blocks = blocks.select("run_id", "_blk", F.lag("_last_ts").over(bw).alias("_carry"))
    ev = ev.join(blocks, ["run_id", "_blk"], "left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev_ts"))
    secs = (F.unix_micros("ts") - F.unix_micros(prev)).cast("double") / F.lit(1_000_000.0)
    return ev.filter((F.col("event_type") == "business_progress") & prev.isNotNull()).select(
        "run_id", "event_seq", secs.alias("interval_s")
    )


def stalled_runs(events: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Runs still running or stopping whose last event is ``idle_minutes`` or more before the log's newest event.

    The reference time is the newest event in the log, so the result depends
    only on the data. One row per stalled run: run_id, job_id, status,
    last_event_at and whole idle minutes.
    """
    t, seq = _t(), F.col("event_seq")
    per_run = dedupe_events(events).groupBy("run_id").agg(
        F.max("job_id").alias("job_id"),
        F.coalesce(F.max_by("state", F.when(F.col("state").isNotNull(), seq)), F.lit("running")).alias("status"),
        F.max("ts").alias("last_event_at"),
    )
    newest = events.agg(F.max("ts").alias("_now"))
    idle = F.expr("(unix_micros(_now) - unix_micros(last_event_at)) div 60000000")
    # The newest-event row is one value; joining it on a constant key keeps the plan an equi-join.
    joined = per_run.withColumn("_k", F.lit(1)).join(F.broadcast(newest.withColumn("_k", F.lit(1))), "_k")
    out = joined.select("run_id", "job_id", "status", "last_event_at", idle.cast("long").alias("idle_minutes"))
    return out.filter(F.col("status").isin("running", "stopping") & (F.col("idle_minutes") >= idle_minutes))
