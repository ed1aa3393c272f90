"""Streams equal their batch forms, also after a stop and restart from the checkpoint."""

from __future__ import annotations

import os
import random
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadsmith.operators import events as ev
from leadsmith.operators.extract import site_contacts
from leadsmith.plans.clean_and_score import scored_leads
from leadsmith.sources.tables import read_table
from leadsmith.streaming import events as sev
from leadsmith.streaming import site_contacts as ssc
from leadsmith.streaming.ingest import LeadIngest
from leadsmith.streaming.sinks import run_to_completion


def _write_parts(df, column, folder, parts):
    """Append ``parts`` files in order of ``column`` (each a separate write, oldest first)."""
    cuts = df.approxQuantile(column, [i / parts for i in range(1, parts)], 0.0)
    lo = None
    for cut in [*cuts, None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(column) > lo)
        if cut is not None:
            cond = cond & (F.col(column) <= cut)
        df.filter(cond).drop("_arrival").write.mode("append").parquet(folder)
        lo = cut


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_event_streams_survive_a_restart(spark, odd, scratch):
    events = read_table(spark, odd, "progress_events").withColumn("_arrival", F.monotonically_increasing_id())
    cuts = events.approxQuantile("_arrival", [0.4], 0.0)
    first, rest = events.filter(F.col("_arrival") <= cuts[0]), events.filter(F.col("_arrival") > cuts[0])
    src = os.path.join(scratch, "src")
    _write_parts(first, "_arrival", src, 2)
    outs = {k: (os.path.join(scratch, k), os.path.join(scratch, k + "-ck")) for k in ("status", "yield", "tail")}
    starters = {"status": sev.start_status, "yield": sev.start_city_yield, "tail": sev.start_log_tail}
    for k, (out, ck) in outs.items():
        run_to_completion(starters[k](spark, src, out, ck, files_per_batch=1))
    _write_parts(rest, "_arrival", src, 3)
    for k, (out, ck) in outs.items():
        run_to_completion(starters[k](spark, src, out, ck, files_per_batch=1))
    batch_events = read_table(spark, odd, "progress_events")
    assert _same(sev.current_status(spark, outs["status"][0]), ev.run_status(batch_events))
    assert _same(sev.current_city_yield(spark, outs["yield"][0]), ev.city_yield(batch_events))
    assert _same(sev.current_log_tail(spark, outs["tail"][0]), ev.run_log_tail(batch_events))


def test_numbers_seen_are_kept_as_ranges():
    pick = random.Random(1)
    numbers = [pick.randint(1, 60) for _ in range(300)]
    seen, known = [], set()
    for n in numbers:
        assert sev.add_number(seen, n) == (n not in known)
        known.add(n)
        assert known == {x for a, b in zip(seen[::2], seen[1::2], strict=True) for x in range(a, b + 1)}
        assert all(b + 1 < a for b, a in zip(seen[1::2], seen[2::2], strict=False))


def test_events_of_many_runs_are_read_quickly():
    row = dict.fromkeys(sev.EVENT_NAMES) | {"job_id": 1, "event_seq": 2, "event_type": "log", "total_leads": 3.0}
    frame = pd.DataFrame([row, row | {"total_leads": None}])
    began = time.process_time()
    for _ in range(300):
        first, second = sev._records(frame)
    assert time.process_time() - began < 1
    assert first == row | {"total_leads": 3} and second == row | {"total_leads": None}
    assert isinstance(first["total_leads"], int)


class FakeState:
    """Stands in for the state that a stream keeps of one run."""

    def __init__(self):
        self.get, self.exists, self.hasTimedOut, self.timeout = None, False, False, None

    def update(self, value):
        self.get, self.exists = value, True

    def setTimeoutDuration(self, ms):
        self.timeout = ms


def test_an_ended_run_leaves_the_state(spark, monkeypatch, odd):
    """Feed one run's events by hand, late and repeated ones included, and let it time out."""
    folds = []
    monkeypatch.setattr(type(spark.range(1).groupBy("id")), "applyInPandasWithState", lambda self, fold, *rest: folds.append(fold))
    events = read_table(spark, odd, "progress_events")
    run = events.filter("event_type = 'run_end'").first().run_id
    rows = events.filter(F.col("run_id") == run)
    sev.kept_events(rows, sev.deciding_events, quiet_ms=5)
    pdf, state = rows.toPandas(), FakeState()
    pdf = pd.concat([pdf.iloc[::-2], pdf.iloc[::-3], pdf])
    out = [list(folds[0]((run,), iter([part]), state)) for part in (pdf[i::7] for i in range(7))]
    assert _same(sev.kept_status(spark.createDataFrame([x for x in out if x][-1][0], sev.KEPT_EVENTS_SCHEMA)), ev.run_status(rows))
    assert len(state.get[0]) < 12 and state.timeout == 5
    state.hasTimedOut = True
    assert list(folds[0]((run,), iter([]), state)) == []
    state.hasTimedOut = False
    assert state.get == ([], [], 0, sev.CLOSED)
    assert list(folds[0]((run,), iter([pdf]), state)) == [] and state.get == ([], [], 0, sev.CLOSED)


def test_site_contacts_stream(spark, small, scratch):
    pages = read_table(spark, small, "site_pages")
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    _write_parts(pages, "page_id", src, 2)
    run_to_completion(ssc.start_site_contacts(spark, src, out, ck, files_per_batch=1))
    run_to_completion(ssc.start_site_contacts(spark, src, out, ck, files_per_batch=1))
    want = site_contacts(pages).select(*ssc.CONTACT_COLUMNS)
    assert _same(ssc.read_contacts(spark, out), want)


def test_site_pages_in_one_file_are_read_by_all_cores(spark, small, scratch):
    src, out, ck = (f"{scratch}/{name}" for name in ("src", "out", "ck"))
    pages = spark.read.parquet(f"{small}/site_pages.parquet")
    pages.coalesce(1).write.parquet(src)
    run_to_completion(ssc.start_site_contacts(spark, src, out, ck))
    stored = ssc.read_contacts(spark, out)
    assert stored.count() == pages.count()
    assert len(stored.inputFiles()) == spark.sparkContext.defaultParallelism


def test_ingest_matches_batch_after_restart(spark, small, scratch):
    raw = read_table(spark, small, "raw_leads")
    early, late = raw.filter(F.col("seq") % 3 != 0), raw.filter(F.col("seq") % 3 == 0)
    src, ck = os.path.join(scratch, "src"), os.path.join(scratch, "ck")
    ingest = LeadIngest(spark, os.path.join(scratch, "store"), buckets=8)
    zero = ingest.live_stats().first()
    assert (zero.total_leads, zero.avg_score) == (0, 0.0)
    _write_parts(early, "seq", src, 2)
    run_to_completion(ingest.start(src, ck, trigger="available_now", files_per_batch=1))
    assert _same(ingest.scored(), scored_leads(early))
    # Late rows belong to runs already seen: their spins are cleaned again from all rows.
    _write_parts(late, "seq", src, 2)
    run_to_completion(ingest.start(src, ck, trigger="available_now", files_per_batch=1))
    full = scored_leads(raw)
    assert _same(ingest.scored(), full)
    stats = ingest.live_stats().first()
    want = full.agg(F.count(F.lit(1)), F.round(F.avg("lead_score"), 1), F.round(F.avg("contact_completeness"), 1)).first()
    assert (stats.total_leads, stats.avg_score, stats.avg_completeness) == tuple(want)


def test_ingest_leaves_the_stored_history_in_place(spark, small, scratch, monkeypatch):
    plans = []

    def cleaned(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return scored_leads(rows)

    monkeypatch.setattr("leadsmith.streaming.ingest.scored_leads", cleaned)
    LeadIngest(spark, scratch, buckets=2).process_batch(read_table(spark, small, "raw_leads"), 0)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def _files(folder):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(folder) for name in names)


def test_stored_leads_take_one_file_per_bucket(spark, small, scratch):
    coalescing = "spark.sql.adaptive.coalescePartitions.enabled"  # would put so few rows into one task
    spark.conf.set(coalescing, "false")
    try:
        ingest = LeadIngest(spark, scratch, buckets=1)
        ingest.process_batch(read_table(spark, small, "raw_leads"), 0)
        assert (_files(f"{scratch}/raw"), _files(f"{scratch}/scored")) == (1, 1)
        assert ingest.compact()
        assert (_files(f"{scratch}/compacted-1/raw"), _files(f"{scratch}/compacted-1/scored")) == (1, 1)
    finally:
        spark.conf.unset(coalescing)


def test_compacted_stores_read_the_same_and_go_on(spark, small, scratch, monkeypatch):
    raw = read_table(spark, small, "raw_leads")
    parts = [raw.filter(F.col("seq") % 5 == i) for i in range(5)]
    ingest = LeadIngest(spark, scratch, buckets=2)
    assert not ingest.compact()
    for epoch in range(3):
        ingest.process_batch(parts[epoch], epoch)
    so_far = scored_leads(raw.filter(F.col("seq") % 5 < 3))

    # Stopped after the first table was rewritten.
    replace, calls = LeadIngest._replace, []
    monkeypatch.setattr(LeadIngest, "_replace", lambda self, *a: calls.append(a) or (replace(self, *a) if len(calls) < 2 else 1 / 0))
    with pytest.raises(ZeroDivisionError):
        ingest.compact()
    assert _same(ingest.scored(), so_far)
    monkeypatch.undo()
    assert ingest.compact() and not ingest.compact()
    assert _same(ingest.scored(), so_far) and ingest.live_stats().first().total_leads == so_far.count()
    stored = spark.read.parquet(ingest._path("scored"))
    assert stored.count() == so_far.count() and spark.read.parquet(f"{scratch}/scored").count() == 0

    ingest.process_batch(parts[2], 2)  # the last epoch again: it was complete
    ingest.process_batch(parts[3], 3)
    assert ingest.compact()
    files = _files(scratch)
    ingest.compact_every = 1
    ingest.process_batch(parts[4], 4)
    assert _same(ingest.scored(), scored_leads(raw))
    assert ingest.generation() == (3, 4) and _files(scratch) <= files + 8


def test_snapshot_replay_gives_the_same_table(spark, scratch):
    from leadsmith.streaming.sinks import KeyedSnapshot

    snap = KeyedSnapshot(spark, os.path.join(scratch, "snap"), ["run_id"], buckets=4)
    first = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "run_id long, line string")
    second = spark.createDataFrame([(1, "z"), (3, "d")], "run_id long, line string")
    snap.write(first, 0)
    snap.write(second, 1)
    once = sorted(tuple(r) for r in snap.read(first.schema).collect())
    snap.write(second, 1)
    assert sorted(tuple(r) for r in snap.read(first.schema).collect()) == once == [(1, "z"), (2, "c"), (3, "d")]


def test_spread_runs_no_job_on_shuffled_input(spark):
    from leadsmith.operators.partitioning import spread

    tracker = spark.sparkContext.statusTracker()
    shuffled = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before = len(tracker.getJobIdsForGroup())
    assert spread(shuffled) is shuffled
    assert len(tracker.getJobIdsForGroup()) == before
    small = spark.range(10).coalesce(1)
    assert spread(small, 4).rdd.getNumPartitions() == 4


def test_snapshot_takes_one_file_per_bucket(spark, scratch):
    from leadsmith.streaming.sinks import KeyedSnapshot

    rows = spark.range(400).selectExpr("id AS run_id").repartition(8)
    snapshot = KeyedSnapshot(spark, f"{scratch}/snapshot", ["run_id"], buckets=4)
    for epoch in range(2):
        snapshot.write(rows, epoch)
    assert snapshot.read(rows.schema).count() == 400
    assert len(spark.read.parquet(snapshot.path).inputFiles()) == 4
