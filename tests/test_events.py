"""Run monitoring: a hand-worked run, reference SQL, and order and copy independence."""

from __future__ import annotations

import datetime as dt

from oracle import assert_same

from leadsmith.jobs import events as jobs
from leadsmith.operators import approx
from leadsmith.operators import events as ev
from leadsmith.schemas import PROGRESS_EVENTS_SCHEMA
from leadsmith.sources.tables import read_table

T0 = dt.datetime(2025, 1, 1, 9, 0, 0)


def _ev(seq, kind, city=None, ci=None, tc=None, bi=None, tb=None, cl=None, tl=None, state=None, msg=None, run=1):
    return (run, 7, seq, T0 + dt.timedelta(seconds=10 * seq), kind, state, city, msg, ci, tc, bi, tb, cl, tl)


RUN = [
    _ev(1, "run_start", state="running"),
    _ev(2, "city_start", city="Pune", ci=1, tc=3),
    _ev(3, "businesses_found", city="Pune", tb=4),
    _ev(4, "business_progress", city="Pune", bi=4, tb=4),
    _ev(5, "city_done", city="Pune", ci=1, tc=3, cl=4, tl=4),
    _ev(6, "city_start", city="Nashik", ci=2, tc=3),
]


def test_status_of_a_running_run(spark):
    df = spark.createDataFrame(RUN, PROGRESS_EVENTS_SCHEMA)
    s = ev.run_status(df).first()
    assert (s.state, s.current_city, s.current_city_index, s.cities_completed, s.leads_found) == ("running", "Nashik", 2, 1, 4)
    assert (s.current_business_index, s.total_businesses, s.progress_pct, s.log_lines) == (0, 0, 33, 3)


def test_order_and_copies_do_not_matter(spark):
    shuffled = list(reversed(RUN)) + RUN[2:4]
    a = ev.run_status(spark.createDataFrame(RUN, PROGRESS_EVENTS_SCHEMA))
    b = ev.run_status(spark.createDataFrame(shuffled, PROGRESS_EVENTS_SCHEMA))
    assert a.collect() == b.collect()


def test_completed_run_reaches_100_unless_stopped(spark):
    done = RUN + [_ev(7, "run_end", state="completed")]
    stopped = RUN + [_ev(7, "stop_requested", state="stopping"), _ev(8, "run_end", state="completed")]
    assert ev.run_status(spark.createDataFrame(done, PROGRESS_EVENTS_SCHEMA)).first().progress_pct == 100
    s = ev.run_status(spark.createDataFrame(stopped, PROGRESS_EVENTS_SCHEMA)).first()
    assert (s.progress_pct, s.state, s.log_lines) == (33, "completed", 4)


def test_log_lines_and_history(spark):
    df = spark.createDataFrame(RUN + [_ev(7, "log", msg="Scroll done"), _ev(8, "run_end", state="completed")], PROGRESS_EVENTS_SCHEMA)
    lines = [r.line for r in ev.run_log_tail(df).orderBy("line_no").collect()]
    assert lines == ["📍 Starting city 1/3: Pune", "🔍 Found 4 businesses in Pune",
                     "✅ Completed Pune — 4 leads found (total: 4)", "📍 Starting city 2/3: Nashik", "Scroll done"]
    jobs_df = spark.createDataFrame([(7, " café ", "India ", None)], "job_id long, business_type string, country string, max_cities int")
    h = ev.run_history(df, jobs_df).first()
    assert (h.business_type, h.country, h.max_cities, h.status, h.leads_found, h.duration_s, h.duration) == (
        "café", "India", 30, "completed", 4, 70, "1m 10s")


def test_log_tail_against_a_plain_rendering(spark, small, odd):
    for base in (small, odd):
        events = read_table(spark, base, "progress_events")
        runs = {}
        for e in events.collect():
            place = ["?" if x is None else x for x in (e.city_index, e.total_cities, e.city)]
            line = {
                "city_start": "📍 Starting city {}/{}: {}".format(*place),
                "businesses_found": f"🔍 Found {e.total_businesses or 0} businesses in {place[2]}",
                "city_done": f"✅ Completed {place[2]} — {e.city_leads_count or 0} leads found (total: {e.total_leads or 0})",
                "log": e.message or "",
                "stop_requested": "⛔ Cancellation requested — stopping after current operation…",
            }.get(e.event_type)
            if line is not None:
                runs.setdefault(e.run_id, {})[e.event_seq] = line
        want = [
            (run, seq, n, lines[seq]) for run, lines in runs.items() for n, seq in enumerate(sorted(lines)[-100:], 1)
        ]
        assert sorted(map(tuple, ev.run_log_tail(events).collect())) == sorted(want)


def test_reference_sql(spark, small, odd):
    for base in (small, odd):
        events = read_table(spark, base, "progress_events")
        job_table = read_table(spark, base, "scrape_jobs")
        assert_same(ev.run_status(events), jobs.RUN_STATUS_SQL, base)
        assert_same(ev.run_history(events, job_table), jobs.RUN_HISTORY_SQL, base)
        assert_same(ev.run_log_tail(events), jobs.RUN_LOG_TAIL_SQL, base)
        assert_same(ev.city_yield(events), jobs.CITY_YIELD_SQL, base)
        assert_same(ev.running_lead_total(events), jobs.RUNNING_LEAD_TOTAL_SQL, base)
        assert_same(ev.job_progress(job_table, events, read_table(spark, base, "completed_cities")), jobs.JOB_PROGRESS_SQL, base)


def test_interval_quantiles_within_rank_error(spark, medium):
    events = read_table(spark, medium, "progress_events")
    intervals = ev.listing_intervals(events, block=50)
    exact = ev.listing_intervals(events)
    assert sorted(r.interval_s for r in intervals.collect()) == sorted(r.interval_s for r in exact.collect())
    values = sorted(r.interval_s for r in exact.collect())
    n = len(values)
    for row in approx.interval_quantiles(exact, "interval_s").collect():
        below = sum(v < row.interval_s for v in values)
        at_or_below = sum(v <= row.interval_s for v in values)
        target = row.q * n
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_stalled_runs(spark, small, odd):
    for base in (small, odd):
        assert_same(ev.stalled_runs(read_table(spark, base, "progress_events")), jobs.STALLED_RUNS_SQL, base)
    quiet = RUN + [_ev(9, "log", msg="late", run=2)]
    late = [r[:3] + ((r[3] + dt.timedelta(hours=2)),) + r[4:] if r[0] == 2 else r for r in quiet]
    rows = ev.stalled_runs(spark.createDataFrame(late, PROGRESS_EVENTS_SCHEMA)).collect()
    assert [(r.run_id, r.status, r.idle_minutes) for r in rows] == [(1, "running", 120)]
