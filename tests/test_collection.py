"""A collection run writes history, checkpoints and events consistently, and can be repeated."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from leadsmith.operators import events as ev
from leadsmith.operators.clean import dedupe_name_in_run, normalize_leads
from leadsmith.operators.history import LeadHistoryStore
from leadsmith.operators.planning import CHECKPOINT_LOG_SCHEMA, CheckpointLog
from leadsmith.plans import pages_to_leads as e3
from leadsmith.plans.collection import collect, pages_to_fetch, run_events
from leadsmith.sources.tables import read_table

AT = dt.datetime(2026, 1, 2, 3, 4, 5)
TABLES = ("scrape_jobs", "city_pages", "search_pages", "listing_pages", "site_pages", "completed_cities")


def test_collection_run(spark, small, scratch):
    history = LeadHistoryStore(spark, os.path.join(scratch, "history"), buckets=4)
    raw = read_table(spark, small, "raw_leads")
    history.import_table(raw, keep_repeats=True)
    log = CheckpointLog(spark, os.path.join(scratch, "checkpoints"))
    events_path = os.path.join(scratch, "events")
    result = collect(spark, small, history, log, events_path, AT)

    rows = e3.pages_to_leads(*(read_table(spark, small, n) for n in TABLES)).orderBy("job_id", "city_pos", "link_pos")
    new = [r for r in normalize_leads(rows.withColumn("seq", F.lit(0).cast("long"))).orderBy("job_id", "city_pos", "link_pos").collect()]
    assert result.rows_written == len(new) > 0
    read = {(r.spin, r.city) for r in new}
    stored = [r for r in normalize_leads(raw).orderBy("seq").collect() if (r.spin, r.city) not in read]
    want = {}
    for r in stored + new:
        want.setdefault((r.business_name, r.spin), (r.phone, r.city))
    after = dedupe_name_in_run(history.read()).orderBy("seq").collect()
    assert {(r.business_name, r.spin): (r.phone, r.city) for r in after} == want
    # New rows follow the stored ones in the order they were read.
    last = max(r.seq for r in raw.collect())
    added = [(r.business_name, r.spin) for r in after if r.seq > last]
    first_seen = list(dict.fromkeys((r.business_name, r.spin) for r in new))
    assert added == [k for k in first_seen if k in set(added)]

    events = spark.read.parquet(events_path)
    status = ev.run_status(events).collect()
    assert status and all(s.state == "completed" and s.progress_pct == 100 for s in status)
    assert sum(s.leads_found for s in status) == result.rows_written
    # Cities stay checkpointed only for jobs that still have unread cities.
    assert log.active().select("job_id").distinct().count() <= len(status) - result.jobs_finished + 1

    # A second run reads finished jobs again and replaces their cities: nothing is doubled.
    collect(spark, small, history, log, events_path, AT + dt.timedelta(hours=1))
    again = dedupe_name_in_run(history.read()).collect()
    assert {(r.business_name, r.spin) for r in again} >= {(r.business_name, r.spin) for r in after if r.seq <= last}
    assert len(again) == len(after)


def _archive(spark):
    """A made-up archive: two cities with two and no listings, one without a page."""
    plan = spark.createDataFrame(
        [(1, 1, "Aa", "u1"), (1, 2, "Bb", "u2"), (1, 3, "Cc", "u3"), (2, 1, "Aa", "u1")],
        "job_id long, city_pos int, city string, url string",
    )
    pages = spark.createDataFrame(
        [
            (1, "u1", AT, '<div role="feed"><a href="/place/a"></a><a href="/place/b&x"></a><a href="/place/a"></a></div>'),
            (2, "u2", AT, '<div role="feed"></div>'),
            (3, "u2", AT - dt.timedelta(days=1), None),
        ],
        "page_id long, url string, fetched_at timestamp, html string",
    )
    rows = spark.createDataFrame([(1, 1, "w1"), (1, 1, ""), (2, 1, "w1")], "job_id long, city_pos int, website string")
    return plan, pages, rows


def test_run_events_cover_every_city_and_listing(spark):
    plan, pages, rows = _archive(spark)
    events = run_events(plan, e3.planned_pages(plan, pages), rows).orderBy("job_id", "event_seq").collect()
    first = [e for e in events if e.job_id == 1]
    assert [e.event_seq for e in first] == list(range(1, 13))
    assert [(e.event_type, e.city, e.business_index, e.total_businesses, e.city_leads_count) for e in first] == [
        ("run_start", None, None, None, None),
        ("city_start", "Aa", None, None, None),
        ("businesses_found", "Aa", None, 2, None),
        ("business_progress", "Aa", 1, 2, None),
        ("business_progress", "Aa", 2, 2, None),
        ("city_done", "Aa", None, None, 2),
        ("city_start", "Bb", None, None, None),
        ("businesses_found", "Bb", None, 0, None),
        ("city_done", "Bb", None, None, 0),
        ("city_start", "Cc", None, None, None),
        ("city_done", "Cc", None, None, 0),
        ("run_end", None, None, None, None),
    ]
    assert [e.event_type for e in events if e.job_id == 2][-1] == "run_end"


def test_a_job_that_fails_leaves_the_others_complete(spark, small, scratch):
    tables = {name: read_table(spark, small, name) for name in TABLES}
    whole = e3.pages_to_leads(*tables.values())
    per_job = whole.groupBy("job_id").agg(F.count_distinct("city_pos").alias("n"), F.min("city_pos").alias("first")).filter("n > 1")
    bad_job, _, first = per_job.orderBy("job_id").first()
    plan = e3.planned_searches(tables["scrape_jobs"], tables["city_pages"], tables["completed_cities"])
    later = whole.filter((F.col("job_id") == bad_job) & (F.col("city_pos") > first)).agg(F.min("city_pos")).first()[0]
    url = plan.filter((F.col("job_id") == bad_job) & (F.col("city_pos") == later)).first().url
    # Made-up damage: Python's HTML parser raises on a character reference this long.
    damaged = F.when(F.col("url") == url, F.concat(F.lit("<p>&#" + "9" * 5000 + ";</p>"), "html")).otherwise(F.col("html"))
    for name, table in tables.items():
        (table.withColumn("html", damaged) if name == "search_pages" else table).write.parquet(f"{scratch}/in/{name}.parquet")

    history = LeadHistoryStore(spark, f"{scratch}/history", buckets=4)
    log = CheckpointLog(spark, f"{scratch}/checkpoints")
    result = collect(spark, f"{scratch}/in", history, log, f"{scratch}/events", AT)
    failed = plan.filter(F.col("url") == url).select("job_id", F.col("city_pos").alias("failed_at"))
    want = whole.join(failed, "job_id", "left").filter("failed_at IS NULL OR city_pos < failed_at")
    assert 0 < result.rows_written == want.count() < whole.count()
    ends = {e.job_id: e for e in spark.read.parquet(f"{scratch}/events").filter("event_type = 'run_end'").collect()}
    bad = {r.job_id: r.failed_at for r in failed.collect()}
    assert {j for j, e in ends.items() if e.state == "error"} == set(bad)
    assert "ValueError" in ends[bad_job].message and len(ends) == plan.select("job_id").distinct().count() > len(bad)
    positions = plan.join(log.active(), ["job_id", "city"], "left_semi").filter(F.col("job_id") == bad_job)
    assert all(r.city_pos < later for r in positions.collect())
    # The next run, over a repaired archive, reads what is left.
    collect(spark, small, history, log, f"{scratch}/again", AT + dt.timedelta(hours=1))
    again = spark.read.parquet(f"{scratch}/again").filter(F.col("job_id") == bad_job)
    assert again.filter("event_type = 'run_end'").first().state == "completed"
    assert again.filter("event_type = 'city_start'").count() == plan.filter(F.col("job_id") == bad_job).count() - positions.count()


def test_addresses_that_the_archive_lacks(spark):
    plan, pages, rows = _archive(spark)
    listings = spark.createDataFrame(
        [(1, "/place/a", AT, "x", "https://Consent.Google.com/x")],
        "page_id long, url string, fetched_at timestamp, html string, final_url string",
    )
    sites = spark.createDataFrame([(1, "w1", AT, None)], pages.schema)
    got = pages_to_fetch(plan, e3.planned_pages(plan, pages), rows, pages, listings, sites).collect()
    assert {tuple(r) for r in got} == {
        ("search", "u3", "missing", 1), ("listing", "/place/a", "consent", 2), ("listing", "/place/b", "missing", 2),
        ("site", "w1", "failed", 2),
    }


def test_no_shuffle_carries_html(spark, small):
    rows = e3.pages_to_leads(*(read_table(spark, small, n) for n in TABLES))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    pages = e3.planned_pages(spark.createDataFrame([("u",)], "url string"), read_table(spark, small, "search_pages"))
    plan += pages._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if ("Join" in line or "Window" in line) and "html" in line]


def test_run_names_use_utc_in_any_session_zone(spark):
    from leadsmith.plans.pages_to_leads import run_spin, utc_text

    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(run_spin(F.lit("cafe"), F.lit("Peru"), F.col("t")).alias("s"), utc_text(F.col("t"), "yyyy-MM-dd HH:mm:ss").alias("a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row.s, row.a) == ("cafe in Peru (2025-01-01 23:30)", "2025-01-01 23:30:00")


def test_multi_job_merge_keeps_one_lead_per_name(spark, small):
    from leadsmith.plans.multi_job import multi_job_leads
    from leadsmith.sources.scored import read_scored_export

    collected = e3.pages_to_leads(*(read_table(spark, small, n) for n in TABLES))
    export = read_scored_export(spark, f"{small}/scored_history.parquet")
    out = multi_job_leads(export, collected).cache()
    assert out.groupBy("business_name").count().filter("count > 1").count() == 0
    assert [r.score_rank for r in out.orderBy("score_rank").collect()] == list(range(1, out.count() + 1))
    # Export rows keep their seq; new rows are numbered after the export's last seq.
    max_export = export.agg(F.max("seq")).first()[0]
    new = out.filter(F.col("seq") > max_export)
    assert new.count() > 0
    assert new.join(export.select("business_name"), "business_name", "left_semi").count() == 0


def test_command_line_lists_and_runs_jobs(spark, small, scratch, capsys):
    from leadsmith.__main__ import available_jobs, main

    jobs = available_jobs()
    assert {"clean_and_score", "query_leads", "pages_to_leads", "run_status"} <= set(jobs)
    assert all(fn.__doc__ for fn in jobs.values())
    assert main(["run", "lead_stats", "--base", small, "--out", f"{scratch}/stats"]) == 0
    assert spark.read.parquet(f"{scratch}/stats").first().total_leads == 150
    assert main(["run", "nope", "--base", small]) == 2


def test_resumed_run_keeps_its_earlier_cities(spark, small, scratch):
    part = os.path.join(scratch, "part")
    for name in TABLES:
        table = read_table(spark, small, name)
        if name == "search_pages":
            table = table.filter("page_id % 2 = 0")
        table.write.parquet(f"{part}/{name}.parquet")
    history = LeadHistoryStore(spark, os.path.join(scratch, "history"), buckets=4)
    log = CheckpointLog(spark, os.path.join(scratch, "checkpoints"))
    events_path = os.path.join(scratch, "events")
    collect(spark, part, history, log, events_path, AT)
    first = {(r.spin, r.business_name) for r in history.read().collect()}
    collect(spark, small, history, log, events_path, AT + dt.timedelta(hours=1))
    assert first and first <= {(r.spin, r.business_name) for r in history.read().collect()}


def test_checkpoints_take_no_file_per_job(spark, scratch):
    log = CheckpointLog(spark, f"{scratch}/log")
    at = dt.datetime(2025, 1, 1)
    done = spark.range(300).select(F.col("id").alias("job_id"), F.lit("Aldpolis").alias("city"), F.lit(at).alias("completed_at"))
    log.mark_done(done.coalesce(2))
    log.clear(done.filter("job_id < 200").select("job_id").coalesce(2), at + dt.timedelta(hours=1))
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(log.path) for name in names) <= 4
    assert {r["job_id"] for r in log.active().collect()} == set(range(200, 300))


def test_checkpoints_with_a_folder_per_job_are_still_read(spark, scratch):
    log = CheckpointLog(spark, f"{scratch}/log")
    at = dt.datetime(2025, 1, 1)
    lines = spark.createDataFrame([(7, "Aldpolis", at, "done"), (8, "Dunar", at, "done")], CHECKPOINT_LOG_SCHEMA)
    lines.write.partitionBy("job_id").parquet(log.path)
    log.clear(lines.filter("job_id = 7").select("job_id"), at + dt.timedelta(hours=1))
    assert [(r["job_id"], r["city"]) for r in log.active().collect()] == [(8, "Dunar")]
