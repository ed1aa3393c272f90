"""Contact periods, market coverage, filled contacts, Hot lead announcements and the whole refresh.

Lead and page rows written out here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from leadsmith.jobs import leads as jobs
from leadsmith.operators import contact_history as ch
from leadsmith.plans.backfill import FILLED_FIELDS, backfill_contacts
from leadsmith.plans.clean_and_score import scored_leads
from leadsmith.plans.coverage import market_coverage
from leadsmith.schemas import LEAD_TEXT_COLUMNS, RAW_LEADS_SCHEMA, SITE_PAGES_SCHEMA
from leadsmith.sources.tables import read_table
from leadsmith.streaming import alerts
from leadsmith.streaming.sinks import run_to_completion

AT = dt.datetime(2026, 1, 2, 3, 4, 5)


def _leads(spark, *rows: dict):
    full = [(i, *[r.get(c, "") for c in LEAD_TEXT_COLUMNS]) for i, r in enumerate(rows, 1)]
    return spark.createDataFrame(full, RAW_LEADS_SCHEMA)


def test_contact_periods(spark):
    def seen(phone, at, **more):
        return {"business_name": "Café A", "city": "Rome", "phone": phone, "scraped_at": at} | more

    raw = _leads(
        spark,
        seen("12  3", "2024-01-03 10:00:00"), seen("12 3", "2024-01-01T10:00:00"), seen("9", "2024-01-05 10:00:00"),
        seen("12 3", "2024-02-30 10:00:00"),  # no valid day, so the earliest time
        seen("12 3", "2024-01-06 10:00:00", business_name="CAFÉ a"), seen("", "2024-01-04 10:00:00"),
        seen("5", "2024-01-01 10:00:00", business_name=" "), seen("7", "2024-01-01 10:00:00", city=None),
    )
    got = ch.contact_history(raw).orderBy("city", "period_no").collect()
    assert [tuple(r) for r in got] == [
        ("café a", "", "phone", 1, "7", "2024-01-01 10:00:00", None, 1),
        ("café a", "rome", "phone", 1, "12 3", "", "2024-01-05 10:00:00", 3),
        ("café a", "rome", "phone", 2, "9", "2024-01-05 10:00:00", "2024-01-06 10:00:00", 1),
        ("café a", "rome", "phone", 3, "12 3", "2024-01-06 10:00:00", None, 1),
    ]
    assert ch.contact_history(raw.limit(0)).count() == 0


@pytest.mark.parametrize("stretch", [100_000, 7])
def test_contact_periods_equal_sql(spark, small, odd, monkeypatch, stretch):
    monkeypatch.setattr(ch, "UNTIMED_STRETCH", stretch)
    for base in (small, odd):
        assert_same(jobs.contact_history(spark, base), ch.CONTACT_HISTORY_SQL, base)


def test_market_coverage(spark):
    requests = spark.createDataFrame(
        [(1, "Bakery", "Utopia", 5, AT), (2, "bakery", "UTOPIA", 5, AT + dt.timedelta(days=1)), (3, "Gym", "Utopia", 5, AT),
         (4, "Spa", "Utopia", 0, AT)],
        "job_id long, business_type string, country string, max_cities int, requested_at timestamp",
    )
    cities = spark.createDataFrame([("Utopia", 1, "Amaurot"), ("Utopia", 2, "Anyder"), ("Erewhon", 1, "Amaurot")],
                                   "country string, city_pos int, city string")
    first, second = "Bakery in Utopia (2026-01-02 03:04)", "bakery in UTOPIA (2026-01-03 03:04)"
    found = spark.createDataFrame(
        [(first, "AMAUROT", "Hot"), (first, "Amaurot", "Cold"), (second, "amaurot", "Hot"), (first, "Elsewhere", "Hot"),
         ("Legacy Run", "Amaurot", "Hot"), ("Spa in Utopia (2026-01-02 03:04)", "Amaurot", "Hot")],
        "spin string, city string, priority string",
    )
    got = {tuple(r)[:4]: tuple(r)[4:] for r in market_coverage(requests, cities, found).collect()}
    assert got.pop(("bakery", "Utopia", 1, "Amaurot")) == (3, 2, AT + dt.timedelta(days=1))
    assert set(got.values()) == {(0, 0, None)}
    assert sorted(k[:3] for k in got) == [("bakery", "Erewhon", 1), ("bakery", "Utopia", 2), ("gym", "Erewhon", 1),
                                          ("gym", "Utopia", 1), ("gym", "Utopia", 2)]


def test_backfill_takes_only_what_is_missing(spark, odd):
    pages = spark.createDataFrame(
        [(1, "https://a.test", 200, "old@a.test", AT), (3, "https://b.test", 200, None, AT),
         (2, "https://a.test", 500, '<a href="https://facebook.com/a">x</a> logo@2x.PNG me@Example.org Hi@a.test', AT + dt.timedelta(1))],
        SITE_PAGES_SCHEMA,
    )
    raw = _leads(
        spark,
        {"business_name": "A", "website": "https://a.test", "phone": "1"},
        {"business_name": "B", "website": "https://a.test", "email": "own@b.test", "facebook": "fb"},
        {"business_name": "C", "website": "https://b.test"}, {"business_name": "D"},
    )
    got = backfill_contacts(scored_leads(raw), pages).orderBy("seq").collect()
    assert [(r.email, r.facebook, r.filled, r.old_score, r.lead_score, r.priority) for r in got] == [
        ("Hi@a.test", "https://facebook.com/a", "email,facebook", 40, 85, "Hot"), ("own@b.test", "fb", "", 65, 65, "Warm"),
        ("", "", "", 20, 20, "Cold"), ("", "", "", 0, 0, "Cold"),
    ]
    before = scored_leads(read_table(spark, odd, "raw_leads"))
    after = backfill_contacts(before, read_table(spark, odd, "site_pages")).cache()
    assert after.count() == before.count()
    assert after.filter("lead_score < old_score OR (filled = '') <> (lead_score = old_score)").isEmpty()
    kept = before.select("seq", *[F.col(c).alias(f"own_{c}") for c in FILLED_FIELDS]).join(after, "seq")
    assert all(kept.filter(f"own_{c} NOT IN ('', {c})").isEmpty() for c in FILLED_FIELDS)


def test_announcements_survive_a_restart(spark, odd, scratch):
    raw = read_table(spark, odd, "raw_leads")
    want = {}
    for r in alerts.hot_rows(raw).orderBy("seq").collect():
        want.setdefault(r.business_name.lower(), r)
    src, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    cuts = [-1, *raw.approxQuantile("seq", [0.2, 0.7], 0.0), 1e18]
    for low, high in zip(cuts, cuts[1:]):
        raw.filter((F.col("seq") > low) & (F.col("seq") <= high)).write.mode("append").parquet(src)
        run_to_completion(alerts.start_alerts(spark, src, out, ck))
    assert sorted(alerts.read_alerts(spark, out).collect()) == sorted(want.values())


def test_a_repeated_batch_announces_the_same(spark, scratch):
    def hot(*rows):
        return spark.createDataFrame([(*r, "", "", "", "", "", 80) for r in rows], alerts.hot_rows(_leads(spark)).schema)

    batches = [hot((2, "Inn"), (1, "INN"), (3, "Bar")), hot((4, "inn"), (5, "Spa"))]
    for epoch in (0, 1, 1):
        alerts.announce(batches[epoch], f"{scratch}/out", epoch)
        got = {(r.seq, r.business_name) for r in alerts.read_alerts(spark, f"{scratch}/out").collect()}
        assert got == {(1, "INN"), (3, "Bar")} | ({(5, "Spa")} if epoch else set())


def _archive(spark, small, folder, *, without=(), no_jobs=False):
    for name in ("scrape_jobs", "city_pages", "search_pages", "listing_pages", "site_pages", "completed_cities", "raw_leads"):
        if name not in without:
            table = read_table(spark, small, name)
            (table.limit(0) if no_jobs and name == "scrape_jobs" else table).write.parquet(f"{folder}/{name}.parquet")
    return folder
