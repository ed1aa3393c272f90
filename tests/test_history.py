"""Run upserts, the stored history and the merge with an earlier export."""

from __future__ import annotations

from oracle import assert_same
from pyspark.sql import functions as F

from leadsmith.operators import history as h
from leadsmith.operators.dashboard import conform_scored
from leadsmith.plans import clean_and_score as e1
from leadsmith.sources.leads import read_raw_leads
from leadsmith.sources.scored import read_scored_export


def test_upsert_is_the_same_for_every_run_and_idempotent(spark, small):
    raw = read_raw_leads(spark, f"{small}/raw_leads.parquet")
    spins = [r.spin for r in raw.select("spin").distinct().limit(3).collect()]
    results = [h.upsert_from_table(raw, s) for s in spins]
    for other in results[1:]:
        assert results[0].exceptAll(other).count() == 0 and other.exceptAll(results[0]).count() == 0
    # A value that normalises to a sentinel ('0' from ' 0 ') normalises again to '';
    # every other row must come back unchanged.
    from leadsmith.schemas import LEAD_TEXT_COLUMNS
    from leadsmith.functions.text import MISSING_SENTINELS

    stable = results[0].filter(~F.greatest(*[F.col(c).isin(*MISSING_SENTINELS) for c in LEAD_TEXT_COLUMNS]))
    again = h.upsert_from_table(stable, spins[0])
    assert again.exceptAll(stable).count() == 0 and stable.exceptAll(again).count() == 0


def test_store_replaces_only_the_run(spark, small, scratch):
    raw = read_raw_leads(spark, f"{small}/raw_leads.parquet")
    store = h.LeadHistoryStore(spark, f"{scratch}/history", buckets=8)
    store.import_table(raw.drop("spin"))
    assert store.read().select("spin").distinct().collect()[0].spin == "Legacy Run"
    store.import_table(raw)
    before = store.read().cache()
    target = before.select("spin").first().spin
    run = raw.filter(F.col("spin") == target).limit(5)
    store.upsert_run(run, target)
    after = store.read()
    assert after.filter(F.col("spin") != target).exceptAll(before.filter(F.col("spin") != target)).count() == 0
    assert after.filter(F.col("spin") == target).count() <= 5
    snapshot = after.collect()
    store.upsert_run(run, target)
    assert sorted(store.read().collect()) == sorted(snapshot)
    store.upsert_run(raw.limit(0), target)
    assert sorted(store.read().collect()) == sorted(snapshot)


def test_merge_with_history(spark, small, odd):
    from leadsmith.jobs import leads

    for base in (small, odd):
        old = conform_scored(read_scored_export(spark, f"{base}/scored_history.parquet"))
        new = e1.scored_leads(read_raw_leads(spark, f"{base}/raw_leads.parquet"))
        merged = h.merge_with_history(old, new)
        assert_same(merged, leads.MERGE_WITH_HISTORY_SQL, base)
        assert merged.groupBy("business_name").count().filter("count > 1").count() == 0


def test_upsert_reference_sql(spark, small):
    from leadsmith.jobs import leads

    raw = read_raw_leads(spark, f"{small}/raw_leads.parquet")
    assert_same(h.upsert_from_table(raw, "Legacy Run"), leads.UPSERT_RUN_SQL, small)


def test_unreadable_history_raises(spark, scratch):
    import os

    import pytest

    path = os.path.join(scratch, "broken")
    os.makedirs(os.path.join(path, "spin_bucket=1"))
    open(os.path.join(path, "spin_bucket=1", "part-0.parquet"), "w").write("not parquet")
    store = h.LeadHistoryStore(spark, path, buckets=2)
    run = spark.createDataFrame([(1, "A", "Run")], "seq long, business_name string, spin string")
    with pytest.raises(Exception):
        store.replace_cities(run)
    assert open(os.path.join(path, "spin_bucket=1", "part-0.parquet")).read() == "not parquet"


def test_archive_table(spark, scratch):
    from leadsmith.sources.archive import archive_rows, write_archive

    pages = spark.createDataFrame([(1, "https://a.test/p?x=1&y=2", "<html/>")], "page_id long, url string, html string")
    write_archive(archive_rows(pages, "site"), f"{scratch}/archive")
    row = spark.read.parquet(f"{scratch}/archive").first()
    assert (row.key, row.url, row.html, row.source) == ("a.test_p_x=1_y=2", "https://a.test/p?x=1&y=2", "<html/>", "site")


def test_checkpoint_log(spark, scratch):
    import datetime as dt

    from leadsmith.operators.planning import CheckpointLog, read_checkpoint_lines

    log = CheckpointLog(spark, f"{scratch}/log")
    t0 = dt.datetime(2025, 1, 1)
    assert log.active().count() == 0
    done = spark.createDataFrame([(1, "Pune", t0), (1, "Nashik", t0), (2, "Lyon", t0)], "job_id long, city string, completed_at timestamp")
    log.mark_done(done)
    log.clear(spark.createDataFrame([(1,)], "job_id long"), t0 + dt.timedelta(hours=1))
    assert sorted((r.job_id, r.city) for r in log.active().collect()) == [(2, "Lyon")]
    log.mark_done(spark.createDataFrame([(1, "Pune", t0 + dt.timedelta(hours=2))], "job_id long, city string, completed_at timestamp"))
    assert sorted((r.job_id, r.city) for r in log.active().collect()) == [(1, "Pune"), (2, "Lyon")]
    with open(f"{scratch}/lines.txt", "w") as fh:
        fh.write("Pune\n Nashik \n\n")
    lines = read_checkpoint_lines(spark, f"{scratch}/lines.txt", 7)
    assert sorted(r.city for r in lines.collect()) == ["", " Nashik ", "Pune"]
