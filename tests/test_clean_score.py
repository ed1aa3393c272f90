"""Cleaning and scoring: hand-worked leads, reference SQL, and partition independence."""

from __future__ import annotations

from oracle import assert_same
from pyspark.sql import functions as F

from leadsmith.operators.clean import cleaning_report
from leadsmith.plans import clean_and_score as e1
from leadsmith.schemas import RAW_LEADS_SCHEMA
from leadsmith.sources.leads import read_raw_leads

X = "x.test"
# Made-up leads covering each de-duplication stage and the sentinel rules.
GOLDEN = [
    (1, "Alpha Gym", "555-01", X, "a@x.test", X, X, X, "A"),
    (2, "Alpha Gym", "555-02", "", "z@x.test", "", "", "", "A"),
    (3, "Beta Spa", "555-03", "", "a@x.test", "", "", "", "A"),
    (4, "Gamma Cafe", "555-03", X, "", "", "", "", "A"),
    (5, "Delta Bar", "555-01", "", "d@x.test", "", "", "", "A"),
    (6, "", "", "", "e@x.test", "", "", "", "A"),
    (7, "Echo Salon", "", "", "e@x.test", "", "", "", "A"),
    (8, "Foxtrot", "0", "None", None, "", "", "", "A"),
    (9, "Alpha Gym", "555-01", "", "a@x.test", X, "", "", "B"),
    (10, "alpha gym", " 0 ", "", "A@x.test", "", "", "", "A"),
    (11, "Hotel Inn", "555-04", X, "", X, X, X, "A"),
    (12, "Kilo Deli", "", X, "", X, X, "", "A"),
]


def golden_raw(spark):
    rows = [
        (s, n, p, w, "addr", ig, fb, li, e, "City", spin, "2025-01-01 09:00:00", None, None)
        for s, n, p, w, e, ig, fb, li, spin in GOLDEN
    ]
    return spark.createDataFrame(rows, RAW_LEADS_SCHEMA)


def test_golden_leads(spark):
    out = e1.clean_and_score(golden_raw(spark)).orderBy("score_rank").collect()
    assert [r.seq for r in out] == [1, 9, 10, 11, 4, 12, 8]
    got = {r.seq: (r.lead_score, r.contact_completeness, r.priority) for r in out}
    assert got == {
        1: (100, 100.0, "Hot"),
        9: (70, 50.0, "Hot"),
        10: (60, 33.33, "Warm"),
        11: (60, 83.33, "Warm"),
        4: (40, 33.33, "Warm"),
        12: (35, 50.0, "Cold"),
        8: (0, 0.0, "Cold"),
    }
    assert [r.score_rank for r in out] == list(range(1, 8))


def test_golden_report(spark):
    rep = {r.spin: r for r in cleaning_report(golden_raw(spark)).collect()}
    a = rep["A"]
    assert (a.raw_rows, a.after_name, a.after_email, a.after_phone, a.kept) == (11, 10, 8, 7, 6)
    assert rep["B"].kept == 1


def test_reference_sql(spark, small, odd):
    for base in (small, odd):
        raw = read_raw_leads(spark, f"{base}/raw_leads.parquet")
        assert_same(e1.clean_and_score(raw), e1.CLEAN_AND_SCORE_SQL, base)
        assert_same(e1.spin_summary(e1.scored_leads(raw)), e1.SPIN_SUMMARY_SQL, base)
        rep = cleaning_report(raw).select("spin", "raw_rows", "after_name", "after_email", "after_phone", "kept")
        assert_same(rep, e1.SPIN_CLEANING_REPORT_SQL, base)


def test_report_laws(spark, odd):
    raw = read_raw_leads(spark, f"{odd}/raw_leads.parquet")
    rep = cleaning_report(raw)
    bad = rep.filter(
        ~((F.col("raw_rows") >= F.col("after_name")) & (F.col("after_name") >= F.col("after_email"))
          & (F.col("after_email") >= F.col("after_phone")) & (F.col("after_phone") >= F.col("kept")))
    )
    assert bad.count() == 0
    sums = rep.agg(F.sum("raw_rows"), F.sum("kept")).first()
    assert sums[0] == raw.count()
    assert sums[1] == e1.scored_leads(raw).count()


def test_result_does_not_depend_on_partitioning(spark, small):
    raw = read_raw_leads(spark, f"{small}/raw_leads.parquet")
    a = e1.clean_and_score(raw.repartition(1))
    b = e1.clean_and_score(raw.repartition(7, "spin"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_empty_input_gives_typed_empty_result(spark, scratch):
    raw = read_raw_leads(spark, f"{scratch}/absent")
    out = e1.clean_and_score(raw)
    assert out.count() == 0
    assert out.schema["score_rank"].dataType.simpleString() == "bigint"


def test_cleaning_plan_stays_in_the_jvm(spark, small):
    raw = read_raw_leads(spark, f"{small}/raw_leads.parquet")
    plan = e1.scored_leads(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    optimized = e1.scored_leads(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_run_writes_and_reports(spark, small, scratch):
    out = f"{scratch}/scored"
    summary = e1.run_clean_and_score(spark, f"{small}/raw_leads.parquet", out).first()
    stored = spark.read.parquet(out)
    assert summary.rows_before == 1050 and summary.rows_after == stored.count()
    assert summary.hot + summary.warm + summary.cold == summary.rows_after
    empty = e1.run_clean_and_score(spark, f"{scratch}/absent", f"{scratch}/scored2").first()
    assert (empty.rows_before, empty.rows_after) == (0, 0)
    assert spark.read.parquet(f"{scratch}/scored2").schema["lead_score"].dataType.simpleString() == "int"
