"""Dashboard queries: hand-worked cases, reference SQL and the export file."""

from __future__ import annotations

import csv
import glob
import os

from oracle import assert_same
from pyspark.sql import functions as F

from leadsmith.jobs import dashboard
from leadsmith.operators import dashboard as d
from leadsmith.operators import ordering, search
from leadsmith.schemas import SCORED_HISTORY_SCHEMA
from leadsmith.sources.csv import write_export_csv
from leadsmith.sources.scored import load_scored_history, numbered_export, read_scored_export


def _export(spark, rows):
    """Made-up scored export rows: (seq, name, score, completeness, priority, scraped_at)."""
    full = []
    for seq, name, score, comp, prio, at in rows:
        full.append((seq, name, "0123", "site.test", "addr", "", "", "", "e@x.test", "City", "Run A", at, "t", "c",
                     "Yes", "Yes", "No", comp, score, prio))
    return spark.createDataFrame(full, SCORED_HISTORY_SCHEMA)


def test_conform_coerces_and_defaults(spark):
    df = _export(spark, [(1, " A ", "abc", " 50 ", "hot", ""), (2, "B", "inf", "NaN", "Warm", "2024-01-02 10:00:00"),
                         (3, None, None, "85.0", " Hot ", "2024-01-05")])
    rows = {r.seq: r for r in d.number_rows(d.conform_scored(df)).collect()}
    assert (rows[1].lead_score, rows[1].contact_completeness, rows[1].priority, rows[1].business_name) == (0.0, 50.0, "Cold", "A")
    assert rows[2].lead_score == float("inf") and rows[2].contact_completeness == 0.0
    assert rows[3].priority == "Hot" and rows[3].business_name == ""
    assert [rows[s].id for s in (1, 2, 3)] == [0, 1, 2]


def test_date_filter_blank_dates(spark):
    df = d.number_rows(d.conform_scored(_export(spark, [(1, "A", "50", "50", "Hot", ""), (2, "B", "50", "50", "Hot", "2024-03-01 10:00:00")])))
    only_end = d.filter_leads(df, d.LeadFilter(end_date="2024-12-31"))
    with_start = d.filter_leads(df, d.LeadFilter(start_date="2024-01-01"))
    assert sorted(r.seq for r in only_end.collect()) == [1, 2]
    assert [r.seq for r in with_start.collect()] == [2]


def test_pages_clamp(spark):
    rows = [(i, f"L{i}", str(100 - i), "50", "Hot", "") for i in range(1, 8)]
    df = d.number_rows(d.conform_scored(_export(spark, rows)))
    page = d.paginate_leads(df, page_size=3, page=99).collect()
    assert len(page) == 1 and page[0].page == 3 and page[0].total_pages == 3 and page[0].total == 7
    assert page[0].business_name == "L7"
    none = d.paginate_leads(df, d.LeadFilter(search="zzz")).collect()
    assert len(none) == 1 and none[0].total == 0 and none[0].page == 1 and none[0].total_pages == 1 and none[0].id is None
    empty = d.number_rows(d.conform_scored(spark.createDataFrame([], SCORED_HISTORY_SCHEMA)))
    e = d.paginate_leads(empty).collect()
    assert len(e) == 1 and e[0].total == 0 and e[0].total_pages == 0


def test_pages_tile_the_sorted_list(spark, small):
    df = load_scored_history(spark, f"{small}/scored_history.parquet").cache()
    full = {r.id: r.position for r in d.query_leads(df, sort_by="business_name", sort_order="ASC").collect()}
    seen = {}
    for p in range(1, 8):
        for r in d.paginate_leads(df, sort_by="business_name", sort_order="asc", page=p, page_size=25).collect():
            seen[r.id] = r.position
    assert seen == full


def test_last_page_equals_the_end_of_the_list(spark, medium, monkeypatch):
    monkeypatch.setattr(ordering.stretch, "__defaults__", (50,))
    df = numbered_export(spark, f"{medium}/scored_history.parquet")
    for column, order in (("lead_score", "desc"), ("business_name", "desc"), ("email", "asc")):
        page = d.paginate_leads(df, sort_by=column, sort_order=order, page=10**6, page_size=40)
        rows = page.orderBy("position").collect()
        want = d.query_leads(df, sort_by=column, sort_order=order).filter(F.col("position") > (rows[0].page - 1) * 40)
        assert [tuple(r)[:12] for r in rows] == [tuple(r) for r in want.orderBy("position").collect()]


def test_rows_are_numbered_once_for_each_version_of_the_export(spark, small, scratch):
    path = f"{scratch}/export.parquet"
    read_scored_export(spark, f"{small}/scored_history.parquet").write.parquet(path)
    first = numbered_export(spark, path)
    assert first.inputFiles() == numbered_export(spark, path).inputFiles()
    assert sorted(first.collect()) == sorted(load_scored_history(spark, path).collect())
    _export(spark, [(10**6, "New", "1", "1", "Hot", "")]).write.mode("append").parquet(path)
    assert numbered_export(spark, path).count() == first.count() + 1


def test_histogram_gaps(spark):
    df = d.conform_scored(_export(spark, [(1, "A", "20.5", "25.5", "Hot", ""), (2, "B", "20", "25", "Hot", ""), (3, "C", "101", "-1", "Hot", "")]))
    scores = {r.bucket: r.leads for r in d.score_histogram(df).collect()}
    comps = {r.bucket: r.leads for r in d.completeness_histogram(df).collect()}
    assert scores == {"0-20": 1, "21-40": 0, "41-60": 0, "61-80": 0, "81-100": 0}
    assert comps == {"0-25%": 1, "26-50%": 0, "51-75%": 0, "76-100%": 0}


def test_stats_of_empty_table(spark):
    empty = d.conform_scored(spark.createDataFrame([], SCORED_HISTORY_SCHEMA))
    row = d.lead_stats(empty).first()
    assert (row.has_data, row.total_leads, row.avg_score, row.avg_completeness) == (False, 0, 0.0, 0.0)


def test_reference_sql(spark, small, odd):
    for base in (small, odd):
        conformed = d.conform_scored(read_scored_export(spark, f"{base}/scored_history.parquet"))
        numbered = d.number_rows(conformed)
        assert_same(numbered, d.LOAD_SCORED_HISTORY_SQL, base)
        assert_same(d.query_leads(numbered), d.QUERY_LEADS_SQL, base)
        assert_same(d.paginate_leads(numbered), d.PAGINATE_LEADS_SQL, base)
        assert_same(d.export_rows(numbered), d.EXPORT_LEADS_CSV_SQL, base)
        assert_same(d.absolute_links(numbered), d.ABSOLUTE_LINKS_SQL, base)
        assert_same(d.lead_stats(conformed), d.LEAD_STATS_SQL, base)
        assert_same(d.priority_distribution(conformed), d.PRIORITY_DISTRIBUTION_SQL, base)
        assert_same(d.score_histogram(conformed), d.SCORE_HISTOGRAM_SQL, base)
        assert_same(d.completeness_histogram(conformed), d.COMPLETENESS_HISTOGRAM_SQL, base)
        assert_same(d.distinct_spins(conformed), d.DISTINCT_SPINS_SQL, base)


def test_figures_by_group(spark, small, odd, scratch):
    for base in (small, odd):
        assert_same(dashboard.dashboard_by_group(spark, base), d.FIGURES_BY_GROUP_SQL, base)
    export = d.conform_scored(read_scored_export(spark, f"{odd}/scored_history.parquet"), ["country"])
    figures = d.figures_by_group(export).collect()
    spin = next(r for r in figures if r.level == "spin" and r.total_leads > 1)
    alone = d.lead_stats(export.filter(F.col("spin") == spin.value)).first()
    assert tuple(spin)[2:8] == tuple(alone)[1:]
    nothing = dashboard.dashboard_by_group(spark, scratch).collect()
    assert [tuple(r) for r in nothing] == [("all", "", 0, 0, 0, 0, 0.0, 0.0, *[0] * 9)]


def test_search_is_literal_by_default(spark):
    df = d.number_rows(d.conform_scored(_export(spark, [(1, "A.B", "50", "50", "Hot", ""), (2, "AxB", "50", "50", "Hot", "")])))
    assert [r.seq for r in d.filter_leads(df, d.LeadFilter(search=" a.b ")).collect()] == [1]
    assert sorted(r.seq for r in d.filter_leads(df, d.LeadFilter(search="a.b", regex=True)).collect()) == [1, 2]


def test_export_csv_round_trip(spark, scratch):
    tricky = ['Say "hi", now', "line1\nline2", "0042", " padded ", "Ünïcödé, 花"]
    rows = [(i + 1, n, str(90 - i), "50", "Hot", "") for i, n in enumerate(tricky)]
    df = d.number_rows(d.conform_scored(_export(spark, rows)))
    out = d.export_rows(df, sort_by="lead_score")
    path = os.path.join(scratch, "export")
    write_export_csv(out, path, rows_per_file=2)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(path, "part-*"))))
    parsed = list(csv.reader(text.splitlines(keepends=True)))
    assert parsed[0] == ["Business Name", "Phone", "Email", "Website", "Instagram", "Facebook", "LinkedIn", "City",
                         "Lead Score", "Priority", "Contact Completeness %"]
    assert [r[0] for r in parsed[1:]] == [n.strip() for n in tricky]
    assert all(r[1] == "0123" for r in parsed[1:])


def test_export_all_on_empty(spark):
    df = d.number_rows(d.conform_scored(_export(spark, [(5, "B", "10", "50", "Hot", ""), (2, "A", "90", "50", "Hot", "")])))
    assert d.export_rows(df, d.LeadFilter(search="zzz")).count() == 0
    every = d.export_rows(df, d.LeadFilter(search="zzz"), all_on_empty=True).orderBy("position").collect()
    assert [r.business_name for r in every] == ["A", "B"]


def test_missing_columns_are_added(spark):
    df = spark.createDataFrame([(2, "B", "70"), (1, "A", None)], "seq long, business_name string, lead_score string")
    rows = d.number_rows(d.conform_scored(df)).orderBy("id").collect()
    assert [(r.id, r.spin, r.email, r.lead_score, r.contact_completeness, r.priority) for r in rows] == [
        (0, "Legacy Run", "", 0.0, 0.0, "Cold"), (1, "Legacy Run", "", 70.0, 0.0, "Cold")]


def test_absent_export_gives_no_rows(spark, scratch):
    assert load_scored_history(spark, f"{scratch}/absent").count() == 0


def test_list_plans_stay_in_the_jvm(spark, small):
    df = load_scored_history(spark, f"{small}/scored_history.parquet")
    for out in (d.query_leads(df, d.LeadFilter(search="a")), d.lead_stats(d.conform_scored(read_scored_export(spark, f"{small}/scored_history.parquet")))):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "Window" not in plan


def test_export_in_parts_reads_back_whole(spark, scratch):
    from leadsmith.schemas import EXPORT_HEADERS
    from leadsmith.sources.csv import read_export_csv

    columns = [c for c, _ in EXPORT_HEADERS]
    rows = spark.range(30).select((F.col("id") + 1).alias("position"), *[F.concat(F.lit("v"), "id").alias(c) for c in columns])
    write_export_csv(rows, f"{scratch}/export", rows_per_file=10)
    back = read_export_csv(spark, f"{scratch}/export")
    assert back.columns == [h for _, h in EXPORT_HEADERS]
    assert sorted(r[0] for r in back.collect()) == sorted(f"v{i}" for i in range(30))


def test_numbers_and_display_headers_of_a_scored_export(spark):
    texts = ["85", "85d", "0x1p3", " 7.5 ", "1e2", "inf", "NaN", "abc", None]
    df = spark.createDataFrame([(i, t, "Hot") for i, t in enumerate(texts)], "seq long, `Lead Score` string, Priority string")
    got = [(r.lead_score, r.priority) for r in d.conform_scored(df).orderBy("seq").collect()]
    assert got == [(x, "Hot") for x in (85.0, 0.0, 0.0, 7.5, 100.0, float("inf"), 0.0, 0.0, 0.0)]


def test_indexed_search_equals_the_plain_search(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(search, "STRETCH", 200)
    leads = numbered_export(spark, f"{odd}/scored_history.parquet")
    index = search.LeadSearch(spark, scratch)
    index.build(leads)
    name = leads.filter("length(business_name) > 6").orderBy("id").first().business_name
    for term in ("coffee", " COF", "é", "花", "t", "st", name[-2:], name, "zzzz", "coffee zz", "", "%_"):
        want = d.filter_leads(leads, d.LeadFilter(search=term))
        got = index.find(term).select(*want.columns)
        assert sorted(r.id for r in got.collect()) == sorted(r.id for r in want.collect()), term
    assert index.candidates("coffee").count() < leads.count() / 2
    index.build(leads.limit(0))
    assert index.find("coffee").count() == 0


def test_index_entries_are_made_within_each_lead(spark):
    fields = dict.fromkeys(search.SEARCH_FIELDS, "Cafe")
    leads = spark.createDataFrame([fields | {"id": 1}, fields | {"id": 2}])
    grams = search.lead_grams(leads)
    assert sorted(map(tuple, grams.collect())) == sorted((g, i) for g in ("caf", "afe", "fe\0", "e\0\0") for i in (1, 2))
    # Collecting all entries of a task to find repeats would take memory that grows with the table.
    assert "Aggregate" not in grams._jdf.queryExecution().executedPlan().toString()
