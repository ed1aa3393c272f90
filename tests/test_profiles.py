"""Business profiles, changes since an earlier export, and CSV exchange against plain Python."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F

from leadsmith.functions.text import PY_WHITESPACE, python_float_text
from leadsmith.jobs import dashboard, leads
from leadsmith.operators.profiles import COMPARED_COLUMNS
from leadsmith.sources.csv import write_leads_csv
from leadsmith.sources.scored import load_scored_csv
from leadsmith.sources.tables import read_table

FIELDS = ["city", "phone", "website", "address", "instagram", "facebook", "linkedin", "email"]


def _filled(text: str | None) -> str:
    text = (text or "").strip(PY_WHITESPACE)
    return "" if text in ("nan", "0", "0.0", "None") else text


def test_business_profiles(spark, odd):
    want = {}
    for r in read_table(spark, odd, "raw_leads").orderBy("seq").collect():
        name = _filled(r.business_name)
        if name:
            business = want.setdefault(name.lower(), {"seq": r.seq, "name": name, "rows": 0, "runs": set()})
            business["rows"] += 1
            business["runs"].add(_filled(r.spin))
            for c in FIELDS:
                business[c] = business.get(c) or _filled(r[c])
    got = leads.business_profiles(spark, odd).collect()
    assert {(r.first_seq, r.business_name, r.lead_rows, r.runs, *[r[c] for c in FIELDS]) for r in got} == {
        (b["seq"], b["name"], b["rows"], len(b["runs"]), *[b[c] for c in FIELDS]) for b in want.values()
    }
    assert len(got) == len(want)
    assert all((r.lead_score >= 40) == (r.priority != "Cold") for r in got)


def test_lead_changes(spark, odd):
    def first_rows(df):
        out = {}
        for r in df.orderBy("seq").collect():
            if r.business_name:
                out.setdefault(r.business_name, r)
        return out

    old, new = first_rows(dashboard.load_scored_history(spark, odd)), first_rows(leads.clean_and_score(spark, odd))
    want = {}
    for name in old.keys() | new.keys():
        if name not in old or name not in new:
            want[name] = ("new" if name in new else "gone", "")
        elif fields := [c for c in COMPARED_COLUMNS if old[name][c] != new[name][c]]:
            want[name] = ("changed", ",".join(fields))
    got = leads.lead_changes(spark, odd).collect()
    assert {r.business_name: (r.change, r.changed_fields) for r in got} == want and len(got) == len(want)
    assert all(r.old_seq == (old[r.business_name].seq if r.business_name in old else None) for r in got)


def test_export_text_parses_back(spark, odd):
    rows = [tuple(r)[1:] for r in dashboard.export_leads_csv(spark, odd).orderBy("position").collect()]
    lines = [r.line for r in dashboard.export_csv_text(spark, odd).orderBy("line_no").collect()]
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows(rows)
    assert "\n".join(lines[1:]) + "\n" == out.getvalue()


def test_floats_as_python_prints_them(spark):
    values = [0.0, -0.0, 85.0, 83.33, 1e7, 12345678.9, 1e15, 1e16, 1.5e16, 1e300, 0.001, 0.0005, 0.0001, 0.00015, 1e-5, 1.25e-7, -2.5e20,
              float("inf"), float("-inf")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = [r[0] for r in df.orderBy("i").select(python_float_text("v")).collect()]
    assert got == [repr(v) for v in values]


def test_scored_csv_files_with_different_headers(spark, scratch):
    # Made-up leads: an older export without runs, and one with column names as headers.
    old = spark.createDataFrame([(2, 'a "b",\nc', "70", "Hot")], "seq long, business_name string, `Lead Score` string, Priority string")
    new = spark.createDataFrame([("NA", "x", "1", 1)], "business_name string, spin string, lead_score string, seq long")
    write_leads_csv(old, f"{scratch}/csv/old")
    write_leads_csv(new, f"{scratch}/csv/new")
    write_leads_csv(new.limit(0), f"{scratch}/csv/none")
    open(f"{scratch}/csv/empty.csv", "w").close()
    got = load_scored_csv(spark, f"{scratch}/csv").orderBy("id").collect()
    assert [(r.id, r.seq, r.business_name, r.spin, r.lead_score, r.priority, r.phone) for r in got] == [
        (0, 1, "NA", "x", 1.0, "Cold", ""), (1, 2, 'a "b",\nc', "Legacy Run", 70.0, "Hot", "")]
    assert load_scored_csv(spark, f"{scratch}/absent").count() == 0


def test_scored_csv_files_of_any_width(spark, scratch):
    others = [F.lit(i).cast("string").alias(f"extra {i}") for i in range(200)]
    row = spark.range(1).select("id", *others, F.lit("Late column").alias("business_name"), F.lit("3").alias("seq"))
    write_leads_csv(row, f"{scratch}/wide")
    got = load_scored_csv(spark, f"{scratch}/wide").collect()
    assert [(r.seq, r.business_name) for r in got] == [(3, "Late column")]
