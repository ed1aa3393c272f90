"""Entity clusters, type prediction, payloads, delivery, approximate counts and file sources."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from leadsmith.operators import approx, classify, clusters, enrich, webhook
from leadsmith.operators.clean import normalize_leads
from leadsmith.plans import clean_and_score as e1
from leadsmith.sources.csv import read_leads_csv, write_leads_csv
from leadsmith.sources.leads import read_raw_leads


def _union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in rows:
        find(r.seq)
        for key in ("phone", "email", "website"):
            v = getattr(r, key)
            if v:
                other = first.setdefault((key, v), r.seq)
                a, b = find(r.seq), find(other)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    return {s: find(s) for s in parent}


def test_clusters_equal_union_find(spark, small, odd):
    for base in (small, odd):
        leads = e1.scored_leads(read_raw_leads(spark, f"{base}/raw_leads.parquet")).cache()
        want = _union_find(leads.collect())
        got = clusters.lead_entity_clusters(leads).collect()
        assert {r.seq: r.cluster_id for r in got} == want
        sizes = {}
        for root in want.values():
            sizes[root] = sizes.get(root, 0) + 1
        assert all(r.cluster_size == sizes[r.cluster_id] for r in got)


def test_type_prediction_learns_from_names(spark):
    import random

    rnd = random.Random(5)
    words = {"coffee shop": ["Coffee", "Espresso", "Roasters"], "plumber": ["Plumbing", "Pipes", "Drain"],
             "yoga studio": ["Yoga", "Asana", "Flow"]}
    rows = []
    # Made-up labelled leads whose names carry their type, plus unlabelled ones.
    for i in range(1500):
        t = rnd.choice(sorted(words))
        name = f"{rnd.choice(['Blue', 'Green', 'Old', 'Sunny'])} {rnd.choice(words[t])} {rnd.choice(['Co', 'Hub', ''])}"
        rows.append((i, name.strip(), f"https://{i}.test/", f"{i} Main St, Town {i % 7}", t if i % 10 else ""))
    leads = spark.createDataFrame(rows, "seq long, business_name string, website string, address string, business_type string")
    assert classify.held_out_accuracy(leads) > 0.9
    predicted = classify.classify_missing_types(leads)
    assert predicted.count() == 150 and predicted.filter(F.col("predicted_type").isNull()).count() == 0


def test_type_prediction_on_stored_leads(spark, medium):
    # In these tables the job type is not tied to name, website or address, so the
    # model can only approach the majority class; it must not fall far below it.
    leads = e1.scored_leads(read_raw_leads(spark, f"{medium}/raw_leads.parquet")).cache()
    labelled = leads.filter("business_type != ''")
    majority = labelled.groupBy("business_type").count().agg(F.max("count")).first()[0] / labelled.count()
    assert classify.held_out_accuracy(leads) > majority - 0.1
    assert classify.classify_missing_types(leads).count() == leads.filter("business_type = ''").count()


def test_payload_batches(spark, small):
    ranked = e1.clean_and_score(read_raw_leads(spark, f"{small}/raw_leads.parquet"))
    pays = webhook.webhook_payloads(ranked, batch_size=100).orderBy("batch_no").collect()
    assert sum(p.total_leads for p in pays) == ranked.count()
    doc = json.loads(pays[0].payload)
    assert set(doc) == {"total_leads", "hot_leads", "warm_leads", "cold_leads", "leads"}
    assert len(doc["leads"]) == pays[0].total_leads <= 100
    assert doc["leads"][0]["Lead Score"] >= doc["leads"][-1]["Lead Score"]
    assert "Contact Completeness %" in doc["leads"][0]


def test_delivery_reports_every_outcome(spark):
    pays = spark.createDataFrame([(0, "{}"), (1, "{}"), (2, "{}")], "batch_no long, payload string")
    calls = {0: 200, 1: 500}

    def fake_send(url, body, headers, timeout):
        # Made-up endpoint behaviour for the test: batch 2 raises like a dropped connection.
        n = json.loads(body) if body else {}
        code = calls.get(len(n) + fake_send.count, None)
        fake_send.count += 1
        if code is None:
            raise ConnectionError("refused")
        return code

    fake_send.count = 0
    out = webhook.deliver_payloads(pays.coalesce(1), "https://hook.test/in", secret="made-up", send=fake_send)
    assert sorted(r.status for r in out.collect()) == ["failed", "failed", "sent"]
    off = webhook.deliver_payloads(pays, None)
    assert {r.status for r in off.collect()} == {"disabled"}


def test_approximate_counts(spark, medium):
    raw = read_raw_leads(spark, f"{medium}/raw_leads.parquet")
    norm = normalize_leads(raw)
    exact = {r.spin: r.n for r in norm.groupBy("spin").agg(F.count_distinct(F.when(F.col("phone") != "", F.col("phone"))).alias("n")).collect()}
    for r in approx.approx_distinct_phones(raw).collect():
        e = exact[r.spin]
        assert abs(r.distinct_phones - e) <= (2 if e < 40 else 0.05 * e)
    top = approx.top_email_domains(raw).collect()
    assert len(top) <= 20 and all(top[i].rows >= top[i + 1].rows for i in range(len(top) - 1))


def test_enrich_and_outreach(spark, small):
    leads = e1.scored_leads(read_raw_leads(spark, f"{small}/raw_leads.parquet"))
    row = enrich.outreach_text(leads, "Hi {company}!\n-- {company}").filter("business_name != ''").first()
    name = leads.filter(F.col("seq") == row.seq).first().business_name
    assert row.message == f"Hi {name}!\n-- {name}"
    e = enrich.enrich_leads(leads, industry="Retail").select("industry", "quality").distinct().collect()
    assert [(r.industry, r.quality) for r in e] == [("Retail", "High")]


def test_csv_round_trip_keeps_values(spark, odd, scratch):
    raw = read_raw_leads(spark, f"{odd}/raw_leads.parquet")
    path = os.path.join(scratch, "csv")
    write_leads_csv(raw, path)
    back = read_leads_csv(spark, path)
    blank = [F.coalesce(F.col(c), F.lit("")).alias(c) if c != "seq" else F.col(c) for c in raw.columns]
    assert raw.select(*blank).exceptAll(back.select(*blank)).count() == 0
    assert back.count() == raw.count()


def test_csv_missing_and_header_only(spark, scratch):
    assert read_leads_csv(spark, os.path.join(scratch, "none")).count() == 0
    folder = os.path.join(scratch, "hdr")
    os.makedirs(folder)
    open(os.path.join(folder, "a.csv"), "w").write("seq,business_name\n")
    open(os.path.join(folder, "b.csv"), "w").write("")
    assert read_leads_csv(spark, folder, ["seq", "business_name"]).count() == 0


def test_contact_coverage(spark, small):
    from oracle import assert_same

    from leadsmith.jobs import leads as lead_jobs

    cov = enrich.contact_coverage(e1.scored_leads(read_raw_leads(spark, f"{small}/raw_leads.parquet")))
    assert_same(cov, lead_jobs.CONTACT_COVERAGE_SQL, small)


def test_new_leads_per_run(spark, small, odd):
    from oracle import assert_same

    from leadsmith.jobs import leads as lead_jobs

    for base in (small, odd):
        raw = read_raw_leads(spark, f"{base}/raw_leads.parquet")
        out = enrich.new_leads_per_run(e1.scored_leads(raw), normalize_leads(raw))
        assert_same(out, lead_jobs.NEW_LEADS_PER_RUN_SQL, base)
        names = e1.scored_leads(raw).select("business_name").distinct().count()
        assert out.agg(F.sum("new_businesses")).first()[0] <= names


def test_payload_numbers_are_valid_json(spark):
    from leadsmith.schemas import LEAD_TEXT_COLUMNS

    cols = ["seq", *LEAD_TEXT_COLUMNS, "has_website", "has_email", "has_social_media", "contact_completeness",
            "lead_score", "priority", "score_rank"]
    base = [1, *["x"] * len(LEAD_TEXT_COLUMNS), "Yes", "Yes", "No"]
    rows = [tuple(base[:1] + base[1:]) + (float("nan"), 40, "Warm", 1), tuple([2] + base[1:]) + (float("inf"), 90, "Hot", 2)]
    schema = ", ".join(f"{c} {'long' if c in ('seq', 'score_rank') else 'double' if c == 'contact_completeness' else 'int' if c == 'lead_score' else 'string'}" for c in cols)
    ranked = spark.createDataFrame(rows, schema)
    doc = json.loads(webhook.webhook_payloads(ranked).first().payload)
    assert [r["Contact Completeness %"] for r in doc["leads"]] == [None, None]
    assert (doc["total_leads"], doc["hot_leads"], doc["warm_leads"]) == (2, 1, 1)


def test_top_domains_equal_a_plain_count(spark, odd):
    from collections import Counter

    raw = read_raw_leads(spark, f"{odd}/raw_leads.parquet")
    emails = [r.email for r in normalize_leads(raw).select("email").collect()]
    counts = Counter(e.rsplit("@", 1)[1].lower() for e in emails if e and "@" in e)
    least = 0.0005 * sum(counts.values())
    want = sorted(((d, n) for d, n in counts.items() if n >= least), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.domain, r.rows) for r in approx.top_email_domains(raw).collect()]
    assert got == want


def test_payloads_are_posted_once(spark, scratch):
    import uuid

    def fake_send(url, body, headers, timeout):
        open(f"{scratch}/{uuid.uuid4()}", "w").close()
        return 200

    payloads = spark.createDataFrame([(i, "{}") for i in range(5)], "batch_no long, payload string")
    out = webhook.deliver_payloads(payloads, "https://hook.test/in", send=fake_send)
    assert out.count() == 5 and out.filter("status = 'sent'").count() == 5
    import os

    assert len(os.listdir(scratch)) == 5


def test_common_domains_only(spark):
    emails = ["a@big.test"] * 4000 + ["b@small.test"]
    raw = spark.createDataFrame([(i, e) for i, e in enumerate(emails)], "seq long, email string")
    assert [tuple(r) for r in approx.top_email_domains(raw).collect()] == [("big.test", 4000)]


def test_long_chains_are_one_component(spark):
    edges = spark.range(500).selectExpr("id as src", "id + 1 as dst")
    labels = clusters.connected_components(edges).collect()
    assert len(labels) == 501 and {r.label for r in labels} == {0}


def test_work_files_have_one_address_for_spark_and_python(spark):
    from leadsmith.session import full_address

    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    try:
        conf.set("fs.defaultFS", "hdfs://127.0.0.1:9")
        assert full_address(spark, "/shared/work") == "hdfs://127.0.0.1:9/shared/work"
        assert full_address(spark, "file:///shared/work").startswith("file:")
    finally:
        conf.set("fs.defaultFS", before)


def test_no_known_business_type_gives_no_prediction(spark):
    from leadsmith.operators.classify import classify_missing_types

    columns = "seq long, business_name string, website string, address string, business_type string"
    leads = spark.createDataFrame([(1, "A", "", "", "")], columns)
    assert [tuple(r) for r in classify_missing_types(leads).collect()] == [(1, "A", None, None)]
    assert classify_missing_types(leads.filter("false")).count() == 0


def test_a_folder_named_exchange_is_no_shuffle(spark, scratch):
    from leadsmith.operators.partitioning import spread

    spark.range(10).coalesce(1).write.parquet(f"{scratch}/Exchange")
    assert spread(spark.read.parquet(f"{scratch}/Exchange"), 4).rdd.getNumPartitions() == 4
