"""Clean-and-score on random made-up lead tables against a direct Python rendering of its rules."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from leadsmith.operators import dashboard as d
from leadsmith.plans import clean_and_score as e1
from leadsmith.schemas import LEAD_TEXT_COLUMNS, RAW_LEADS_SCHEMA

SENTINELS = {"nan", "0", "0.0", "None"}
WEIGHTS = [("phone", 20), ("website", 20), ("email", 40), ("instagram", 10), ("facebook", 5), ("linkedin", 5)]

# Small value pools so that keys collide often; includes padding, sentinels and blanks.
value = st.sampled_from([None, "", " ", "0", " 0 ", "nan", "None", "a", "A", "a ", " b", "b", "c　", "0.0"])
spin = st.sampled_from(["R1", "R2", " R1", "", None])


def _norm(v):
    v = "" if v is None else v
    if v in SENTINELS:
        v = ""
    return v.strip()


def _python_clean_and_score(rows):
    norm = [dict(seq=r["seq"], **{c: _norm(r[c]) for c in LEAD_TEXT_COLUMNS}) for r in rows]
    norm.sort(key=lambda r: r["seq"])
    seen, kept = set(), []
    for r in norm:
        k = (r["business_name"], r["spin"])
        if k not in seen:
            seen.add(k)
            kept.append(r)
    for key in ("email", "phone"):
        seen, nxt = set(), []
        for r in kept:
            if r[key] != "" and (r[key], r["spin"]) in seen:
                continue
            seen.add((r[key], r["spin"]))
            nxt.append(r)
        kept = nxt
    kept = [r for r in kept if r["business_name"] != ""]
    out = {}
    for r in kept:
        score = sum(w for c, w in WEIGHTS if r[c] != "")
        filled = sum(1 for c, _ in WEIGHTS if r[c] != "")
        prio = "Hot" if score >= 70 else "Warm" if score >= 40 else "Cold"
        out[r["seq"]] = (score, round(filled / 6 * 100, 2), prio, r["business_name"], r["spin"])
    order = sorted(out, key=lambda s: (-out[s][0], s))
    return out, {s: i + 1 for i, s in enumerate(order)}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(value, value, value, value, value, value, value, spin), min_size=1, max_size=40))
def test_clean_and_score_matches_rules(spark, rows):
    cols = ["business_name", "phone", "website", "email", "instagram", "facebook", "linkedin", "spin"]
    full = []
    for i, r in enumerate(rows):
        rec = dict(zip(cols, r))
        full.append({"seq": (i * 7) % 41 + i * 100, **{c: rec.get(c, "x") for c in LEAD_TEXT_COLUMNS}})
    df = spark.createDataFrame([tuple(r[f.name] for f in RAW_LEADS_SCHEMA.fields) for r in full], RAW_LEADS_SCHEMA)
    want, ranks = _python_clean_and_score(full)
    got = {
        r.seq: ((r.lead_score, r.contact_completeness, r.priority, r.business_name, r.spin), r.score_rank)
        for r in e1.clean_and_score(df).collect()
    }
    assert {s: v[0] for s, v in got.items()} == want
    assert {s: v[1] for s, v in got.items()} == ranks


TEXT = st.sampled_from(["Alpha", "alpha", "Beta Cafe", "beta", "", "Zeta", "zed", "0042", "a.b"])
PRIO = st.sampled_from(["Hot", "Warm", "Cold"])
DATE = st.sampled_from(["", "2024-01-05 10:00:00", "2024-03-01T09:00:00", "2023-12-31 23:59:59"])


def _python_list(rows, flt, sort_by, sort_order):
    term = (flt.search or "").strip().lower()
    out = []
    for r in rows:
        if term and not any(term in r[c].lower() for c in ("business_name", "phone", "email", "website", "city")):
            continue
        if flt.priority and flt.priority.lower() != "all" and r["priority"].lower() != flt.priority.lower():
            continue
        if flt.min_score is not None and not r["lead_score"] >= flt.min_score:
            continue
        if flt.max_score is not None and not r["lead_score"] <= flt.max_score:
            continue
        if flt.start_date and not r["scraped_at"][:10] >= flt.start_date:
            continue
        if flt.end_date and not r["scraped_at"][:10] <= flt.end_date:
            continue
        out.append(r)
    col = sort_by if sort_by in d.SORTABLE else "lead_score"
    asc = (sort_order or "").lower() == "asc"

    def key(r):
        v = r[col].lower() if col in d.TEXT_SORTABLE else r[col]
        return v

    out.sort(key=lambda r: r["id"])
    out.sort(key=key, reverse=not asc)
    return [r["id"] for r in out]


@settings(max_examples=20, deadline=None)
@given(
    st.lists(st.tuples(TEXT, TEXT, st.integers(0, 100), PRIO, DATE), min_size=1, max_size=30),
    st.sampled_from(["", "a", " ALPHA ", "b", "0"]),
    st.sampled_from([None, "all", "HOT", "warm"]),
    st.sampled_from([None, 20, 50]),
    st.sampled_from([None, 80]),
    st.sampled_from([None, "2024-01-01"]),
    st.sampled_from([None, "2024-02-01"]),
    st.sampled_from(["business_name", "phone", "lead_score", "priority", "nope"]),
    st.sampled_from(["asc", "DESC", None]),
)
def test_list_matches_rules(spark, rows, search, prio, lo, hi, start, end, sort_by, sort_order):
    data = []
    for i, (name, phone, score, p, at) in enumerate(rows):
        data.append({"id": i, "seq": i, "business_name": name, "phone": phone, "email": "", "website": "", "city": "",
                     "lead_score": float(score), "priority": p, "scraped_at": at, "contact_completeness": 50.0,
                     "spin": "R"})
    schema = "id long, seq long, business_name string, phone string, email string, website string, city string, " \
             "lead_score double, priority string, scraped_at string, contact_completeness double, spin string"
    df = spark.createDataFrame([tuple(r.values()) for r in data], schema)
    flt = d.LeadFilter(search=search, priority=prio, min_score=lo, max_score=hi, start_date=start, end_date=end)
    got = [r.id for r in d.query_leads(df, flt, sort_by, sort_order).orderBy("position").collect()]
    assert got == _python_list(data, flt, sort_by, sort_order)


def _python_status(events):
    """Fold one run's events in event_seq order, copies counted once."""
    seen = {}
    for e in events:
        seen[e["event_seq"]] = e
    st_ = dict(state="idle", current_city="", current_city_index=0, total_cities=0, current_business_index=0,
               total_businesses=0, cities_completed=0, leads_found=0, progress_pct=0, log_lines=0)
    stopped = False

    def z(v):
        return 0 if v is None else v

    def pct(done, total):
        return min(math.floor(done / max(total, 1) * 100), 99)

    for s in sorted(seen):
        e = seen[s]
        t = e["event_type"]
        if t in ("run_start", "stop_requested", "run_end"):
            st_["state"] = e["state"]
        if t == "stop_requested":
            stopped = True
        if t == "city_start":
            st_.update(current_city=e["city"] or "", current_city_index=z(e["city_index"]), total_cities=z(e["total_cities"]),
                       current_business_index=0, total_businesses=0,
                       progress_pct=pct(z(e["city_index"]) - 1, z(e["total_cities"])))
        elif t == "businesses_found":
            st_["total_businesses"] = z(e["total_businesses"])
        elif t == "business_progress":
            st_.update(current_business_index=z(e["business_index"]), total_businesses=z(e["total_businesses"]))
        elif t == "city_done":
            st_.update(cities_completed=z(e["city_index"]), leads_found=z(e["total_leads"]),
                       progress_pct=pct(z(e["city_index"]), z(e["total_cities"])))
        elif t == "run_end" and e["state"] == "completed" and not stopped:
            st_["progress_pct"] = 100
        if t in ("city_start", "businesses_found", "log", "stop_requested"):
            st_["log_lines"] += 1
    return st_


KIND = st.sampled_from(["city_start", "businesses_found", "business_progress", "city_done", "log", "stop_requested",
                        "run_end", "run_start"])
SMALL = st.one_of(st.none(), st.integers(0, 5))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(KIND, SMALL, SMALL, SMALL, st.sampled_from(["Pune", None])), min_size=1, max_size=25),
       st.randoms(use_true_random=False))
def test_status_fold_matches_rules(spark, steps, rnd):
    import datetime as dt

    from leadsmith.operators import events as ev
    from leadsmith.schemas import PROGRESS_EVENTS_SCHEMA

    events = []
    for i, (kind, a, b, c, city) in enumerate(steps, start=1):
        state = {"run_start": "running", "stop_requested": "stopping", "run_end": "completed"}.get(kind)
        events.append({"run_id": 1, "job_id": 9, "event_seq": i, "ts": dt.datetime(2025, 1, 1) + dt.timedelta(seconds=i),
                       "event_type": kind, "state": state, "city": city, "message": "m", "city_index": a,
                       "total_cities": b, "business_index": c, "total_businesses": b, "city_leads_count": c,
                       "total_leads": a})
    arrived = events + [rnd.choice(events) for _ in range(3)]
    rnd.shuffle(arrived)
    df = spark.createDataFrame([tuple(e[f.name] for f in PROGRESS_EVENTS_SCHEMA.fields) for e in arrived], PROGRESS_EVENTS_SCHEMA)
    row = ev.run_status(df).first().asDict()
    want = _python_status(events)
    assert {k: row[k] for k in want} == want


def _python_city_yield(events):
    seen = {e["event_seq"]: e for e in events}
    order = [seen[s] for s in sorted(seen)]
    starts = [e for e in order if e["event_type"] == "city_start"]
    out = {}
    for i, s in enumerate(starts):
        if any(o["event_seq"] > s["event_seq"] and o["city_index"] == s["city_index"] for o in starts):
            continue
        nxt = next((o["event_seq"] for o in starts if o["event_seq"] > s["event_seq"]), None)
        found = [e for e in order if e["event_type"] == "businesses_found" and e["event_seq"] > s["event_seq"]
                 and (nxt is None or e["event_seq"] < nxt)]
        dones = [e for e in order if e["event_type"] == "city_done" and e["city_index"] == s["city_index"]]
        listings = (found[-1]["total_businesses"] or 0) if found else 0
        leads = (dones[-1]["city_leads_count"] or 0) if dones else 0
        out[s["city_index"]] = (s["city"], listings, leads, bool(dones))
    return out


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["city_start", "businesses_found", "city_done", "log"]),
                          st.one_of(st.none(), st.integers(1, 3)), SMALL, st.sampled_from(["Pune", "Agra", None])),
                min_size=1, max_size=20),
       st.randoms(use_true_random=False))
def test_city_yield_matches_rules(spark, steps, rnd):
    import datetime as dt

    from leadsmith.operators import events as ev
    from leadsmith.schemas import PROGRESS_EVENTS_SCHEMA

    events = []
    for i, (kind, idx, n, city) in enumerate(steps, start=1):
        events.append({"run_id": 1, "job_id": 9, "event_seq": i, "ts": dt.datetime(2025, 1, 1), "event_type": kind,
                       "state": None, "city": city, "message": None, "city_index": idx, "total_cities": 3,
                       "business_index": None, "total_businesses": n, "city_leads_count": n, "total_leads": n})
    arrived = events + [rnd.choice(events) for _ in range(2)]
    rnd.shuffle(arrived)
    df = spark.createDataFrame([tuple(e[f.name] for f in PROGRESS_EVENTS_SCHEMA.fields) for e in arrived], PROGRESS_EVENTS_SCHEMA)
    got = {r.city_index: (r.city, r.listings_found, r.leads_kept, r.done) for r in ev.city_yield(df).collect()}
    assert got == _python_city_yield(events)
