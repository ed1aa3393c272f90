"""Page extraction on made-up pages and against Python's own regex engine."""

from __future__ import annotations

import random
import re
import time

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leadsmith.functions import emails as em
from leadsmith.functions.html import tokenize
from leadsmith.operators import cities as ct
from leadsmith.operators import extract as ex
from leadsmith.operators.pages import parsed_batches

EMAIL_RE = re.compile(em.EMAIL_PATTERN)


def _sites(spark, pages):
    rows = [(i + 1, f"https://s{i}.test/", 200, h, None) for i, h in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id long, url string, status int, html string, fetched_at timestamp")


def test_email_variants(spark):
    sites = _sites(spark, ["a@example.com logo@2x.png Hi@shop.test", None])
    first = {r.page_id: r.email for r in ex.first_contact_email(sites).collect()}
    assert first == {1: "logo@2x.png", 2: ""}
    last = {r.page_id: r.email for r in ex.last_site_contacts(sites).collect()}
    assert last == {1: "a@example.com", 2: ""}
    every = sorted((r.page_id, r.email) for r in ex.all_emails(sites).collect())
    assert every == [(1, "Hi@shop.test"), (1, "a@example.com")]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(st.sampled_from(list("ab.@-_%+1 Z")), max_size=40), min_size=1, max_size=10))
def test_matches_equal_python_findall(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "h string")
    got = [list(r[0]) for r in df.select(em.email_matches("h")).collect()]
    assert got == [EMAIL_RE.findall(t) for t in texts]


def test_long_letter_runs_stay_fast(spark):
    rnd = random.Random(1)
    blob = "".join(rnd.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+") for _ in range(30000))
    df = spark.createDataFrame([(f"<img src='data:image/png;base64,{blob}'> x@y.test",)] * 40, "h string")
    t0 = time.perf_counter()
    got = df.select(em.first_contact_email("h")).collect()
    assert all(r[0] == "x@y.test" for r in got)
    assert time.perf_counter() - t0 < 30


def test_social_slots(spark):
    html = '<a href="https://instagram.com/a">1</a><a href="https://instagram.com/b?via=facebook.com">2</a>'
    sites = _sites(spark, [html, '<!-- <a href="https://linkedin.com/x">x</a> --><script>"<a href=https://facebook.com/s>"</script>'])
    first = {r.page_id: (r.instagram, r.facebook, r.linkedin) for r in ex.first_social_link_table(sites).collect()}
    assert first[1] == ("https://instagram.com/a", "https://instagram.com/b?via=facebook.com", "")
    assert first[2] == ("", "", "")
    last = {r.page_id: (r.instagram, r.facebook, r.linkedin) for r in ex.last_site_contacts(sites).collect()}
    assert last[1] == ("https://instagram.com/b?via=facebook.com", "", "")


def test_feed_links(spark):
    html = ('<a href="/place/ad">ad</a><div role="feed"><a href="/place/a?x=1&amp;y=2">a</a>'
            '<a href="/place/a?x=1&y=3">b</a><a href="/search/b">c</a></div><div role="feed"><a href="/place/z">z</a></div>')
    pages = spark.createDataFrame([(1, html), (2, None)], "page_id long, html string")
    got = [(r.page_id, r.link_pos, r.link) for r in ex.listing_links(pages).collect()]
    assert got == [(1, 1, "/place/a?x=1")]


def test_listing_fields_and_interstitials(spark):
    rows = [
        (1, "u1", "https://maps.test/p", "Blue Cafe - Google Maps", "<button data-item-id='phone:tel:1'> +1 555\n01</button>"),
        (2, "u2", "https://maps.test/p", "Design Interiors - Google Maps", "<h1>Design Interiors</h1>"),
        (3, "u3", "https://consent.google.test/x", "Acme - Google Maps", "<h1>Acme</h1>"),
        (4, "u4", "https://maps.test/p", "Nothing - Google Maps",
         "<h1>\n Corner Shop </h1><button data-item-id='address'>1 Main St</button><a data-item-id='authority' href='http://c.test/?a=1&amp;b=2'>c</a>"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, final_url string, title string, html string")
    fields = {r.page_id: r for r in ex.listing_fields(pages).collect()}
    assert fields[1].business_name == "Blue Cafe" and fields[1].phone == "+1 555 01"
    assert (fields[4].business_name, fields[4].address, fields[4].website) == ("Corner Shop", "1 Main St", "http://c.test/?a=1&b=2")
    kept = sorted(r.page_id for r in ex.usable_listings(pages).collect())
    assert kept == [1, 4]


def test_city_tables(spark):
    def table(names, header="City"):
        body = "".join(f"<tr><td>{i}</td><td><a href='/wiki/{n}'>{n}</a></td></tr>" for i, n in enumerate(names))
        return f"<table class='wikitable'><tr><th>No.</th><th>{header}</th></tr>{body}</table>"

    html = table(["Pune", "Ur", "2011", "Statesboro", "Pune", "Xa Province"]) + table(["Aa1", "Bb2", "Cc3", "Dd4"]) \
        + table(["Ee1", "Ff2", "Gg3", "Hh4", "Ii5"]) + table(["Jj1", "Kk2", "Ll3", "Mm4", "Nn5", "Oo6", "Pp7", "Qq8", "Rr9"])
    pages = spark.createDataFrame([(1, "Testland", 0, "List", html)], "page_id long, country string, page_rank int, title string, html string")
    valid = ct.valid_city_names(ct.city_candidates(pages))
    first_table = [r.city for r in valid.filter("table_pos = 0").orderBy("row_pos").collect()]
    assert first_table == ["Pune"]
    chosen = ct.first_city_table(valid, pages).orderBy("city_pos").collect()
    assert [r.city for r in chosen] == ["Ee1", "Ff2", "Gg3", "Hh4", "Ii5"] and chosen[0].table_pos == 2


def test_tokenizer_skips_comments_and_scripts():
    facts = tokenize('<!-- <a href="x">x</a> --><script>var s = "<a href=y>";</script><a href="a&amp;b">t</a><title>T &amp; U</title>')
    assert [a["href"] for a in facts["anchors"]] == ["a&b"]
    assert facts["title_text"] == "T & U"


def test_email_tiers(spark):
    pages = ["a1@x.test", "a1@x.test a2@x.test", " ".join(f"a{i}@x.test" for i in range(4)), " ".join(f"a{i}@x.test" for i in range(5))]
    got = [r.tier for r in ex.email_count_tier(_sites(spark, pages)).orderBy("page_id").collect()]
    assert got == ["Low", "Medium", "Medium", "High"]


def test_page_summary(spark):
    rows = [(1, "https://User@WWW.Shop.test:8080/a?b", 200, "<title> Shop </title><a href='/x'>x</a><a>y</a> b@x.test a@x.test", None),
            (2, "http://n.test", None, None, None)]
    sites = spark.createDataFrame(rows, "page_id long, url string, status int, html string, fetched_at timestamp")
    got = {r.page_id: (r.website, r.title, r.emails_found, r.total_links) for r in ex.page_summary(sites).collect()}
    assert got == {1: ("www.shop.test", "Shop", "a@x.test,b@x.test", 1), 2: ("n.test", "", "", 0)}


def test_few_pages_are_parsed_at_once():
    html = "<a href='/contact'>Contact</a>" + " " * 20_000
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(1000)), "html": [html] * 1000})
    sizes = []
    for part in parsed_batches(iter([batch]), ["anchors"], "html", ["page_id"]):
        assert part.column("anchors")[0].as_py() == [{"href": "/contact", "item_id": None, "in_feed": False}]
        sizes.append(part.num_rows)
    assert sum(sizes) == 1000 and max(sizes) * len(html) < 5_000_000
