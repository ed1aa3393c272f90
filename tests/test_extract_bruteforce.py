"""Page queries on the stored pages against plain-Python renderings of the same rules."""

from __future__ import annotations

import re

import pytest

from leadsmith.functions.html import tokenize
from leadsmith.operators import cities as ct
from leadsmith.operators import extract as ex
from leadsmith.sources.tables import read_table

SOCIAL = [("instagram", "instagram.com"), ("facebook", "facebook.com"), ("linkedin", "linkedin.com")]
PHRASES = ["before you continue", "sign in", "consent", "google accounts", "verify it's you", "choose an account", "we use cookies"]


def _hrefs(html):
    if html is None:
        return []
    return [a["href"] for a in tokenize(html)["anchors"] if a["href"] is not None]


def _first_social(html):
    slots = {n: "" for n, _ in SOCIAL}
    for h in _hrefs(html):
        for n, mark in SOCIAL:
            if mark in h and not slots[n]:
                slots[n] = h
                break
    return tuple(slots[n] for n, _ in SOCIAL)


def _last_social(html):
    slots = {n: "" for n, _ in SOCIAL}
    for h in _hrefs(html):
        for n, mark in SOCIAL:
            if mark in h:
                slots[n] = h
                break
    return tuple(slots[n] for n, _ in SOCIAL)


def _clean(t):
    if not t:
        return ""
    return t.replace("\ue0b0", "").replace("\ue0c8", "").replace("\n", " ").strip()


def _listing(row):
    facts = tokenize(row.html)
    name = _clean(facts["h1_text"])
    if not name:
        name = (row.title or "").split(" - Google")[0].strip()
    phone = next((b["text"] for b in facts["buttons"] if b["item_id"] and "phone" in b["item_id"]), "")
    address = next((b["text"] for b in facts["buttons"] if b["item_id"] == "address"), "")
    site = next((a["href"] for a in facts["anchors"] if a["item_id"] == "authority"), None)
    return (name, _clean(phone), _clean(address), site or "")


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_site_rules(spark, data_dir, which):
    base = f"{data_dir}/{which}"
    pages = read_table(spark, base, "site_pages")
    rows = {r.page_id: r.html for r in pages.collect()}
    first = {r.page_id: (r.instagram, r.facebook, r.linkedin) for r in ex.first_social_link_table(pages).collect()}
    last = {r.page_id: (r.instagram, r.facebook, r.linkedin) for r in ex.last_site_contacts(pages).collect()}
    assert first == {p: _first_social(h) for p, h in rows.items()}
    assert last == {p: _last_social(h) for p, h in rows.items()}
    summary = {r.page_id: r.total_links for r in ex.page_summary(pages).collect()}
    assert summary == {p: len(_hrefs(h)) for p, h in rows.items()}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_listing_rules(spark, data_dir, which):
    pages = read_table(spark, f"{data_dir}/{which}", "listing_pages")
    want = {r.page_id: _listing(r) for r in pages.collect()}
    got = {r.page_id: (r.business_name, r.phone, r.address, r.website) for r in ex.listing_fields(pages).collect()}
    assert got == want
    kept = {r.page_id for r in ex.usable_listings(pages).collect()}
    by_py = set()
    for r in pages.collect():
        name, phone, address, site = want[r.page_id]
        bad = "consent.google" in (r.final_url or "").lower() or any(
            p in (r.title or "").lower() or p in name.lower() for p in PHRASES)
        if not bad and any([name, phone, address, site]):
            by_py.add(r.page_id)
    assert kept == by_py


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_feed_rules(spark, data_dir, which):
    pages = read_table(spark, f"{data_dir}/{which}", "search_pages")
    want = []
    for r in pages.collect():
        if r.html is None:
            continue
        seen = []
        for a in tokenize(r.html)["anchors"]:
            if a["in_feed"] and a["href"] and "/place/" in a["href"]:
                cut = a["href"].split("&")[0]
                if cut not in seen:
                    seen.append(cut)
        want += [(r.page_id, i + 1, link) for i, link in enumerate(seen)]
    got = [(r.page_id, r.link_pos, r.link) for r in ex.listing_links(pages).collect()]
    assert sorted(got) == sorted(want)


def test_city_rules(spark, small):
    pages = read_table(spark, small, "city_pages")
    block = ct.CITY_BLOCKLIST
    want_valid = []
    for r in pages.collect():
        for t in tokenize(r.html)["tables"]:
            rows = t["rows"]
            if not rows:
                continue
            header = [c["text"].lower() for c in rows[0]]
            col = next((i for i, h in enumerate(header) if "city" in h or "name" in h or "town" in h), None)
            seen = []
            for pos, cells in enumerate(rows[1:], start=1):
                if not cells:
                    continue
                cell = cells[col] if col is not None and col < len(cells) else (cells[1] if len(cells) > 1 else cells[0])
                city = cell["link"]
                if not city:
                    continue
                low = city.lower()
                if 2 < len(city) < 40 and not re.fullmatch(r"\d+", city) and not any(b in low for b in block) and city not in seen:
                    seen.append(city)
                    want_valid.append((r.page_id, t["table_pos"], pos, city))
    got = [(r.page_id, r.table_pos, r.row_pos, r.city) for r in ct.valid_city_names(ct.city_candidates(pages)).collect()]
    assert sorted(got) == sorted(want_valid)


@pytest.mark.parametrize("table", ["site_pages", "listing_pages", "search_pages", "city_pages"])
def test_tokenizer_finds_every_anchor(spark, data_dir, table):
    hidden = re.compile(r"<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>", re.S | re.I)
    anchor = re.compile(r"<a\b[^>]*>", re.I)
    for which in ("sf0.001", "odd"):
        for r in read_table(spark, f"{data_dir}/{which}", table).select("html").collect():
            if r.html is not None:
                assert len(tokenize(r.html)["anchors"]) == len(anchor.findall(hidden.sub("", r.html)))
