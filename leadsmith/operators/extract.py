"""Lead extraction from archived listing, search-result and business-website pages.

Each page table is tokenized once (``operators.pages``); fields, links and
contacts are then chosen with Spark array functions. Page tables are reduced to
a few short columns before any join, so no shuffle carries raw HTML.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import emails as em
from ..functions.text import clean_text, py_strip
from .pages import parse_pages
from .partitioning import spread

# Social networks, in the order a link is tried against them, with the host text that marks them.
SOCIAL_MARKERS = [("instagram", "instagram.com"), ("facebook", "facebook.com"), ("linkedin", "linkedin.com")]

# Title and name phrases of consent, sign-in and cookie pages archived instead of a listing.
INTERSTITIAL_PHRASES = [
    "before you continue",
    "sign in",
    "consent",
    "google accounts",
    "verify it's you",
    "choose an account",
    "we use cookies",
]
CONSENT_HOST_MARK = "consent.google"
LISTING_TITLE_SUFFIX = " - Google"

LISTING_FIELD_COLUMNS = ["page_id", "url", "business_name", "phone", "address", "website"]


def hrefs(anchors: str | Column = "anchors") -> Column:
    """Hrefs of the anchors that have one, in document order (empty for a null page)."""
    a = F.col(anchors) if isinstance(anchors, str) else anchors
    with_href = F.filter(a, lambda x: x["href"].isNotNull())
    return F.coalesce(F.transform(with_href, lambda x: x["href"]), F.array().cast("array<string>"))


def first_social_links(links: Column) -> Column:
    """struct(instagram, facebook, linkedin): the first href per network; an href fills one slot only."""
    init = F.struct(F.lit("").alias("instagram"), F.lit("").alias("facebook"), F.lit("").alias("linkedin"))

    def step(acc: Column, h: Column) -> Column:
        taken = F.lit(False)
        slots = {}
        for name, mark in SOCIAL_MARKERS:
            hit = ~taken & h.contains(mark) & (acc[name] == "")
            slots[name] = F.when(hit, h).otherwise(acc[name])
            taken = taken | hit
        return F.struct(*[slots[n].alias(n) for n, _ in SOCIAL_MARKERS])

    return F.aggregate(links, init, step)


def network_of(h: Column) -> Column:
    """The first network whose marker the href contains, or null."""
    out = None
    for name, mark in SOCIAL_MARKERS:
        out = F.when(h.contains(mark), F.lit(name)) if out is None else out.when(h.contains(mark), F.lit(name))
    return out


def last_social_links(links: Column) -> Column:
    """struct(instagram, facebook, linkedin): the last href belonging to each network."""

    def belongs_to(name: str):
        return lambda h: network_of(h) == F.lit(name)

    fields = []
    for name, _ in SOCIAL_MARKERS:
        mine = F.filter(links, belongs_to(name))
        fields.append(F.coalesce(F.try_element_at(mine, F.lit(-1)), F.lit("")).alias(name))
    return F.struct(*fields)


# -- business websites ------------------------------------------------------


def site_contacts(site_pages: DataFrame, email: Callable[[str], Column] = em.first_contact_email) -> DataFrame:
    """page_id, url, fetched_at, email (chosen by ``email``) and the first social links."""
    # The email is matched on the raw text JVM-side; only anchors cross to Python.
    with_email = spread(site_pages).select(
        "page_id", "url", "fetched_at", "html", email("html").alias("email")
    )
    parsed = parse_pages(with_email, ["anchors"])
    social = first_social_links(hrefs())
    return parsed.select(
        "page_id",
        "url",
        "fetched_at",
        "email",
        social["instagram"].alias("instagram"),
        social["facebook"].alias("facebook"),
        social["linkedin"].alias("linkedin"),
    )


def first_contact_email(site_pages: DataFrame) -> DataFrame:
    return spread(site_pages).select("page_id", "url", em.first_contact_email("html").alias("email"))


def first_social_link_table(site_pages: DataFrame) -> DataFrame:
    parsed = parse_pages(site_pages.select("page_id", "html"), ["anchors"])
    social = first_social_links(hrefs())
    return parsed.select("page_id", *[social[n].alias(n) for n, _ in SOCIAL_MARKERS])


def last_site_contacts(site_pages: DataFrame) -> DataFrame:
    """The variant extraction: last link per network, first email with no exclusions."""
    with_email = spread(site_pages).select("page_id", "html", em.first_email("html").alias("email"))
    parsed = parse_pages(with_email, ["anchors"])
    social = last_social_links(hrefs())
    return parsed.select("page_id", *[social[n].alias(n) for n, _ in SOCIAL_MARKERS], "email")


def all_emails(site_pages: DataFrame) -> DataFrame:
    """One row per distinct valid-looking address per page (case-sensitive)."""
    return spread(site_pages).select("page_id", F.explode(em.valid_emails("html")).alias("email"))


def email_count_tier(site_pages: DataFrame, high_at: int = 5, medium_at: int = 2) -> DataFrame:
    """Distinct valid addresses per page and its tier: High (>= 5), Medium (>= 2), else Low."""
    n = F.size(em.valid_emails("html")).cast("long")
    tier = F.when(n >= high_at, "High").when(n >= medium_at, "Medium").otherwise("Low")
    return spread(site_pages).select("page_id", "url", n.alias("email_count"), tier.alias("tier"))


def url_host(url: str | Column) -> Column:
    """Lower-cased host of a URL: the authority without user info and port."""
    u = F.col(url) if isinstance(url, str) else url
    authority = F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[0-9]*$", "")
    return F.lower(host)


def page_summary(site_pages: DataFrame) -> DataFrame:
    """Per page: host, title, URL, sorted comma-joined emails, link count and fetch time."""
    found = F.array_join(F.array_sort(em.valid_emails("html")), ",").alias("emails_found")
    parsed = parse_pages(spread(site_pages).select("page_id", "url", "fetched_at", "html", found), ["anchors", "title_text"])
    return parsed.select(
        "page_id",
        url_host("url").alias("website"),
        F.coalesce(py_strip("title_text"), F.lit("")).alias("title"),
        F.col("url").alias("page"),
        "emails_found",
        F.size(hrefs()).cast("int").alias("total_links"),
        F.col("fetched_at").alias("crawl_time"),
    )


# -- listing pages ----------------------------------------------------------


def listing_fields(listing_pages: DataFrame) -> DataFrame:
    """page_id, url, business_name, phone, address, website (+ title, final_url for filtering)."""
    parsed = parse_pages(
        listing_pages.select("page_id", "url", "final_url", "title", "html"), ["h1_text", "buttons", "anchors"]
    )
    h1 = clean_text("h1_text")
    from_title = py_strip(F.substring_index(F.coalesce(F.col("title"), F.lit("")), LISTING_TITLE_SUFFIX, 1))
    buttons = F.col("buttons")
    anchors = F.col("anchors")
    phone = F.try_element_at(F.filter(buttons, lambda b: b["item_id"].contains("phone")), F.lit(1))["text"]
    address = F.try_element_at(F.filter(buttons, lambda b: b["item_id"] == "address"), F.lit(1))["text"]
    website = F.try_element_at(F.filter(anchors, lambda a: a["item_id"] == "authority"), F.lit(1))["href"]
    return parsed.select(
        "page_id",
        "url",
        F.when(h1 != "", h1).otherwise(from_title).alias("business_name"),
        clean_text(phone).alias("phone"),
        clean_text(address).alias("address"),
        F.coalesce(website, F.lit("")).alias("website"),
        "title",
        "final_url",
    )


def _mentions_any(c: Column, phrases) -> Column:
    low = F.lower(F.coalesce(c, F.lit("")))
    out = None
    for p in phrases:
        out = low.contains(p) if out is None else out | low.contains(p)
    return out


def drop_interstitials(fields: DataFrame) -> DataFrame:
    """Drop consent, sign-in and cookie pages (by final URL, title or extracted name)."""
    bad = (
        F.lower(F.coalesce(F.col("final_url"), F.lit(""))).contains(CONSENT_HOST_MARK)
        | _mentions_any(F.col("title"), INTERSTITIAL_PHRASES)
        | _mentions_any(F.col("business_name"), INTERSTITIAL_PHRASES)
    )
    return fields.filter(~bad)


def drop_empty_listings(fields: DataFrame) -> DataFrame:
    """Keep listings with at least one of name, phone, website, address."""
    return fields.filter(
        (F.col("business_name") != "") | (F.col("phone") != "") | (F.col("website") != "") | (F.col("address") != "")
    )


def usable_listings(listing_pages: DataFrame) -> DataFrame:
    return drop_empty_listings(drop_interstitials(listing_fields(listing_pages))).select(*LISTING_FIELD_COLUMNS)


# -- search result pages ----------------------------------------------------


def feed_links(search_pages: DataFrame) -> DataFrame:
    """The page columns but html, ``has_feed`` (null for null html), ``error`` and ``links``.

    ``links`` holds the distinct /place/ links of the first feed, cut at the first '&'.
    """
    parsed = parse_pages(search_pages, ["anchors", "has_feed", "error"])
    feed = F.filter(F.col("anchors"), lambda a: a["in_feed"] & a["href"].contains("/place/"))
    links = F.array_distinct(F.transform(feed, lambda a: F.substring_index(a["href"], "&", 1)))
    return parsed.withColumn("links", links).drop("anchors")


def link_rows(searches: DataFrame) -> DataFrame:
    """page_id, link_pos (1-based), link: one row per link of ``feed_links``."""
    return searches.select("page_id", F.posexplode("links").alias("_p", "link")).select(
        "page_id", (F.col("_p") + 1).cast("int").alias("link_pos"), "link"
    )


def listing_links(search_pages: DataFrame) -> DataFrame:
    """page_id, link_pos (1-based), link of every listing link in the pages' feeds."""
    return link_rows(feed_links(search_pages.select("page_id", "html")))


def sample_links(links: DataFrame, n: int = 3) -> DataFrame:
    """Quick mode: the first ``n`` links of each page."""
    return links.filter(F.col("link_pos") <= n)


def latest_per_url(pages: DataFrame, cols: list[str]) -> DataFrame:
    """One page per url: the latest fetched_at, then the larger page_id (a few copies per url at most)."""
    w = Window.partitionBy("url").orderBy(F.desc_nulls_last("fetched_at"), F.desc("page_id"))
    return pages.select(*cols).withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def attach_listing_pages(links: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Each link to its listing page (matching url); links without one are dropped."""
    pages = latest_per_url(listing_pages, ["page_id", "url", "fetched_at"])
    return links.join(pages, links["link"] == pages["url"]).select(
        links["page_id"].alias("search_page_id"), "link_pos", "link", pages["page_id"].alias("listing_page_id")
    )


def city_listing_leads(attached: DataFrame, usable: DataFrame) -> DataFrame:
    """Attached links joined to the extracted fields of listings that are real and not empty."""
    fields = usable.select(
        F.col("page_id").alias("listing_page_id"), "business_name", "phone", "address", "website"
    )
    return attached.join(fields, "listing_page_id").select(
        "search_page_id", "link_pos", "listing_page_id", "business_name", "phone", "address", "website"
    )


def attach_site_contacts(leads: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add email and social links from the lead's website page; no page or null html gives blanks."""
    site = latest_per_url(contacts, ["page_id", "url", "fetched_at", "email", "instagram", "facebook", "linkedin"])
    site = site.select(F.col("url").alias("website"), "email", "instagram", "facebook", "linkedin")
    # Leads without a website don't take part in the join, where they would form one large group.
    has_site = F.coalesce(F.col("website") != "", F.lit(False))
    without = leads.filter(~has_site)
    for c in ("email", "instagram", "facebook", "linkedin"):
        without = without.withColumn(c, F.lit(""))
    joined = leads.filter(has_site).join(site, "website", "left").unionByName(without)

    def blank(c: str) -> Column:
        return F.coalesce(F.when(F.col("website") != "", F.col(c)), F.lit("")).alias(c)

    return joined.select(
        "search_page_id", "link_pos", "listing_page_id", "business_name", "phone", "address", "website",
        blank("email"), blank("instagram"), blank("facebook"), blank("linkedin"),
    )
