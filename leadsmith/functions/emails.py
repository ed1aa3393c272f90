"""Email matching on raw page text, as Spark expressions.

Matches are the successive non-overlapping, leftmost, greedy (backtracking)
matches of the contact-email pattern in the raw HTML, comments and scripts
included, exactly as Java's ``Matcher.find`` loop in ``regexp_extract_all``
produces them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The contact-email pattern of the lead collector.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

# A match can only start where the previous match ended or after a character
# outside the local-part class: a start inside a run of local-part characters
# can never succeed where the run's first character failed. The guard keeps the
# matches identical and makes long letter runs (inline base64 images) linear.
GUARDED_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))" + EMAIL_PATTERN

# Substrings (of the lower-cased address) that mark placeholder and vendor addresses.
PLACEHOLDER_MARKERS = ["example", "domain", "email.com", "yourmail", "sentry", "wixpress", "squarespace"]

# File-name endings that make a match an image name rather than an address.
IMAGE_SUFFIXES = [".png", ".jpg", ".jpeg", ".webp", ".svg", ".gif"]


def email_matches(html: str | Column) -> Column:
    """All matches in order; null html gives an empty array."""
    c = F.col(html) if isinstance(html, str) else html
    return F.coalesce(F.regexp_extract_all(c, F.lit(GUARDED_EMAIL_PATTERN), 0), F.array().cast("array<string>"))


def is_placeholder(x: Column) -> Column:
    low = F.lower(x)
    out = None
    for m in PLACEHOLDER_MARKERS:
        c = low.contains(m)
        out = c if out is None else out | c
    return out


def looks_valid(x: Column) -> Column:
    """Lower-cased, stripped form has '@' and '.', and is not an image file name."""
    from .text import py_strip

    low = py_strip(F.lower(x))
    ok = low.contains("@") & low.contains(".")
    for suf in IMAGE_SUFFIXES:
        ok = ok & ~low.endswith(suf)
    return ok


def first_contact_email(html: str | Column) -> Column:
    """First match that is not a placeholder address; '' if none."""
    good = F.filter(email_matches(html), lambda x: ~is_placeholder(x))
    return F.coalesce(F.try_element_at(good, F.lit(1)), F.lit(""))


def first_business_email(html: str | Column) -> Column:
    """First match that is neither a placeholder address nor an image file name; '' if none."""
    good = F.filter(email_matches(html), lambda x: ~is_placeholder(x) & looks_valid(x))
    return F.coalesce(F.try_element_at(good, F.lit(1)), F.lit(""))


def first_email(html: str | Column) -> Column:
    """First match of any kind; '' if none."""
    return F.coalesce(F.try_element_at(email_matches(html), F.lit(1)), F.lit(""))


def valid_emails(html: str | Column) -> Column:
    """Distinct (case-sensitive) matches that look like addresses, in first-seen order."""
    return F.array_distinct(F.filter(email_matches(html), looks_valid))
