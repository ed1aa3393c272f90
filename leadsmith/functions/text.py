"""Text column functions shared by the lead operators.

All of them return Spark ``Column`` expressions, so they run inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's ``str.strip()`` removes (``str.isspace()``): tab to
# carriage return, the four information separators, space, next line, NBSP,
# ogham space, en quad to hair space, line and paragraph separators, narrow
# NBSP, medium mathematical space and the ideographic space.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Whole-cell values that a spreadsheet round trip leaves behind for "missing".
MISSING_SENTINELS = ("nan", "0", "0.0", "None")

# Private-use icon glyphs that map listing pages put beside phone and address text.
ICON_GLYPHS = "\ue0b0\ue0c8"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c: str | Column) -> Column:
    """Strip the same characters as Python's ``str.strip()``; null stays null."""
    return F.btrim(col_of(c), F.lit(PY_WHITESPACE))


def blank_if_null(c: str | Column) -> Column:
    return F.coalesce(col_of(c), F.lit(""))


def normalize_text(c: str | Column) -> Column:
    """Null to '', whole sentinel values to '', then strip (sentinels are matched before stripping)."""
    v = blank_if_null(c)
    return py_strip(F.when(v.isin(*MISSING_SENTINELS), F.lit("")).otherwise(v))


def strip_text(c: str | Column) -> Column:
    """Null to '', then strip; no sentinel replacement."""
    return py_strip(blank_if_null(c))


def clean_text(c: str | Column) -> Column:
    """Listing text cleanup: null to '', drop icon glyphs, newlines to spaces, strip."""
    v = F.translate(blank_if_null(c), ICON_GLYPHS, "")
    return py_strip(F.regexp_replace(v, "\n", " "))


def non_blank(c: str | Column) -> Column:
    """True when the (already normalised) text is not empty."""
    return col_of(c) != F.lit("")


def yes_no(cond: Column) -> Column:
    return F.when(cond, F.lit("Yes")).otherwise(F.lit("No"))


def python_title(c: str | Column) -> Column:
    """Title-case as Python does: first letter of every run of letters upper, the rest lower.

    Splitting after every non-letter leaves pieces with at most one trailing
    non-letter, so ``initcap`` on each piece capitalises exactly the letter
    that starts a run.
    """
    pieces = F.split(col_of(c), r"(?<=\P{L})", -1)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def url_file_key(c: str | Column) -> Column:
    """File key for a URL: delete every scheme prefix, then '/', '?' and '&' become '_'."""
    v = F.replace(F.replace(col_of(c), F.lit("https://"), F.lit("")), F.lit("http://"), F.lit(""))
    return F.translate(v, "/?&", "___")


def file_slug(c: str | Column) -> Column:
    """Each code point outside ASCII letters, digits, '_' and '-' becomes one '_'."""
    return F.regexp_replace(col_of(c), r"[^A-Za-z0-9_\-]", "_")


def absolute_link(c: str | Column) -> Column:
    """Trim; blank to null; keep http(s):// links in any case, else prefix https://."""
    v = F.trim(col_of(c))
    return (
        F.when(v.isNull() | (v == F.lit("")), F.lit(None).cast("string"))
        .when(v.rlike(r"(?i)^https?://"), v)
        .otherwise(F.concat(F.lit("https://"), v))
    )


def elapsed_text(seconds: str | Column) -> Column:
    """Whole seconds as 'Nm Ns', or 'Ns' under a minute; no hours."""
    s = col_of(seconds)
    m = F.floor(s / 60)
    return F.when(m > 0, F.format_string("%dm %ds", m, s % 60)).otherwise(F.format_string("%ds", s % 60))


def progress_percent(done: str | Column, total: str | Column) -> Column:
    """min(floor(done / max(total, 1) * 100), 99), evaluated in doubles like the progress callback."""
    d = col_of(done).cast("double")
    t = F.greatest(col_of(total).cast("double"), F.lit(1.0))
    return F.least(F.floor(d / t * F.lit(100.0)), F.lit(99)).cast("int")


def json_safe_number(c: str | Column) -> Column:
    """NaN and infinities become null so that JSON output stays valid."""
    v = col_of(c).cast("double")
    return F.when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(v)


def round_half_up(c: str | Column, digits: int = 1) -> Column:
    """Decimal half-up rounding of a double, as a double."""
    return F.round(col_of(c), digits).cast("double")


def python_float_text(c: str | Column) -> Column:
    """A double as Python prints it: 85.0, 0.0001, 1e+16, inf."""
    v = col_of(c).cast("double")
    java = v.cast("string")
    # Java turns to exponents from 1e7 and below 1e-3, Python from 1e16 and below 1e-4.
    plain = F.regexp_replace(java.cast("decimal(38,21)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    power = F.regexp_extract(java, r"E-?(\d+)$", 1)
    exponent = F.concat(F.when(java.contains("E-"), "e-").otherwise("e+"), F.when(F.length(power) < 2, "0").otherwise(""), power)
    short = F.concat(F.regexp_replace(F.substring_index(java, "E", 1), r"\.0$", ""), exponent)
    size = F.abs(v)
    return (
        F.when(size == float("inf"), F.when(v > 0, "inf").otherwise("-inf"))
        .when(F.isnan(v), "nan")
        .when(~java.contains("E"), java)
        .when((size >= 1e-4) & (size < 1e16), plain)
        .otherwise(short)
    )


def csv_field(c: str | Column) -> Column:
    """A CSV field, in quotes only if it holds a comma, a quote or a line break; null is an empty field."""
    v = blank_if_null(c)
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.rlike('[,"\r\n]'), quoted).otherwise(v)
