"""Column text rules against their Python definitions."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadsmith.functions import text as tx

WS_CHARS = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())
ALPHABET = st.sampled_from(list(WS_CHARS) + list(string.ascii_letters + "0. -'") + ["é", "ß", "花", "İ"])


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(tx.py_strip("v")).collect()]
    assert got == [v.strip() for v in values]


def test_normalize_replaces_sentinels_before_stripping(spark):
    rows = [(None,), ("nan",), ("0",), ("0.0",), ("None",), (" 0 ",), (" x　",), ("none",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(tx.normalize_text("v")).collect()]
    assert got == ["", "", "", "", "", "0", "x", "none"]


def test_title_case_like_python(spark):
    values = ["gaur-benna", "new  zealand", "o'neil", "a1b", "SÃO tomé", "côte d'ivoire", "x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(tx.python_title("v")).collect()]
    assert got == [v.title() for v in values]


def test_file_keys_and_slugs(spark):
    df = spark.createDataFrame([("https://a.test/p?x=1&y=2", "Île Varenne")], "u string, c string")
    row = df.select(tx.url_file_key("u"), tx.file_slug("c")).first()
    assert row[0] == "a.test_p_x=1_y=2"
    assert row[1] == "_le_Varenne"


def test_elapsed_and_progress(spark):
    df = spark.createDataFrame([(59, 29, 100), (60, 3, 3), (3725, 0, 0)], "s long, d int, t int")
    rows = df.select(tx.elapsed_text("s"), tx.progress_percent("d", "t")).collect()
    assert [r[0] for r in rows] == ["59s", "1m 0s", "62m 5s"]
    assert [r[1] for r in rows] == [28, 99, 0]


def test_clean_text_and_links(spark):
    df = spark.createDataFrame([(" +1 555\n01 ", " example.test "), (None, "HTTP://x.test"), ("", "")], "t string, l string")
    rows = df.select(tx.clean_text("t"), tx.absolute_link("l")).collect()
    assert [r[0] for r in rows] == ["+1 555 01", "", ""]
    assert [r[1] for r in rows] == ["https://example.test", "HTTP://x.test", None]


def test_json_safe_number(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (1.5,)], "v double")
    assert [r[0] for r in df.select(tx.json_safe_number("v")).collect()] == [None, None, 1.5]


def test_round_half_up(spark):
    df = spark.createDataFrame([(0.15,), (0.25,), (0.35,)], "v double")
    assert [r[0] for r in df.select(tx.round_half_up(F.col("v"))).collect()] == [0.2, 0.3, 0.4]


def test_tokenizer_reads_any_markup_like_a_browser():
    from leadsmith.functions.html import tokenize

    page = tokenize(
        "<![foo bar]><table class=wikitable><tr><th>City<th>Pop<tr><td><a href=a>X</a><td>9</table>"
        '<div role="feed"/><a href=q href=r>z</a></div>'
    )
    texts = [[cell["text"] for cell in row] for row in page["tables"][0]["rows"]]
    assert texts == [["City", "Pop"], ["X", "9"]]
    assert [(a["href"], a["in_feed"]) for a in page["anchors"]] == [("a", False), ("q", True)]
