"""Page archives, page text and vector search against plain renderings."""

from __future__ import annotations

import json
import random
import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadsmith.llm import mtree, warc, wrappers

HTML = "page_id long, url string, html string, size string"


def test_archives_round_trip(spark, monkeypatch, scratch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 1000)
    payloads = {5: "é" * 2600, -1: "é" * 2600, 9: "é" * 2600, 2: None, 3: "", 4: "<p>\r\n\r\nWARC/1.1", 7: "x" * 1000, 8: "x" * 1001}
    rows = [(i, None if i == 4 else f"http://a.test/ü {i}\r\nX: y", t, "s") for i, t in payloads.items()]
    pages = spark.createDataFrame(rows, HTML).repartition(2)
    got = {r.id: r for r in warc.round_trip(pages).collect()}
    assert set(got) == set(payloads)
    for i, text in payloads.items():
        data = (text or "").encode()
        first = max(k for k, t in payloads.items() if (t or "") == (text or ""))
        assert got[i].payload_bytes == len(data)
        assert got[i].digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == first else ("revisit", first))
    files = warc.write_archives(warc.payload_chunks(pages, "page_id", "url", "html"), scratch)
    chunks = warc.read_archives(files, scratch).filter("id = 9").orderBy("chunk").collect()
    assert len(chunks) == 6 and b"".join(bytes(c.data) for c in chunks).decode() == payloads[9]
    assert warc.round_trip(pages.filter("false")).count() == 0


def test_pages_that_share_a_payload_are_spread(spark, monkeypatch):
    monkeypatch.setattr(warc, "MOST_HOT", 3)
    texts = {i: "hot" if i % 2 else f"pair {i // 4}" if i % 4 else f"own {i}" for i in range(400)} | {1001: "pair 0", 1002: "pair 3"}
    last = {t: i for i, t in texts.items()}
    pages = spark.createDataFrame([(i, "u", t, "s") for i, t in texts.items()] + [(None, "u", "hot", "s")], HTML)
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        chunks = warc.payload_chunks(pages, "page_id", "url", "html").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = {i: (None, t.encode()) if last[t] == i else (last[t], b"") for i, t in texts.items()} | {None: (last["hot"], b"")}
    assert {r.id: (r.refers_to, bytes(r.data)) for r in chunks} == want and len(chunks) == len(want)
    hot = [r.task for r in chunks if r.refers_to == last["hot"]]
    assert max(map(hot.count, hot)) < 0.5 * len(hot)


def test_archives_refuse_a_payload_that_its_digest_does_not_fit(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a.test/", "text", "s")], HTML)
    # Corrupted on purpose.
    chunks = warc.payload_chunks(pages, "page_id", "url", "html").withColumn("data", F.lit(b"text"[::-1]))
    with pytest.raises(Exception, match="doesn't match its digest"):
        warc.write_archives(chunks, scratch)


def test_page_text(spark):
    def page(article, menu="m"):
        return f"<html><head><title>t</title></head><body><nav>{menu}</nav><div class='ad'>buy</div>{article}<footer>f</footer>"

    pages = {
        1: page("<article><h1>A &amp; B</h1><p><b>one\n two<br>three<p>four<div class=comments><p>me too</div></article>"),
        2: page("<div>Site of things</div><div class=t><p>first text</p></div>"),
        3: page("<div>Site of things</div><div class=t><p>second text</p><p>more</div>", "n"),
        4: None,
        5: "",
        6: "<![foo bar]><p>kept<script>var x = '<p>no</p>'</script><!-- <p>no --> &lt;b&gt;",
        7: "<div>" * 3000 + "deep",
        8: page("<main><header><h1>Title</h1></header><form>f</form><ul><li>x<li>y</ul></main>"),
    }
    rows = [(i, None if i == 6 else "https://h.test/x" if i in (2, 3) else f"https://h{i}.test/", h, "s") for i, h in pages.items()]
    got = {r.id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, HTML)).collect()}
    assert got == {
        1: "A & B\none two three\nfour",
        2: "first text",
        3: "second text\nmore",
        4: "",
        5: "",
        6: "kept\n<b>",
        7: "deep",
        8: "Title\nx\ny",
    }


def texts_of(spark, *pages):
    """Texts of made-up pages of one host."""
    rows = [(i, "https://h.test/", html, "s") for i, html in enumerate(pages)]
    return [r.text for r in wrappers.extract_text(spark.createDataFrame(rows, HTML)).orderBy("id").collect()]


def test_class_names_and_forms_do_not_hide_the_page(spark):
    body = "<p>long text of the page</p>"
    for page in (
        f"<body class='no-sidebar'>{body}",
        f"<body class='sidebar'><main class='has-sidebar comments'>{body}</main>",
        f"<article class='post comments-open'>{body}</article>",
        f"<form id=all><div class=comments>me too</div>{body}</form>",
        f"<div class=social>{body}</div><div class=ad>buy</div>",
    ):
        assert wrappers.main_text(wrappers.page_tree(page)[1], set()) == "long text of the page"


def test_copies_of_a_page_are_no_template(spark):
    page = "<div class='post-{}'><p>only text</p></div>"
    assert texts_of(spark, page.format(1), page.format(1), page.format(1)) == ["only text"] * 3


def test_slots_tell_template_from_text(spark):
    words = [" ".join(f"{w}{i}" for i in range(40)) for w in ("river", "bread", "stars")]
    # The constant block has the tag and class of its neighbours, and one page has an addition before it.
    in_main = [f"<main>{'<h2>new</h2>' * (w is words[0])}<div>{w}</div><div>Read our rules</div></main>" for w in words]
    assert texts_of(spark, *in_main) == [f"new\n{words[0]}", *words[1:]]
    cards = [f"<div>{w}</div><article>see {w[:9]}</article><article>and {w[-9:]}</article>" for w in words]
    assert texts_of(spark, *cards) == [f"{w}\nsee {w[:9]}\nand {w[-9:]}" for w in words]
    near = [f"<article><p>{words[0]}</p><p>{words[1]}</p><p>{n}</p></article>" for n in ("one", "two")]
    assert texts_of(spark, *near) == [f"{words[0]}\n{words[1]}\n{n}" for n in ("one", "two")]


def test_no_array_grows_with_the_host(spark, monkeypatch):
    tables, keep = [], wrappers.stored
    monkeypatch.setattr(wrappers, "stored", lambda df, name: tables.append(keep(df, name)) or tables[-1])
    words = [" ".join(f"w{n}x{i}" for i in range(30)) for n in range(40)]
    pages = [f"<div class='post-{'abcdefghijklmnopqrst'[n // 2]}'>Read rule {n // 2}</div><p>{w}</p>" for n, w in enumerate(words)]
    assert texts_of(spark, *pages) == words
    sizes = [table.agg(F.max(F.size(c))).first()[0] for table in tables for c, kind in table.dtypes if kind.startswith("array")]
    assert sizes and max(sizes) <= 2


@pytest.mark.parametrize("copies", [1, 600])
def test_top_products_equal_brute_force(spark, monkeypatch, copies):
    monkeypatch.setattr(mtree, "SHARD_ROWS", 500)
    monkeypatch.setattr(mtree, "PAGE_ROWS", 16)
    monkeypatch.setattr(mtree, "QUERY_ROWS", 10)
    rng = np.random.default_rng(copies)
    vectors = rng.normal(size=(900, 8)).astype("float32")
    vectors[:copies] = vectors[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(2000, None, 0), (2001, [1.0, None] * 4, 0), (2002, [float("nan")] * 8, 0), (2003, [float("inf")] * 8, 0), (2020, [1.0, 2.0], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, id int")
    got = sorted(tuple(r) for r in mtree.top_products(df, F.col("vec_id") % 20 == 0).collect())
    whole = np.floor(vectors.astype(float) * 64)
    expected = []
    for q in range(0, 900, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:20]
        expected += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)]
    assert got == expected
    assert mtree.top_products(df.filter("false"), F.lit(True)).count() == 0


def test_repeated_vectors_take_one_place(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 31)]
    df = spark.createDataFrame(rows + [(30, [30.0, 1.0])] * 3 + [(29, [29.0, 1.0]), (30, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    got = mtree.top_products(df, F.col("vec_id") == 30, k=5).orderBy(F.desc("score")).collect()
    assert [(r.rank, r.id) for r in got if r.score > 0] == [(n + 1, 29 - n) for n in range(5)]
    assert [(r.rank, r.id) for r in got if r.score < 0] == [(n + 1, n + 1) for n in range(5)]


def plain_matching(a, b, x=0, y=0):
    """Simple tree matching as it is defined, over whole lists of children."""
    if a.kinds[x] != b.kinds[y]:
        return 0
    table = [[0] * (len(b.children[y]) + 1)]
    for c in a.children[x]:
        row = [0]
        for j, d in enumerate(b.children[y]):
            row.append(max(row[j], table[-1][j + 1], table[-1][j] + plain_matching(a, b, c, d)))
        table.append(row)
    return table[-1][-1] + 1


def some_tree(pick, nodes):
    parents = [-1, *[pick.randrange(max(0, i - 12), i) for i in range(1, nodes)]]
    return wrappers.Tree(json.dumps([parents, ["/", *pick.choices("abc", k=nodes - 1)]]))


def test_tree_matching_against_its_definition():
    pick = random.Random(2)
    for _ in range(150):
        a, b = (some_tree(pick, pick.randint(1, 40)) for _ in range(2))
        found = wrappers.Matching(a, b)
        assert found.size(0, 0) == plain_matching(a, b)
        pairs = sorted((x, y) for x, y, _ in found.pairs(a.children[0], b.children[0]))
        assert len({x for x, _ in pairs}) == len(pairs) and [y for _, y in pairs] == sorted({y for _, y in pairs})


def test_long_lists_and_deep_pages_are_matched_whole():
    def siblings(kinds):
        return wrappers.Tree(json.dumps([[-1] + [0] * len(kinds), ["/", *kinds]]))

    kinds = random.Random(3).choices("abcdefgh", k=300)
    found = wrappers.Matching(siblings(kinds), siblings([*kinds[60:], "z"]))
    assert found.size(0, 0) == 241
    deep = [wrappers.Tree(wrappers.page_tree("<div>" * 3000 + text + "</div>" * 3000 + more)[0]) for text, more in (("a", ""), ("b", "<p>c"))]
    assert max(deep[0].sizes) == 3002 and wrappers.Matching(*deep).size(0, 0) == 3002
