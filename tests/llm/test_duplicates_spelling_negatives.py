"""Exact duplicates, spelling variants and hard negatives against plain renderings of their rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from leadsmith.llm import exact, negatives, spelling

WHITE = re.compile("[\x20\x09-\x0d]")


def index_of(spark, tmp_path, name):
    return exact.DigestIndex(spark, f"digests_{name}_{tmp_path.name}", f"{tmp_path}/{name}", buckets=3)


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def expected_duplicates(rows, known=None):
    groups = defaultdict(list)
    for i, (doc, text) in enumerate(rows):
        groups[WHITE.sub("", text or "")].append((-len(text or ""), doc is None, doc or 0, i, doc))
    found = []
    for text, members in groups.items():
        best = min(members)
        keep = (known or {}).get(text, best[4])
        for m in members:
            digest = hashlib.sha256(text.encode()).digest()
            found.append((m[4], keep, len(members), m is best and m[4] == keep, digest))
    return sorted(found, key=repr)


# Texts with every kind of white space, a hot copy, nulls, a repeated row and a repeated id.
FIRST = [(1, "a b"), (2, "ab"), (3, "a \v\f\r\n\tb"), (4, None), (5, ""), (6, " "), (None, "only"), (7, "é b"), (8, "éb")]
FIRST += [(i, "hot copy") for i in range(20, 60)] + [(9, "twice"), (9, "twice"), (10, "x" * 200_000), (9, "else")]


def test_exact_duplicates_over_two_deliveries(spark, tmp_path):
    index = index_of(spark, tmp_path, "a")
    schema = "doc_id long, text string, row string, digest int"
    first = spark.createDataFrame([(*r, "x", 1) for r in FIRST], schema)
    want = expected_duplicates(FIRST)
    assert rows_of(index.add(first)) == want
    assert rows_of(index.add(first)) == want  # the same delivery again
    texts = spark.table(index.table).count()
    assert texts == len({r[4] for r in want})

    second = [(100, "a  b  "), (101, "new"), (102, "n e w"), (103, "hot copy")]
    known = {WHITE.sub("", t or ""): keep for (_, keep, *_), (_, t) in zip(
        sorted(expected_duplicates(FIRST), key=lambda r: r[4]), sorted(FIRST, key=lambda r: hashlib.sha256(
            WHITE.sub("", r[1] or "").encode()).digest()), strict=True)}
    got = rows_of(index.add(spark.createDataFrame(second, "doc_id long, text string")))
    assert got == expected_duplicates(second, known)
    assert spark.table(index.table).count() == texts + 1


def test_exact_duplicates_of_an_empty_delivery(spark, tmp_path):
    index = index_of(spark, tmp_path, "b")
    assert index.add(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_the_digest_index_is_not_shuffled(spark, tmp_path):
    index = index_of(spark, tmp_path, "c")
    index.add(spark.createDataFrame(FIRST, "doc_id long, text string"))
    texts = spark.createDataFrame([(bytes(32),)], "digest binary")
    delivery, indexed = index.unseen(texts)._jdf.queryExecution().executedPlan().toString().split("SortMergeJoin")[1].split("FileScan")
    assert delivery.count("Exchange") == 1 and "SelectedBucketsCount: 3 out of 3" in indexed


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(texts, times=10):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 7)
    words = {w: n for w, n in words.items() if n >= 2}
    forms, near = {}, {w: [v for v in words if one_edit(w, v)] for w in words}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= times * words[w] else None

    def root(w):
        return w if forms[w] is None else root(forms[w])

    return sorted(((w, forms[w], root(w), words[w], len(near[w]), words.get(forms[w])) for w in words), key=repr)


def odd_words():
    """Made-up words over few letters, so that many are one edit apart, with a chain of ever rarer forms."""
    pick = random.Random(7)
    texts = [" ".join("".join(pick.choice("abÉé") for _ in range(pick.randint(6, 9))) for _ in range(40)) for _ in range(60)]
    chain = "kettles " * 2000 + "Kettels kettlez " * 200 + "kettlezz " * 20 + "kettlezzz kettlezzz"
    return [None, "", "  1234 ", "ÀÉÎõü÷×ßß ÀÉÎõü÷×ßß", "q" * 3000 + " " + "q" * 3000 + " " + "q" * 2999 + "r " + "q" * 2999 + "r", chain, *texts, texts[0]]


@pytest.mark.parametrize("shard_words", [spelling.SHARD_WORDS, 50])
def test_near_pairs(spark, shard_words):
    words = sorted({w for t in odd_words() for w in re.findall("[a-zà-ÿÉ]{7,}", t or "")})
    got = spelling.near_pairs(spark.createDataFrame([(w,) for w in words], "word string"), shard_words)
    assert rows_of(got) == sorted(((a, b) for a in words for b in words if a != b and one_edit(a, b)), key=repr)


def test_spelling_variants(spark):
    texts = odd_words()
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    want = expected_variants(texts)
    assert rows_of(spelling.variants(docs)) == want
    assert ("kettlezzz", "kettlezz", "kettles", 2, 1, 20) in want
    assert spelling.variants(docs.filter("false")).count() == 0


def expected_negatives(rows, is_anchor, k=5, percent=80, scale=256):
    usable = {
        (i, label, tuple(math.floor(float(np.float32(x)) * scale) for x in v))
        for i, v, label in rows
        if None not in (i, v, label) and len(v) and all(x is not None and math.isfinite(x) for x in v)
    }
    found = []
    for i, label, v in usable:
        if not is_anchor(i):
            continue
        others = [(-sum(a * b for a, b in zip(v, w, strict=True)), j, m) for j, m, w in usable if j != i and len(w) == len(v)]
        for score, positive, _ in sorted(o for o in others if o[2] == label)[:k]:
            fit = sorted(o for o in others if o[2] != label and -percent * score <= -100 * o[0] <= -100 * score)
            found += [(i, positive, n + 1, j, -score, -s) for n, (s, j, _) in enumerate(fit[:k])]
    return sorted(found, key=repr)


@pytest.mark.parametrize("part_rows, bucket_rows", [(8192, 1024), (64, 16)])
def test_hard_negatives(spark, monkeypatch, part_rows, bucket_rows):
    monkeypatch.setattr(negatives, "PART_ROWS", part_rows)  # read on the driver
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 6))
    rows = []
    for i in range(300):  # vectors of very different lengths around a few directions
        v = (centres[i % 4] + 0.5 * draw.normal(size=6)) * draw.choice([0.1, 1, 8])
        rows.append((i, [float(x) for x in v], int(draw.integers(3))))
    rows += [(i, rows[5][1], i % 3) for i in range(300, 420)]  # one common vector
    rows += [rows[10], (20, rows[21][1], 1), (None, rows[0][1], 1), (500, None, 1), (501, [1.0, None] * 3, 1)]
    rows += [(502, rows[0][1], None), (503, [float("nan")] * 6, 0), (504, [float("inf")] * 6, 0), (505, [], 0), (510, [0.0] * 6, 1)]
    rows += [(520 + i, [1.0, float(i)], i % 2) for i in range(5)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, part string")
    got = negatives.hard_negatives(vectors, vectors.vec_id % 10 == 0)
    assert rows_of(got) == expected_negatives(rows, lambda i: i % 10 == 0)
    assert negatives.hard_negatives(vectors.filter("false"), vectors.vec_id % 10 == 0).count() == 0


def test_ranges_keep_every_member_that_reaches_the_score():
    draw = np.random.default_rng(5)
    vectors = np.floor(draw.normal(size=(400, 3)) * 100)
    lengths = np.linalg.norm(vectors, axis=1)
    bucket = negatives.Bucket(np.arange(400), np.zeros(400), vectors, lengths)
    narrowed = 0
    for anchor in vectors[:50]:
        scores, length = vectors @ anchor, np.linalg.norm(anchor)
        for share in (0.3, 0.7, 0.95):
            score = share * length * bucket.longest
            near = np.arange(400)[bucket.feasible(anchor, length, score)]
            assert set(np.flatnonzero(scores >= score)) <= set(near)
            narrowed += len(near) < 100
    assert narrowed > 50
