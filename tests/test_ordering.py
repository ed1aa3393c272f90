"""Global positions against a plain Python sort, over several sort tasks."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from leadsmith.operators.ordering import stretch, with_position


@pytest.fixture()
def many_tasks(spark):
    """Small sorts keep their tasks instead of being merged into one."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def one_task(frame) -> bool:
    return "BroadcastExchange" not in frame._jdf.queryExecution().executedPlan().toString()


def _py_key(row, order):
    out = []
    for col, asc in order:
        v = row[col]
        is_null = v is None
        is_nan = isinstance(v, float) and math.isnan(v)
        if asc:
            out.append((0 if is_null else 1, 1 if is_nan else 0, _val(v, is_null or is_nan, asc)))
        else:
            out.append((1 if is_null else 0, 0 if is_nan else 1, _val(v, is_null or is_nan, asc)))
    return out


class _Rev:
    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        return self.v > other.v

    def __eq__(self, other):
        return self.v == other.v


def _val(v, missing, asc):
    if missing:
        return _Rev(0) if not asc else 0
    if isinstance(v, str):
        v = v.encode("utf-8")
    return v if asc else _Rev(v)


def test_positions_match_python_sort(spark, many_tasks):
    rnd = random.Random(3)
    words = ["", "a", "ab", "b", "B", "é", "花", "ab\u0000", None]
    rows = []
    for i in range(3000):
        score = rnd.choice([None, float("nan"), 1.0, 2.5, -3.0, 0.0])
        rows.append((i, rnd.choice(words), score))
    df = spark.createDataFrame(rows, "id long, w string, s double")
    for order in ([("w", False), ("id", True)], [("s", False), ("w", True), ("id", False)], [("s", True), ("id", True)]):
        keys = [F.asc(c) if asc else F.desc(c) for c, asc in order]
        got = with_position(df, keys, "pos").frame
        assert not one_task(got)
        got = {r.id: r.pos for r in got.collect()}
        by_python = sorted(rows, key=lambda r: _py_key({"id": r[0], "w": r[1], "s": r[2]}, order))
        want = {r[0]: i + 1 for i, r in enumerate(by_python)}
        assert got == want, order


def test_large_keys_stay_apart(spark, many_tasks):
    big = 1 << 60
    df = spark.range(200).select((F.lit(big) - F.col("id")).alias("k"))
    got = with_position(df, [F.col("k")], "p", base=0)
    assert got.total == 200
    assert {r.k: r.p for r in got.frame.collect()} == {big - i: 199 - i for i in range(200)}


def test_no_rows(spark):
    got = with_position(spark.range(0), [F.col("id")], "p")
    assert (got.total, got.frame.collect(), got.frame.columns) == (0, [], ["id", "p"])


def test_a_late_stretch_sorts_few_rows(spark):
    pick = random.Random(5)
    rows = [(i, pick.choice([5.0, 5.0, 5.0, float("inf"), 1.5, pick.random()]), pick.choice("abé花") * pick.randint(0, 3)) for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, score double, name string").repartition(3)
    for column, ascending in ((1, False), (1, True), (2, False), (2, True)):
        want = sorted(sorted(rows), key=lambda r: r[column], reverse=not ascending)
        order = [("score" if column == 1 else "name", ascending), ("id", True)]
        for start, count in ((0, 10), (1999, 25), (3990, 25), (3999, 1), (4000, 5), (9000, 5)):
            got = stretch(df, order, start, count, few=100)
            assert [tuple(r) for r in got.collect()] == want[start : start + count]
            if start < len(rows):
                plan = got._jdf.queryExecution().executedPlan().toString()
                assert int(re.search(r"TakeOrderedAndProject\(limit=(\d+)", plan)[1]) <= 100 + count
    assert stretch(df.filter("false"), order, 500, 5, few=100).collect() == []
