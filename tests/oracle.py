"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck_frame(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pd.notna(pdf[columns]), None)
    return sorted((tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)), key=repr)


def assert_same(spark_df, sql: str, base: str) -> None:
    got = spark_df.toPandas()
    want = duck_frame(sql, base)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got, list(got.columns)), rows_of(want, list(got.columns))
    assert len(g) == len(w), (len(g), len(w))
    diffs = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diffs, diffs[:5]
