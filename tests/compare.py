"""Comparing a Spark result with a DuckDB reference query as multisets of rows."""

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

FEED_TABLES = ["feed_lines", "feed_files", "quality_limits"]


def duck(tables_dir: str, tables=FEED_TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def rows_of(records, places=6):
    out = []
    for r in records:
        out.append(tuple(_norm(v, places) for v in r))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(spark_df, con, sql, places=6, ordered=False):
    cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], places)
    cur = con.execute(sql)
    ref_cols = [d[0] for d in cur.description]
    assert ref_cols == cols, f"columns differ: {ref_cols} != {cols}"
    want = rows_of(cur.fetchall(), places)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n spark {g}\n ref   {w}"
