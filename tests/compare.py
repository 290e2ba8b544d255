"""Run expected-result SQL in DuckDB over the raw tables and compare it with a Spark result as a multiset."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from carebridge.schemas import LATER_EXTRACTS, SOURCE_TABLES


def duck(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in (*SOURCE_TABLES, *LATER_EXTRACTS):
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, sql: str, root: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck(sql, root)
    assert s_cols == d_cols, (s_cols, d_cols)
    d_rows = [tuple(norm(x) for x in r) for r in d_rows]
    cs, cd = Counter(s_rows), Counter(d_rows)
    only_spark = list((cs - cd).elements())[:5]
    only_duck = list((cd - cs).elements())[:5]
    assert cs == cd, f"spark-only {only_spark}\nduckdb-only {only_duck}\n({len(s_rows)} vs {len(d_rows)} rows)"
    return len(s_rows)
