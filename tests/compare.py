"""Helpers for comparing a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("app_users", "product_events", "payments", "experiments", "experiment_users", "churn_snapshots",
          "plan_lifetimes", "subscribers", "support_tickets", "churn_log", "error_log")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:020.6f}")
                 for v in row)


def assert_same_rows(spark_df, cols, duck, rel=1e-6, abs_tol=1e-6, ordered=False):
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in duck]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for g, e in zip(got, exp):
        for gv, ev, c in zip(g, e, got_cols):
            if isinstance(gv, float) or isinstance(ev, float):
                if gv is None or ev is None:
                    assert gv is None and ev is None, (c, g, e)
                else:
                    assert math.isclose(float(gv), float(ev), rel_tol=rel, abs_tol=abs_tol), (c, g, e)
            else:
                assert gv == ev, (c, g, e)
