"""Run a job's SQL statement in DuckDB and compare it with the Spark result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["data_sources", "asset_versions", "retrain_configs", "job_runs", "wave_runs",
          "status_events", "feature_log"]


def run_sql(sql: str, root: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return ("map", tuple(sorted((k, _norm(x)) for k, x in v)))
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return v


def normalise(rows: list[dict], columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def assert_same(df, sql: str, root: str) -> int:
    """Assert the DataFrame equals the SQL result as a multiset; return its size."""
    got = spark_rows(df)
    want = run_sql(sql, root)
    cols = df.columns
    g, w = normalise(got, cols), normalise(want, cols)
    if g != w:
        gs, ws = set(g), set(w)
        only_g = [x for x in g if x not in ws][:5]
        only_w = [x for x in w if x not in gs][:5]
        raise AssertionError(f"{len(g)} rows vs {len(w)} expected\nonly in job: {only_g}\n"
                             f"only in SQL: {only_w}")
    return len(g)
