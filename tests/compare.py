"""Order-free comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = (
    "app_sessions", "crash_events", "perf_events", "commit_log", "issue_facts", "issue_ledger", "issue_event_details", "report_index",
)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(values) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in values)


def assert_same(df, con, sql: str) -> None:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = rows(cur.fetchall())
    assert list(df.columns) == names, (df.columns, names)
    got = rows(df.collect())
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
