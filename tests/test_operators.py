"""Operators on small hand-built rows, each checked against a brute-force answer."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from crashlens.operators import archive as AR
from crashlens.operators import crashes as C
from crashlens.operators import performance as P

UTC = timezone.utc
AS_OF = datetime(2026, 6, 1, tzinfo=UTC)
SNAP = "platform string, issue_id string, issue_title string, events long"


def test_issue_changes_kinds(spark):
    prev = spark.createDataFrame(
        [("ios", "a", "A", 3), ("ios", "b", "B", 4), ("ios", "c", "C", 2), ("ios", "d", "D", 1)], SNAP
    )
    cur = spark.createDataFrame(
        [
            ("ios", "a", "A", 3),  # unchanged
            ("ios", "c", "C", 4),  # doubled but below the event floor
            ("ios", "d", "D", 5),  # five times and at the floor: spiked
            ("ios", "e", "E", 1),  # new
            ("ios", "e", None, 2),  # same issue, untitled rows
            ("android", "x", "X", 9),  # platform without a baseline
        ],
        SNAP,
    )
    got = {(r.platform, r.issue_id): (r.kind, r.title, r.events, r.previous_events) for r in C.issue_changes(cur, prev).collect()}
    assert got == {
        ("ios", "b"): ("resolved", "B", None, 4),
        ("ios", "d"): ("spiked", "D", 5, 1),
        ("ios", "e"): ("new", None, 3, None),
    }


def test_collapse_titles_keeps_busiest_title(spark):
    rows = [("ios", "a", "old", 2), ("ios", "a", "new", 5), ("ios", "a", None, 5), ("ios", "b", None, 1)]
    got = {r.issue_id: (r.title, r.events) for r in C.collapse_titles(spark.createDataFrame(rows, SNAP)).collect()}
    assert got == {"a": ("new", 12), "b": (None, 1)}


def _nearest_rank(values, p):
    s = sorted(values)
    return s[max(0, math.ceil(p * len(s)) - 1)]


def test_trace_percentiles_are_within_rank_tolerance(spark):
    rng = random.Random(3)
    rows = []
    sizes = {"t1": 5000, "t2": 37, "t3": 1}
    for name, n in sizes.items():
        rows += [("ios", "1.0", name, int(rng.lognormvariate(12, 1))) for _ in range(n)]
    df = spark.createDataFrame(rows, "platform string, version string, name string, duration_us long")
    out = {r.trace: r for r in P.trace_stats(df, None).collect()}
    for name, n in sizes.items():
        vals = sorted(v for _, _, t, v in rows if t == name)
        assert out[name].n == n
        for p, col in ((0.5, "p50_ms"), (0.95, "p95_ms")):
            exact_rank = max(1, math.ceil(p * n))
            slack = max(1, n // 100)
            lo = vals[max(0, exact_rank - 1 - slack)] / 1000
            hi = vals[min(n - 1, exact_rank - 1 + slack)] / 1000
            assert math.floor(lo) <= getattr(out[name], col) <= math.ceil(hi) + 1


def test_crash_free_sessions_with_odd_rows(spark):
    t = datetime(2026, 5, 30, tzinfo=UTC)
    sessions = spark.createDataFrame(
        [
            ("ios", "s1", "d1", t, ("1.0",)),
            ("ios", "s1", "d1", t, ("1.0",)),  # repeated row
            ("ios", "s2", "d2", t, ("1.0",)),
            ("ios", "s3", "d3", t, ("1.0",)),
            ("ios", "s4", "d4", datetime(2026, 5, 20, tzinfo=UTC), ("1.0",)),  # outside the window
        ],
        "platform string, session_id string, instance_id string, event_timestamp timestamp, application struct<display_version:string>",
    )
    crashes = spark.createDataFrame(
        [
            ("ios", "e1", "s1", True, t),
            ("ios", "e1", "s1", True, t),  # repeated row
            ("ios", "e2", "s2", None, t),  # unknown fatality does not count
            ("ios", "e3", None, True, t),  # no session id
            ("ios", "e4", "s4", True, t),  # session outside the window
        ],
        "platform string, event_id string, crash_session_id string, is_fatal boolean, event_timestamp timestamp",
    )
    releases = spark.createDataFrame([("ios", "1.0"), ("ios", "2.0")], "platform string, version string")
    got = {r.version: (r.sessions, r.crashed, r.crash_free_pct) for r in C.crash_free_sessions(crashes, sessions, releases, AS_OF).collect()}
    assert got == {"1.0": (3, 1, 66.67), "2.0": (0, 0, None)}


ARCHIVE = "type string, day string, url string, at string, _file string, _row long"


def test_archive_upsert_keeps_last_line_per_type_and_day(spark):
    rows = [
        ("daily", "2026-05-01", "u1", "a", "f1", 0),
        ("daily", "2026-05-01", "u2", "b", "f1", 5),
        ("daily", "2026-05-01", "u3", "c", "f0", 9),
        (None, "2026-05-01", "u4", None, "f1", 1),
        (None, "2026-05-01", "u5", None, "f1", 2),
        ("weekly", "2026-05-01", "u6", None, "f1", 3),
    ]
    got = sorted((r.type or "", r.url) for r in AR.archive_upsert(spark.createDataFrame(rows, ARCHIVE)).collect())
    assert got == [("", "u5"), ("daily", "u2"), ("weekly", "u6")]


def test_retention_keeps_undated_and_recent(spark):
    rows = [
        ("daily", "2026-03-03", "keep-edge", None, "f", 0),
        ("daily", "2026-03-02", "drop", None, "f", 1),
        ("weekly", "2026-W09", "keep-undated", None, "f", 2),
        ("daily", "2026-02-30", "keep-invalid-date", None, "f", 3),
    ]
    out = AR.retention_filter(spark.createDataFrame(rows, ARCHIVE), AS_OF, 90)
    assert sorted(r.url for r in out.collect()) == ["keep-edge", "keep-invalid-date", "keep-undated"]
    assert date(2026, 6, 1).toordinal() - date(2026, 3, 3).toordinal() == 90


def test_weekly_run_refuses_an_empty_snapshot_and_keeps_no_baseline(spark, sf001, tmp_path):
    from crashlens import jobs
    from crashlens.operators.state import EmptySnapshotError
    from crashlens.plans.store import RunStore

    # Long before any crash in the tables, so every platform's snapshot is empty.
    quiet = datetime(2020, 1, 6, tzinfo=UTC)
    root = str(tmp_path / "state")
    with pytest.raises(EmptySnapshotError):
        jobs.weekly_issue_report(spark, sf001, as_of=quiet, state_root=root)
    assert RunStore(spark, root).runs("baseline") == {}


def test_history_backfill_rerun_gives_the_same_history(spark, sf001, tmp_path):
    from crashlens import jobs

    start = datetime(2026, 5, 26, tzinfo=UTC)
    root = str(tmp_path / "state")
    first = sorted(jobs.daily_history_backfill(spark, sf001, start=start, state_root=root).collect())
    again = sorted(jobs.daily_history_backfill(spark, sf001, start=start, state_root=root).collect())
    assert first == again
    run_days = {date(2026, 5, 26) + timedelta(days=i) for i in range(7)}
    assert first and {r.day for r in first} <= run_days
