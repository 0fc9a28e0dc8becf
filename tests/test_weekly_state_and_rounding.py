"""Scan bounds, exact rates, stream keys and the weekly baseline, on rows made up for these tests."""

from datetime import date, datetime, timezone

import pytest

from crashlens import jobs
from crashlens.operators import trends, weekly
from crashlens.operators.state import EmptySnapshotError
from crashlens.sources.schemas import APP_SESSIONS, CRASH_EVENTS
from crashlens.streaming.release_counts import count_records, release_counts

RUN = datetime(2026, 6, 1, tzinfo=timezone.utc)


def test_weekly_runs_bound_the_scan(spark, sf001, capsys):
    sessions = spark.read.parquet(f"{sf001}/app_sessions.parquet")
    tagged = weekly.with_run(sessions, "event_timestamp", [RUN])
    tagged.explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(event_timestamp,2026-05-25" in pushed and "LessThan(event_timestamp,2026-06-01" in pushed
    assert tagged.count() == sessions.where("event_timestamp >= '2026-05-25' and event_timestamp < '2026-06-01'").count()


def test_crash_rate_is_rounded_once(spark):
    metrics = [m for m in trends.TREND_METRICS if m not in ("crash_rate", "crash_events_1d", "sessions_1d")]
    schema = "day date, platform string, version string, crash_events_1d long, sessions_1d long, " + ", ".join(f"{m} double" for m in metrics)
    rows = [(date(2026, 5, d), "ios", "1.0", n, total, *[None] * len(metrics)) for d, n, total in ((30, 0, 7), (31, 5, 100_001))]
    history = spark.createDataFrame(rows, schema)
    got = {r.metric: r for r in trends.period_over_period(history, date(2026, 5, 31)).collect()}
    assert (got["crash_rate"].value, got["crash_rate"].dod, got["crash_rate"].wow) == (0.0, 0.0, None)
    trend = {r.metric: r["values"] for r in trends.metric_trend(history, date(2026, 5, 31)).collect()}
    assert trend["crash_rate"] == [0.0, 0.0]


def test_days_with_only_nonfatal_crashes_keep_their_key(spark):
    at = datetime(2026, 3, 9, 12, tzinfo=timezone.utc)
    crash = {"event_id": "e", "platform": "ios", "event_timestamp": at, "is_fatal": False, "installation_uuid": "u"}
    crashes = spark.createDataFrame([tuple(crash.get(f.name) for f in CRASH_EVENTS)], CRASH_EVENTS)
    got = release_counts(count_records(spark.createDataFrame([], APP_SESSIONS), crashes)).collect()
    assert [tuple(r) for r in got] == [("ios", None, date(2026, 3, 9), 0, 0, 0)]


def test_a_refused_snapshot_writes_nothing(spark, sf001, tmp_path):
    with pytest.raises(EmptySnapshotError):
        jobs.snapshot_promote(spark, sf001, datetime(2030, 1, 1, tzinfo=timezone.utc), str(tmp_path))
    assert not [p for p in tmp_path.rglob("*") if p.is_file()]


def test_the_first_weekly_report_logs_its_changes(spark, sf001, tmp_path):
    jobs.weekly_issue_report(spark, sf001, RUN, str(tmp_path))
    logs = [str(p.parent) for p in tmp_path.rglob("_SUCCESS") if "timeline" in str(p)]
    changes = [str(p.parent) for p in tmp_path.rglob("_SUCCESS") if "changes" in str(p)]
    assert len(logs) == len(changes) == 1
    assert (spark.read.parquet(*logs).count() > 0) == (spark.read.parquet(*changes).count() > 0)
