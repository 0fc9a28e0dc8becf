"""The daily release report as one job.

Order of work: source freshness first; the release list (a platform without
candidates is reported, never filled with other releases); the scorecard,
written and read back so later steps do not recompute it; grades,
comparison and verdict; today's issues against the stored daily baseline;
fix statuses; the alert; finally the daily history.  Every output is written
under the run day, so a rerun of the same day replaces only its own outputs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import config
from crashlens.functions.timewin import utc_date_of
from crashlens.operators import crashes as C
from crashlens.operators import fixes as X
from crashlens.operators import freshness as FR
from crashlens.operators import scorecard as S
from crashlens.operators import trends as T
from crashlens.operators.state import history_upsert, promoted_baseline
from crashlens.plans.store import Run, RunStore
from crashlens.session import stage_small
from crashlens.sources.history import history_scan
from crashlens.sources.tables import Tables

REPORT_COLUMNS = [
    "platform", "version", "position", "role", "sessions", "crash_events", "crash_rate", "start_p95_ms", "slow_pct",
    "frozen_pct", "net_err_pct", "perf_state", "crash_state", "small_sample", "grades", "verdict_worse", "alert",
]


@dataclass
class DailyRun:
    report: DataFrame
    scorecard: DataFrame
    history: DataFrame
    new_issues: DataFrame
    alert: DataFrame
    no_release: DataFrame
    freshness: DataFrame


def fix_statuses(t: Tables, facts: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """Fix map of the commit look-back: (resolution, status)."""
    latest = X.latest_fix(X.fix_references(t.commits, as_of))
    known = X.known_issues(facts, t.crashes, as_of, latest)
    resolution = stage_small(X.fix_resolution(latest, known), "fix_resolution")
    return resolution, stage_small(X.fix_status(resolution, t.crashes, t.details, facts, as_of), "fix_status")


def daily_release_report(t: Tables, store: RunStore, as_of: datetime) -> DailyRun:
    """One day's report; its tables become visible together once all are written."""
    with store.run(utc_date_of(as_of)) as run:
        return _daily_release_report(t, run, as_of)


def _daily_release_report(t: Tables, run: Run, as_of: datetime) -> DailyRun:
    spark = t.spark
    day = utc_date_of(as_of)
    fresh = run.write("freshness", FR.source_freshness(t.sessions, t.crashes, t.perf, as_of))

    parts = S.scorecard_parts(t.sessions, t.crashes, t.perf, as_of, fresh)
    platforms = spark.createDataFrame([(p,) for p in config.PLATFORMS], "platform string")
    no_release = run.write("no_release", platforms.join(parts["candidates"].select("platform").distinct(), "platform", "left_anti"))

    card = run.write("scorecard", S.release_scorecard(parts))
    newest = parts["newest"]
    lights = S.traffic_light(card)
    comparison = S.release_comparison(card, newest)
    verdict = S.release_verdict(comparison, newest)

    snapshot = run.write("snapshot", C.issue_snapshot(t.crashes, as_of))
    stored_ids = run.previous("daily_issues")
    previous = stored_ids if stored_ids is not None else C.issue_snapshot(t.crashes, as_of - timedelta(days=1))
    new = run.write("new_issues", C.new_issues(snapshot, previous))
    ids = snapshot.groupBy("platform", "issue_id").agg(F.sum("events").cast("long").alias("events"))
    run.write("daily_issues", promoted_baseline(ids, stored_ids))

    _, status = fix_statuses(t, t.facts, as_of)
    with_fixes = X.snapshot_with_fixes(snapshot, status)
    alert = run.write("alert", S.alert_summary(lights, card, new, with_fixes, fresh))

    stored_history = run.previous("history")
    if stored_history is None:
        stored_history = history_scan(t.history_file)
    fresh_rows = T.history_rows(T.daily_metrics(t.sessions, t.crashes, t.perf, newest, as_of), day)
    history = run.write("history", history_upsert(stored_history, fresh_rows, day))

    grades = lights.groupBy("platform", "version").agg(F.count_if(F.col("grade") == "red").cast("long").alias("grades"))
    worse = verdict.select("platform", F.col("worse").alias("_worse"))
    # The run's level is one stored value; reading it back is a one-row action.
    alerting = not alert.where((F.col("item") == "run") & (F.col("severity") == "alert")).isEmpty()
    report = (
        card.join(grades, ["platform", "version"], "left")
        .join(worse, "platform", "left")
        .select(
            *[c for c in card.columns if c in REPORT_COLUMNS],
            F.coalesce("grades", F.lit(0)).cast("long").alias("grades"),
            F.when(F.col("position") == 1, F.col("_worse")).alias("verdict_worse"),
            F.lit(alerting).alias("alert"),
        )
        .select(*REPORT_COLUMNS)
    )
    return DailyRun(report, card, history, new, alert, no_release, fresh)
