"""The weekly issue report as one job, and replays of it over many weeks.

Issue stage: scan fix tags, snapshot the week's top issues, diff against the
baseline the previous week stored, upsert the fact cache, write the new
ledger, append to the timeline and promote the snapshot as next baseline.
Performance stage: adoption and performance of the two most used releases
and the weekly start-up history.  Each week reads the state the week before
wrote; a rerun of the same week reads the same inputs and rewrites the same
outputs.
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
from crashlens.operators import ledger as L
from crashlens.operators import weekly as W
from crashlens.operators.state import issue_fact_upsert, perf_history_append, promoted_baseline, require_rows
from crashlens.plans.store import Run, RunStore
from crashlens.session import stage_small
from crashlens.sources.schemas import ISSUE_FACTS, ISSUE_LEDGER, PERF_HISTORY, SNAPSHOT, TIMELINE
from crashlens.sources.tables import Tables

REPORT_COLUMNS = [
    "issue_id", "platform", "title", "first_seen", "disposition", "badge", "events", "note", "fix_commit", "change", "week",
]


@dataclass
class IssueWeek:
    ledger: DataFrame
    changes: DataFrame
    week_state: DataFrame
    snapshot: DataFrame
    with_fixes: DataFrame
    fix_map: DataFrame
    facts: DataFrame
    timeline: DataFrame
    baseline: DataFrame


def _empty(t: Tables, schema):
    return t.spark.createDataFrame([], schema)


def weekly_issue_stage(t: Tables, run: Run, as_of: datetime, log_first: bool = True) -> IssueWeek:
    """One week's issue report and state.

    Without a stored baseline, the week before is computed and compared with; ``log_first`` says
    whether the timeline then takes those changes, or starts empty.
    """
    spark = t.spark
    day = utc_date_of(as_of)
    # Stored before the check so the check reads the stored rows; an empty
    # snapshot still stops the run before any baseline is promoted.
    snapshot = run.write("snapshot", C.issue_snapshot(t.crashes, as_of))
    snap_rows = snapshot.select(
        F.lit(day).alias("day"), "platform", "issue_id", F.col("issue_title").alias("title"), "events", "users", "latest"
    )
    require_rows(snap_rows)

    facts_prev = run.previous("facts", ISSUE_FACTS)
    facts_prev = facts_prev if facts_prev is not None else t.facts

    latest = X.latest_fix(X.fix_references(t.commits, as_of))
    resolution = run.write("fix_resolution", X.fix_resolution(latest, X.known_issues(facts_prev, t.crashes, as_of, latest)))
    status = run.write("fix_status", X.fix_status(resolution, t.crashes, t.details, facts_prev, as_of))
    fix_map = run.write("fix_map", X.fix_map(resolution, status))

    stored_baseline = run.previous("baseline", SNAPSHOT)
    if stored_baseline is not None:
        previous = stored_baseline.withColumnRenamed("title", "issue_title")
    else:
        previous = C.issue_snapshot(t.crashes, as_of - timedelta(days=config.WEEK_DAYS))
    baseline_prev = stored_baseline if stored_baseline is not None else previous.select(
        F.lit(day - timedelta(days=config.WEEK_DAYS)).alias("day"), "platform", "issue_id", F.col("issue_title").alias("title"), "events", "users", "latest"
    )
    changes = run.write("changes", C.issue_changes(snapshot, previous))
    platforms = spark.createDataFrame([(p,) for p in config.PLATFORMS], "platform string")
    state = C.week_state(changes, previous, platforms)

    facts = run.write("facts", issue_fact_upsert(facts_prev, C.collapse_titles(snapshot), as_of))

    with_fixes = X.snapshot_with_fixes(snapshot, status)
    ledger_prev = run.previous("ledger", ISSUE_LEDGER)
    ledger_prev = ledger_prev if ledger_prev is not None else t.ledger
    ledger = run.write("ledger", L.issue_ledger_update(with_fixes, ledger_prev, day))

    log_prev = run.previous("timeline", TIMELINE)
    if stored_baseline is None and log_prev is None and not log_first:
        log = _empty(t, TIMELINE)
    else:
        log = L.issue_timeline(log_prev if log_prev is not None else _empty(t, TIMELINE), changes, with_fixes, day)
    timeline = run.write("timeline", log)

    baseline = run.write("baseline", promoted_baseline(snap_rows, baseline_prev))
    return IssueWeek(ledger, changes, state, snapshot, with_fixes, fix_map, facts, timeline, baseline)


def weekly_perf_stage(t: Tables, run: Run, as_of: datetime, season: DataFrame | None = None) -> dict[str, DataFrame]:
    """Adoption, performance and start-up history of one week; ``season`` may hold the performance of many weeks."""
    day = utc_date_of(as_of)
    adoption = run.write("adoption", W.weekly_adoption(t.sessions, t.crashes, as_of))
    perf = run.write("weekly_perf", W.weekly_performance(t.perf, t.sessions, as_of) if season is None else season.where(F.col("run") == F.lit(as_of)).drop("run"))
    prev = run.previous("perf_history", PERF_HISTORY)
    prev = prev if prev is not None else _empty(t, PERF_HISTORY)
    history = run.write("perf_history", perf_history_append(prev, perf, day))
    return {"adoption": adoption, "performance": perf, "perf_history": history}


def weekly_issue_report(t: Tables, store: RunStore, as_of: datetime) -> tuple[DataFrame, IssueWeek, dict[str, DataFrame]]:
    with store.run(utc_date_of(as_of)) as run:
        week = weekly_issue_stage(t, run, as_of)
        perf = weekly_perf_stage(t, run, as_of)
    change = week.changes.where(F.col("kind").isin("new", "spiked")).select("platform", "issue_id", F.col("kind").alias("change"))
    report = (
        week.ledger.join(change, ["platform", "issue_id"], "left")
        .join(week.week_state.select("platform", F.col("state").alias("week")), "platform", "left")
        .select(*REPORT_COLUMNS)
    )
    return report, week, perf


def replay_issue_weeks(t: Tables, store: RunStore, runs: list[datetime], whole: bool = False) -> IssueWeek:
    """Run each week in order; each reads what the one before wrote.

    Without ``whole`` only the issue stage runs.  The performance of all weeks needs no earlier
    state, so one pass over the events computes it.
    """
    runs = sorted(runs)
    season = stage_small(W.weekly_performance_runs(t.perf, t.sessions, runs), "weekly_performance") if whole else None
    week = None
    for as_of in runs:
        with store.run(utc_date_of(as_of)) as run:
            week = weekly_issue_stage(t, run, as_of, log_first=False)
            if whole:
                weekly_perf_stage(t, run, as_of, season)
    return week
