"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every job reads whole tables from ``data_dir`` (``<name>.parquet`` each) and
returns a lazy DataFrame; jobs that keep state also write it, under a fresh
folder inside the session's shared checkpoint folder unless ``state_root`` is
given.  Parameters default to the daily and weekly report settings.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import config
from crashlens.functions.timewin import utc_date_of
from crashlens.operators import crashes as C
from crashlens.operators import freshness as FR
from crashlens.operators import performance as P
from crashlens.operators import activity as A
from crashlens.operators import releases as R
from crashlens.operators import rollout as RO
from crashlens.operators import scorecard as S
from crashlens.sources.tables import Tables
from crashlens.operators import archive as AR
from crashlens.operators import delivery as DL
from crashlens.operators import fixes as X
from crashlens.operators import ledger as L
from crashlens.operators import state as ST
from crashlens.operators import trends as TR
from crashlens.operators import triage as TG
from crashlens.operators import weekly as W
from crashlens.plans import daily as PD
from crashlens.plans import event_store as PS
from crashlens.plans import exports as PE
from crashlens.plans import weekly as PW
from crashlens.plans.store import RunStore
from crashlens.session import new_run_root, stage_small
from crashlens.sources import export as EX
from crashlens.sources import history as H
from crashlens.sources import ingest as IN
from crashlens.sources.ingest import EARLIEST
from crashlens.sources.schemas import HISTORY, SNAPSHOT
from crashlens.sources.tables import stream_path

AS_OF = config.DEFAULT_AS_OF


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _platforms(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(p,) for p in config.PLATFORMS], "platform string")


# ---------------------------------------------------------------- releases


def version_candidates(spark, data_dir, as_of: datetime = AS_OF, days: float = 1, min_sessions: int = config.MIN_SESSIONS):
    """Releases with enough sessions in the last day to be reported."""
    return R.version_candidates(_t(spark, data_dir).sessions, as_of, days, min_sessions)


def version_adoption(spark, data_dir, as_of: datetime = AS_OF, days: float = 7, k: int = config.ADOPTION_TOP):
    """Most used releases per platform over a week, NULL version included."""
    return R.version_adoption(_t(spark, data_dir).sessions, as_of, days, k)


def newest_versions(spark, data_dir, as_of: datetime = AS_OF, n: int = config.NEWEST_RELEASES):
    """Highest candidate versions in natural order."""
    return R.newest_versions(R.version_candidates(_t(spark, data_dir).sessions, as_of), n)


def dominant_versions(spark, data_dir, as_of: datetime = AS_OF, n: int = config.DOMINANT_RELEASES):
    """Candidate releases with most sessions."""
    return R.dominant_versions(R.version_candidates(_t(spark, data_dir).sessions, as_of), n)


def report_versions(spark, data_dir, as_of: datetime = AS_OF):
    """Releases the daily report covers."""
    return R.releases_at(_t(spark, data_dir).sessions, as_of)["report"]


def daily_sessions(spark, data_dir, as_of: datetime = AS_OF, offset: int = 1):
    """Distinct sessions of each newest release on the last complete UTC day."""
    s = _t(spark, data_dir).sessions
    return R.daily_sessions(s, R.releases_at(s, as_of)["newest"], as_of, offset)


def small_sample(spark, data_dir, as_of: datetime = AS_OF, minimum: int = config.SMALL_SAMPLE_SESSIONS):
    """Reported releases flagged when they had fewer than ``minimum`` sessions yesterday."""
    rel = R.releases_at(_t(spark, data_dir).sessions, as_of)
    return R.small_sample(rel["report"], rel["candidates"], minimum)


def approx_release_devices(spark, data_dir, as_of: datetime = AS_OF, days: float = 91):
    """Approximate distinct devices and sessions per release and day."""
    return R.approx_release_devices(_t(spark, data_dir).sessions, as_of, days)


def rolling_active_devices(spark, data_dir, as_of: datetime = AS_OF, days: int = 91, late_days: int = config.LATE_DAYS, state_root: str | None = None):
    """Active devices per platform over the last 1, 7, 28 and 90 days, for each of the last ``days`` days.

    A run stores one sketch per platform and day.  A later run takes the stored ones and reads
    only the sessions since, with the last ``late_days`` days before, as their rows may still arrive.
    """
    sessions, today = _t(spark, data_dir).sessions, utc_date_of(as_of)
    first = today - timedelta(days=days)
    oldest = since = first - timedelta(days=max(A.ACTIVE_DAYS) - 1)
    with _run(spark, "rolling_active_devices", state_root, today) as run:
        stored, platforms = run.previous("device_sketches"), run.previous("platforms")
        if stored is not None:
            since = max(since, run.previous_day("device_sketches") - timedelta(days=late_days))
        sketches = A.device_sketches(sessions, since, today)
        if stored is not None:
            sketches = sketches.unionByName(stored.where(F.col("day").between(F.lit(oldest), F.lit(since - timedelta(days=1)))))
        sketches = run.write("device_sketches", sketches)
        seen = sessions if platforms is None else platforms.unionByName(sketches.select("platform"))
        platforms = run.write("platforms", seen.select("platform").distinct())
    return A.rolling_devices(sketches, platforms, first, today - timedelta(days=1))


# ---------------------------------------------------------------- crashes


def fatal_events(spark, data_dir, as_of: datetime = AS_OF, days: float = 7, versions=None):
    """Distinct fatal crash events of the window."""
    return C.fatal_events(_t(spark, data_dir).crashes, as_of, days, versions)


def crash_issues(spark, data_dir, as_of: datetime = AS_OF, k: int = config.TOP_ISSUES):
    """Top fatal issues of each reported release."""
    t = _t(spark, data_dir)
    return C.crash_issues(t.crashes, R.releases_at(t.sessions, as_of)["report"], as_of, k=k)


def issue_snapshot(spark, data_dir, as_of: datetime = AS_OF, k: int = config.TOP_ISSUES):
    """Top fatal issues per platform across all releases."""
    return C.issue_snapshot(_t(spark, data_dir).crashes, as_of, k=k)


def nonfatal_issues(spark, data_dir, as_of: datetime = AS_OF, k: int = config.TOP_ISSUES):
    """Top non-fatal issues per platform."""
    return C.issue_snapshot(_t(spark, data_dir).crashes, as_of, k=k, fatal=False)


def issue_totals(spark, data_dir, as_of: datetime = AS_OF):
    """Issue count, event sum and latest time of each platform's top-issue list."""
    return C.issue_totals(C.issue_snapshot(_t(spark, data_dir).crashes, as_of))


def daily_crashes(spark, data_dir, as_of: datetime = AS_OF, offset: int = 1):
    """Fatal events and affected installations of each newest release on one day."""
    t = _t(spark, data_dir)
    return C.daily_crashes(t.crashes, R.releases_at(t.sessions, as_of)["newest"], as_of, offset)


def crash_rate(spark, data_dir, as_of: datetime = AS_OF, days: float = 7):
    """Seven-day crash rate of each reported release."""
    t = _t(spark, data_dir)
    return C.crash_rate(t.crashes, t.sessions, R.releases_at(t.sessions, as_of)["report"], as_of, days)


def crash_free_sessions(spark, data_dir, as_of: datetime = AS_OF, days: float = 7):
    """Share of each reported release's sessions without a fatal crash."""
    t = _t(spark, data_dir)
    return C.crash_free_sessions(t.crashes, t.sessions, R.releases_at(t.sessions, as_of)["report"], as_of, days)


def new_issues(spark, data_dir, as_of: datetime = AS_OF):
    """Today's top issues that were not in yesterday's list."""
    cr = _t(spark, data_dir).crashes
    return C.new_issues(C.issue_snapshot(cr, as_of), C.issue_snapshot(cr, as_of - timedelta(days=1)))


def issue_changes(spark, data_dir, as_of: datetime = AS_OF):
    """New, resolved and spiking issues against last week's list."""
    cr = _t(spark, data_dir).crashes
    return C.issue_changes(C.issue_snapshot(cr, as_of), C.issue_snapshot(cr, as_of - timedelta(days=7)))


def week_state(spark, data_dir, as_of: datetime = AS_OF):
    """Whether this week's issue list changed, was quiet, or is the first baseline."""
    cr = _t(spark, data_dir).crashes
    cur, prev = C.issue_snapshot(cr, as_of), C.issue_snapshot(cr, as_of - timedelta(days=7))
    return C.week_state(C.issue_changes(cur, prev), prev, _platforms(spark))


def issue_spells(spark, data_dir, as_of: datetime = AS_OF):
    """When each fatal issue was present, went away and came back, over all weeks."""
    return C.issue_spells(_t(spark, data_dir).crashes, as_of)


# ---------------------------------------------------------------- freshness


def source_freshness(spark, data_dir, as_of: datetime = AS_OF):
    """How current each telemetry source is per platform."""
    t = _t(spark, data_dir)
    return FR.source_freshness(t.sessions, t.crashes, t.perf, as_of)


def crash_state(spark, data_dir, as_of: datetime = AS_OF):
    """Whether crash data per platform is usable or stale."""
    t = _t(spark, data_dir)
    return FR.crash_state(FR.source_freshness(t.sessions, t.crashes, t.perf, as_of))


# ---------------------------------------------------------------- performance


def perf_event_selection(spark, data_dir, as_of: datetime = AS_OF, days: float = 3, domain: str = config.FIRST_PARTY_DOMAIN):
    """Performance rows each metric family uses."""
    return P.perf_event_selection(_t(spark, data_dir).perf, as_of, days, domain)


def _report_perf(spark, data_dir, as_of):
    t = _t(spark, data_dir)
    return t, R.releases_at(t.sessions, as_of)["report"]


def trace_latency(spark, data_dir, as_of: datetime = AS_OF, days: float = 3, k: int = config.TOP_TRACES, exact: bool = False):
    """Busiest traces of each reported release with their percentiles."""
    t, rep = _report_perf(spark, data_dir, as_of)
    return P.trace_latency(t.perf, rep, as_of, days, k, exact=exact)


def screen_rendering(spark, data_dir, as_of: datetime = AS_OF, days: float = 3, k: int = config.TOP_SCREENS, exact: bool = False):
    """Slowest screens of each reported release."""
    t, rep = _report_perf(spark, data_dir, as_of)
    return P.screen_rendering(t.perf, rep, as_of, days, k=k, exact=exact)


def endpoint_latency(spark, data_dir, as_of: datetime = AS_OF, domain: str = config.FIRST_PARTY_DOMAIN, k: int = config.TOP_ENDPOINTS, exact: bool = False):
    """Slowest first-party endpoints of each reported release."""
    t, rep = _report_perf(spark, data_dir, as_of)
    return P.endpoint_latency(t.perf, rep, as_of, domain, k=k, exact=exact)


def perf_regressions(spark, data_dir, as_of: datetime = AS_OF, domain: str = config.FIRST_PARTY_DOMAIN):
    """Which traces, screens and endpoints got slower from release to release."""
    return P.perf_regressions(_t(spark, data_dir).perf, as_of, domain)


def network_error_rate(spark, data_dir, as_of: datetime = AS_OF):
    """First-party error rate over each reported release's endpoint list."""
    t, rep = _report_perf(spark, data_dir, as_of)
    return P.network_error_rate(P.endpoint_latency(t.perf, rep, as_of), rep)


def worst_screen(spark, data_dir, as_of: datetime = AS_OF):
    """Each reported release's slowest screen."""
    t, rep = _report_perf(spark, data_dir, as_of)
    return P.worst_screen(P.screen_rendering(t.perf, rep, as_of))


def latest_perf_day(spark, data_dir, as_of: datetime = AS_OF):
    """Each newest release's latest day with performance data."""
    t = _t(spark, data_dir)
    return P.latest_perf_day(t.perf, R.releases_at(t.sessions, as_of)["newest"], as_of)


def daily_perf(spark, data_dir, as_of: datetime = AS_OF, day: date | None = None, domain: str = config.FIRST_PARTY_DOMAIN):
    """Daily performance of each newest release, on its latest performance day unless ``day`` is given."""
    t = _t(spark, data_dir)
    newest = R.releases_at(t.sessions, as_of)["newest"]
    days = day if day is not None else P.latest_perf_day(t.perf, newest, as_of).withColumnRenamed("perf_day", "day")
    return P.daily_perf(t.perf, newest, days, domain)


def perf_data_state(spark, data_dir, as_of: datetime = AS_OF):
    """Why each reported release has or lacks performance figures."""
    t = _t(spark, data_dir)
    parts = S.scorecard_parts(t.sessions, t.crashes, t.perf, as_of)
    return parts["perf_state"]


# ---------------------------------------------------------------- scorecard


def _scorecard(spark, data_dir, as_of):
    t = _t(spark, data_dir)
    parts = S.scorecard_parts(t.sessions, t.crashes, t.perf, as_of)
    return parts, S.release_scorecard(parts)


def release_scorecard(spark, data_dir, as_of: datetime = AS_OF):
    """One row of crash, adoption and performance figures per reported release."""
    return _scorecard(spark, data_dir, as_of)[1]


def traffic_light(spark, data_dir, as_of: datetime = AS_OF):
    """Grade of each scorecard metric against its thresholds."""
    return S.traffic_light(_scorecard(spark, data_dir, as_of)[1])


def release_comparison(spark, data_dir, as_of: datetime = AS_OF):
    """Newest versus second-newest release, metric by metric."""
    parts, card = _scorecard(spark, data_dir, as_of)
    return S.release_comparison(card, parts["newest"]).drop("metric_order")


def release_verdict(spark, data_dir, as_of: datetime = AS_OF):
    """Metrics that got worse or better in the newest release."""
    parts, card = _scorecard(spark, data_dir, as_of)
    return S.release_verdict(S.release_comparison(card, parts["newest"]), parts["newest"])


def scorecard_matrix(spark, data_dir, as_of: datetime = AS_OF):
    """Scorecard metrics as rows and up to four releases as columns."""
    parts, card = _scorecard(spark, data_dir, as_of)
    return S.scorecard_matrix(card, S.release_comparison(card, parts["newest"]))



def version_roles(spark, data_dir, as_of: datetime = AS_OF):
    """Why each release is reported, and which ones are the report's extra columns."""
    lists = R.releases_at(_t(spark, data_dir).sessions, as_of)
    return R.version_roles(lists["newest"], lists["dominant"])


def issue_version_flow(spark, data_dir, as_of: datetime = AS_OF):
    """Every fatal issue in every release it crashed, and the release that introduced it."""
    return C.issue_version_flow(_t(spark, data_dir).crashes, as_of)


# ---------------------------------------------------------------- fixes


def _store(spark, job, state_root):
    return RunStore(spark, state_root or new_run_root(spark, job))


def _run(spark, job, state_root, day):
    """One run of a job that keeps state; its tables become visible together when the block ends."""
    return _store(spark, job, state_root).run(day)


def _fix_chain(t: Tables, as_of: datetime, days: float = config.COMMIT_LOOKBACK_DAYS):
    refs = X.fix_references(t.commits, as_of, days)
    latest = X.latest_fix(refs)
    resolution = stage_small(X.fix_resolution(latest, X.known_issues(t.facts, t.crashes, as_of, latest)), "fix_resolution")
    status = stage_small(X.fix_status(resolution, t.crashes, t.details, t.facts, as_of), "fix_status")
    return refs, latest, resolution, status


def fix_references(spark, data_dir, as_of: datetime = AS_OF, days: float = config.COMMIT_LOOKBACK_DAYS):
    """Crash fix tags found in recent commit subjects."""
    return X.fix_references(_t(spark, data_dir).commits, as_of, days)


def latest_fix(spark, data_dir, as_of: datetime = AS_OF):
    """Newest fix commit per crash short id."""
    return X.latest_fix(X.fix_references(_t(spark, data_dir).commits, as_of))


def fix_resolution(spark, data_dir, as_of: datetime = AS_OF):
    """Fix tags matched to known issues: mapped or ambiguous."""
    return _fix_chain(_t(spark, data_dir), as_of)[2]


def fix_status(spark, data_dir, as_of: datetime = AS_OF):
    """Whether each mapped fix is contradicted by a later crash event."""
    return _fix_chain(_t(spark, data_dir), as_of)[3].drop("subject")


def snapshot_with_fixes(spark, data_dir, as_of: datetime = AS_OF):
    """This week's top issues with fix commit and status."""
    t = _t(spark, data_dir)
    return X.snapshot_with_fixes(C.issue_snapshot(t.crashes, as_of), _fix_chain(t, as_of)[3])


def fix_commit_scan(spark, data_dir, as_of: datetime = AS_OF, state_root: str | None = None):
    """The fix map with statuses; ambiguous ids and platforms without commits are written beside it."""
    t = _t(spark, data_dir)
    _, _, resolution, status = _fix_chain(t, as_of)
    with _run(spark, "fix_commit_scan", state_root, utc_date_of(as_of)) as run:
        fmap = run.write("fix_map", X.fix_map(resolution, status))
        run.write("ambiguous", fmap.where(F.col("status") == "ambiguous").select("short_id", "candidates", "platform"))
        run.write("no_commits", X.platforms_without_commits(t.commits, _platforms(spark), as_of))
    return fmap


def _shipped_fixes(t: Tables, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """The newest fix of each known issue, however old, and what it changed once a release held it."""
    latest = X.latest_fix(X.fix_references(t.commits, as_of, (as_of - EARLIEST).days))
    resolution = X.fix_resolution(latest, X.known_issues(t.facts, t.crashes, as_of, latest)).where("status = 'mapped'")
    fixes = resolution.select("short_id", "issue_id", "platform", "fix_commit", "authored_at").join(latest.select("short_id", "commit_hash"), "short_id")
    fixes = stage_small(fixes, "mapped_fixes")
    shipped = stage_small(X.shipped_releases(fixes, t.release_commits, as_of), "shipped_fixes")
    return fixes, X.fix_effect(shipped, t.release_commits, t.sessions, t.crashes, as_of)


def fix_lifecycle(spark, data_dir, as_of: datetime = AS_OF):
    """Stage of each tracked issue on the way from crash to shipped fix: unfixed, unreleased, under_watch or gone."""
    t = _t(spark, data_dir)
    return X.fix_lifecycle(C.issue_snapshot(t.crashes, as_of), *_shipped_fixes(t, as_of))


def fix_verification(spark, data_dir, as_of: datetime = AS_OF):
    """Crashes per hundred sessions of each fixed issue, on the releases without its fix and on those with it."""
    return X.fix_verification(_shipped_fixes(_t(spark, data_dir), as_of)[1])


def release_balance(spark, data_dir, as_of: datetime = AS_OF, state_root: str | None = None):
    """What each release fixed and what it broke; the issues behind the counts are written beside it."""
    t = _t(spark, data_dir)
    issues = RO.release_issues(fix_lifecycle(spark, data_dir, as_of), C.issue_version_flow(t.crashes, as_of))
    with _run(spark, "release_balance", state_root, utc_date_of(as_of)) as run:
        issues = run.write("release_issues", issues)
        return run.write("release_balance", RO.release_balance(issues, t.release_commits, t.sessions, t.crashes, as_of))


def rollout_health(spark, data_dir, as_of: datetime = AS_OF):
    """Releases compared at the same age, each beside the release before it."""
    t = _t(spark, data_dir)
    return RO.rollout_health(RO.tagged_releases(t.release_commits, as_of), t.sessions, t.crashes, as_of)


# ---------------------------------------------------------------- issue state


def issue_ledger_update(spark, data_dir, as_of: datetime = AS_OF, state_root: str | None = None):
    """The new weekly ledger from this week's issues and last week's ledger; written to the store."""
    t = _t(spark, data_dir)
    with_fixes = X.snapshot_with_fixes(C.issue_snapshot(t.crashes, as_of), _fix_chain(t, as_of)[3])
    with _run(spark, "issue_ledger_update", state_root, utc_date_of(as_of)) as run:
        return run.write("ledger", L.issue_ledger_update(with_fixes, t.ledger, utc_date_of(as_of)))


def issue_fact_upsert(spark, data_dir, as_of: datetime = AS_OF, force: bool = False, state_root: str | None = None):
    """The fact cache updated from this week's snapshot, with an action per issue."""
    t = _t(spark, data_dir)
    incoming = C.collapse_titles(C.issue_snapshot(t.crashes, as_of))
    with _run(spark, "issue_fact_upsert", state_root, utc_date_of(as_of)) as run:
        out = run.write("facts", ST.issue_fact_upsert(t.facts, incoming, as_of, force))
        run.write("fact_counts", ST.fact_upsert_counts(out))
    return out


def _detail_split(details: DataFrame, as_of: datetime):
    stored = details.where(F.col("event_time") < F.lit(as_of - timedelta(days=7)))
    incoming = details.where(F.col("event_time") >= F.lit(as_of - timedelta(days=14)))
    return stored, incoming


def issue_event_merge(spark, data_dir, as_of: datetime = AS_OF, state_root: str | None = None):
    """Stored detailed events plus newly fetched ones, stored rows winning; written to the store."""
    stored, incoming = _detail_split(_t(spark, data_dir).details, as_of)
    with _run(spark, "issue_event_merge", state_root, utc_date_of(as_of)) as run:
        merged = run.write("events", ST.issue_event_merge(stored, incoming))
        run.write("merge_counts", ST.merge_counts(merged))
    frame = [F.col(f"blame_frame.{part}").alias(f"blame_{part}") for part in ("symbol", "library")]
    return merged.select("event_id", "platform", "issue_id", "event_time", *frame, "threads")


def issue_detail_fetch(spark, data_dir, as_of: datetime = AS_OF, state_root: str | None = None):
    """Per tracked issue: stored, added and total detailed events, and the latest event time."""
    t = _t(spark, data_dir)
    tracked = C.issue_snapshot(t.crashes, as_of).select("issue_id", "platform").distinct()
    details = t.details.join(tracked.select("issue_id"), "issue_id", "left_semi")
    stored, incoming = _detail_split(details, as_of)
    with _run(spark, "issue_detail_fetch", state_root, utc_date_of(as_of)) as run:
        merged = run.write("events", ST.issue_event_merge(stored, incoming))
        run.write("merge_counts", ST.merge_counts(merged))
    per = merged.groupBy("issue_id").agg(
        F.count_if(F.col("origin") == "stored").alias("stored"),
        F.count_if(F.col("origin") == "added").alias("added"),
        F.max("event_time").alias("last_event"),
    )
    j = tracked.join(per, "issue_id", "left")
    return j.select(
        "issue_id", "platform",
        F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
        F.coalesce("added", F.lit(0)).cast("long").alias("added"),
        (F.coalesce("stored", F.lit(0)) + F.coalesce("added", F.lit(0))).cast("long").alias("total"),
        "last_event",
    )


def snapshot_promote(spark, data_dir, as_of: datetime = AS_OF, state_root: str | None = None):
    """Promote this run's top issues as the next baseline, keeping last week's rows for an empty platform."""
    t = _t(spark, data_dir)
    store = _store(spark, "snapshot_promote", state_root)

    def rows(at):
        return C.issue_snapshot(t.crashes, at).select(
            F.lit(utc_date_of(at)).alias("day"), "platform", "issue_id", F.col("issue_title").alias("title"), "events", "users", "latest"
        )

    earlier_at = as_of - timedelta(days=config.WEEK_DAYS)
    earlier_day = utc_date_of(earlier_at)
    current = rows(as_of)
    ST.require_rows(current)
    if not store.earlier("baseline", utc_date_of(as_of)):
        with store.run(earlier_day) as first:
            first.write("baseline", rows(earlier_at))
    with store.run(utc_date_of(as_of)) as run:
        return run.write("baseline", ST.promoted_baseline(current, run.previous("baseline", SNAPSHOT)))


def issue_root_cause_triage(spark, data_dir, as_of: datetime = AS_OF):
    """Root-cause leads of the top issues from their fetched events and stacks."""
    t = _t(spark, data_dir)
    tracked = C.collapse_titles(C.issue_snapshot(t.crashes, as_of))
    return TG.root_cause_leads(tracked, t.details, as_of)


# ---------------------------------------------------------------- weekly


def _weeks_back(as_of: datetime, n: int) -> list[datetime]:
    return [as_of - timedelta(days=7 * i) for i in range(n, -1, -1)]


def _weeks_between(start: datetime, end: datetime) -> list[datetime]:
    return [start + timedelta(days=7 * i) for i in range((end - start).days // 7 + 1)]


def weekly_adoption(spark, data_dir, as_of: datetime = AS_OF):
    """Sessions, devices, crash events and crash rate of the week's two most used releases."""
    t = _t(spark, data_dir)
    return W.weekly_adoption(t.sessions, t.crashes, as_of)


def weekly_performance(spark, data_dir, as_of: datetime = AS_OF):
    """Start-up, worst screen and API error rate of the weekly releases, with staleness."""
    t = _t(spark, data_dir)
    return W.weekly_performance(t.perf, t.sessions, as_of)


def _weekly_season(t: Tables, as_of: datetime, weeks: int = 12) -> DataFrame:
    return W.weekly_performance_runs(t.perf, t.sessions, _weeks_back(as_of, weeks))


def perf_history_append(spark, data_dir, as_of: datetime = AS_OF, state_root: str | None = None):
    """Weekly start-up history after weekly runs over the last twelve weeks and this one."""
    t = _t(spark, data_dir)
    rows = W.perf_history_rows(_weekly_season(t, as_of))
    with _run(spark, "perf_history_append", state_root, utc_date_of(as_of)) as run:
        return run.write("perf_history", W.keep_latest_per_release(rows))


def weekly_perf_change(spark, data_dir, as_of: datetime = AS_OF):
    """Weekly start-up P95 against the last earlier stored week of the same release."""
    t = _t(spark, data_dir)
    season = _weekly_season(t, as_of)
    run = F.col("run") == F.lit(as_of)
    history = W.keep_latest_per_release(W.perf_history_rows(season.where(~run)))
    return W.weekly_perf_change(season.where(run).drop("run"), history, utc_date_of(as_of))


def weekly_metric_changes(spark, data_dir, as_of: datetime = AS_OF):
    """Week-over-week change of every weekly performance metric per release."""
    t = _t(spark, data_dir)
    rows = W.metric_rows(_weekly_season(t, as_of))
    today = F.col("day") == F.lit(utc_date_of(as_of))
    history = W.keep_latest_per_release(rows.where(~today), keys=("platform", "version", "metric"))
    return W.weekly_metric_changes(rows.where(today), history, utc_date_of(as_of))


def weekly_issue_report(spark, data_dir, as_of: datetime = AS_OF, state_root: str | None = None):
    """The weekly job: fixes, snapshot, changes, facts, ledger, timeline, adoption and performance."""
    report, _, _ = PW.weekly_issue_report(_t(spark, data_dir), _store(spark, "weekly_issue_report", state_root), as_of)
    return report


FIRST_WEEK = datetime(2026, 3, 16, tzinfo=AS_OF.tzinfo)


def issue_event_store(spark, data_dir, start: datetime = FIRST_WEEK, end: datetime = AS_OF, state_root: str | None = None):
    """Whole detailed crash events after weekly fetches from ``start`` to ``end``, each reading the store of the one before."""
    t, store = _t(spark, data_dir), _store(spark, "issue_event_store", state_root)
    for as_of in _weeks_between(start, end):
        PS.fetch_events(t, store, as_of)
    return PS.stored_events(store)


def weekly_ledger_replay(spark, data_dir, start: datetime = FIRST_WEEK, end: datetime = AS_OF, state_root: str | None = None):
    """Replay the weekly job every seven days from ``start`` to ``end``; the final ledger."""
    runs = _weeks_between(start, end)
    week = PW.replay_issue_weeks(_t(spark, data_dir), _store(spark, "weekly_ledger_replay", state_root), runs, whole=True)
    return week.ledger.select("issue_id", "platform", "title", "first_seen", "disposition", "badge", "events", "note")


def issue_timeline(spark, data_dir, as_of: datetime = AS_OF, weeks: int = 3, state_root: str | None = None):
    """Issue timeline after weekly runs over the last ``weeks`` weeks and this one, from an empty log."""
    week = PW.replay_issue_weeks(_t(spark, data_dir), _store(spark, "issue_timeline", state_root), _weeks_back(as_of, weeks))
    return week.timeline


# ---------------------------------------------------------------- daily history


def history_scan(spark, data_dir, state_root: str | None = None):
    """The nested daily history file as flat typed rows; the number of legacy lines left out is written to the store."""
    raw = _t(spark, data_dir).history_file
    with _run(spark, "history_scan", state_root, "scan") as run:
        run.write("legacy_lines", H.legacy_lines(raw))
    return H.history_scan(raw)


def history_migration(spark, data_dir, keep: int = config.HISTORY_KEEP_DAYS, state_root: str | None = None):
    """One-off conversion of the history file to the flat table, with each row's source line."""
    raw = H.line_numbers(_t(spark, data_dir).history_file)
    rows = H.flatten_lines(H.current_lines(raw).withColumn("_line", F.col("source_line")))
    lines = H.current_lines(raw).select("_file", "_row", "source_line")
    flat = H.keep_last_days(rows.join(lines, ["_file", "_row"]), keep)
    with _run(spark, "history_migration", state_root, "migration") as run:
        run.write("legacy_lines", H.legacy_lines(raw))
        out = run.write("history", flat.drop("_file", "_row"))
    return out.select("day", "platform", "version", "sessions_1d", "crash_events_1d", "start_p95_1d", "source_line")


def daily_metrics(spark, data_dir, as_of: datetime = AS_OF):
    """Yesterday's counts and the latest performance days of each newest release."""
    t = _t(spark, data_dir)
    return TR.daily_metrics(t.sessions, t.crashes, t.perf, R.releases_at(t.sessions, as_of)["newest"], as_of)


def history_upsert(spark, data_dir, as_of: datetime = AS_OF, state_root: str | None = None):
    """Daily history with today's run day replaced by fresh metrics, last ninety days kept."""
    t = _t(spark, data_dir)
    day = utc_date_of(as_of)
    fresh = TR.history_rows(TR.daily_metrics(t.sessions, t.crashes, t.perf, R.releases_at(t.sessions, as_of)["newest"], as_of), day)
    with _run(spark, "history_upsert", state_root, day) as run:
        return run.write("history", ST.history_upsert(H.history_scan(t.history_file), fresh, day))


def daily_history_backfill(
    spark, data_dir, start: datetime = datetime(2026, 3, 3, tzinfo=AS_OF.tzinfo), end: datetime = AS_OF, state_root: str | None = None
):
    """Rebuild daily history by running the daily history step for each day from ``start`` to ``end``.

    The metrics of all run days come from one pass over the tables; then each
    day's run reads the history the previous run wrote and upserts its rows.
    """
    days = []
    d = utc_date_of(start)
    while d <= utc_date_of(end):
        days.append(d)
        d += timedelta(days=1)
    t = _t(spark, data_dir)
    store = _store(spark, "daily_history_backfill", state_root)
    run_days = spark.createDataFrame([(x,) for x in days], "run_day date")
    metrics = stage_small(TR.daily_metrics_runs(t.sessions, t.crashes, t.perf, run_days), "daily_metrics")
    # The first run reads the newest stored history before it (none in a fresh
    # store); every later run reads the table the run before it just wrote,
    # without listing the store again.
    history = store.run(days[0]).previous("history", HISTORY)
    if history is None:
        history = spark.createDataFrame([], HISTORY)
    for day in days:
        with store.run(day) as run:
            history = run.write("history", ST.history_upsert(history, metrics.where(F.col("day") == F.lit(day)), day))
    return history.select(
        "day", "platform", "version", "crash_events_1d", "affected_installs_1d", "sessions_1d", "start_p50_1d", "start_p95_1d", "perf_day"
    )


def period_over_period(spark, data_dir, run_day: date = date(2026, 5, 31)):
    """Day-over-day and week-over-week change of six daily metrics, from stored history."""
    return TR.period_over_period(H.history_scan(_t(spark, data_dir).history_file), run_day)


def metric_trend(spark, data_dir, run_day: date = date(2026, 5, 31), n: int = config.TREND_DAYS):
    """Each release's metric values over the last stored run days."""
    return TR.metric_trend(H.history_scan(_t(spark, data_dir).history_file), run_day, n)


def trend_levels(spark, data_dir, run_day: date = date(2026, 5, 31)):
    """Eight-level sparkline of each metric trend."""
    return TR.trend_levels(TR.metric_trend(H.history_scan(_t(spark, data_dir).history_file), run_day))


def daily_release_report(spark, data_dir, as_of: datetime = AS_OF, state_root: str | None = None):
    """The daily job: releases, scorecard, grades, comparison, history and alert."""
    return PD.daily_release_report(_t(spark, data_dir), _store(spark, "daily_release_report", state_root), as_of).report


def alert_summary(spark, data_dir, as_of: datetime = AS_OF):
    """The run's alert level and its findings."""
    t = _t(spark, data_dir)
    parts, card = _scorecard(spark, data_dir, as_of)
    snapshot = stage_small(C.issue_snapshot(t.crashes, as_of), "issue_snapshot")
    new = C.new_issues(snapshot, C.issue_snapshot(t.crashes, as_of - timedelta(days=1)))
    with_fixes = X.snapshot_with_fixes(snapshot, _fix_chain(t, as_of)[3])
    return S.alert_summary(S.traffic_light(card), parts["report"], new, with_fixes, parts["freshness"])


# ---------------------------------------------------------------- archive


def archive_union(spark, data_dir):
    """Legacy archive lines stamped weekly, combined with the typed archive."""
    return AR.archive_union(_t(spark, data_dir).archive).select(*AR.ARCHIVE_COLUMNS)


def archive_upsert(spark, data_dir):
    """The last archive line of each report type and day."""
    return AR.archive_upsert(_t(spark, data_dir).archive).select(*AR.ARCHIVE_COLUMNS)


def retention_filter(spark, data_dir, as_of: datetime = AS_OF, days: int = config.ARCHIVE_KEEP_DAYS):
    """Archive lines dated on or after the cut-off, and undated ones."""
    return AR.retention_filter(_t(spark, data_dir).archive, as_of, days).select(*AR.ARCHIVE_COLUMNS)


def archive_recent(spark, data_dir):
    """Recent report list, newest first."""
    a = AR.archive_union(AR.archive_upsert(_t(spark, data_dir).archive))
    return AR.archive_recent(a).select("type", "day", "url", "at", "position", "latest_weekly")


def report_archive_maintenance(spark, data_dir, as_of: datetime = AS_OF, state_root: str | None = None):
    """Cleaned archive (stamped, last write wins, expired) with the recent-list position of each row."""
    a = AR.retention_filter(AR.archive_upsert(AR.archive_union(_t(spark, data_dir).archive)), as_of)
    with _run(spark, "report_archive_maintenance", state_root, utc_date_of(as_of)) as run:
        cleaned = run.write("archive", a.select(*AR.ARCHIVE_COLUMNS))
    recent = AR.archive_recent(cleaned).select("type", "day", "url", "position", "latest_weekly")
    return cleaned.join(recent, ["type", "day", "url"], "left").select(
        "type", "day", "url", "at", "position", F.coalesce("latest_weekly", F.lit(False)).alias("latest_weekly")
    )


def scorecard_delivery_tables(spark, data_dir, as_of: datetime = AS_OF):
    """Matrix, trends, verdicts and archive links behind the report cards, as one long table."""
    t = _t(spark, data_dir)
    parts, card = _scorecard(spark, data_dir, as_of)
    comparison = S.release_comparison(card, parts["newest"])
    matrix = S.scorecard_matrix(card, comparison)
    verdict = S.release_verdict(comparison, parts["newest"])
    run_day = utc_date_of(as_of) - timedelta(days=1)
    levels = TR.trend_levels(TR.metric_trend(H.history_scan(t.history_file), run_day))
    recent = AR.archive_recent(AR.archive_union(AR.archive_upsert(t.archive)))
    return DL.delivery_tables(matrix, levels, verdict, recent)


# ---------------------------------------------------------------- ingest and export


def telemetry_ingest(spark, data_dir, as_of: datetime = AS_OF, state_root: str | None = None):
    """Load the raw exports into date-partitioned tables; per-date row counts and quarantined rows."""
    root = state_root or new_run_root(spark, "telemetry_ingest")
    return IN.telemetry_ingest(spark, data_dir, f"{root}/ingested", as_of)


def raw_export_load(spark, data_dir, as_of: datetime = AS_OF, state_root: str | None = None):
    """Load the JSON-lines exports into typed tables; what became of each line."""
    return PE.load_exports(_t(spark, data_dir).raw_exports, _store(spark, "raw_export_load", state_root), as_of)


def result_export(spark, data_dir, as_of: datetime = AS_OF, state_root: str | None = None):
    """Write the scorecard as JSON and crash issues as CSV; the issues as read back, checked equal."""
    parts, card = _scorecard(spark, data_dir, as_of)
    root = state_root or new_run_root(spark, "result_export")
    issues = parts["issues"]
    card = stage_small(card, "scorecard")
    EX.write_json(card, f"{root}/scorecard", ["platform", "version"])
    EX.check_round_trip(card, EX.read_json(spark, f"{root}/scorecard", card.schema))
    EX.write_csv(issues, f"{root}/crash_issues")
    back = EX.read_csv(spark, f"{root}/crash_issues", issues.schema)
    EX.check_round_trip(issues, back)
    return back


# ---------------------------------------------------------------- streaming


def streaming_release_counts(spark, data_dir, state_root: str | None = None):
    """Per release and day: sessions, fatal events and affected installs, maintained from the streams."""
    from crashlens.streaming.release_counts import run_release_counts

    root = state_root or new_run_root(spark, "streaming_release_counts")
    return run_release_counts(spark, stream_path(spark, data_dir, "app_sessions"), stream_path(spark, data_dir, "crash_events"), root)


def streaming_perf_daily(spark, data_dir, state_root: str | None = None):
    """Per release and day: start-up, frame and API error figures, maintained from the stream."""
    from crashlens.streaming.perf_daily import run_perf_daily

    root = state_root or new_run_root(spark, "streaming_perf_daily")
    return run_perf_daily(spark, stream_path(spark, data_dir, "perf_events"), root)


def streaming_issue_facts(spark, data_dir, state_root: str | None = None):
    """The issue fact cache maintained from the crash stream, starting from the stored facts."""
    from crashlens.sources.tables import table_path
    from crashlens.streaming.issue_facts import run_issue_facts

    root = state_root or new_run_root(spark, "streaming_issue_facts")
    return run_issue_facts(spark, stream_path(spark, data_dir, "crash_events"), table_path(data_dir, "issue_facts"), root)
