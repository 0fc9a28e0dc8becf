"""Each query against its plain DuckDB statement on whole test tables."""

from __future__ import annotations

import pytest
from compare import assert_same, duck

from crashlens import jobs
from crashlens.operators import archive as AR
from crashlens.operators import crashes as C
from crashlens.operators import fixes as X
from crashlens.operators import freshness as FR
from crashlens.operators import ledger as L
from crashlens.operators import performance as P
from crashlens.operators import releases as R
from crashlens.operators import weekly as W

CASES = [
    ("version_candidates", jobs.version_candidates, R.VERSION_CANDIDATES_SQL),
    ("newest_versions", jobs.newest_versions, R.NEWEST_VERSIONS_SQL),
    ("dominant_versions", jobs.dominant_versions, R.DOMINANT_VERSIONS_SQL),
    ("report_versions", jobs.report_versions, R.REPORT_VERSIONS_SQL),
    ("version_adoption", jobs.version_adoption, R.VERSION_ADOPTION_SQL),
    ("daily_sessions", jobs.daily_sessions, R.DAILY_SESSIONS_SQL),
    ("fatal_events", jobs.fatal_events, C.FATAL_EVENTS_SQL),
    ("issue_snapshot", jobs.issue_snapshot, C.ISSUE_SNAPSHOT_SQL),
    ("nonfatal_issues", jobs.nonfatal_issues, C.NONFATAL_ISSUES_SQL),
    ("crash_issues", jobs.crash_issues, C.CRASH_ISSUES_SQL),
    ("crash_rate", jobs.crash_rate, C.CRASH_RATE_SQL),
    ("crash_free_sessions", jobs.crash_free_sessions, C.CRASH_FREE_SESSIONS_SQL),
    ("daily_crashes", jobs.daily_crashes, C.DAILY_CRASHES_SQL),
    ("fix_references", jobs.fix_references, X.FIX_REFERENCES_SQL),
    ("latest_fix", jobs.latest_fix, X.LATEST_FIX_SQL),
    ("issue_totals", jobs.issue_totals, C.ISSUE_TOTALS_SQL),
    ("new_issues", jobs.new_issues, C.NEW_ISSUES_SQL),
    ("issue_changes", jobs.issue_changes, C.ISSUE_CHANGES_SQL),
    ("week_state", jobs.week_state, C.WEEK_STATE_SQL),
    ("small_sample", jobs.small_sample, R.SMALL_SAMPLE_SQL),
    ("latest_perf_day", jobs.latest_perf_day, P.LATEST_PERF_DAY_SQL),
    ("source_freshness", jobs.source_freshness, FR.SOURCE_FRESHNESS_SQL),
    ("crash_state", jobs.crash_state, FR.CRASH_STATE_SQL),
    ("fix_resolution", jobs.fix_resolution, X.FIX_RESOLUTION_SQL),
    ("fix_status", jobs.fix_status, X.FIX_STATUS_SQL),
    ("snapshot_with_fixes", jobs.snapshot_with_fixes, X.SNAPSHOT_WITH_FIXES_SQL),
    ("archive_union", jobs.archive_union, AR.ARCHIVE_UNION_SQL),
    ("retention_filter", jobs.retention_filter, AR.RETENTION_FILTER_SQL),
    ("weekly_adoption", jobs.weekly_adoption, W.WEEKLY_ADOPTION_SQL),
    ("issue_ledger_update", jobs.issue_ledger_update, L.ISSUE_LEDGER_UPDATE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, sf001, sf01, odd):
    return {"sf0.001": sf001, "sf0.01": sf01, "odd": odd}[request.param]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_plain_sql(spark, folder, name, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)
