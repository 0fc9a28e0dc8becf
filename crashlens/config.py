"""Defaults of the daily and weekly reports.

All of these are parameters of the operators; the values here are the ones
the reports use when nothing else is given.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

# Run instant used when a job is not given one: the end of the telemetry span.
DEFAULT_AS_OF = datetime(2026, 6, 1, tzinfo=timezone.utc)

# Platforms a report always covers, even when a source holds no row for one.
PLATFORMS = ("ios", "android")

# Requests whose name contains this text are first-party API calls.
FIRST_PARTY_DOMAIN = "api.quillnest.test"

# Trace names that measure app state, not work, and are left out of trace latency.
BACKGROUND_TRACES = ("_app_in_foreground", "_app_in_background")
START_TRACE = "_app_start"
# Prefix marking screen traces; every occurrence is removed from the screen name.
SCREEN_PREFIX = "_st_"

# Rolling windows in days: sessions, performance and crashes.
SESSION_DAYS = 1
PERF_DAYS = 3
CRASH_DAYS = 7
WEEK_DAYS = 7

# How far back the latest time of a source or release is looked for before older data is read.
RECENT_DAYS = 7

# Rows may arrive this many days after their event.
LATE_DAYS = 4

NEWEST_RELEASES = 2
DOMINANT_RELEASES = 2
MIN_SESSIONS = 5
MAX_RELEASES = 4
SMALL_SAMPLE_SESSIONS = 30

TOP_ISSUES = 20
TOP_TRACES = 12
TOP_SCREENS = 10
TOP_ENDPOINTS = 10
MIN_SCREEN_SAMPLES = 20
MIN_ENDPOINT_REQUESTS = 50
ADOPTION_TOP = 6

HISTORY_KEEP_DAYS = 90
TREND_DAYS = 7
WEEKLY_HISTORY_KEEP = 12
COMMIT_LOOKBACK_DAYS = 14
ARCHIVE_KEEP_DAYS = 90
ARCHIVE_DAILY_SHOWN = 30

# Spike rule of the weekly issue diff: at least twice last week and at least this many events.
SPIKE_FACTOR = 2
SPIKE_MIN_EVENTS = 5

# Relative accuracy of percentile sketches: 1 / 10000 of the group size in rank.
PERCENTILE_ACCURACY = 10000


@dataclass(frozen=True)
class Threshold:
    metric: str
    red: float
    yellow: float


# Traffic-light thresholds: a value strictly above red is red, strictly above yellow is yellow.
THRESHOLDS = (
    Threshold("crash_rate", 1.0, 0.5),
    Threshold("net_err_pct", 1.0, 0.5),
    Threshold("frozen_pct", 1.0, 0.5),
    Threshold("slow_pct", 50.0, 30.0),
    Threshold("start_p95_ms", 2000.0, 1500.0),
)
