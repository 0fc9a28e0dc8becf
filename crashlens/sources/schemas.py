"""Explicit schemas of every input and state table; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


APPLICATION = _s(("display_version", StringType()), ("build_version", StringType()))

APP_SESSIONS = _s(
    ("session_id", StringType()),
    ("instance_id", StringType()),
    ("event_timestamp", TimestampType()),
    ("platform", StringType()),
    ("application", APPLICATION),
)

CRASH_EVENTS = _s(
    ("event_id", StringType()),
    ("platform", StringType()),
    ("event_timestamp", TimestampType()),
    ("received_timestamp", TimestampType()),
    ("issue_id", StringType()),
    ("issue_title", StringType()),
    ("error_type", StringType()),
    ("is_fatal", BooleanType()),
    ("installation_uuid", StringType()),
    ("crash_session_id", StringType()),
    ("application", APPLICATION),
    ("device", _s(("manufacturer", StringType()), ("model", StringType()))),
    ("operating_system", _s(("display_version", StringType()))),
)

PERF_EVENTS = _s(
    ("platform", StringType()),
    ("event_timestamp", TimestampType()),
    ("event_type", StringType()),
    ("event_name", StringType()),
    ("app_display_version", StringType()),
    (
        "trace_info",
        _s(
            ("duration_us", LongType()),
            ("screen_info", _s(("slow_frame_ratio", DoubleType()), ("frozen_frame_ratio", DoubleType()))),
        ),
    ),
    (
        "network_info",
        _s(
            ("response_code", LongType()),
            ("response_completed_time_us", LongType()),
            ("response_payload_size", LongType()),
        ),
    ),
)

ISSUE_EVENT_DETAILS = _s(
    ("event_id", StringType()),
    ("platform", StringType()),
    ("issue_id", StringType()),
    ("event_time", TimestampType()),
    ("threads", StringType()),
    ("blame_frame", _s(("symbol", StringType()), ("library", StringType()))),
    ("device", _s(("manufacturer", StringType()), ("model", StringType()))),
    ("os_version", StringType()),
    ("memory", _s(("used", LongType()), ("free", LongType()))),
    ("process_state", StringType()),
    ("breadcrumbs", StringType()),
    ("variant_id", StringType()),
    ("custom_keys", MapType(StringType(), StringType())),
)

COMMIT_LOG = _s(
    ("commit_hash", StringType()),
    ("platform", StringType()),
    ("authored_at", TimestampType()),
    ("author", StringType()),
    ("subject", StringType()),
)

ISSUE_FACTS = _s(
    ("issue_id", StringType()),
    ("platform", StringType()),
    ("title", StringType()),
    ("events_count_last_seen", LongType()),
    ("users_last_seen", LongType()),
    ("latest_event", TimestampType()),
    ("source", StringType()),
    ("last_synced", TimestampType()),
)

ISSUE_LEDGER = _s(
    ("issue_id", StringType()),
    ("platform", StringType()),
    ("title", StringType()),
    ("type", StringType()),
    ("first_seen", DateType()),
    ("disposition", StringType()),
    ("badge", StringType()),
    ("events", LongType()),
    ("note", StringType()),
    ("fix_commit", StringType()),
    ("fix_subject", StringType()),
)

_METRICS_MAP = MapType(StringType(), MapType(StringType(), StringType()))
DAILY_HISTORY = _s(
    ("day", StringType()),
    ("versions", MapType(StringType(), ArrayType(StringType()))),
    ("ios", _METRICS_MAP),
    ("android", _METRICS_MAP),
)

REPORT_INDEX = _s(
    ("type", StringType()),
    ("day", StringType()),
    ("url", StringType()),
    ("at", StringType()),
    ("versions", StringType()),
    ("ios", LongType()),
    ("android", LongType()),
)

# Which release holds which commit.
RELEASE_COMMITS = _s(
    ("commit_hash", StringType()),
    ("platform", StringType()),
    ("version", StringType()),
    ("tagged_at", TimestampType()),
)

# Lines of the JSON exports as they arrived.
RAW_EXPORTS = _s(
    ("line_id", StringType()),
    ("platform", StringType()),
    ("kind", StringType()),
    ("feed", StringType()),
    ("line", StringType()),
)

# Flat daily history: one row per run day, platform and release.
HISTORY = _s(
    ("day", DateType()),
    ("platform", StringType()),
    ("version", StringType()),
    ("crash_events_1d", LongType()),
    ("affected_installs_1d", LongType()),
    ("sessions_1d", LongType()),
    ("start_p50_1d", DoubleType()),
    ("start_p95_1d", DoubleType()),
    ("slow_pct_1d", DoubleType()),
    ("frozen_pct_1d", DoubleType()),
    ("net_err_pct_1d", DoubleType()),
    ("perf_day", DateType()),
    ("perf_prev_day", DateType()),
)

# Weekly start-up history per release.
PERF_HISTORY = _s(
    ("platform", StringType()),
    ("version", StringType()),
    ("day", DateType()),
    ("p50", DoubleType()),
    ("p95", DoubleType()),
)

# Stored top-issue baseline.
SNAPSHOT = _s(
    ("day", DateType()),
    ("platform", StringType()),
    ("issue_id", StringType()),
    ("title", StringType()),
    ("events", LongType()),
    ("users", LongType()),
    ("latest", TimestampType()),
)

TIMELINE = _s(
    ("day", DateType()),
    ("platform", StringType()),
    ("issue_id", StringType()),
    ("kind", StringType()),
    ("title", StringType()),
    ("events", LongType()),
    ("fix_commit", StringType()),
)

TABLES = {
    "app_sessions": APP_SESSIONS,
    "crash_events": CRASH_EVENTS,
    "perf_events": PERF_EVENTS,
    "issue_event_details": ISSUE_EVENT_DETAILS,
    "commit_log": COMMIT_LOG,
    "issue_facts": ISSUE_FACTS,
    "issue_ledger": ISSUE_LEDGER,
    "daily_history": DAILY_HISTORY,
    "report_index": REPORT_INDEX,
    "release_commits": RELEASE_COMMITS,
    "raw_exports": RAW_EXPORTS,
}
