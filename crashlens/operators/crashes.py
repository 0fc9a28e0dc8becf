"""Crash counts, crash rates and top issues.

Crash rate is fatal events per hundred distinct sessions of the same
release and window; it is not a crash-free rate and can pass 100.  "Users"
are installations, a separate id space from session devices.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens import config
from crashlens.functions.numeric import percent_half_up
from crashlens.functions.ordering import top_per_group
from crashlens.functions.timewin import before, on_day, rolling, ts_lit, utc_date_of
from crashlens.functions.versions import version_key
from crashlens.operators.releases import NEWEST_VERSIONS_SQL, REPORT_VERSIONS_SQL, for_releases, sessions_with_version

def crash_version():
    return F.col("application.display_version")


def crashes_with_version(crashes: DataFrame) -> DataFrame:
    return crashes.withColumn("version", crash_version())


def fatal_rows(crashes: DataFrame, as_of: datetime, days: float = config.CRASH_DAYS, fatal: bool = True) -> DataFrame:
    """Crash rows of the window that are fatal (or, with ``fatal=False``, non-fatal).

    ``is_fatal`` NULL is in neither set.
    """
    flag = F.col("is_fatal") if fatal else (F.col("is_fatal") == F.lit(False))
    return crashes_with_version(crashes).where(flag & rolling(F.col("event_timestamp"), as_of, days))


def fatal_events(
    crashes: DataFrame, as_of: datetime, days: float = config.CRASH_DAYS, versions: DataFrame | list[str] | None = None
) -> DataFrame:
    """Distinct fatal events of the window, optionally for a release list.

    ``versions`` is either a (platform, version) DataFrame or a list of
    version strings.  Rows sharing an event id are copies and count once.
    """
    rows = fatal_rows(crashes, as_of, days)
    if isinstance(versions, DataFrame):
        rows = for_releases(rows, versions)
    elif versions is not None:
        rows = rows.where(F.col("version").isin(list(versions)))
    return rows.dropDuplicates(["event_id"]).select(
        "event_id", "platform", "version", "issue_id", "event_timestamp", "installation_uuid"
    )


def issue_version_flow(crashes: DataFrame, as_of: datetime) -> DataFrame:
    """Each fatal issue's events, users and time span in every release that it crashed.

    ``introduced`` marks the issue's lowest known release by version order, not by
    time, since device clocks may be wrong.  Crashes without a release form a row of their own.
    """
    keys = ["platform", "issue_id", "version"]
    rows = crashes_with_version(crashes).where(F.col("is_fatal") & before(F.col("event_timestamp"), as_of))
    per = rows.groupBy(*keys).agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("installation_uuid").alias("users"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )
    place = F.when(F.col("version").isNotNull(), F.struct(version_key("version").alias("key"), "version"))
    lowest = F.min(place).over(Window.partitionBy("platform", "issue_id"))["version"]
    return per.select(*keys, "events", "users", "first_event", "last_event", F.coalesce(F.col("version") == lowest, F.lit(False)).alias("introduced"))


def issue_spells(crashes: DataFrame, as_of: datetime) -> DataFrame:
    """Every unbroken run of weeks in which a fatal issue occurred, numbered per issue, oldest first.

    Weeks begin on Monday, UTC.  One pass over the crashes gives a row per issue and week; weeks that
    follow each other share the difference between week and row number.
    """
    issue = ["platform", "issue_id"]
    # Day 0 of the epoch is a Thursday, three days after a Monday.
    week_of = lambda ts: F.floor((F.floor(F.unix_micros(ts) / 86_400_000_000) + 3) / 7)
    monday = lambda week: F.date_from_unix_date((week * 7 - 3).cast("int"))
    fatal = crashes.where(F.col("is_fatal") & before(F.col("event_timestamp"), as_of))
    weekly = fatal.groupBy(*issue, week_of(F.col("event_timestamp")).alias("week")).agg(F.count_distinct("event_id").alias("events"))
    order = Window.partitionBy(*issue).orderBy("week")
    runs = weekly.withColumn("run", F.col("week") - F.row_number().over(order))
    spells = runs.groupBy(*issue, "run").agg(F.min("week").alias("week"), F.max("week").alias("last"), F.sum("events").alias("events"))
    this_week = week_of(ts_lit(as_of - timedelta(microseconds=1)))
    return spells.select(
        *issue,
        F.row_number().over(order).cast("long").alias("spell"),
        monday(F.col("week")).alias("first_week"),
        monday(F.col("last")).alias("last_week"),
        (F.col("last") - F.col("week") + 1).alias("weeks"),
        "events",
        (F.col("week") - F.lag("last").over(order) - 1).alias("gap_weeks"),
        (F.col("last") == this_week).alias("ongoing"),
    )


def _issue_order(count_col: str) -> list:
    return [F.desc(count_col), F.asc("issue_id"), F.asc_nulls_last("issue_title")]


def crash_issues(
    crashes: DataFrame, releases: DataFrame, as_of: datetime, days: float = config.CRASH_DAYS, k: int | None = config.TOP_ISSUES
) -> DataFrame:
    """Top fatal issues of each listed release, by distinct events."""
    rows = for_releases(fatal_rows(crashes, as_of, days), releases)
    grouped = rows.groupBy("platform", "version", "issue_id", "issue_title").agg(
        F.count_distinct("event_id").alias("n"), F.max("event_timestamp").alias("latest")
    )
    return top_per_group(grouped, ["platform", "version"], _issue_order("n"), k).select(
        "platform", "version", "issue_id", "issue_title", "n", "latest", "rank"
    )


def issue_snapshot(
    crashes: DataFrame,
    as_of: datetime,
    days: float = config.CRASH_DAYS,
    k: int | None = config.TOP_ISSUES,
    fatal: bool = True,
) -> DataFrame:
    """Top issues per platform across all releases, with affected installations.

    Issue tracking is never narrowed to a release.  A retitled issue gives one
    row per title; a NULL title is a group of its own.
    """
    grouped = (
        fatal_rows(crashes, as_of, days, fatal)
        .groupBy("platform", "issue_id", "issue_title")
        .agg(
            F.count_distinct("event_id").alias("events"),
            F.count_distinct("installation_uuid").alias("users"),
            F.max("event_timestamp").alias("latest"),
        )
    )
    return top_per_group(grouped, ["platform"], _issue_order("events"), k).select(
        "platform", "issue_id", "issue_title", "events", "users", "latest", "rank"
    )


def issue_totals(issues: DataFrame, count_col: str = "events", keys: tuple[str, ...] = ("platform",)) -> DataFrame:
    """Count, event sum and latest time over a truncated top-issue list."""
    return issues.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("issues"),
        F.sum(count_col).cast("long").alias("events"),
        F.max("latest").alias("latest"),
    )


def collapse_titles(snapshot: DataFrame, title_col: str = "issue_title") -> DataFrame:
    """One row per (platform, issue_id): the title with most events (ties by title), events summed."""
    best = F.min(
        F.struct((-F.col("events")).alias("neg"), F.col(title_col).isNull().alias("untitled"), F.col(title_col).alias("t"))
    )
    aggs = [best["t"].alias("title"), F.sum("events").cast("long").alias("events")]
    cols = set(snapshot.columns)
    if "users" in cols:
        aggs.append(F.sum("users").cast("long").alias("users"))
    if "latest" in cols:
        aggs.append(F.max("latest").alias("latest"))
    return snapshot.groupBy("platform", "issue_id").agg(*aggs)


def daily_crashes(crashes: DataFrame, releases: DataFrame, as_of: datetime, offset: int = 1) -> DataFrame:
    """Fatal events and affected installations of each listed release on one UTC day; zeros if none."""
    day = utc_date_of(as_of) - timedelta(days=offset)
    rows = for_releases(crashes_with_version(crashes).where(F.col("is_fatal") & on_day(F.col("event_timestamp"), day)), releases)
    counts = rows.groupBy("platform", "version").agg(
        F.count_distinct("event_id").alias("crash_events_1d"),
        F.count_distinct("installation_uuid").alias("affected_installs_1d"),
    )
    return (
        releases.select("platform", "version")
        .join(counts, ["platform", "version"], "left")
        .select(
            "platform",
            "version",
            F.lit(day).alias("day"),
            F.coalesce("crash_events_1d", F.lit(0)).cast("long").alias("crash_events_1d"),
            F.coalesce("affected_installs_1d", F.lit(0)).cast("long").alias("affected_installs_1d"),
        )
    )


def crash_rate(
    crashes: DataFrame, sessions: DataFrame, releases: DataFrame, as_of: datetime, days: float = config.CRASH_DAYS
) -> DataFrame:
    """Fatal events per hundred distinct sessions of each listed release over one window."""
    crash_counts = (
        for_releases(fatal_rows(crashes, as_of, days), releases)
        .groupBy("platform", "version")
        .agg(
            F.count_distinct("event_id").alias("crash_events"),
            F.count_distinct("installation_uuid").alias("affected_installs"),
        )
    )
    session_counts = (
        for_releases(sessions_with_version(sessions).where(rolling(F.col("event_timestamp"), as_of, days)), releases)
        .groupBy("platform", "version")
        .agg(F.count_distinct("session_id").alias("sessions"))
    )
    out = (
        releases.select("platform", "version")
        .join(crash_counts, ["platform", "version"], "left")
        .join(session_counts, ["platform", "version"], "left")
        .select(
            "platform",
            "version",
            F.coalesce("crash_events", F.lit(0)).cast("long").alias("crash_events"),
            F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
            F.coalesce("affected_installs", F.lit(0)).cast("long").alias("affected_installs"),
        )
    )
    return out.withColumn("crash_rate", percent_half_up(F.col("crash_events"), F.col("sessions"), 2))


def crash_free_sessions(
    crashes: DataFrame, sessions: DataFrame, releases: DataFrame, as_of: datetime, days: float = config.CRASH_DAYS
) -> DataFrame:
    """Share of each listed release's sessions with no fatal crash linked to them.

    Distinct sessions of the listed releases are joined on session id with
    the distinct session ids named by fatal crashes; both sides are
    de-duplicated first, so the join moves one row per id.
    """
    window = rolling(F.col("event_timestamp"), as_of, days)
    session_ids = (
        for_releases(sessions_with_version(sessions).where(window), releases)
        .select("platform", "version", "session_id")
        .distinct()
    )
    crashed_ids = (
        crashes.where(F.col("is_fatal") & window & F.col("crash_session_id").isNotNull())
        .select(F.col("crash_session_id").alias("session_id"))
        .distinct()
        .withColumn("crashed", F.lit(True))
    )
    counts = (
        session_ids.join(crashed_ids, "session_id", "left")
        .groupBy("platform", "version")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("crashed").isNotNull()).alias("crashed"))
    )
    out = (
        releases.select("platform", "version")
        .join(counts, ["platform", "version"], "left")
        .select(
            "platform",
            "version",
            F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
            F.coalesce("crashed", F.lit(0)).cast("long").alias("crashed"),
        )
    )
    return out.withColumn("crash_free_pct", percent_half_up(F.col("sessions") - F.col("crashed"), F.col("sessions"), 2))


def new_issues(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Issues of today's snapshot absent from the previous one, per platform.

    A platform whose previous snapshot is empty has no baseline and gives no rows.
    """
    cur = current.groupBy("platform", "issue_id").agg(F.sum("events").cast("long").alias("events"))
    prev = previous.select("platform", "issue_id").distinct()
    with_baseline = prev.select("platform").distinct()
    return (
        cur.join(F.broadcast(with_baseline), "platform", "left_semi")
        .join(prev, ["platform", "issue_id"], "left_anti")
        .select("platform", "issue_id", "events")
    )


def issue_changes(
    current: DataFrame,
    previous: DataFrame,
    factor: int = config.SPIKE_FACTOR,
    min_events: int = config.SPIKE_MIN_EVENTS,
) -> DataFrame:
    """New, resolved and spiking issues against the previous snapshot.

    Each snapshot first keeps one row per issue (the title with most events,
    events summed).  Issues that did not change give no row, nor does a
    platform without a previous snapshot.
    """
    cur = collapse_titles(current).select("platform", "issue_id", F.col("title").alias("cur_title"), F.col("events").alias("events"))
    prev = collapse_titles(previous).select(
        "platform", "issue_id", F.col("title").alias("prev_title"), F.col("events").alias("previous_events")
    )
    with_baseline = prev.select("platform").distinct()
    joined = cur.join(prev, ["platform", "issue_id"], "full_outer").join(F.broadcast(with_baseline), "platform", "left_semi")
    kind = (
        F.when(F.col("previous_events").isNull(), F.lit("new"))
        .when(F.col("events").isNull(), F.lit("resolved"))
        .when(
            (F.col("events") >= F.col("previous_events") * factor) & (F.col("events") >= min_events), F.lit("spiked")
        )
    )
    return (
        joined.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select(
            "platform",
            "issue_id",
            "kind",
            F.coalesce("cur_title", "prev_title").alias("title"),
            "events",
            "previous_events",
        )
    )


def week_state(changes: DataFrame, previous: DataFrame, platforms: DataFrame) -> DataFrame:
    """``baseline`` without a previous snapshot, else ``changed`` or ``quiet``."""
    counts = changes.groupBy("platform").agg(F.count(F.lit(1)).alias("changes"))
    has_prev = previous.select("platform").distinct().withColumn("has_prev", F.lit(True))
    out = (
        platforms.select("platform")
        .join(counts, "platform", "left")
        .join(has_prev, "platform", "left")
        .select("platform", F.coalesce("changes", F.lit(0)).cast("long").alias("changes"), "has_prev")
    )
    state = (
        F.when(F.col("has_prev").isNull(), F.lit("baseline"))
        .when(F.col("changes") > 0, F.lit("changed"))
        .otherwise(F.lit("quiet"))
    )
    return out.select("platform", "changes", state.alias("state"))


# Plain SQL (DuckDB) stating the crash queries at the default run instant,
# 2026-06-01 00:00 UTC, over tables registered as views under their names.
# Tests compare the Spark operators with these statements.

_WEEK_SQL = """event_timestamp >= TIMESTAMPTZ '2026-05-25 00:00:00+00'
  AND event_timestamp < TIMESTAMPTZ '2026-06-01 00:00:00+00'"""

FATAL_EVENTS_SQL = f"""
SELECT DISTINCT event_id, platform, application.display_version AS version, issue_id,
       event_timestamp, installation_uuid
FROM crash_events
WHERE is_fatal AND {_WEEK_SQL}
"""

_PLATFORM_ISSUES_SQL = """
SELECT platform, issue_id, issue_title, events, users, latest, rank FROM (
  SELECT platform, issue_id, issue_title,
         count(DISTINCT event_id) AS events, count(DISTINCT installation_uuid) AS users,
         max(event_timestamp) AS latest,
         row_number() OVER (PARTITION BY platform
                            ORDER BY count(DISTINCT event_id) DESC, issue_id ASC, issue_title ASC NULLS LAST) AS rank
  FROM crash_events
  WHERE {flag} AND {window}
  GROUP BY 1, 2, 3)
WHERE rank <= 20
"""

ISSUE_SNAPSHOT_SQL = _PLATFORM_ISSUES_SQL.format(flag="is_fatal", window=_WEEK_SQL)
NONFATAL_ISSUES_SQL = _PLATFORM_ISSUES_SQL.format(flag="is_fatal = false", window=_WEEK_SQL)


def crash_rate_sql(releases_sql: str) -> str:
    return f"""
SELECT r.platform, r.version, crash_events, sessions, affected_installs,
       CASE WHEN sessions = 0 THEN NULL
            ELSE CAST((crash_events * 20000 + sessions) // (2 * sessions) AS DOUBLE) / 100 END AS crash_rate
FROM (SELECT platform, version FROM ({releases_sql})) r,
LATERAL (SELECT count(DISTINCT event_id) AS crash_events,
                count(DISTINCT installation_uuid) AS affected_installs
         FROM crash_events c
         WHERE c.platform = r.platform AND c.application.display_version = r.version
           AND c.is_fatal AND {_WEEK_SQL}) ce,
LATERAL (SELECT count(DISTINCT session_id) AS sessions
         FROM app_sessions s
         WHERE s.platform = r.platform AND s.application.display_version = r.version
           AND {_WEEK_SQL}) se
"""


def _crash_issues_sql(releases_sql: str) -> str:
    return f"""
SELECT platform, version, issue_id, issue_title, n, latest, rank FROM (
  SELECT c.platform, c.application.display_version AS version, c.issue_id, c.issue_title,
         count(DISTINCT c.event_id) AS n, max(c.event_timestamp) AS latest,
         row_number() OVER (PARTITION BY c.platform, c.application.display_version
                            ORDER BY count(DISTINCT c.event_id) DESC, c.issue_id ASC,
                                     c.issue_title ASC NULLS LAST) AS rank
  FROM crash_events c
  JOIN (SELECT platform, version FROM ({releases_sql})) r
    ON c.platform = r.platform AND c.application.display_version = r.version
  WHERE c.is_fatal AND {_WEEK_SQL}
  GROUP BY 1, 2, 3, 4)
WHERE rank <= 20
"""


def _daily_crashes_sql(releases_sql: str) -> str:
    return f"""
SELECT r.platform, r.version, DATE '2026-05-31' AS day,
       count(DISTINCT c.event_id) AS crash_events_1d,
       count(DISTINCT c.installation_uuid) AS affected_installs_1d
FROM (SELECT platform, version FROM ({releases_sql})) r
LEFT JOIN crash_events c
  ON c.platform = r.platform AND c.application.display_version = r.version AND c.is_fatal
 AND c.event_timestamp >= TIMESTAMPTZ '2026-05-31 00:00:00+00'
 AND c.event_timestamp < TIMESTAMPTZ '2026-06-01 00:00:00+00'
GROUP BY 1, 2
"""


def _crash_free_sessions_sql(releases_sql: str) -> str:
    return f"""
WITH s AS (
  SELECT DISTINCT r.platform, r.version, s.session_id
  FROM (SELECT platform, version FROM ({releases_sql})) r
  JOIN app_sessions s ON s.platform = r.platform AND s.application.display_version = r.version
  WHERE {_WEEK_SQL}),
crashed AS (
  SELECT DISTINCT crash_session_id AS session_id FROM crash_events
  WHERE is_fatal AND crash_session_id IS NOT NULL AND {_WEEK_SQL}),
counts AS (
  SELECT platform, version, count(*) AS sessions,
         count(*) FILTER (WHERE session_id IN (SELECT session_id FROM crashed)) AS crashed
  FROM s GROUP BY 1, 2)
SELECT r.platform, r.version, coalesce(sessions, 0) AS sessions, coalesce(crashed, 0) AS crashed,
       CASE WHEN coalesce(sessions, 0) = 0 THEN NULL
            ELSE CAST(((sessions - crashed) * 20000 + sessions) // (2 * sessions) AS DOUBLE) / 100 END
         AS crash_free_pct
FROM (SELECT platform, version FROM ({releases_sql})) r
LEFT JOIN counts USING (platform, version)
"""


CRASH_ISSUES_SQL = _crash_issues_sql(REPORT_VERSIONS_SQL)
CRASH_RATE_SQL = crash_rate_sql(REPORT_VERSIONS_SQL)
CRASH_FREE_SESSIONS_SQL = _crash_free_sessions_sql(REPORT_VERSIONS_SQL)
DAILY_CRASHES_SQL = _daily_crashes_sql(NEWEST_VERSIONS_SQL)


def _window_sql(start: str, end: str) -> str:
    return f"""event_timestamp >= TIMESTAMPTZ '{start} 00:00:00+00'
  AND event_timestamp < TIMESTAMPTZ '{end} 00:00:00+00'"""


# The fatal top-issue list of the run, of the day before and of the week before.
_SNAPSHOT_NOW_SQL = ISSUE_SNAPSHOT_SQL
_SNAPSHOT_DAY_BEFORE_SQL = _PLATFORM_ISSUES_SQL.format(flag="is_fatal", window=_window_sql("2026-05-24", "2026-05-31"))
_SNAPSHOT_WEEK_BEFORE_SQL = _PLATFORM_ISSUES_SQL.format(flag="is_fatal", window=_window_sql("2026-05-18", "2026-05-25"))

ISSUE_TOTALS_SQL = f"""
SELECT platform, count(*) AS issues, sum(events) AS events, max(latest) AS latest
FROM ({_SNAPSHOT_NOW_SQL})
GROUP BY platform
"""

NEW_ISSUES_SQL = f"""
WITH cur AS (SELECT platform, issue_id, sum(events) AS events FROM ({_SNAPSHOT_NOW_SQL}) GROUP BY 1, 2),
     prev AS (SELECT DISTINCT platform, issue_id FROM ({_SNAPSHOT_DAY_BEFORE_SQL}))
SELECT c.platform, c.issue_id, c.events
FROM cur c
WHERE c.platform IN (SELECT platform FROM prev)
  AND NOT EXISTS (SELECT 1 FROM prev p WHERE p.platform = c.platform AND p.issue_id = c.issue_id)
"""


def _collapsed_sql(snapshot_sql: str) -> str:
    return f"""
SELECT platform, issue_id,
       first(issue_title ORDER BY events DESC, issue_title ASC NULLS LAST) AS title,
       sum(events) AS events
FROM ({snapshot_sql})
GROUP BY 1, 2
"""


ISSUE_CHANGES_SQL = f"""
WITH cur AS ({_collapsed_sql(_SNAPSHOT_NOW_SQL)}),
     prev AS ({_collapsed_sql(_SNAPSHOT_WEEK_BEFORE_SQL)}),
     j AS (
       SELECT coalesce(c.platform, p.platform) AS platform, coalesce(c.issue_id, p.issue_id) AS issue_id,
              c.title AS cur_title, p.title AS prev_title, c.events AS events, p.events AS previous_events
       FROM cur c FULL OUTER JOIN prev p ON c.platform = p.platform AND c.issue_id = p.issue_id)
SELECT platform, issue_id, kind, title, events, previous_events FROM (
  SELECT platform, issue_id,
         CASE WHEN previous_events IS NULL THEN 'new'
              WHEN events IS NULL THEN 'resolved'
              WHEN events >= 2 * previous_events AND events >= 5 THEN 'spiked' END AS kind,
         coalesce(cur_title, prev_title) AS title, events, previous_events
  FROM j
  WHERE platform IN (SELECT platform FROM prev))
WHERE kind IS NOT NULL
"""

WEEK_STATE_SQL = f"""
WITH platforms(platform) AS (VALUES ('ios'), ('android')),
     changes AS (SELECT platform, count(*) AS changes FROM ({ISSUE_CHANGES_SQL}) GROUP BY platform),
     prev AS (SELECT DISTINCT platform FROM ({_SNAPSHOT_WEEK_BEFORE_SQL}))
SELECT p.platform, coalesce(c.changes, 0) AS changes,
       CASE WHEN p.platform NOT IN (SELECT platform FROM prev) THEN 'baseline'
            WHEN coalesce(c.changes, 0) > 0 THEN 'changed' ELSE 'quiet' END AS state
FROM platforms p LEFT JOIN changes c USING (platform)
"""
