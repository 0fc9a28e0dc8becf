"""Which releases a report covers, from session telemetry alone.

Release lists are tiny (a few releases per platform), so they are the side
that gets broadcast when event tables are narrowed to them.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens import config
from crashlens.functions.ordering import top_per_group
from crashlens.functions.timewin import on_day, rolling, utc_date, utc_date_of
from crashlens.functions.versions import newest_first, version_key
from crashlens.session import stage_small

def session_version():
    return F.col("application.display_version")


def sessions_with_version(sessions: DataFrame) -> DataFrame:
    return sessions.select("platform", session_version().alias("version"), "session_id", "instance_id", "event_timestamp")


def for_releases(events: DataFrame, releases: DataFrame) -> DataFrame:
    """Keep events of the listed (platform, version) pairs.

    The release list holds at most a few rows per platform, so it is broadcast
    and the event table is filtered where it is read, before any shuffle.
    """
    return events.join(F.broadcast(releases.select("platform", "version").distinct()), ["platform", "version"], "left_semi")


def version_candidates(
    sessions: DataFrame, as_of: datetime, days: float = config.SESSION_DAYS, min_sessions: int = config.MIN_SESSIONS
) -> DataFrame:
    """Releases with at least ``min_sessions`` distinct sessions in the window."""
    s = sessions_with_version(sessions).where(rolling(F.col("event_timestamp"), as_of, days) & F.col("version").isNotNull())
    return (
        s.groupBy("platform", "version")
        .agg(F.count_distinct("session_id").alias("sessions"), F.count_distinct("instance_id").alias("devices"))
        .where(F.col("sessions") >= min_sessions)
    )


def version_adoption(
    sessions: DataFrame,
    as_of: datetime,
    days: float = config.WEEK_DAYS,
    k: int = config.ADOPTION_TOP,
    min_sessions: int = config.MIN_SESSIONS,
) -> DataFrame:
    """Most used releases per platform, the NULL version being a group of its own."""
    s = sessions_with_version(sessions).where(rolling(F.col("event_timestamp"), as_of, days))
    grouped = (
        s.groupBy("platform", "version")
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("instance_id").alias("devices"),
            utc_date(F.max("event_timestamp")).alias("latest"),
        )
        .where(F.col("sessions") >= min_sessions)
    )
    return top_per_group(grouped, ["platform"], [F.desc("sessions"), *newest_first("version")], k).select(
        "platform", "version", "sessions", "devices", "latest", "rank"
    )


def newest_versions(candidates: DataFrame, n: int = config.NEWEST_RELEASES) -> DataFrame:
    """The ``n`` highest versions in natural order, whatever their traffic."""
    return top_per_group(candidates, ["platform"], newest_first("version"), n, "position").select(
        "platform", "version", "position"
    )


def dominant_versions(candidates: DataFrame, n: int = config.DOMINANT_RELEASES) -> DataFrame:
    """The ``n`` releases with most sessions; ties go to the newer version."""
    return top_per_group(candidates, ["platform"], [F.desc("sessions"), *newest_first("version")], n, "position").select(
        "platform", "version", "sessions", "position"
    )


def version_roles(newest: DataFrame, dominant: DataFrame) -> DataFrame:
    """Every release of either list with its ``role`` and whether it is an ``extra_column`` of the report.

    ``role`` is newest, dominant or both; it is NULL for every release of a platform
    whose two lists are the same.  Releases that are only dominant are the extra ones.
    """
    n = newest.select("platform", "version", F.lit(True).alias("in_newest"))
    d = dominant.select("platform", "version", F.lit(True).alias("in_dominant"))
    both = n.join(d, ["platform", "version"], "full_outer").fillna(False, ["in_newest", "in_dominant"])
    same_sets = F.min((F.col("in_newest") & F.col("in_dominant")).cast("int")).over(Window.partitionBy("platform")) == 1
    role = (
        F.when(same_sets, F.lit(None).cast("string"))
        .when(F.col("in_newest") & F.col("in_dominant"), F.lit("both"))
        .when(F.col("in_newest"), F.lit("newest"))
        .otherwise(F.lit("dominant"))
    )
    return both.select("platform", "version", role.alias("role"), (~F.col("in_newest")).alias("extra_column"))


def report_versions(newest: DataFrame, dominant: DataFrame, cap: int = config.MAX_RELEASES) -> DataFrame:
    """Distinct union of newest and dominant releases with their roles, newest first, at most ``cap``."""
    return top_per_group(version_roles(newest, dominant), ["platform"], newest_first("version"), cap, "position").select(
        "platform", "version", "position", "role"
    )


def releases_at(sessions: DataFrame, as_of: datetime) -> dict[str, DataFrame]:
    """Candidates, newest, dominant and reported releases of one run.

    The four lists are computed together and written once as a small table
    in the shared folder: they hold at most one row per live release, and
    every crash and performance figure of a report is narrowed to them, so
    without it each of those sub-plans would scan the day's sessions again.
    Read back, the table carries its true (tiny) size, so joins against it
    are planned as broadcasts.
    """
    k = ["platform", "version"]
    candidates = version_candidates(sessions, as_of)
    newest = newest_versions(candidates)
    dominant = dominant_versions(candidates)
    report = report_versions(newest, dominant)
    lists = (
        candidates.join(newest.select(*k, F.col("position").alias("newest_position")), k, "left")
        .join(dominant.select(*k, F.col("position").alias("dominant_position")), k, "left")
        .join(report.select(*k, F.col("position").alias("report_position"), "role"), k, "left")
    )
    lists = stage_small(lists, "release_lists")
    return {
        "candidates": lists.select(*k, "sessions", "devices"),
        "newest": lists.where(F.col("newest_position").isNotNull()).select(*k, F.col("newest_position").alias("position")),
        "dominant": lists.where(F.col("dominant_position").isNotNull()).select(
            *k, "sessions", F.col("dominant_position").alias("position")
        ),
        "report": lists.where(F.col("report_position").isNotNull()).select(*k, F.col("report_position").alias("position"), "role"),
    }


def daily_sessions(sessions: DataFrame, releases: DataFrame, as_of: datetime, offset: int = 1) -> DataFrame:
    """Distinct sessions of each listed release on the UTC day ``offset`` days before ``as_of``."""
    day = utc_date_of(as_of) - timedelta(days=offset)
    s = for_releases(sessions_with_version(sessions).where(on_day(F.col("event_timestamp"), day)), releases)
    counts = s.groupBy("platform", "version").agg(F.count_distinct("session_id").alias("sessions_1d"))
    return (
        releases.select("platform", "version")
        .join(counts, ["platform", "version"], "left")
        .select("platform", "version", F.lit(day).alias("day"), F.coalesce("sessions_1d", F.lit(0)).cast("long").alias("sessions_1d"))
    )


def small_sample(report: DataFrame, candidates: DataFrame, minimum: int = config.SMALL_SAMPLE_SESSIONS) -> DataFrame:
    """Flag, but keep, reported releases with fewer than ``minimum`` sessions in the last day."""
    return (
        report.select("platform", "version")
        .join(candidates.select("platform", "version", "sessions"), ["platform", "version"], "left")
        .select(
            "platform",
            "version",
            F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
            (F.coalesce("sessions", F.lit(0)) < minimum).alias("small_sample"),
        )
    )


def approx_release_devices(sessions: DataFrame, as_of: datetime, days: float = 91, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices and sessions per release and UTC day.

    HyperLogLog++ sketches merge across partitions, so the cost does not grow
    with the number of distinct ids.  ``rsd`` 0.01 gives 2^14 registers per
    sketch, a standard error of 0.81%, so 1.96 standard errors stay under 2%.
    """
    s = sessions_with_version(sessions).where(rolling(F.col("event_timestamp"), as_of, days))
    return s.groupBy("platform", "version", utc_date(F.col("event_timestamp")).alias("day")).agg(
        F.approx_count_distinct("instance_id", rsd).alias("devices"),
        F.approx_count_distinct("session_id", rsd).alias("sessions"),
    )


__all__ = [
    "version_key",
    "version_candidates",
    "version_adoption",
    "newest_versions",
    "dominant_versions",
    "report_versions",
    "releases_at",
    "daily_sessions",
    "small_sample",
    "approx_release_devices",
    "for_releases",
]


# Plain SQL (DuckDB) stating the release lists at the default run instant,
# 2026-06-01 00:00 UTC, over tables registered as views under their names.
# Tests compare the Spark operators with these statements.

# Natural version order: a list of (is digit run, digit count, text) per run.
VERSION_KEY_SQL = r"""list_transform(regexp_extract_all({v}, '(\d+|\D+)'), lambda r:
  CASE WHEN regexp_matches(r, '^[0-9]')
       THEN {{'d': 1, 'w': length(ltrim(r, '0')), 't': ltrim(r, '0')}}
       ELSE {{'d': 0, 'w': 0, 't': r}} END)"""

VERSION_CANDIDATES_SQL = """
SELECT platform, application.display_version AS version,
       count(DISTINCT session_id) AS sessions, count(DISTINCT instance_id) AS devices
FROM app_sessions
WHERE event_timestamp >= TIMESTAMPTZ '2026-05-31 00:00:00+00'
  AND event_timestamp < TIMESTAMPTZ '2026-06-01 00:00:00+00'
  AND application.display_version IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT session_id) >= 5
"""

NEWEST_VERSIONS_SQL = f"""
SELECT platform, version, position FROM (
  SELECT platform, version, row_number() OVER (
           PARTITION BY platform
           ORDER BY {VERSION_KEY_SQL.format(v='version')} DESC, version DESC) AS position
  FROM ({VERSION_CANDIDATES_SQL}))
WHERE position <= 2
"""

DOMINANT_VERSIONS_SQL = f"""
SELECT platform, version, sessions, position FROM (
  SELECT platform, version, sessions, row_number() OVER (
           PARTITION BY platform
           ORDER BY sessions DESC, {VERSION_KEY_SQL.format(v='version')} DESC, version DESC) AS position
  FROM ({VERSION_CANDIDATES_SQL}))
WHERE position <= 2
"""

REPORT_VERSIONS_SQL = f"""
WITH n AS (SELECT platform, version FROM ({NEWEST_VERSIONS_SQL})),
     d AS (SELECT platform, version FROM ({DOMINANT_VERSIONS_SQL})),
     u AS (SELECT platform, version,
                  EXISTS (SELECT 1 FROM n WHERE n.platform = x.platform AND n.version = x.version) AS in_n,
                  EXISTS (SELECT 1 FROM d WHERE d.platform = x.platform AND d.version = x.version) AS in_d
           FROM (SELECT * FROM n UNION SELECT * FROM d) x),
     same AS (SELECT platform, bool_and(in_n AND in_d) AS equal_sets FROM u GROUP BY platform)
SELECT platform, version, position, role FROM (
  SELECT u.platform, u.version,
         row_number() OVER (PARTITION BY u.platform
                            ORDER BY {VERSION_KEY_SQL.format(v='u.version')} DESC, u.version DESC) AS position,
         CASE WHEN same.equal_sets THEN NULL
              WHEN in_n AND in_d THEN 'both' WHEN in_n THEN 'newest' ELSE 'dominant' END AS role
  FROM u JOIN same USING (platform))
WHERE position <= 4
"""

VERSION_ADOPTION_SQL = f"""
SELECT platform, version, sessions, devices, latest, rank FROM (
  SELECT platform, version, sessions, devices, latest, row_number() OVER (
           PARTITION BY platform
           ORDER BY sessions DESC, {VERSION_KEY_SQL.format(v='version')} DESC NULLS LAST, version DESC NULLS LAST) AS rank
  FROM (SELECT platform, application.display_version AS version,
               count(DISTINCT session_id) AS sessions, count(DISTINCT instance_id) AS devices,
               CAST(timezone('UTC', max(event_timestamp)) AS DATE) AS latest
        FROM app_sessions
        WHERE event_timestamp >= TIMESTAMPTZ '2026-05-25 00:00:00+00'
          AND event_timestamp < TIMESTAMPTZ '2026-06-01 00:00:00+00'
        GROUP BY 1, 2
        HAVING count(DISTINCT session_id) >= 5))
WHERE rank <= 6
"""

DAILY_SESSIONS_SQL = f"""
SELECT n.platform, n.version, DATE '2026-05-31' AS day, count(DISTINCT s.session_id) AS sessions_1d
FROM ({NEWEST_VERSIONS_SQL}) n
LEFT JOIN app_sessions s
  ON s.platform = n.platform AND s.application.display_version = n.version
 AND s.event_timestamp >= TIMESTAMPTZ '2026-05-31 00:00:00+00'
 AND s.event_timestamp < TIMESTAMPTZ '2026-06-01 00:00:00+00'
GROUP BY 1, 2
"""

SMALL_SAMPLE_SQL = f"""
SELECT r.platform, r.version, coalesce(c.sessions, 0) AS sessions, coalesce(c.sessions, 0) < 30 AS small_sample
FROM ({REPORT_VERSIONS_SQL}) r
LEFT JOIN ({VERSION_CANDIDATES_SQL}) c USING (platform, version)
"""
