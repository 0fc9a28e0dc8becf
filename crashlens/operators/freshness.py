"""How current each telemetry source is, and why a release lacks figures.

Freshness is read with no release or window filter, so an export that
stopped is told apart from a release that simply has no data.  Zero crashes
in a window is a result, not missing data.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import config
from crashlens.functions.timewin import before, rolling, truncate_to_minute, ts_lit, utc

# Sources and their windows in days.
SOURCE_WINDOWS = (("sessions", config.SESSION_DAYS), ("perf", config.PERF_DAYS), ("crashes", config.CRASH_DAYS))


def expected_sources(spark: SparkSession, as_of: datetime, platforms=config.PLATFORMS, windows=SOURCE_WINDOWS) -> DataFrame:
    rows = [(s, p, utc(as_of) - timedelta(days=d)) for s, d in windows for p in platforms]
    return spark.createDataFrame(rows, "source string, platform string, window_start timestamp")


def latest_times(rows: DataFrame, wanted: DataFrame, as_of: datetime, days: float = config.RECENT_DAYS, ts_col: str = "event_timestamp") -> DataFrame:
    """The ``latest`` time before ``as_of`` of each wanted key, from recent data where that has any.

    The keys are the columns of ``wanted``, a short list.  Older rows are read only for keys without
    a recent one.  When there is no such key, Spark finds that join's other side empty while the
    query runs and leaves the older scan out.
    """
    keys = wanted.columns
    last = F.max(ts_col).alias("latest")
    recent = rows.where(rolling(F.col(ts_col), as_of, days)).join(F.broadcast(wanted), keys, "left_semi").groupBy(*keys).agg(last)
    # Written so that it needs the same aggregate as the result; Spark then computes that once.
    silent = wanted.join(recent, keys, "left").where("latest is null").select(*keys)
    older = rows.where(before(F.col(ts_col), as_of - timedelta(days=days))).join(F.broadcast(silent), keys, "left_semi")
    return recent.unionByName(older.groupBy(*keys).agg(last))


def source_freshness(
    sessions: DataFrame,
    crashes: DataFrame,
    perf: DataFrame,
    as_of: datetime,
    platforms=config.PLATFORMS,
    windows=SOURCE_WINDOWS,
) -> DataFrame:
    """One row per source and platform: latest event before ``as_of`` and staleness."""
    spark = sessions.sparkSession
    frames = {"sessions": sessions, "crashes": crashes, "perf": perf}
    wanted = spark.createDataFrame([(p,) for p in platforms], "platform string")
    parts = (latest_times(frames[source], wanted, as_of).withColumn("source", F.lit(source)) for source, _ in windows)
    latest = reduce(DataFrame.unionByName, parts)
    out = expected_sources(spark, as_of, platforms, windows).join(latest, ["source", "platform"], "left")
    data_until = truncate_to_minute(F.col("latest"))
    stale = data_until.isNull() | (data_until < F.col("window_start"))
    age_days = F.floor((F.unix_seconds(ts_lit(as_of)) - F.unix_seconds(data_until)) / F.lit(86400))
    return out.select(
        "source",
        "platform",
        "window_start",
        data_until.alias("data_until"),
        stale.alias("stale"),
        F.when(stale & data_until.isNotNull(), age_days).cast("long").alias("stale_days"),
    )


def crash_state(freshness: DataFrame) -> DataFrame:
    """``stale`` when a platform has no crash row before the run, else ``ok``."""
    return freshness.where(F.col("source") == "crashes").select(
        "platform",
        F.when(F.col("data_until").isNull(), F.lit("stale")).otherwise(F.lit("ok")).alias("state"),
        "stale_days",
    )


def perf_data_state(
    releases: DataFrame, traces: DataFrame, screens: DataFrame, endpoints: DataFrame, freshness: DataFrame
) -> DataFrame:
    """Why a reported release has or lacks performance figures; the first rule that matches wins."""
    has_rows = (
        traces.select("platform", "version")
        .unionByName(screens.select("platform", "version"))
        .unionByName(endpoints.select("platform", "version"))
        .distinct()
        .withColumn("has_rows", F.lit(True))
    )
    has_start = (
        traces.where(F.col("trace") == config.START_TRACE).select("platform", "version").distinct().withColumn("has_start", F.lit(True))
    )
    perf_src = freshness.where(F.col("source") == "perf").select("platform", "data_until", "stale")
    j = (
        releases.select("platform", "version")
        .join(has_rows, ["platform", "version"], "left")
        .join(has_start, ["platform", "version"], "left")
        .join(perf_src, "platform", "left")
    )
    state = (
        F.when(F.col("data_until").isNull(), F.lit("table_missing"))
        .when(F.col("has_rows") & F.col("has_start"), F.lit("ok"))
        .when(F.col("has_rows"), F.lit("insufficient_sample"))
        .when(F.col("stale"), F.lit("stale"))
        .otherwise(F.lit("no_version"))
    )
    return j.select("platform", "version", state.alias("state"))


# Plain SQL (DuckDB) at the default run instant, 2026-06-01 00:00 UTC, over
# tables registered as views under their names; tests compare with it.
SOURCE_FRESHNESS_SQL = """
WITH expected(source, platform, days) AS (
       VALUES ('sessions', 'ios', 1), ('sessions', 'android', 1),
              ('perf', 'ios', 3), ('perf', 'android', 3),
              ('crashes', 'ios', 7), ('crashes', 'android', 7)),
     latest AS (
       SELECT 'sessions' AS source, platform, max(event_timestamp) AS latest FROM app_sessions
       WHERE event_timestamp < TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY platform
       UNION ALL
       SELECT 'perf', platform, max(event_timestamp) FROM perf_events
       WHERE event_timestamp < TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY platform
       UNION ALL
       SELECT 'crashes', platform, max(event_timestamp) FROM crash_events
       WHERE event_timestamp < TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY platform),
     f AS (
       SELECT e.source, e.platform,
              TIMESTAMPTZ '2026-06-01 00:00:00+00' - to_days(e.days) AS window_start,
              date_trunc('minute', l.latest) AS data_until
       FROM expected e LEFT JOIN latest l USING (source, platform))
SELECT source, platform, window_start, data_until,
       data_until IS NULL OR data_until < window_start AS stale,
       CASE WHEN data_until IS NOT NULL AND data_until < window_start
            THEN CAST(floor(epoch(TIMESTAMPTZ '2026-06-01 00:00:00+00' - data_until) / 86400) AS BIGINT) END
         AS stale_days
FROM f
"""

CRASH_STATE_SQL = f"""
SELECT platform, CASE WHEN data_until IS NULL THEN 'stale' ELSE 'ok' END AS state, stale_days
FROM ({SOURCE_FRESHNESS_SQL})
WHERE source = 'crashes'
"""
