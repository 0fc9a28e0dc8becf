"""Weekly adoption and performance of the two most used releases.

Weekly runs are seven days apart and each covers the seven days before it,
so every event belongs to at most one run.  The operators here take a list
of run instants and add the run as one more grouping key: a whole season of
weekly reports is one pass over the tables, not one pass per week.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens import config
from crashlens.functions.ordering import top_per_group
from crashlens.functions.timewin import truncate_to_minute, ts_lit, utc, utc_date
from crashlens.functions.versions import newest_first
from crashlens.operators import performance as P
from crashlens.operators.crashes import crash_rate, crash_rate_sql
from crashlens.operators.freshness import latest_times
from crashlens.operators.releases import VERSION_KEY_SQL, for_releases, sessions_with_version
from crashlens.session import stage_small

WEEK = timedelta(days=config.WEEK_DAYS)
RUN_KEYS = ("run", "platform", "version")
WEEKLY_METRICS = ("start_p50_ms", "start_p95_ms", "slow_pct", "frozen_pct", "net_err_pct")
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _micros(ts: datetime) -> int:
    return (utc(ts) - _EPOCH) // timedelta(microseconds=1)


def run_table(spark: SparkSession, runs: list[datetime]) -> DataFrame:
    return spark.createDataFrame([(utc(r), utc(r).date()) for r in runs], "run timestamp, run_day date")


def with_run(df: DataFrame, ts_col: str, runs: list[datetime], days: float = config.WEEK_DAYS) -> DataFrame:
    """Tag each row with the weekly run whose window holds it; rows in no run are dropped.

    Runs must lie whole weeks apart.  A row's run is found arithmetically from
    its time, so no range join is needed.
    """
    anchor = utc(max(runs))
    for r in runs:
        if (anchor - utc(r)) % WEEK:
            raise ValueError("weekly runs must lie whole weeks apart")
    period = WEEK // timedelta(microseconds=1)
    window = timedelta(days=days) // timedelta(microseconds=1)
    lag = F.lit(_micros(anchor)) - F.unix_micros(F.col(ts_col))
    # Number of whole periods from the row up to the anchor run: 0 for rows in the last week.
    back = F.floor((lag - F.lit(1)) / F.lit(period))
    run_micros = F.lit(_micros(anchor)) - back * F.lit(period)
    in_window = (lag > 0) & ((run_micros - F.unix_micros(F.col(ts_col))) <= F.lit(window))
    run = F.timestamp_micros(run_micros.cast("long"))
    # Literal bounds reach the scan, which then skips the other weeks' row groups.
    first = utc(min(runs)) - timedelta(days=days)
    bounded = df.where((F.col(ts_col) >= F.lit(first)) & (F.col(ts_col) < F.lit(anchor)))
    tagged = bounded.withColumn("run", F.when(in_window, run))
    wanted = F.broadcast(run_table(df.sparkSession, runs).select("run"))
    return tagged.join(wanted, "run", "left_semi")


def weekly_releases(sessions: DataFrame, runs: list[datetime], n: int = config.DOMINANT_RELEASES, min_sessions: int = config.MIN_SESSIONS) -> DataFrame:
    """Per run, the ``n`` releases with most distinct sessions over its week (ties to the newer version)."""
    s = with_run(sessions_with_version(sessions).where(F.col("version").isNotNull()), "event_timestamp", runs)
    counts = (
        s.groupBy("run", "platform", "version")
        .agg(F.count_distinct("session_id").alias("sessions"), F.count_distinct("instance_id").alias("devices"))
        .where(F.col("sessions") >= min_sessions)
    )
    return top_per_group(counts, ["run", "platform"], [F.desc("sessions"), *newest_first("version")], n, "position")


def weekly_adoption(sessions: DataFrame, crashes: DataFrame, as_of: datetime) -> DataFrame:
    """Sessions, devices, crash events and crash rate of the week's two most used releases."""
    rel = weekly_releases(sessions, [as_of]).drop("run")
    rates = crash_rate(crashes, sessions, rel, as_of, config.WEEK_DAYS).select("platform", "version", "crash_events", "crash_rate")
    return rel.join(rates, ["platform", "version"], "left").select(
        "platform", "version", "position", "sessions", "devices", "crash_events", "crash_rate"
    )


def perf_staleness(perf: DataFrame, runs: list[datetime], days: float = config.PERF_DAYS) -> DataFrame:
    """Per run and platform, whole days since the last performance row when it is older than ``days``.

    Latest times are taken per platform and week, then carried forward with a
    running maximum over the few weekly rows.  What lies before the first week is
    read only for platforms that were silent in it.
    """
    spark = perf.sparkSession
    anchor, first = utc(max(runs)), utc(min(runs))
    period = WEEK // timedelta(microseconds=1)
    lag = F.lit(_micros(anchor)) - F.unix_micros(F.col("event_timestamp"))
    back = F.floor((lag - F.lit(1)) / F.lit(period))
    run = F.timestamp_micros((F.lit(_micros(anchor)) - back * F.lit(period)).cast("long"))
    span = (F.col("event_timestamp") >= ts_lit(first)) & (F.col("event_timestamp") < ts_lit(anchor))
    weekly = perf.where(span).groupBy("platform", run.alias("run")).agg(F.max("event_timestamp").alias("latest"))
    platforms = spark.createDataFrame([(p,) for p in config.PLATFORMS], "platform string")
    weekly = weekly.unionByName(latest_times(perf, platforms, first).withColumn("run", ts_lit(first)))
    runs_df = run_table(spark, runs).select("run")
    grid = spark.createDataFrame([(utc(r), p) for r in runs for p in config.PLATFORMS], "run timestamp, platform string")
    timeline = grid.withColumn("latest", F.lit(None).cast("timestamp")).unionByName(weekly)
    upto = Window.partitionBy("platform").orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    carried = timeline.withColumn("data_until", F.max("latest").over(upto)).join(runs_df, "run", "left_semi")
    carried = carried.groupBy("run", "platform").agg(F.max("data_until").alias("data_until"))
    until = truncate_to_minute(F.col("data_until"))
    start = F.col("run") - F.expr(f"INTERVAL {int(days * 86400)} SECONDS")
    stale = until.isNull() | (until < start)
    age = F.floor((F.unix_seconds(F.col("run")) - F.unix_seconds(until)) / F.lit(86400))
    return carried.select("run", "platform", F.when(stale & until.isNotNull(), age).cast("long").alias("stale_days"))


def weekly_performance_runs(perf: DataFrame, sessions: DataFrame, runs: list[datetime]) -> DataFrame:
    """Weekly start-up percentiles, worst screen and API error rate of each run's weekly releases."""
    rel = weekly_releases(sessions, runs).select("run", "platform", "version")
    rows = for_releases_by_run(with_run(P.select_perf_events(perf), "event_timestamp", runs), rel)
    names = stage_small(P.name_aggregates(rows, RUN_KEYS), "weekly_perf_names")
    traces = P.traces_from(names, config.TOP_TRACES, RUN_KEYS)
    screens = P.screens_from(names, config.MIN_SCREEN_SAMPLES, config.TOP_SCREENS, RUN_KEYS)
    endpoints = P.endpoints_from(names, config.MIN_ENDPOINT_REQUESTS, config.TOP_ENDPOINTS, RUN_KEYS)
    k = list(RUN_KEYS)
    out = (
        rel.join(P.start_percentiles(traces, RUN_KEYS), k, "left")
        .join(P.worst_screen(screens, RUN_KEYS).withColumnRenamed("screen", "worst_screen"), k, "left")
        .join(P.network_error_rate(endpoints, rel, RUN_KEYS), k, "left")
        .join(perf_staleness(perf, runs), ["run", "platform"], "left")
    )
    return out.select(
        "run", "platform", "version", "start_p50_ms", "start_p95_ms", "worst_screen", "slow_pct", "frozen_pct", "net_err_pct", "stale_days"
    )


def for_releases_by_run(rows: DataFrame, releases: DataFrame) -> DataFrame:
    """Keep rows of each run's releases; the list is a few rows per run and platform."""
    return rows.join(F.broadcast(releases.select("run", "platform", "version").distinct()), ["run", "platform", "version"], "left_semi")


def weekly_performance(perf: DataFrame, sessions: DataFrame, as_of: datetime) -> DataFrame:
    return weekly_performance_runs(perf, sessions, [as_of]).drop("run")


def perf_history_rows(week_perf: DataFrame) -> DataFrame:
    """Weekly rows worth storing: those with a start-up percentile, dated by their run."""
    return week_perf.where(F.col("start_p50_ms").isNotNull() | F.col("start_p95_ms").isNotNull()).select(
        "platform", "version", utc_date(F.col("run")).alias("day"),
        F.col("start_p50_ms").alias("p50"), F.col("start_p95_ms").alias("p95"),
    )


def keep_latest_per_release(history: DataFrame, keep: int = config.WEEKLY_HISTORY_KEEP, keys=("platform", "version")) -> DataFrame:
    latest = Window.partitionBy(*keys).orderBy(F.desc("day"))
    return history.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= keep).drop("_r")


def as_of_base(current: DataFrame, history: DataFrame, run_day, keys: list[str], value: str) -> DataFrame:
    """For each current row, the stored row of the same key with the greatest day before ``run_day``.

    History holds at most a dozen rows per key, so the equi-join on the key is bounded.
    """
    earlier = history.where(F.col("day") < F.lit(run_day))
    best = earlier.groupBy(*keys).agg(F.max_by(F.struct(F.col("day"), F.col(value)), F.col("day")).alias("b"))
    return current.join(best, keys, "left").select(
        "*", F.col("b.day").alias("base_day"), F.col(f"b.{value}").alias("base")
    ).drop("b")


def weekly_perf_change(week_perf: DataFrame, history: DataFrame, run_day) -> DataFrame:
    """Start-up P95 against the last earlier stored week of the same release."""
    cur = week_perf.select("platform", "version", F.col("start_p95_ms").alias("p95"))
    j = as_of_base(cur, history, run_day, ["platform", "version"], "p95")
    return j.select(
        "platform", "version", "p95", "base_day", F.col("base").alias("base_p95"),
        (F.col("p95").cast("decimal(38,6)") - F.col("base").cast("decimal(38,6)")).cast("double").alias("delta"),
    )


def metric_rows(week_perf: DataFrame) -> DataFrame:
    """Every weekly metric as (platform, version, day, metric, value), NULL values included."""
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in WEEKLY_METRICS])
    return week_perf.select("platform", "version", utc_date(F.col("run")).alias("day"), F.inline(entries))


def weekly_metric_changes(current: DataFrame, history: DataFrame, run_day) -> DataFrame:
    """Week-over-week change of every weekly metric of each current release."""
    k = ["platform", "version", "metric"]
    cur = current.select(*k, "value")
    j = as_of_base(cur, history, run_day, k, "value")
    return j.select(
        *k, "value", "base_day", "base",
        (F.col("value").cast("decimal(38,6)") - F.col("base").cast("decimal(38,6)")).cast("double").alias("delta"),
    )


# Plain SQL (DuckDB) at the default run instant, 2026-06-01 00:00 UTC, over
# tables registered as views under their names; tests compare with it.
_WEEK_RELEASES_SQL = f"""
SELECT platform, version, sessions, devices, position FROM (
  SELECT platform, version, sessions, devices, row_number() OVER (
           PARTITION BY platform
           ORDER BY sessions DESC, {VERSION_KEY_SQL.format(v='version')} DESC, version DESC) AS position
  FROM (SELECT platform, application.display_version AS version,
               count(DISTINCT session_id) AS sessions, count(DISTINCT instance_id) AS devices
        FROM app_sessions
        WHERE event_timestamp >= TIMESTAMPTZ '2026-05-25 00:00:00+00'
          AND event_timestamp < TIMESTAMPTZ '2026-06-01 00:00:00+00'
          AND application.display_version IS NOT NULL
        GROUP BY 1, 2
        HAVING count(DISTINCT session_id) >= 5))
WHERE position <= 2
"""

WEEKLY_ADOPTION_SQL = f"""
SELECT r.platform, r.version, r.position, r.sessions, r.devices, c.crash_events, c.crash_rate
FROM ({_WEEK_RELEASES_SQL}) r
JOIN ({crash_rate_sql(_WEEK_RELEASES_SQL)}) c USING (platform, version)
"""
