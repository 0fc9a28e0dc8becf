"""Daily metrics of the newest releases and their changes over stored history.

Day-over-day and week-over-week changes join the history on shifted run
days instead of taking the previous row, because run days can be missing; a
gap gives NULL, never a nearer day.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import config
from crashlens.functions.numeric import percent_half_up
from crashlens.functions.timewin import day_start, ts_lit, utc_date_of
from crashlens.operators import crashes as C
from crashlens.operators import performance as P
from crashlens.operators import releases as R

DAILY_PERF_COLUMNS = ("start_p50_1d", "start_p95_1d", "slow_pct_1d", "frozen_pct_1d", "net_err_pct_1d")
TREND_METRICS = (
    "crash_events_1d", "affected_installs_1d", "sessions_1d", "start_p50_1d", "start_p95_1d",
    "slow_pct_1d", "frozen_pct_1d", "net_err_pct_1d", "crash_rate",
)
CHANGE_METRICS = ("crash_rate", "start_p50_1d", "start_p95_1d", "slow_pct_1d", "frozen_pct_1d", "net_err_pct_1d")
# Sparkline characters for levels 1 to 8.
SPARK_CHARS = "▁▂▃▄▅▆▇█"


def daily_metrics(sessions: DataFrame, crashes: DataFrame, perf: DataFrame, newest: DataFrame, as_of: datetime) -> DataFrame:
    """Yesterday's crash and session counts and performance on the latest and previous performance day."""
    k = ["platform", "version"]
    cr = C.daily_crashes(crashes, newest, as_of, 1).drop("day")
    ss = R.daily_sessions(sessions, newest, as_of, 1).drop("day")
    pday = P.latest_perf_day(perf, newest, as_of).select(*k, "perf_day", F.date_sub("perf_day", 1).alias("perf_prev_day"))
    targets = pday.select(*k, F.col("perf_day").alias("day")).unionByName(pday.select(*k, F.col("perf_prev_day").alias("day")))
    perf_rows = P.daily_perf_for(perf, targets)
    cur = perf_rows.withColumnRenamed("day", "perf_day")
    prev = perf_rows.select(
        *k, F.col("day").alias("perf_prev_day"), *[F.col(c).alias(f"prev_{c}") for c in DAILY_PERF_COLUMNS]
    )
    out = (
        newest.select(*k)
        .join(cr, k, "left")
        .join(ss, k, "left")
        .join(pday, k, "left")
        .join(cur, [*k, "perf_day"], "left")
        .join(prev, [*k, "perf_prev_day"], "left")
    )
    return out.select(
        *k,
        "crash_events_1d",
        "affected_installs_1d",
        "sessions_1d",
        percent_half_up(F.col("crash_events_1d"), F.col("sessions_1d"), 2).alias("crash_rate_1d"),
        "perf_day",
        "perf_prev_day",
        *DAILY_PERF_COLUMNS,
        *[f"prev_{c}" for c in DAILY_PERF_COLUMNS],
    )


def history_rows(metrics: DataFrame, run_day: date) -> DataFrame:
    """Daily metrics as rows of the flat history for one run day (previous-day values not stored)."""
    return metrics.select(
        F.lit(run_day).alias("day"),
        "platform",
        "version",
        F.col("crash_events_1d").cast("long"),
        F.col("affected_installs_1d").cast("long"),
        F.col("sessions_1d").cast("long"),
        *[F.col(c).cast("double") for c in DAILY_PERF_COLUMNS],
        "perf_day",
        "perf_prev_day",
    )


def _history_values(history: DataFrame, metrics) -> DataFrame:
    """Unpivot history to (day, platform, version, metric, value) with exact decimal values."""
    rate = F.when(
        F.col("sessions_1d").isNotNull() & (F.col("sessions_1d") != 0) & F.col("crash_events_1d").isNotNull(),
        # These precisions give the quotient 15 decimals; wider ones would leave it only 6.
        F.col("crash_events_1d").cast("decimal(12,0)") * F.lit(100).cast("decimal(3,0)") / F.col("sessions_1d").cast("decimal(14,0)"),
    )
    value_of = {m: F.col(m).cast("decimal(32,15)") for m in TREND_METRICS if m != "crash_rate"}
    value_of["crash_rate"] = rate.cast("decimal(32,15)")
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), value_of[m].alias("value")) for m in metrics])
    return history.select("day", "platform", "version", F.inline(entries))


def period_over_period(history: DataFrame, run_day: date) -> DataFrame:
    """Value on ``run_day``, and its change from run day - 1 and run day - 7, per release and metric."""
    vals = _history_values(history, CHANGE_METRICS)
    k = ["platform", "version", "metric"]
    cur = vals.where(F.col("day") == F.lit(run_day)).select(*k, "value")
    d1 = vals.where(F.col("day") == F.lit(run_day - timedelta(days=1))).select(*k, F.col("value").alias("v1"))
    d7 = vals.where(F.col("day") == F.lit(run_day - timedelta(days=7))).select(*k, F.col("value").alias("v7"))
    j = cur.join(d1, k, "left").join(d7, k, "left")
    def r2(c):
        # The first rounding takes away what two cut quotients leave in the last decimal.
        return F.round(F.round(c, 14), 2).cast("double")

    return j.select(
        *k,
        r2(F.col("value")).alias("value"),
        r2(F.col("value") - F.col("v1")).alias("dod"),
        r2(F.col("value") - F.col("v7")).alias("wow"),
    )


def metric_trend(history: DataFrame, run_day: date, n: int = config.TREND_DAYS) -> DataFrame:
    """Each release's values of each metric over the last ``n`` stored run days, oldest first."""
    from crashlens.sources.history import keep_last_days

    framed = keep_last_days(history.where(F.col("day") <= F.lit(run_day)), n)
    vals = _history_values(framed, TREND_METRICS).where(F.col("value").isNotNull())
    vals = vals.withColumn("value", F.when(F.col("metric") == "crash_rate", F.round("value", 2)).otherwise(F.col("value")))
    grouped = vals.groupBy("platform", "version", "metric").agg(
        F.array_sort(F.collect_list(F.struct("day", F.col("value").cast("double").alias("value")))).alias("pts")
    )
    return grouped.select(
        "platform",
        "version",
        "metric",
        F.transform("pts", lambda p: p["day"]).alias("days"),
        F.transform("pts", lambda p: p["value"]).alias("values"),
    )


def trend_levels(trend: DataFrame) -> DataFrame:
    """Eight-level sparkline of each trend; a flat series is level 4 throughout."""
    lo = F.array_min("values")
    hi = F.array_max("values")
    levels = F.transform(
        "values",
        lambda v: F.when(hi == lo, F.lit(4)).otherwise((F.floor((v - lo) / (hi - lo) * F.lit(7)) + F.lit(1)).cast("int")),
    )
    with_levels = trend.select("platform", "version", "metric", levels.alias("levels"))
    chars = F.transform("levels", lambda lv: F.substring(F.lit(SPARK_CHARS), lv, 1))
    return with_levels.select("platform", "version", "metric", "levels", F.array_join(chars, "").alias("sparkline"))


def daily_metrics_runs(sessions: DataFrame, crashes: DataFrame, perf: DataFrame, run_days: DataFrame) -> DataFrame:
    """History rows of many daily runs at midnight UTC, in one pass over each table.

    A run on day ``d`` looks at the UTC day ``d - 1`` for sessions and crashes,
    so each event belongs to exactly one run (its date plus one).  Each run's
    newest releases come from that day's candidates; the latest performance
    day before the run is an as-of lookup done with a running maximum over the
    per-release list of performance dates, never by pairing runs and dates.
    """
    from pyspark.sql import Window

    from crashlens.functions.ordering import top_per_group
    from crashlens.functions.timewin import utc_date
    from crashlens.functions.versions import newest_first

    first, last = run_days.agg(F.min("run_day"), F.max("run_day")).first()
    recent = F.col("event_timestamp") >= ts_lit(day_start((first or date.max) - timedelta(days=config.RECENT_DAYS)))
    if first is not None:
        ts = F.col("event_timestamp")
        since, until = ts >= ts_lit(day_start(first - timedelta(days=1))), ts < ts_lit(day_start(last))
        sessions, crashes, perf = sessions.where(since & until), crashes.where(since & until), perf.where(until)
    runs = F.broadcast(run_days.select("run_day").distinct())
    s = sessions.select(
        "platform", F.col("application.display_version").alias("version"), "session_id", "instance_id",
        F.date_add(utc_date(F.col("event_timestamp")), 1).alias("run_day"),
    ).where(F.col("version").isNotNull()).join(runs, "run_day", "left_semi")
    cand = (
        s.groupBy("run_day", "platform", "version")
        .agg(F.count_distinct("session_id").alias("sessions_1d"))
        .where(F.col("sessions_1d") >= config.MIN_SESSIONS)
    )
    newest = top_per_group(cand, ["run_day", "platform"], newest_first("version"), config.NEWEST_RELEASES, "position")
    keys = ["run_day", "platform", "version"]
    rel = F.broadcast(newest.select(*keys))

    cr = (
        crashes.where(F.col("is_fatal"))
        .select(
            "platform", F.col("application.display_version").alias("version"), "event_id", "installation_uuid",
            F.date_add(utc_date(F.col("event_timestamp")), 1).alias("run_day"),
        )
        .join(rel, keys, "left_semi")
        .groupBy(*keys)
        .agg(
            F.count_distinct("event_id").alias("crash_events_1d"),
            F.count_distinct("installation_uuid").alias("affected_installs_1d"),
        )
    )

    versions = F.broadcast(newest.select("platform", "version").distinct())
    perf_days = (
        perf.where(recent)
        .select("platform", F.col("app_display_version").alias("version"), utc_date(F.col("event_timestamp")).alias("t"))
        .join(versions, ["platform", "version"], "left_semi")
        .distinct()
        .withColumn("kind", F.lit(1))
    )
    asks = newest.select("platform", "version", F.col("run_day").alias("t"), F.lit(0).alias("kind"))
    # At equal dates the run sorts first, so only strictly earlier performance dates precede it.
    earlier = Window.partitionBy("platform", "version").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, -1)
    looked = (
        asks.unionByName(perf_days)
        .withColumn("last_day", F.max(F.when(F.col("kind") == 1, F.col("t"))).over(earlier))
        .where(F.col("kind") == 0)
        .select("platform", "version", F.col("t").alias("run_day"), "last_day")
    )
    # Older performance data is read only for releases that have none in the runs' days and shortly before.
    silent = F.broadcast(looked.where("last_day is null").select("platform", "version").distinct())
    base = (
        perf.where(~recent)
        .select("platform", F.col("app_display_version").alias("version"), "event_timestamp")
        .join(silent, ["platform", "version"], "left_semi")
        .groupBy("platform", "version")
        .agg(utc_date(F.max("event_timestamp")).alias("older_day"))
    )
    pday = looked.join(base, ["platform", "version"], "left").select(
        *keys,
        F.coalesce("last_day", "older_day", F.date_sub("run_day", 1)).alias("perf_day"),
    ).withColumn("perf_prev_day", F.date_sub("perf_day", 1))
    targets = pday.select("platform", "version", F.col("perf_day").alias("day")).distinct()
    figures = P.daily_perf_for(perf, targets).withColumnRenamed("day", "perf_day")

    out = (
        newest.select(*keys, "sessions_1d")
        .join(cr, keys, "left")
        .join(pday, keys, "left")
        .join(figures, ["platform", "version", "perf_day"], "left")
    )
    return out.select(
        F.col("run_day").alias("day"),
        "platform",
        "version",
        F.coalesce("crash_events_1d", F.lit(0)).cast("long").alias("crash_events_1d"),
        F.coalesce("affected_installs_1d", F.lit(0)).cast("long").alias("affected_installs_1d"),
        F.col("sessions_1d").cast("long").alias("sessions_1d"),
        *[F.col(c).cast("double") for c in DAILY_PERF_COLUMNS],
        "perf_day",
        "perf_prev_day",
    )
