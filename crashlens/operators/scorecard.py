"""The release scorecard and everything graded or compared from it.

Metrics are never summed across releases.  Grades compare the unrounded
scorecard value with strict thresholds; comparisons are newest release
against second newest.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import config
from crashlens.functions.numeric import exact_delta
from crashlens.operators import crashes as C
from crashlens.operators import freshness as FR
from crashlens.operators import performance as P
from crashlens.operators import releases as R
from crashlens.session import stage_small

# Metrics compared between releases, in report order: (name, unit, direction).
COMPARED_METRICS = (
    ("issue_events", "n", "lower_better"),
    ("crash_rate", "pp", "lower_better"),
    ("affected_installs", "n", "lower_better"),
    ("start_p50_ms", "ms", "lower_better"),
    ("start_p95_ms", "ms", "lower_better"),
    ("slow_pct", "pp", "lower_better"),
    ("frozen_pct", "pp", "lower_better"),
    ("net_err_pct", "pp", "lower_better"),
    ("sessions", "n", "neutral"),
)
GRADED_METRICS = tuple(t.metric for t in config.THRESHOLDS)


def scorecard_parts(
    sessions: DataFrame, crashes: DataFrame, perf: DataFrame, as_of: datetime, freshness: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Every per-release table the scorecard joins, keyed by name."""
    rel = R.releases_at(sessions, as_of)
    report = rel["report"]
    perf_names = stage_small(P.name_aggregates(P.window_rows(perf, report, as_of, config.PERF_DAYS)), "perf_names")
    traces = P.traces_from(perf_names, config.TOP_TRACES)
    screens = P.screens_from(perf_names, config.MIN_SCREEN_SAMPLES, config.TOP_SCREENS)
    endpoints = P.endpoints_from(perf_names, config.MIN_ENDPOINT_REQUESTS, config.TOP_ENDPOINTS)
    fresh = freshness if freshness is not None else FR.source_freshness(sessions, crashes, perf, as_of)
    issues = C.crash_issues(crashes, report, as_of)
    return {
        **rel,
        "traces": traces,
        "screens": screens,
        "endpoints": endpoints,
        "freshness": fresh,
        "issues": issues,
        "crash_rate": C.crash_rate(crashes, sessions, report, as_of),
        "worst_screen": P.worst_screen(screens),
        "net_err": P.network_error_rate(endpoints, report),
        "perf_state": FR.perf_data_state(report, traces, screens, endpoints, fresh),
        "crash_state": FR.crash_state(fresh),
    }


def release_scorecard(parts: dict[str, DataFrame]) -> DataFrame:
    """One row of crash, adoption and performance figures per reported release."""
    k = ["platform", "version"]
    issue_tot = parts["issues"].groupBy(*k).agg(
        F.count(F.lit(1)).alias("issues"), F.sum("n").cast("long").alias("issue_events")
    )
    rate = parts["crash_rate"].select(
        *k, "crash_events", F.col("sessions").alias("crash_sessions"), "affected_installs", "crash_rate"
    )
    out = (
        parts["report"]
        .join(parts["candidates"].select(*k, "sessions", "devices"), k, "left")
        .join(issue_tot, k, "left")
        .join(rate, k, "left")
        .join(P.start_percentiles(parts["traces"]), k, "left")
        .join(parts["worst_screen"].select(*k, F.col("screen").alias("worst_screen"), "slow_pct", "frozen_pct"), k, "left")
        .join(parts["net_err"], k, "left")
        .join(parts["perf_state"].withColumnRenamed("state", "perf_state"), k, "left")
        .join(parts["crash_state"].select("platform", F.col("state").alias("crash_state")), "platform", "left")
    )
    return out.select(
        "platform",
        "version",
        "position",
        "role",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("devices", F.lit(0)).cast("long").alias("devices"),
        F.coalesce("issues", F.lit(0)).cast("long").alias("issues"),
        F.coalesce("issue_events", F.lit(0)).cast("long").alias("issue_events"),
        "crash_events",
        "crash_sessions",
        "affected_installs",
        "crash_rate",
        "start_p50_ms",
        "start_p95_ms",
        "worst_screen",
        "slow_pct",
        "frozen_pct",
        "net_err_pct",
        "perf_state",
        "crash_state",
        (F.coalesce("sessions", F.lit(0)) < config.SMALL_SAMPLE_SESSIONS).alias("small_sample"),
    )


def traffic_light(scorecard: DataFrame, thresholds=config.THRESHOLDS) -> DataFrame:
    """Red, yellow or green per release and graded metric; NULL values are not graded."""
    entries = F.array(
        *[
            F.struct(
                F.lit(t.metric).alias("metric"),
                F.col(t.metric).cast("double").alias("value"),
                F.lit(float(t.red)).alias("red"),
                F.lit(float(t.yellow)).alias("yellow"),
            )
            for t in thresholds
        ]
    )
    long = scorecard.select("platform", "version", F.inline(entries))
    grade = (
        F.when(F.col("value").isNull(), F.lit(None).cast("string"))
        .when(F.col("value") > F.col("red"), F.lit("red"))
        .when(F.col("value") > F.col("yellow"), F.lit("yellow"))
        .otherwise(F.lit("green"))
    )
    return long.select("platform", "version", "metric", "value", grade.alias("grade"))


def _unpivot(scorecard: DataFrame, extra: list[str]) -> DataFrame:
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("metric_order"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                     F.lit(u).alias("unit"), F.lit(d).alias("direction"))
            for i, (m, u, d) in enumerate(COMPARED_METRICS)
        ]
    )
    return scorecard.select("platform", "version", *extra, F.inline(entries))


def release_comparison(scorecard: DataFrame, newest: DataFrame) -> DataFrame:
    """Newest minus second-newest release, metric by metric."""
    long = _unpivot(scorecard, ["worst_screen"])
    pos = newest.select("platform", "version", "position")
    cur = long.join(pos.where(F.col("position") == 1), ["platform", "version"]).select(
        "platform", "metric_order", "metric", "unit", "direction",
        F.col("value").alias("current"), F.col("worst_screen").alias("cur_screen"),
    )
    base = long.join(pos.where(F.col("position") == 2), ["platform", "version"]).select(
        "platform", "metric", F.col("value").alias("base"), F.col("worst_screen").alias("base_screen")
    )
    j = cur.join(base, ["platform", "metric"])
    delta = exact_delta(F.col("current"), F.col("base"))
    verdict = (
        F.when(delta.isNull(), F.lit(None).cast("string"))
        .when(F.col("direction") == "neutral", F.lit(None).cast("string"))
        .when(delta == 0, F.lit("flat"))
        .when(delta < 0, F.lit("better"))
        .otherwise(F.lit("worse"))
    )
    return j.select(
        "platform",
        "metric",
        "current",
        "base",
        delta.alias("delta"),
        "unit",
        verdict.alias("verdict"),
        (~F.col("cur_screen").eqNullSafe(F.col("base_screen"))).alias("screen_changed"),
        "metric_order",
    )


def release_verdict(comparison: DataFrame, newest: DataFrame) -> DataFrame:
    """Metrics that got worse or better in the newest release, in report order."""
    platforms = newest.groupBy("platform").agg(F.count(F.lit(1)).alias("releases"))

    def names(verdict: str):
        picked = F.collect_list(F.when(F.col("verdict") == verdict, F.struct("metric_order", "metric")))
        return F.transform(F.array_sort(picked), lambda x: x["metric"])

    per = comparison.where(F.col("unit").isNotNull()).groupBy("platform").agg(
        names("worse").alias("worse"),
        names("better").alias("better"),
        F.count_if(F.col("delta").isNotNull()).alias("deltas"),
    )
    j = platforms.join(per, "platform", "left")
    empty = F.array().cast("array<string>")
    state = (
        F.when(F.col("releases") < 2, F.lit("no_previous"))
        .when(F.coalesce(F.col("deltas"), F.lit(0)) == 0, F.lit("nothing_to_compare"))
        .otherwise(F.lit("compared"))
    )
    return j.select(
        "platform",
        state.alias("state"),
        F.coalesce("worse", empty).alias("worse"),
        F.coalesce("better", empty).alias("better"),
    )


def scorecard_matrix(scorecard: DataFrame, comparison: DataFrame) -> DataFrame:
    """Metrics as rows, up to four releases as columns, plus the newest delta."""
    long = _unpivot(scorecard, ["position"])
    cols = []
    for i in range(1, config.MAX_RELEASES + 1):
        at = F.col("position") == i
        cols += [F.max(F.when(at, F.col("version"))).alias(f"version{i}"), F.max(F.when(at, F.col("value"))).alias(f"v{i}")]
    wide = long.groupBy("platform", "metric_order", "metric").agg(*cols)
    return (
        wide.join(comparison.select("platform", "metric", "delta"), ["platform", "metric"], "left")
        .orderBy("platform", "metric_order")
        .select("platform", "metric", *[c for i in range(1, 5) for c in (f"version{i}", f"v{i}")], "delta")
    )


def alert_summary(
    lights: DataFrame, report: DataFrame, new_issue_rows: DataFrame, snapshot_fixes: DataFrame, freshness: DataFrame
) -> DataFrame:
    """Findings of one run and the run's level: ``alert`` if any finding is red.

    Only each platform's newest release is graded; missing metrics are noted,
    not graded.
    """
    newest = report.where(F.col("position") == 1).select("platform", "version")
    graded = lights.join(newest, ["platform", "version"])
    metric_findings = graded.select(
        "platform",
        F.when(F.col("grade").isNull(), F.concat(F.lit("missing_"), F.col("metric"))).otherwise(F.col("metric")).alias("item"),
        F.when(F.col("grade").isNull(), F.lit("note")).otherwise(F.col("grade")).alias("severity"),
    ).where(F.col("severity") != "green")
    new_findings = new_issue_rows.select("platform").distinct().select(
        "platform", F.lit("new_issues").alias("item"), F.lit("red").alias("severity")
    )
    pending = (
        snapshot_fixes.where(F.col("fix_status").isin("still_occurring", "fixed_unverified"))
        .select("platform")
        .distinct()
        .select("platform", F.lit("pending_fix").alias("item"), F.lit("red").alias("severity"))
    )
    stale = freshness.where((F.col("source") == "perf") & F.col("stale")).select(
        "platform", F.lit("stale_perf").alias("item"), F.lit("yellow").alias("severity")
    )
    findings = metric_findings.unionByName(new_findings).unionByName(pending).unionByName(stale)
    run = findings.agg(F.max((F.col("severity") == "red").cast("int")).alias("red")).select(
        F.lit("all").alias("platform"),
        F.lit("run").alias("item"),
        F.when(F.coalesce(F.col("red"), F.lit(0)) == 1, F.lit("alert")).otherwise(F.lit("ok")).alias("severity"),
    )
    return findings.unionByName(run)
