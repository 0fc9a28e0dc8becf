"""Start-up, trace, screen-rendering and network metrics from performance events.

Percentiles come from one mergeable sketch per group
(``percentile_approx``), whose rank error is 1/10000 of the group size; on
small groups it returns the exact nearest-rank value.  Frame ratios are
averaged as decimals so that rounded rates are exact.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens import config
from crashlens.functions.numeric import (
    as_ratio_decimal,
    mean_percent_half_up,
    ms_half_up,
    percent_half_up,
    seconds_1dp_half_up,
)
from crashlens.functions.ordering import top_per_group
from crashlens.functions.timewin import before, day_start, rolling, ts_lit, utc_date, utc_date_of
from crashlens.functions.versions import version_key
from crashlens.operators.freshness import latest_times
from crashlens.operators.quantiles import exact_percentiles
from crashlens.operators.releases import NEWEST_VERSIONS_SQL, for_releases
from crashlens.session import stage_small

TRACE = "DURATION_TRACE"
SCREEN = "SCREEN_TRACE"
REQUEST = "NETWORK_REQUEST"


def _pct(col: str, p):
    return F.percentile_approx(col, p, config.PERCENTILE_ACCURACY)


def select_perf_events(perf: DataFrame, domain: str = config.FIRST_PARTY_DOMAIN) -> DataFrame:
    """Rows each metric family uses, with normalised names, over the whole table.

    Traces drop the foreground and background state traces; screens lose every
    ``_st_`` from their name; requests are kept when their name contains the
    first-party domain (case-sensitive, so subdomains count).
    """
    name = F.col("event_name")
    etype = F.col("event_type")
    kind = (
        F.when((etype == TRACE) & ~name.isin(*config.BACKGROUND_TRACES), F.lit("trace"))
        .when(etype == SCREEN, F.lit("screen"))
        .when((etype == REQUEST) & name.contains(domain), F.lit("request"))
    )
    return (
        perf.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select(
            "kind",
            "platform",
            F.col("app_display_version").alias("version"),
            F.when(F.col("kind") == "screen", F.replace(name, F.lit(config.SCREEN_PREFIX), F.lit(""))).otherwise(name).alias("name"),
            "event_timestamp",
            F.when(F.col("kind") == "request", F.col("network_info.response_completed_time_us"))
            .otherwise(F.col("trace_info.duration_us"))
            .alias("duration_us"),
            F.col("trace_info.screen_info.slow_frame_ratio").alias("slow_frame_ratio"),
            F.col("trace_info.screen_info.frozen_frame_ratio").alias("frozen_frame_ratio"),
            F.col("network_info.response_code").alias("response_code"),
        )
    )


def perf_event_selection(
    perf: DataFrame, as_of: datetime, days: float = config.PERF_DAYS, domain: str = config.FIRST_PARTY_DOMAIN
) -> DataFrame:
    """Selected performance rows of one window, repeats included."""
    return select_perf_events(perf.where(rolling(F.col("event_timestamp"), as_of, days)), domain)


def window_rows(perf: DataFrame, releases: DataFrame, as_of: datetime, days: float, domain: str = config.FIRST_PARTY_DOMAIN) -> DataFrame:
    """Selected rows of every metric family in the window, narrowed to the listed releases."""
    return for_releases(select_perf_events(perf.where(rolling(F.col("event_timestamp"), as_of, days)), domain), releases)


def _window_kind(perf: DataFrame, releases: DataFrame, as_of: datetime, days: float, kind: str, domain: str) -> DataFrame:
    return window_rows(perf, releases, as_of, days, domain).where(F.col("kind") == kind)


def name_aggregates(rows: DataFrame, keys: tuple[str, ...] = ("platform", "version"), exact: bool = False) -> DataFrame:
    """Per release, metric family and name: every figure the trace, screen and endpoint lists need.

    One aggregate serves all three lists, so a report that needs all of them
    shuffles the window's rows once.  Each row belongs to one family, so the
    families never mix inside a group; figures a family does not use are NULL
    or zero there.  With ``exact`` the percentiles are exact on groups of any
    size, for one more shuffle of the distinct values.
    """
    names = [*keys, "kind", "name"]
    figures = rows.groupBy(*names).agg(
        F.count(F.lit(1)).alias("n"),
        _pct("duration_us", F.array(F.lit(0.5), F.lit(0.95))).alias("q"),
        F.avg(as_ratio_decimal(F.col("slow_frame_ratio"))).alias("slow_mean"),
        F.avg(as_ratio_decimal(F.col("frozen_frame_ratio"))).alias("frozen_mean"),
        F.count_if(F.col("response_code") >= 400).alias("errors"),
    )
    if not exact:
        return figures
    return figures.drop("q").join(exact_percentiles(rows, names, "duration_us").drop("n"), names, "left")


def perf_regressions(perf: DataFrame, as_of: datetime, domain: str = config.FIRST_PARTY_DOMAIN) -> DataFrame:
    """Exact percentiles of every trace, screen and endpoint in every release, and how P95 changed since the release before.

    Traces and requests are measured by duration in microseconds, screens by their share of slow
    frames.  The release before is the next lower one in natural order that has the same name.
    """
    keys = ["platform", "kind", "name", "version"]
    measure = F.when(F.col("kind") == "screen", F.col("slow_frame_ratio")).otherwise(F.col("duration_us"))
    rows = select_perf_events(perf.where(before(F.col("event_timestamp"), as_of)), domain).select(*keys, measure.alias("measure"))
    per = exact_percentiles(rows.where(F.col("version").isNotNull() & ~F.isnan("measure")), keys, "measure")
    below = Window.partitionBy(*keys[:3]).orderBy(version_key("version"), "version")
    p95 = F.col("q")[1]
    return per.select(
        *keys, "n", F.col("q")[0].alias("p50"), p95.alias("p95"), F.lag("version").over(below).alias("base_version"), (p95 - F.lag(p95).over(below)).alias("change")
    )


def trace_latency(
    perf: DataFrame,
    releases: DataFrame,
    as_of: datetime,
    days: float = config.PERF_DAYS,
    k: int | None = config.TOP_TRACES,
    keys: tuple[str, ...] = ("platform", "version"),
    exact: bool = False,
) -> DataFrame:
    """Median and 95th percentile duration of each release's busiest traces, in whole ms."""
    rows = _window_kind(perf, releases, as_of, days, "trace", config.FIRST_PARTY_DOMAIN)
    return trace_stats(rows, k, keys, exact)


def _of_family(rows: DataFrame, kind: str) -> DataFrame:
    """Rows of one family with every column :func:`name_aggregates` reads."""
    present = set(rows.columns)
    needed = {"kind": F.lit(kind), "slow_frame_ratio": F.lit(None).cast("double"),
              "frozen_frame_ratio": F.lit(None).cast("double"), "response_code": F.lit(None).cast("long")}
    missing = {c: v for c, v in needed.items() if c not in present}
    return rows.withColumns(missing) if missing else rows


def trace_stats(rows: DataFrame, k: int | None, keys: tuple[str, ...] = ("platform", "version"), exact: bool = False) -> DataFrame:
    return traces_from(name_aggregates(_of_family(rows, "trace"), keys, exact), k, keys)


def traces_from(aggregates: DataFrame, k: int | None, keys: tuple[str, ...] = ("platform", "version")) -> DataFrame:
    """The trace list from :func:`name_aggregates`: top ``k`` traces by count."""
    out = aggregates.where(F.col("kind") == "trace").select(
        *keys, F.col("name").alias("trace"), "n", ms_half_up(F.col("q")[0]).alias("p50_ms"), ms_half_up(F.col("q")[1]).alias("p95_ms")
    )
    return top_per_group(out, list(keys), [F.desc("n"), F.asc("trace")], k).select(
        *keys, "trace", "n", "p50_ms", "p95_ms", "rank"
    )


def screen_rendering(
    perf: DataFrame,
    releases: DataFrame,
    as_of: datetime,
    days: float = config.PERF_DAYS,
    min_n: int = config.MIN_SCREEN_SAMPLES,
    k: int | None = config.TOP_SCREENS,
    keys: tuple[str, ...] = ("platform", "version"),
    exact: bool = False,
) -> DataFrame:
    """Slow and frozen frame rates and median dwell of each release's slowest screens."""
    rows = _window_kind(perf, releases, as_of, days, "screen", config.FIRST_PARTY_DOMAIN)
    return screen_stats(rows, min_n, k, keys, exact)


def screen_stats(
    rows: DataFrame, min_n: int, k: int | None, keys: tuple[str, ...] = ("platform", "version"), exact: bool = False
) -> DataFrame:
    return screens_from(name_aggregates(_of_family(rows, "screen"), keys, exact), min_n, k, keys)


def screens_from(
    aggregates: DataFrame, min_n: int, k: int | None, keys: tuple[str, ...] = ("platform", "version")
) -> DataFrame:
    """The screen list from :func:`name_aggregates`: at least ``min_n`` samples, top ``k`` by slow rate."""
    out = aggregates.where((F.col("kind") == "screen") & (F.col("n") >= min_n)).select(
        *keys,
        F.col("name").alias("screen"),
        F.col("n").alias("samples"),
        mean_percent_half_up(F.col("slow_mean"), 1).alias("slow_pct"),
        mean_percent_half_up(F.col("frozen_mean"), 2).alias("frozen_pct"),
        seconds_1dp_half_up(F.col("q")[0]).alias("p50_dwell_s"),
    )
    return top_per_group(out, list(keys), [F.desc_nulls_last("slow_pct"), F.asc("screen")], k).select(
        *keys, "screen", "samples", "slow_pct", "frozen_pct", "p50_dwell_s", "rank"
    )


def endpoint_latency(
    perf: DataFrame,
    releases: DataFrame,
    as_of: datetime,
    domain: str = config.FIRST_PARTY_DOMAIN,
    days: float = config.PERF_DAYS,
    min_n: int = config.MIN_ENDPOINT_REQUESTS,
    k: int | None = config.TOP_ENDPOINTS,
    keys: tuple[str, ...] = ("platform", "version"),
    exact: bool = False,
) -> DataFrame:
    """Latency and error rate of each release's slowest first-party endpoints."""
    rows = _window_kind(perf, releases, as_of, days, "request", domain)
    return endpoint_stats(rows, min_n, k, keys, exact)


def endpoint_stats(
    rows: DataFrame, min_n: int, k: int | None, keys: tuple[str, ...] = ("platform", "version"), exact: bool = False
) -> DataFrame:
    return endpoints_from(name_aggregates(_of_family(rows, "request"), keys, exact), min_n, k, keys)


def endpoints_from(
    aggregates: DataFrame, min_n: int, k: int | None, keys: tuple[str, ...] = ("platform", "version")
) -> DataFrame:
    """The endpoint list from :func:`name_aggregates`: at least ``min_n`` requests, top ``k`` by P95."""
    out = aggregates.where((F.col("kind") == "request") & (F.col("n") >= min_n)).select(
        *keys,
        F.col("name").alias("endpoint"),
        "n",
        ms_half_up(F.col("q")[0]).alias("p50_ms"),
        ms_half_up(F.col("q")[1]).alias("p95_ms"),
        F.col("errors").cast("long").alias("errors"),
        percent_half_up(F.col("errors"), F.col("n"), 2).alias("err_pct"),
    )
    return top_per_group(out, list(keys), [F.desc_nulls_last("p95_ms"), F.asc("endpoint")], k).select(
        *keys, "endpoint", "n", "p50_ms", "p95_ms", "errors", "err_pct", "rank"
    )


def network_error_rate(endpoints: DataFrame, releases: DataFrame, keys: tuple[str, ...] = ("platform", "version")) -> DataFrame:
    """Error rate over the endpoints a release's endpoint list returns; NULL with no endpoint."""
    sums = endpoints.groupBy(*keys).agg(F.sum("errors").alias("e"), F.sum("n").alias("t"))
    return (
        releases.select(*keys)
        .join(sums, list(keys), "left")
        .select(*keys, percent_half_up(F.col("e"), F.col("t"), 2).alias("net_err_pct"))
    )


def worst_screen(screens: DataFrame, keys: tuple[str, ...] = ("platform", "version")) -> DataFrame:
    """Each release's first-ranked screen, with that same screen's frozen rate."""
    return screens.where(F.col("rank") == 1).select(*keys, "screen", "slow_pct", "frozen_pct")


def start_percentiles(traces: DataFrame, keys: tuple[str, ...] = ("platform", "version")) -> DataFrame:
    """The ``_app_start`` row of a trace list, if it made the list."""
    return traces.where(F.col("trace") == config.START_TRACE).select(
        *keys, F.col("p50_ms").alias("start_p50_ms"), F.col("p95_ms").alias("start_p95_ms")
    )


def latest_perf_day(perf: DataFrame, releases: DataFrame, as_of: datetime) -> DataFrame:
    """Each release's latest UTC date with any performance row before ``as_of``.

    With no row, or a date after the run day, the day before the run day is used.
    """
    today = utc_date_of(as_of)
    rows = perf.select("platform", F.col("app_display_version").alias("version"), "event_timestamp")
    latest = latest_times(rows, releases.select("platform", "version"), as_of).select("platform", "version", utc_date(F.col("latest")).alias("last_day"))
    offset = F.datediff(F.lit(today), F.col("last_day"))
    usable = F.col("last_day").isNotNull() & (offset >= 0)
    return (
        releases.select("platform", "version")
        .join(latest, ["platform", "version"], "left")
        .select(
            "platform",
            "version",
            F.when(usable, F.col("last_day")).otherwise(F.date_sub(F.lit(today), 1)).alias("perf_day"),
            F.when(usable, offset).otherwise(F.lit(1)).cast("long").alias("offset"),
        )
    )


def daily_perf_for(perf: DataFrame, targets: DataFrame, domain: str = config.FIRST_PARTY_DOMAIN) -> DataFrame:
    """Start-up, frame and error figures of each (platform, version, day) target.

    ``targets`` is small (releases times days), so it is computed first: its
    first and last day bound the scan of the event table, which is then cut to
    those days and releases before one conditional aggregate.  Each figure is
    NULL when it has no input rows.
    """
    wanted = stage_small(targets.select("platform", "version", "day").distinct(), "perf_targets")
    first, last = wanted.agg(F.min("day"), F.max("day")).first()
    if first is not None:
        ts = F.col("event_timestamp")
        perf = perf.where((ts >= ts_lit(day_start(first))) & (ts < ts_lit(day_start(last) + timedelta(days=1))))
    keyed = perf.select(
        "platform",
        F.col("app_display_version").alias("version"),
        utc_date(F.col("event_timestamp")).alias("day"),
        "event_type",
        "event_name",
        "trace_info",
        "network_info",
    )
    rows = keyed.join(F.broadcast(wanted), ["platform", "version", "day"], "left_semi")
    return daily_perf_stats(rows, ["platform", "version", "day"], domain).join(wanted, ["platform", "version", "day"], "right")


def daily_perf_stats(rows: DataFrame, keys: list[str], domain: str = config.FIRST_PARTY_DOMAIN) -> DataFrame:
    """One conditional aggregate of the daily performance figures per key."""
    is_start = (F.col("event_type") == TRACE) & (F.col("event_name") == config.START_TRACE)
    is_screen = F.col("event_type") == SCREEN
    is_req = (F.col("event_type") == REQUEST) & F.col("event_name").contains(domain)
    agg = rows.groupBy(*keys).agg(
        _pct(F.when(is_start, F.col("trace_info.duration_us")), F.array(F.lit(0.5), F.lit(0.95))).alias("q"),
        F.avg(F.when(is_screen, as_ratio_decimal(F.col("trace_info.screen_info.slow_frame_ratio")))).alias("slow"),
        F.avg(F.when(is_screen, as_ratio_decimal(F.col("trace_info.screen_info.frozen_frame_ratio")))).alias("frozen"),
        F.count_if(is_req & (F.col("network_info.response_code") >= 400)).alias("req_err"),
        F.count_if(is_req).alias("req_n"),
    )
    return agg.select(
        *keys,
        ms_half_up(F.col("q")[0]).alias("start_p50_1d"),
        ms_half_up(F.col("q")[1]).alias("start_p95_1d"),
        mean_percent_half_up(F.col("slow"), 1).alias("slow_pct_1d"),
        mean_percent_half_up(F.col("frozen"), 2).alias("frozen_pct_1d"),
        percent_half_up(F.col("req_err"), F.col("req_n"), 2).alias("net_err_pct_1d"),
    )


def daily_perf(perf: DataFrame, releases: DataFrame, days: DataFrame | date, domain: str = config.FIRST_PARTY_DOMAIN) -> DataFrame:
    """Daily performance of each listed release on its own day (or on one fixed day)."""
    if isinstance(days, DataFrame):
        targets = releases.select("platform", "version").join(days.select("platform", "version", "day"), ["platform", "version"])
    else:
        targets = releases.select("platform", "version", F.lit(days).alias("day"))
    return daily_perf_for(perf, targets, domain).select(
        "platform", "version", "day", "start_p50_1d", "start_p95_1d", "slow_pct_1d", "frozen_pct_1d", "net_err_pct_1d"
    )


# Plain SQL (DuckDB) at the default run instant, 2026-06-01 00:00 UTC, over
# tables registered as views under their names; tests compare with it.
LATEST_PERF_DAY_SQL = f"""
WITH last AS (
  SELECT n.platform, n.version,
         max(CAST(timezone('UTC', p.event_timestamp) AS DATE)) AS last_day
  FROM ({NEWEST_VERSIONS_SQL}) n
  LEFT JOIN perf_events p
    ON p.platform = n.platform AND p.app_display_version = n.version
   AND p.event_timestamp < TIMESTAMPTZ '2026-06-01 00:00:00+00'
  GROUP BY 1, 2)
SELECT platform, version,
       CASE WHEN last_day IS NULL OR last_day > DATE '2026-06-01' THEN DATE '2026-05-31' ELSE last_day END AS perf_day,
       CASE WHEN last_day IS NULL OR last_day > DATE '2026-06-01' THEN 1
            ELSE date_diff('day', last_day, DATE '2026-06-01') END AS "offset"
FROM last
"""
