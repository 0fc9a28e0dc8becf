"""Latest times come from recent data alone where it has any, and are right where it has none."""

from datetime import datetime, timedelta, timezone

from crashlens.operators.freshness import latest_times, source_freshness
from crashlens.operators.performance import latest_perf_day
from crashlens.operators.weekly import perf_staleness
from crashlens.sources.schemas import APP_SESSIONS, CRASH_EVENTS, PERF_EVENTS

RUN = datetime(2026, 6, 1, tzinfo=timezone.utc)
UTC_AGO = lambda days: RUN - timedelta(days=days)


def rows(spark, schema, times):
    """Events of both platforms; a version is added where the schema has one at the top."""
    values = ({"platform": p, "event_timestamp": UTC_AGO(d), "app_display_version": v} for p, v, d in times)
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema) for v in values], schema)


def scans(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("FileScan parquet")


def test_old_data_is_read_only_for_silent_platforms(spark, tmp_path, capsys):
    wanted = spark.createDataFrame([("ios",), ("android",)], "platform string")
    rows(spark, PERF_EVENTS, [("ios", "1", 1), ("ios", "1", 90), ("android", "1", 3)]).write.parquet(f"{tmp_path}/busy")
    rows(spark, PERF_EVENTS, [("ios", "1", 1), ("android", "1", 200), ("android", "1", 220), ("android", "1", -3)]).write.parquet(f"{tmp_path}/silent")
    busy, silent = (latest_times(spark.read.parquet(f"{tmp_path}/{name}"), wanted, RUN) for name in ("busy", "silent"))
    assert scans(busy) == 1 and scans(silent) == 2
    utc = lambda df: {r.platform: r.latest.replace(tzinfo=timezone.utc) for r in df.collect()}
    assert utc(busy) == {"ios": UTC_AGO(1), "android": UTC_AGO(3)}
    assert utc(silent) == {"ios": UTC_AGO(1), "android": UTC_AGO(200)}
    busy.explain("formatted")
    assert "GreaterThanOrEqual(event_timestamp,2026-05-25" in capsys.readouterr().out


def test_a_platform_silent_for_months_keeps_its_true_date(spark):
    sessions = rows(spark, APP_SESSIONS, [("ios", None, 0.5), ("android", None, 150)])
    perf = rows(spark, PERF_EVENTS, [("ios", "1.0", 40), ("ios", "2.0", 2), ("ios", "2.0", -1)])
    crashes = rows(spark, CRASH_EVENTS, [("android", None, 8)])
    got = {(r.source, r.platform): (r.stale, r.stale_days) for r in source_freshness(sessions, crashes, perf, RUN).collect()}
    assert got == {
        ("sessions", "ios"): (False, None), ("sessions", "android"): (True, 150),
        ("perf", "ios"): (False, None), ("perf", "android"): (True, None),
        ("crashes", "ios"): (True, None), ("crashes", "android"): (True, 8),
    }
    releases = spark.createDataFrame([("ios", "1.0"), ("ios", "2.0"), ("ios", "3.0")], "platform string, version string")
    assert {r.version: r.offset for r in latest_perf_day(perf, releases, RUN).collect()} == {"1.0": 40, "2.0": 2, "3.0": 1}


def test_weekly_staleness_looks_behind_the_first_week(spark):
    perf = rows(spark, PERF_EVENTS, [("ios", "1", 100), ("android", "1", 15), ("ios", "1", 1)])
    got = {(r.run.replace(tzinfo=timezone.utc), r.platform): r.stale_days for r in perf_staleness(perf, [UTC_AGO(14), UTC_AGO(7), RUN]).collect()}
    assert got == {
        (UTC_AGO(14), "ios"): 86, (UTC_AGO(7), "ios"): 93, (RUN, "ios"): None,
        (UTC_AGO(14), "android"): None, (UTC_AGO(7), "android"): 8, (RUN, "android"): 15,
    }
