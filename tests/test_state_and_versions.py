"""Scan bounds, row numbers, merged events and releases of an issue, on rows made up for these tests."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.functions.ordering import FILE_COL, ROW_COL, global_position
from crashlens.operators import crashes, performance, releases, state, triage
from crashlens.sources.schemas import CRASH_EVENTS

RUN = datetime(2026, 6, 1, tzinfo=timezone.utc)


def test_daily_performance_reads_only_its_days(spark, sf001, capsys):
    perf = spark.read.parquet(f"{sf001}/perf_events.parquet")
    targets = spark.createDataFrame([("ios", "1.0", date(2026, 5, 20)), ("ios", "1.1", date(2026, 5, 22))], "platform string, version string, day date")
    performance.daily_perf_for(perf, targets).explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line and "event_timestamp" in line)
    assert "GreaterThanOrEqual(event_timestamp,2026-05-20" in pushed and "LessThan(event_timestamp,2026-05-23" in pushed


def test_positions_are_complete_on_many_rows(spark):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), 50).alias("payload"))
    got = global_position(rows, [F.asc("v")]).agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(got) == (400_000, 1, 400_000)


def _events(spark, rows):
    schema = (
        f"event_id string, issue_id string, event_time timestamp, threads string, blame_frame struct<symbol string, library string>, device struct<manufacturer string, model string>, "
        f"os_version string, process_state string, breadcrumbs string, custom_keys map<string, string>, {FILE_COL} string, {ROW_COL} long"
    )
    frame, device = ("f", "lib"), ("m", "phone")
    return spark.createDataFrame([(i, "a", at, "t", frame, device, "17", "fg", "x;y", keys, "file", n) for n, (i, at, keys) in enumerate(rows)], schema)


def test_merged_events_stay_whole_and_merge_again(spark):
    early, late = datetime(2026, 5, 1, tzinfo=timezone.utc), datetime(2026, 7, 1, tzinfo=timezone.utc)
    stored = _events(spark, [("e1", early, {"k": "1"}), ("e1", early, {"k": "2"}), (None, early, None)])
    incoming = _events(spark, [("e1", early, {"k": "9"}), (None, early, None), ("e2", late, {})])
    merged = state.issue_event_merge(stored, incoming)
    got = {r.event_id: r for r in merged.collect()}
    assert len(got) == 3 and got["e1"].custom_keys == {"k": "1"} and got["e1"].device.model == "phone"
    assert (got["e1"].changed, got[None].changed, got["e2"].origin) == (True, False, "added")
    again = merged.select(*[c for c in stored.columns if c in merged.columns], F.lit("store").alias(FILE_COL), F.monotonically_increasing_id().alias(ROW_COL))
    assert {r.origin for r in state.issue_event_merge(again, incoming).collect()} == {"stored"}

    tracked = spark.createDataFrame([("ios", "a", "title", 5)], "platform string, issue_id string, title string, events long")
    lead = triage.root_cause_leads(tracked, stored.unionByName(incoming), RUN).first()
    assert (lead.fetched, lead.device_model, lead.device_share) == (2, "phone", 100.0)


def test_roles_of_releases(spark):
    lists = [spark.createDataFrame(rows, "platform string, version string") for rows in ([("ios", "2"), ("ios", "1"), ("android", "5")], [("ios", "1"), ("ios", "0"), ("android", "5")])]
    got = {(r.platform, r.version): (r.role, r.extra_column) for r in releases.version_roles(*lists).collect()}
    assert got == {("ios", "2"): ("newest", False), ("ios", "1"): ("both", False), ("ios", "0"): ("dominant", True), ("android", "5"): (None, False)}


def test_the_lowest_release_introduced_an_issue(spark):
    def crash(event, version, day, fatal=True):
        values = {"event_id": event, "platform": "ios", "issue_id": "a", "is_fatal": fatal, "event_timestamp": datetime(2026, 5, day, tzinfo=timezone.utc), "application": (version, "1")}
        return tuple(values.get(f.name) for f in CRASH_EVENTS)

    rows = [crash("1", "1.10.0", 1), crash("1", "1.10.0", 1), crash("2", "1.9.0", 5), crash("3", None, 2), crash("4", "1.0.0", 2, None)]
    got = {r.version: (r.events, r.introduced) for r in crashes.issue_version_flow(spark.createDataFrame(rows, CRASH_EVENTS), RUN).collect()}
    assert got == {"1.10.0": (1, False), "1.9.0": (1, True), None: (1, False)}


def test_export_reads_back(spark, sf001, tmp_path):
    assert jobs.result_export(spark, sf001, state_root=str(tmp_path)).count() > 0
