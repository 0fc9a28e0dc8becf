"""Loading JSON lines, against Python's own JSON reader and on lines made up for these tests."""

import json
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException

from crashlens import jobs
from crashlens.plans.exports import load_exports, loaded_table
from crashlens.plans.store import RunStore
from crashlens.sources.raw_exports import read_lines
from crashlens.sources.schemas import RAW_EXPORTS

RUN = datetime(2026, 6, 1, tzinfo=timezone.utc)
GOOD = '{"event_timestamp":"2026-05-30T10:11:12.123456Z","application":{"display_version":"1.0"}}'


def refuse(name):
    raise ValueError(name)


def read_plainly(kind, line):
    """(time, version) of a line, or None."""
    try:
        record = json.loads(line, parse_constant=refuse)
        assert isinstance(record, dict)
        text = record.get("event_timestamp")
        assert isinstance(text, str) and re.fullmatch(r"[0-9-]{10}T[0-9:]{8}\.[0-9]{6}Z", text)
        time = datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=timezone.utc)
        assert datetime(2000, 1, 1, tzinfo=timezone.utc) <= time <= RUN + timedelta(days=1)
    except (AssertionError, ValueError):
        return None
    version = record.get("app_display_version") if kind == "perf" else (record.get("application") or {}).get("display_version")
    return time, version if isinstance(version, str) else None


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_every_line_gets_its_state(spark, tables, request, tmp_path):
    folder = request.getfixturevalue(tables)
    lines = spark.read.parquet(f"{folder}/raw_exports.parquet").collect()
    live = {r.platform for r in lines if r.kind == "sessions" and r.feed == "realtime"}
    expected, seen = {}, set()
    for r in sorted(lines, key=lambda r: r.line_id):
        fallback = r.kind == "sessions" and r.platform not in live
        if r.kind == "sessions" and r.feed != ("batch" if fallback else "realtime"):
            continue
        read = read_plainly(r.kind, r.line)
        key = (r.platform, r.kind, r.line)
        state = "quarantined" if read is None else "duplicate" if key in seen else "loaded"
        seen.add(key)
        expected[r.line_id] = (r.kind, r.platform, state, *(read or (None, None)), fallback)
    out = jobs.raw_export_load(spark, folder, state_root=str(tmp_path))
    got = {r.line_id: tuple(r)[1:4] + (r.event_timestamp and r.event_timestamp.replace(tzinfo=timezone.utc), r.version, r.fallback) for r in out.collect()}
    assert got == expected and len({v[2] for v in got.values()}) == 3

    store = RunStore(spark, str(tmp_path))
    for kind, read in (("sessions", "application"), ("crashes", "issue_id"), ("perf", "event_name")):
        table = loaded_table(store, kind)
        assert table.count() == sum(v[0] == kind and v[2] == "loaded" for v in got.values())
        assert table.where(f"{read} is null").count() < table.count() / 2
    held = store.read("quarantine", RUN.date(), None)
    assert held.count() == sum(v[2] == "quarantined" for v in got.values()) == held.where("reason is not null").count()


def test_lines_that_almost_pass(spark):
    at = lambda text: GOOD.replace("2026-05-30T10:11:12.123456Z", text)
    usable = [GOOD, f" \t{GOOD}\r\n", GOOD.replace("{", '{"a":[{}],"a":2,"é":"\\"",', 1), at("2000-01-01T00:00:00.000000Z"), at("2026-06-02T00:00:00.000000Z")]
    not_one_object = ["", " ", "null", "5", "[]", f"[{GOOD}]", GOOD[:-1], f"{GOOD} x", f"{GOOD}{GOOD}", f"{GOOD},{GOOD}", f"{GOOD}]", f"{GOOD}}}", f"{GOOD}],[{GOOD}", f'{GOOD},"b":1']
    not_one_object += [GOOD.replace("{", '{"a":%s,' % v, 1) for v in ("NaN", "-Infinity", "01", "+1", ".5", "'a'", "True", '"\t"', '"\\x"', "1 /* */")] + [GOOD.replace('"application"', "application")]
    no_time = [at("2026-02-30T00:00:00.000000Z"), at("2026-05-30T24:00:00.000000Z"), at("2026-05-30 10:11:12.123456Z"), at("2026-05-30T10:11:12.123Z"), at("2026-05-30T10:11:12.123456Z\\n"), at("2026-05-30T10:11:12.123456+00:00")]
    no_time += ["{}", '{"event_timestamp":null}', '{"event_timestamp":1780000000}', '{"event_timestamp":["2026-05-30T10:11:12.123456Z"]}']
    out_of_range = [at("1999-12-31T23:59:59.999999Z"), at("2026-06-02T00:00:00.000001Z"), at("9999-01-01T00:00:00.000000Z")]
    cases = [(line, reason) for reason, group in ((None, usable), ("not_one_object", not_one_object), ("no_event_time", no_time), ("time_out_of_range", out_of_range)) for line in group]
    rows = spark.createDataFrame([(f"{i:03}", "ios", "crashes", "realtime", line) for i, (line, _) in enumerate(cases)], RAW_EXPORTS)
    got = {cases[int(r.line_id)]: r.reason for r in read_lines(rows, RUN).collect()}
    assert got == {case: case[1] for case in cases}


def test_versions_must_be_text(spark):
    versions = {'{"display_version":"1.0 "}': "1.0 ", '{"display_version":1.5}': None, '{"display_version":null}': None, "{}": None, '"1.0"': None, "null": None, '{"display_version":["1"]}': None}
    rows = [(v, "ios", "sessions", "realtime", '{"event_timestamp":"2026-05-30T10:11:12.123456Z","app_display_version":"9","application":%s}' % v) for v in versions]
    got = {r.line_id: (r.version, r.reason) for r in read_lines(spark.createDataFrame(rows, RAW_EXPORTS), RUN).collect()}
    assert got == {line: (version, None) for line, version in versions.items()}


def test_records_are_added_once_over_reruns_and_later_loads(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    line = lambda i, day: (f"{i:02}", "ios", "sessions", "batch", GOOD.replace("05-30", f"05-{day}"))
    rows = lambda *lines: spark.createDataFrame(lines, RAW_EXPORTS)
    first, later = rows(line(1, 10), line(2, 11), line(3, 11)), rows(line(4, 11), line(5, 12))
    for _ in range(2):
        load_exports(first, store, RUN - timedelta(days=1))
        assert loaded_table(store, "sessions").count() == 2
    for _ in range(2):
        states = load_exports(later, store, RUN)
        assert {r.line_id: (r.state, r.fallback) for r in states.collect()} == {"04": ("duplicate", True), "05": ("loaded", True)}
        assert sorted(r.date.day for r in loaded_table(store, "sessions").collect()) == [10, 11, 12]
    assert loaded_table(store, "crashes").count() == 0
    assert [tuple(r) for r in store.read("batch_fallback", RUN.date()).collect()] == [("ios", 2)]


def test_an_unreadable_source_fails_the_load(spark, tmp_path):
    with pytest.raises(AnalysisException):
        jobs.raw_export_load(spark, str(tmp_path / "nothing"), state_root=str(tmp_path))
    assert RunStore(spark, str(tmp_path)).attempts() == {}
