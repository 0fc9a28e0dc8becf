"""Spells, exact percentiles, active devices and releases over their whole life, against plain Python."""

import re
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from crashlens import jobs
from crashlens.operators import performance as P
from crashlens.operators.activity import device_sketches, rolling_devices
from crashlens.operators.quantiles import exact_percentiles
from crashlens.sources.schemas import APP_SESSIONS

RUN = datetime(2026, 6, 1, tzinfo=timezone.utc)
BEFORE = "event_timestamp < '2026-06-01'"


@pytest.fixture(params=["odd", "sf001"])
def folder(request):
    return request.getfixturevalue(request.param)


def natural(version):
    return [(1, int(d), "") if d else (0, 0, t) for d, t in re.findall(r"(\d+)|(\D+)", version)]


def read(spark, folder, name, where=BEFORE):
    return spark.read.parquet(f"{folder}/{name}.parquet").where(where)


def test_spells_of_issues(spark, folder):
    events = defaultdict(lambda: defaultdict(set))
    for r in read(spark, folder, "crash_events").where("is_fatal").collect():
        day = r.event_timestamp.date()
        events[r.platform, r.issue_id][day - timedelta(days=day.weekday())].add(r.event_id)
    expected = set()
    for issue, weeks in events.items():
        spells = []
        for monday in sorted(weeks):
            if spells and monday - spells[-1][-1] == timedelta(days=7):
                spells[-1].append(monday)
            else:
                spells.append([monday])
        for k, s in enumerate(spells):
            gap = (s[0] - spells[k - 1][-1]).days // 7 - 1 if k else None
            expected.add((*issue, k + 1, s[0], s[-1], len(s), sum(len(weeks[m]) for m in s), gap, s[-1] == date(2026, 5, 25)))
    got = jobs.issue_spells(spark, folder).collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected)
    assert max(r.spell for r in got) > 1


def test_percentiles_of_every_name_in_every_release(spark, folder):
    values = defaultdict(list)
    for r in P.select_perf_events(read(spark, folder, "perf_events")).collect():
        measure = r.slow_frame_ratio if r.kind == "screen" else r.duration_us
        if r.version is not None and measure is not None and measure == measure:
            values[r.platform, r.kind, r.name, r.version].append(measure)
    rank = lambda v, p: float(sorted(v)[-(-p * len(v) // 100) - 1])
    expected = {}
    for key, v in values.items():
        lower = [k[3] for k in values if k[:3] == key[:3] and natural(k[3]) < natural(key[3])]
        base = max(lower, key=natural, default=None)
        expected[key] = (len(v), rank(v, 50), rank(v, 95), base, base and rank(v, 95) - rank(values[*key[:3], base], 95))
    assert {tuple(r)[:4]: tuple(r)[4:] for r in jobs.perf_regressions(spark, folder).collect()} == expected


def test_exact_percentiles_of_one_very_large_group(spark):
    rows = spark.range(600_000).selectExpr("if(id % 100 = 0, 'small', 'large') k", "if(id % 3 = 0, 7, pmod(xxhash64(id), 1000000)) v").repartition(5)
    got = {r.k: (r.n, r.q) for r in exact_percentiles(rows, ["k"], "v", (0, 1, 50, 95, 100)).collect()}
    values = defaultdict(list)
    for r in rows.collect():
        values[r.k].append(r.v)
    for k, v in values.items():
        v.sort()
        # Position 0 doesn't exist; every value reaches it.
        assert got[k] == (len(v), [v[max(-(-p * len(v) // 100), 1) - 1] for p in (0, 1, 50, 95, 100)])


def test_active_devices_over_days(spark, folder, tmp_path):
    days = defaultdict(set)
    for r in read(spark, folder, "app_sessions").select("platform", "instance_id", "event_timestamp").collect():
        days[r.platform, r.event_timestamp.date()].add(r.instance_id)
    got = jobs.rolling_active_devices(spark, folder, state_root=f"{tmp_path}/once").collect()
    assert len(got) == 91 * len({p for p, _ in days})
    for r in got:
        for n in (1, 7, 28, 90):
            exact = len(set().union(*(days[r.platform, r.day - timedelta(days=k)] for k in range(n))))
            assert abs(r[f"devices_{n}d"] - exact) <= max(0.05 * exact, 2)
    for back in (8, 1, 0, 0):
        later = jobs.rolling_active_devices(spark, folder, RUN - timedelta(days=back), state_root=f"{tmp_path}/daily").collect()
    assert sorted(later) == sorted(got)


def test_a_later_run_reads_only_new_sessions(spark, sf001, tmp_path):
    jobs.rolling_active_devices(spark, sf001, RUN - timedelta(days=10), state_root=str(tmp_path))
    # Made up for this test: the old sessions are gone, and one device is new.
    rows = spark.createDataFrame([("s", "new device", RUN - timedelta(days=2), "ios", None)], APP_SESSIONS)
    rows.write.parquet(f"{tmp_path}/later/app_sessions.parquet")
    got = {(r.platform, r.day.isoformat()): r for r in jobs.rolling_active_devices(spark, f"{tmp_path}/later", RUN, state_root=str(tmp_path)).collect()}
    assert got["ios", "2026-05-30"].devices_1d == got["ios", "2026-05-31"].devices_7d == 1
    assert got["ios", "2026-05-31"].devices_90d > 10 and got["android", "2026-05-31"].devices_28d > 10


def test_days_without_sessions_count_nothing(spark):
    one = spark.createDataFrame([("s", "d", datetime(2026, 5, 1, 12, tzinfo=timezone.utc), "ios", None)], APP_SESSIONS)
    sketches = device_sketches(one, date(2026, 1, 1), date(2026, 6, 1))
    got = rolling_devices(sketches, one.select("platform"), date(2026, 4, 30), date(2026, 5, 8)).orderBy("day").collect()
    assert [(r.devices_1d, r.devices_7d, r.devices_90d) for r in got] == [(0, 0, 0), (1, 1, 1)] + [(0, 1, 1)] * 6 + [(0, 0, 1)]


def test_releases_at_the_same_age(spark, folder):
    first = {}
    for r in read(spark, folder, "release_commits", "tagged_at < '2026-06-01'").collect():
        key = r.platform, r.version
        first[key] = min(first.get(key, r.tagged_at), r.tagged_at)
    ids = defaultdict(lambda: defaultdict(lambda: 10**6))
    sessions = read(spark, folder, "app_sessions").select("*", "application.display_version").collect()
    crashes = read(spark, folder, "crash_events").where("is_fatal").select("*", "application.display_version").collect()
    for kind, rows, column in (("s", sessions, "session_id"), ("d", sessions, "instance_id"), ("c", crashes, "event_id")):
        for r in rows:
            key = r.platform, r.display_version
            if key in first and (age := (r.event_timestamp.date() - first[key].date()).days) >= 0:
                ids[kind, key][r[column]] = min(ids[kind, key][r[column]], age)
    count = lambda kind, key, age: sum(a <= age for a in ids[kind, key].values())
    rate = lambda key, age: count("c", key, age) / count("s", key, age) * 100 if count("s", key, age) else None
    expected = {}
    for key, tagged in first.items():
        base = max((v for p, v in first if p == key[0] and natural(v) < natural(key[1])), key=natural, default=None)
        for age in range((date(2026, 5, 31) - tagged.date()).days + 1):
            there = base and (date(2026, 5, 31) - first[key[0], base].date()).days >= age
            expected[*key, age] = (*(count(k, key, age) for k in "sdc"), rate(key, age), base, rate((key[0], base), age) if there else None)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.rollout_health(spark, folder).collect()} == expected


def test_what_each_release_fixed_and_broke(spark, folder):
    sets = defaultdict(set)
    for name, key, ids in (("app_sessions", "sessions", "session_id"), ("crash_events", "crash_events", "event_id")):
        rows = read(spark, folder, name)
        for r in (rows.where("is_fatal") if name == "crash_events" else rows).select("platform", "application.display_version", ids).collect():
            sets[key, r.platform, r.display_version].add(r[ids])
    for r in read(spark, folder, "release_commits", "true").collect():
        sets["commits", r.platform, r.version].add(r.commit_hash)
    for r in jobs.fix_lifecycle(spark, folder).collect():
        sets["fixed", r.platform, r.shipped_version].add(r.issue_id)
        if r.stage == "under_watch":
            sets["failed", r.platform, r.shipped_version].add(r.issue_id)
    for r in jobs.issue_version_flow(spark, folder).where("introduced").collect():
        sets["introduced", r.platform, r.version].add(r.issue_id)
    counts = ("commits", "fixed", "failed", "introduced", "sessions", "crash_events")
    expected = {}
    for kind, *release in list(sets):
        if kind == "sessions" and release[1] is not None:
            row = [len(sets[c, *release]) for c in counts]
            expected[tuple(release)] = (*row, row[5] / row[4] * 100)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.release_balance(spark, folder).collect()} == expected
