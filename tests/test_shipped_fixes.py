"""Which release ships a fix and whether it works: hand-made rows, and brute force over whole tables."""

import re
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from crashlens import jobs
from crashlens.operators import fixes as X
from crashlens.sources.schemas import APP_SESSIONS, CRASH_EVENTS, RELEASE_COMMITS

RUN = datetime(2026, 6, 1, tzinfo=timezone.utc)
DAY = lambda day, month=5: datetime(2026, month, day, tzinfo=timezone.utc)


def session(spark, rows):
    return spark.createDataFrame([(i, "device", DAY(20), "ios", (v, "1")) for i, v in rows], APP_SESSIONS)


def crash(spark, rows):
    values = ({"event_id": e, "issue_id": i, "is_fatal": fatal, "platform": "ios", "event_timestamp": DAY(21), "application": (v, "1")} for i, e, v, fatal in rows)
    return spark.createDataFrame([tuple(v.get(f.name) for f in CRASH_EVENTS) for v in values], CRASH_EVENTS)


def test_every_stage_of_a_fix(spark):
    commits = [("c1", "1.9.0", DAY(1)), ("c1", "1.10.0", DAY(9)), ("c2", "1.10.0", DAY(9)), ("c3", "1.11.0", DAY(2, 6)), ("c4", "2.0.0", DAY(30)), ("c5", "1.9.0", DAY(1)), ("c5", "1.9.0", DAY(1))]
    releases = spark.createDataFrame([(c, "ios", v, t) for c, v, t in commits] + [("c6", "android", "1.0", DAY(1))], RELEASE_COMMITS)
    fixes = spark.createDataFrame([("ios", f"issue{k}", f"c{k}", f"c{k}", DAY(1)) for k in range(1, 8)], "platform string, issue_id string, commit_hash string, fix_commit string, authored_at timestamp")
    users = session(spark, [("a", "1.8.0"), ("a", "1.8.0"), ("b", "1.9.0"), ("c", "1.10.0"), ("d", "1.8.0"), ("d", "1.10.0"), ("e", None)])
    events = [("issue1", "x", "1.8.0", True), ("issue1", "x", "1.8.0", True), ("issue1", "n", None, True), ("issue2", "y", "1.10.0", True), ("issue2", "y", "1.10.0", True), ("issue2", "z", "1.9.0", False), ("issue5", "w", "1.10.0", False)]
    shipped = X.shipped_releases(fixes, releases, RUN)
    effect = X.fix_effect(shipped, releases, users, crash(spark, events), RUN)
    tracked = spark.createDataFrame([("ios", "issue1"), ("ios", "issue0")], "platform string, issue_id string")
    got = {r.issue_id[-1]: (r.stage, r.shipped_version, r.events_after_fix) for r in X.fix_lifecycle(tracked, fixes, effect).collect()}
    assert got == {
        "0": ("unfixed", None, None),
        "1": ("gone", "1.9.0", 0),  # the first release that holds the commit, 1.10.0 holds it too
        "2": ("under_watch", "1.10.0", 1),  # still crashes there
        "3": ("unreleased", None, None),  # its release is tagged after the run
        "4": ("under_watch", "2.0.0", 0),  # nobody uses the release yet
        "5": ("gone", "1.9.0", 0),  # only a non-fatal event since
        "6": ("unreleased", None, None),  # only the other platform has the commit
        "7": ("unreleased", None, None),
    }
    counts = {r.issue_id[-1]: tuple(r)[3:] for r in X.fix_verification(effect).collect()}
    assert counts == {
        "1": (2, 1, 50.0, 3, 0, 0.0),
        "2": (3, 1, 1 / 3 * 100, 2, 1, 50.0),
        "4": (4, 0, 0.0, 0, 0, None),
        "5": (2, 0, 0.0, 3, 1, 1 / 3 * 100),
    }


def natural(version):
    return [(1, int(d), "") if d else (0, 0, t) for d, t in re.findall(r"(\d+)|(\D+)", version)]


@pytest.mark.parametrize("tables", ["odd", "sf01"])
def test_verification_equals_brute_force(spark, tables, request):
    folder = request.getfixturevalue(tables)
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    known = defaultdict(lambda: defaultdict(int))
    crashes = read("crash_events").where("event_timestamp < '2026-06-01'").select("issue_id", "platform", "event_id", "application.display_version").collect()
    for r in crashes:
        known[r.issue_id][r.platform] += 1
    platform = {i: min(p, key=lambda x: (-p[x], x)) for i, p in known.items()} | {r.issue_id: r.platform for r in read("issue_facts").collect()}
    by_short = defaultdict(set)
    for issue in platform:
        by_short[issue[:8]].add(issue)
    newest = {}
    for r in sorted(read("commit_log").where("authored_at < '2026-06-01'").collect(), key=lambda r: (-r.authored_at.timestamp(), r.commit_hash)):
        for tag in re.findall(r"\[crash:([0-9a-fA-F]{8})\]", r.subject):
            newest.setdefault(tag.lower(), r.commit_hash)
    holds = defaultdict(list)
    for r in read("release_commits").where("tagged_at < '2026-06-01'").collect():
        holds[r.platform, r.commit_hash].append((r.tagged_at, natural(r.version), r.version))
    sessions = defaultdict(set)
    for r in read("app_sessions").where("event_timestamp < '2026-06-01'").select("platform", "session_id", "application.display_version").distinct().collect():
        sessions[r.platform, r.display_version].add(r.session_id)
    expected = {}
    for short, commit in newest.items():
        if len(by_short[short]) != 1:
            continue
        (issue,) = by_short[short]
        if not (at := holds.get((platform[issue], commit))):
            continue
        version, row = min(at)[2], []
        for side in (False, True):
            here = lambda v: v is not None and (natural(v) >= natural(version)) == side
            users = len(set().union(*(ids for (p, v), ids in sessions.items() if p == platform[issue] and here(v))))
            events = len({r.event_id for r in crashes if r.issue_id == issue and r.platform == platform[issue] and here(r.display_version)})
            row += [users, events, events / users * 100 if users else None]
        expected[issue] = (platform[issue], version, *row)
    got = {r.issue_id: tuple(r)[1:] for r in jobs.fix_verification(spark, folder).collect()}
    assert got == expected and len(got) > 5
    stages = {r.issue_id: r for r in jobs.fix_lifecycle(spark, folder).collect()}
    assert {i: r.shipped_version for i, r in stages.items() if r.shipped_version} == {i: row[1] for i, row in expected.items()}
