"""Figures of the daily and weekly reports, worked out once more in plain Python.

Release lists, crash figures and issue lists are compared with SQL elsewhere; here they are taken as given.
"""

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from crashlens import jobs
from crashlens.operators import performance as P
from crashlens.operators.releases import releases_at
from crashlens.sources.tables import Tables

RUN = datetime(2026, 6, 1, tzinfo=timezone.utc)
DAY = timedelta(days=1)
LOWER_IS_BETTER = ["issue_events", "crash_rate", "affected_installs", "start_p50_ms", "start_p95_ms", "slow_pct", "frozen_pct", "net_err_pct"]
LIMITS = {"crash_rate": (1, 0.5), "net_err_pct": (1, 0.5), "frozen_pct": (1, 0.5), "slow_pct": (50, 30), "start_p95_ms": (2000, 1500)}


def half_up(value, digits=0):
    return None if value is None else float(Decimal(value).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def rank(values, percent):
    values = sorted(v for v in values if v is not None)
    return Decimal(values[-(-percent * len(values) // 100) - 1]) if values else None


def share(ratios, digits):
    ratios = [Decimal(repr(r)) for r in ratios if r is not None]
    return half_up(sum(ratios) / len(ratios) * 100, digits) if ratios else None


def in_ms(value):
    return None if value is None else half_up(value / 1000)


def top(rows, order, k):
    return [{**r, "rank": i + 1} for i, r in enumerate(sorted(rows, key=order)[:k])]


class Performance:
    """Plain lists of each release's traces, screens and endpoints over some days."""

    def __init__(self, spark, folder, releases, start, end, min_screen=20, min_endpoint=50):
        rows = spark.read.parquet(f"{folder}/perf_events.parquet").where(f"event_timestamp >= '{start:%F %T}' and event_timestamp < '{end:%F %T}'").collect()
        self.rows = defaultdict(lambda: defaultdict(list))
        for r in rows:
            kind, name = r.event_type[0], r.event_name
            if (r.platform, r.app_display_version) in releases and not (kind == "D" and name in ("_app_in_foreground", "_app_in_background")) and (kind != "N" or "api.quillnest.test" in name):
                self.rows[r.platform, r.app_display_version][kind, name.replace("_st_", "") if kind == "S" else name].append(r)
        self.traces, self.screens, self.endpoints = {}, {}, {}
        for release in releases:
            lists = defaultdict(list)
            for (kind, name), group in self.rows[release].items():
                n = len(group)
                durations = [r.trace_info and r.trace_info.duration_us for r in group]
                if kind == "D":
                    lists[kind].append({"trace": name, "n": n, "p50_ms": in_ms(rank(durations, 50)), "p95_ms": in_ms(rank(durations, 95))})
                elif kind == "S" and n >= min_screen:
                    frames = [r.trace_info.screen_info for r in group if r.trace_info and r.trace_info.screen_info]
                    dwell = rank(durations, 50)
                    figures = {"slow_pct": share([f.slow_frame_ratio for f in frames], 1), "frozen_pct": share([f.frozen_frame_ratio for f in frames], 2)}
                    lists[kind].append({"screen": name, "samples": n, **figures, "p50_dwell_s": dwell and half_up(dwell / 10**6, 1)})
                elif kind == "N" and n >= min_endpoint:
                    answers = [r.network_info for r in group if r.network_info]
                    times, errors = [a.response_completed_time_us for a in answers], sum((a.response_code or 0) >= 400 for a in answers)
                    lists[kind].append({"endpoint": name, "n": n, "p50_ms": in_ms(rank(times, 50)), "p95_ms": in_ms(rank(times, 95)), "errors": errors, "err_pct": half_up(Decimal(errors) / n * 100, 2)})
            self.traces[release] = top(lists["D"], lambda r: (-r["n"], r["trace"]), 12)
            self.screens[release] = top(lists["S"], lambda r: (r["slow_pct"] is None, -(r["slow_pct"] or 0), r["screen"]), 10)
            self.endpoints[release] = top(lists["N"], lambda r: (-(r["p95_ms"] or -1), r["endpoint"]), 10)

    def figures(self, release):
        start = next((t for t in self.traces[release] if t["trace"] == "_app_start"), {})
        screen = next(iter(self.screens[release]), {})
        n = sum(e["n"] for e in self.endpoints[release])
        return {
            "start_p50_ms": start.get("p50_ms"),
            "start_p95_ms": start.get("p95_ms"),
            "worst_screen": screen.get("screen"),
            "slow_pct": screen.get("slow_pct"),
            "frozen_pct": screen.get("frozen_pct"),
            "net_err_pct": half_up(Decimal(sum(e["errors"] for e in self.endpoints[release])) / n * 100, 2) if n else None,
        }


def by(df, *keys):
    rows = [r.asDict() for r in df.collect()]
    out = {tuple(r[k] for k in keys): r for r in rows}
    assert len(out) == len(rows)
    return out


def listed(df):
    out = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: r.rank):
        row = r.asDict()
        out[row.pop("platform"), row.pop("version")].append(row)
    return out


@pytest.fixture(scope="module")
def report(spark, sf1):
    releases = by(jobs.report_versions(spark, sf1), "platform", "version")
    return releases, Performance(spark, sf1, releases, RUN - 3 * DAY, RUN)


def test_performance_lists(spark, sf1, odd, report):
    releases, plain = report
    for job, expected in ((jobs.trace_latency, plain.traces), (jobs.screen_rendering, plain.screens), (jobs.endpoint_latency, plain.endpoints)):
        for exact in (False, True):
            assert listed(job(spark, sf1, exact=exact)) == {k: v for k, v in expected.items() if v}
    assert by(jobs.worst_screen(spark, sf1), "platform", "version").keys() == {k for k, v in plain.screens.items() if v}
    # More days with the usual floors, and the small tables with NULLs without any.
    for folder, floors in ((sf1, (20, 50)), (odd, (1, 1))):
        t = Tables(spark, folder)
        releases = releases_at(t.sessions, RUN)["report"]
        plain = Performance(spark, folder, set(by(releases, "platform", "version")), RUN - 30 * DAY, RUN, *floors)
        screens, endpoints = P.screen_rendering(t.perf, releases, RUN, 30, min_n=floors[0], exact=True), P.endpoint_latency(t.perf, releases, RUN, days=30, min_n=floors[1], exact=True)
        for got, expected in ((screens, plain.screens), (endpoints, plain.endpoints)):
            assert listed(got) == {k: v for k, v in expected.items() if v} and any(expected.values())


def test_selected_events(spark, sf1, report):
    got = defaultdict(int)
    for r in jobs.perf_event_selection(spark, sf1).where("version is not null").collect():
        got[r.platform, r.version, r.kind[0], r.name] += 1
    letter = {"D": "t", "S": "s", "N": "r"}
    for release, names in report[1].rows.items():
        for (kind, name), rows in names.items():
            assert got[*release, letter[kind], name] == len(rows)


def test_scorecard_grades_and_alert(spark, sf1, report):
    releases, plain = report
    card = by(jobs.release_scorecard(spark, sf1), "platform", "version")
    rates, candidates = by(jobs.crash_rate(spark, sf1), "platform", "version"), by(jobs.version_candidates(spark, sf1), "platform", "version")
    issues = defaultdict(list)
    for r in jobs.crash_issues(spark, sf1).collect():
        issues[r.platform, r.version].append(r.n)
    sources, states = by(jobs.source_freshness(spark, sf1), "source", "platform"), by(jobs.crash_state(spark, sf1), "platform")
    perf_states = {r: s["state"] for r, s in by(jobs.perf_data_state(spark, sf1), "platform", "version").items()}
    assert card.keys() == releases.keys()
    for release, row in card.items():
        has_rows = plain.traces[release] or plain.screens[release] or plain.endpoints[release]
        started = any(t["trace"] == "_app_start" for t in plain.traces[release])
        state = ("ok" if started else "insufficient_sample") if has_rows else "stale" if sources["perf", release[0]]["stale"] else "no_version"
        expected = {
            **releases[release],
            **{k: candidates[release][k] for k in ("sessions", "devices")},
            **{k: rates[release][k] for k in ("crash_events", "affected_installs", "crash_rate")},
            "crash_sessions": rates[release]["sessions"],
            **plain.figures(release),
            "issues": len(issues[release]),
            "issue_events": sum(issues[release]),
            "perf_state": state,
            "crash_state": states[release[0],]["state"],
            "small_sample": candidates[release]["sessions"] < 30,
        }
        assert row == expected and perf_states[release] == state

    lights = by(jobs.traffic_light(spark, sf1), "platform", "version", "metric")
    grade = lambda v, red, yellow: None if v is None else "red" if v > red else "yellow" if v > yellow else "green"
    assert {k: (r["value"], r["grade"]) for k, r in lights.items()} == {(*k, m): (row[m], grade(row[m], *limit)) for k, row in card.items() for m, limit in LIMITS.items()}

    comparison = by(jobs.release_comparison(spark, sf1), "platform", "metric")
    newest = defaultdict(dict)
    for r in jobs.newest_versions(spark, sf1).collect():
        newest[r.platform][r.position] = card[r.platform, r.version]
    matrix, verdicts = by(jobs.scorecard_matrix(spark, sf1), "platform", "metric"), by(jobs.release_verdict(spark, sf1), "platform")
    for platform, places in newest.items():
        words = defaultdict(list)
        for metric in [*LOWER_IS_BETTER, "sessions"]:
            values = {r["position"]: (v, r[metric]) for (p, v), r in card.items() if p == platform}
            row = matrix[platform, metric]
            assert [(row[f"version{i}"], row[f"v{i}"]) for i in range(1, 5)] == [values.get(i, (None, None)) for i in range(1, 5)]
            if 2 not in places:
                assert (platform, metric) not in comparison and row["delta"] is None
                continue
            new, old = places[1][metric], places[2][metric]
            delta = None if None in (new, old) else new - old
            verdict = None if delta is None or metric == "sessions" and delta else "flat" if not delta else "worse" if delta > 0 else "better"
            got = comparison[platform, metric]
            assert (got["current"], got["base"]) == (new, old) and got["delta"] == row["delta"] == (delta and pytest.approx(delta))
            if metric != "sessions":
                assert got["verdict"] == verdict
                words[verdict].append(metric)
            assert got["screen_changed"] == (places[1]["worst_screen"] != places[2]["worst_screen"])
        if 2 in places:
            assert (verdicts[platform,]["worse"], verdicts[platform,]["better"]) == (words["worse"], words["better"])

    findings = {(p, f"missing_{m}" if places[1][m] is None else m, g or "note") for p, places in newest.items() for m, limit in LIMITS.items() if (g := grade(places[1][m], *limit)) != "green"}
    findings |= {(r.platform, "new_issues", "red") for r in jobs.new_issues(spark, sf1).collect()}
    findings |= {(r.platform, "pending_fix", "red") for r in jobs.snapshot_with_fixes(spark, sf1).where("fix_status is not null").collect()}
    findings |= {(p, "stale_perf", "yellow") for (source, p), r in sources.items() if source == "perf" and r["stale"]}
    findings.add(("all", "run", "alert" if any(f[2] == "red" for f in findings) else "ok"))
    alerts = jobs.alert_summary(spark, sf1).collect()
    assert {(r.platform, r.item, r.severity) for r in alerts} == findings and len(alerts) == len(findings)


def test_daily_figures_and_history(spark, sf1):
    newest = by(jobs.newest_versions(spark, sf1), "platform", "version")
    days, metrics = by(jobs.latest_perf_day(spark, sf1), "platform", "version"), by(jobs.daily_metrics(spark, sf1), "platform", "version")
    crashes, sessions = by(jobs.daily_crashes(spark, sf1), "platform", "version"), by(jobs.daily_sessions(spark, sf1), "platform", "version")
    daily = by(jobs.daily_perf(spark, sf1), "platform", "version")
    assert newest.keys() == metrics.keys() == daily.keys()
    for release, row in metrics.items():
        assert row["perf_day"] == days[release]["perf_day"] == row["perf_prev_day"] + DAY
        for prefix, day in (("", row["perf_day"]), ("prev_", row["perf_prev_day"])):
            start = datetime(day.year, day.month, day.day)
            rows = Performance(spark, sf1, {release}, start, start + DAY).rows[release]
            starts = [r.trace_info and r.trace_info.duration_us for r in rows["D", "_app_start"]]
            frames = [r.trace_info.screen_info for (kind, _), group in rows.items() if kind == "S" for r in group if r.trace_info and r.trace_info.screen_info]
            codes = [r.network_info.response_code or 0 for (kind, _), group in rows.items() if kind == "N" for r in group]
            expected = {
                "start_p50_1d": in_ms(rank(starts, 50)),
                "start_p95_1d": in_ms(rank(starts, 95)),
                "slow_pct_1d": share([f.slow_frame_ratio for f in frames], 1),
                "frozen_pct_1d": share([f.frozen_frame_ratio for f in frames], 2),
                "net_err_pct_1d": half_up(Decimal(sum(c >= 400 for c in codes)) / len(codes) * 100, 2) if codes else None,
            }
            assert {name: row[prefix + name] for name in expected} == expected
            if not prefix:
                assert {name: daily[release][name] for name in expected} == expected and daily[release]["day"] == day
        n, events = sessions[release]["sessions_1d"], crashes[release]["crash_events_1d"]
        assert (row["sessions_1d"], row["crash_events_1d"], row["affected_installs_1d"]) == (n, events, crashes[release]["affected_installs_1d"])
        assert row["crash_rate_1d"] == (half_up(Decimal(events) / n * 100, 2) if n else None)

    columns = ["crash_events_1d", "affected_installs_1d", "sessions_1d", "start_p50_1d", "start_p95_1d", "slow_pct_1d", "frozen_pct_1d", "net_err_pct_1d", "perf_day", "perf_prev_day"]

    def value(name, text):
        try:
            return int(text) if name in columns[:3] else date.fromisoformat(text) if name.startswith("perf") else float(text)
        except (TypeError, ValueError):
            return None

    lines = {}
    for r in Tables(spark, sf1).history_file.orderBy("_file", "_row").where("versions is not null").collect():
        lines[r.day] = {(date.fromisoformat(r.day), p, v): [value(c, m.get(c)) for c in columns] for p in ("ios", "android") for v, m in (r[p] or {}).items()}
    stored = {key: values for line in lines.values() for key, values in line.items()}
    plain = lambda df: {key: [r[c] for c in columns] for key, r in by(df, "day", "platform", "version").items()}
    assert plain(jobs.history_scan(spark, sf1)) == stored
    today = {(RUN.date(), *release): [row[c] for c in columns] for release, row in metrics.items()}
    merged = {k: v for k, v in stored.items() if k[0] != RUN.date()} | today
    kept = sorted({k[0] for k in merged})[-90:]
    assert plain(jobs.history_upsert(spark, sf1)) == {k: v for k, v in merged.items() if k[0] in kept}


def test_sparklines(spark, sf1):
    trends = by(jobs.metric_trend(spark, sf1), "platform", "version", "metric")
    levels = by(jobs.trend_levels(spark, sf1), "platform", "version", "metric")
    assert trends.keys() == levels.keys() and trends
    for key, row in trends.items():
        low, high = min(row["values"]), max(row["values"])
        assert levels[key]["levels"] == [4 if low == high else int((v - low) / (high - low) * 7) + 1 for v in row["values"]]
        assert levels[key]["sparkline"] == "".join(" ▁▂▃▄▅▆▇█"[i] for i in levels[key]["levels"])


def test_issue_facts(spark, sf1, tmp_path):
    incoming = defaultdict(list)
    for r in jobs.issue_snapshot(spark, sf1).collect():
        incoming[r.issue_id].append(r)
    facts = {r.issue_id: r.asDict() for r in Tables(spark, sf1).facts.collect()}
    got = by(jobs.issue_fact_upsert(spark, sf1, state_root=str(tmp_path)), "issue_id")
    assert {issue for issue, in got} == facts.keys() | incoming.keys()
    for (issue,), row in got.items():
        old, new = facts.get(issue), incoming.get(issue)
        events = sum(r.events for r in new or [])
        action = "kept" if not new else "insert" if not old else "update" if events > old["events_count_last_seen"] else "hit"
        expected = {**(old or {"issue_id": issue, "platform": new[0].platform, "source": row["source"]}), "action": action}
        if action in ("insert", "update"):
            expected |= {"events_count_last_seen": events, "users_last_seen": sum(r.users for r in new), "latest_event": max(r.latest for r in new), "last_synced": RUN.replace(tzinfo=None)}
        if action == "insert":
            expected["title"] = max(new, key=lambda r: r.events).issue_title
        assert row == expected
    assert len({r["action"] for r in got.values()}) > 2


def test_weekly_performance_and_its_history(spark, sf1, tmp_path):
    weeks = {}
    for back in (0, 1, 2):
        as_of = RUN - 7 * back * DAY
        releases = set(by(jobs.weekly_adoption(spark, sf1, as_of), "platform", "version"))
        plain = Performance(spark, sf1, releases, as_of - 7 * DAY, as_of)
        weeks[as_of.date()] = by(jobs.weekly_performance(spark, sf1, as_of), "platform", "version")
        assert {k: {m: r[m] for m in plain.figures(k)} for k, r in weeks[as_of.date()].items()} == {k: plain.figures(k) for k in releases}
    history = by(jobs.perf_history_append(spark, sf1, state_root=str(tmp_path)), "platform", "version", "day")
    for day, rows in weeks.items():
        stored = {k[:2]: (r["p50"], r["p95"]) for k, r in history.items() if k[2] == day}
        assert stored == {k: (r["start_p50_ms"], r["start_p95_ms"]) for k, r in rows.items() if r["start_p50_ms"] is not None or r["start_p95_ms"] is not None}
    for release, row in by(jobs.weekly_perf_change(spark, sf1), "platform", "version").items():
        base = max(((k[2], r["p95"]) for k, r in history.items() if k[:2] == release and k[2] < RUN.date()), default=(None, None))
        p95 = weeks[RUN.date()][release]["start_p95_ms"]
        delta = None if None in (p95, base[1]) else p95 - base[1]
        assert (row["p95"], row["base_day"], row["base_p95"], row["delta"]) == (p95, *base, delta)


def test_recent_reports(spark, sf1):
    rows = [dict(r.asDict(), type=r.type or "weekly") for r in jobs.archive_upsert(spark, sf1).collect()]
    when = lambda r: (r["day"], r["at"] or "")
    daily = sorted((r for r in rows if r["type"] == "daily"), key=when)[-30:]
    kept = sorted([*daily, *(r for r in rows if r["type"] == "weekly")], key=lambda r: (r["type"], r["url"]))
    kept.sort(key=when, reverse=True)
    newest = max((r for r in kept if r["type"] == "weekly"), key=lambda r: (*when(r), r["url"]))
    got = sorted(jobs.archive_recent(spark, sf1).collect(), key=lambda r: r.position)
    assert [(r.type, r.day, r.url, r.at, r.latest_weekly) for r in got] == [(r["type"], r["day"], r["url"], r["at"], r is newest) for r in kept]


def test_the_timeline_of_three_weeks(spark, sf01, tmp_path):
    expected, logged = [], set()
    for back in (14, 7, 0):
        as_of = RUN - back * DAY
        expected += [(as_of.date(), r.platform, r.issue_id, r.kind) for r in jobs.issue_changes(spark, sf01, as_of).collect()]
        for r in jobs.snapshot_with_fixes(spark, sf01, as_of).where("fix_status is not null").collect():
            if as_of == RUN or (r.issue_id, r.fix_commit, r.fix_status) not in logged:
                logged.add((r.issue_id, r.fix_commit, r.fix_status))
                expected.append((as_of.date(), r.platform, r.issue_id, r.fix_status))
    got = {(r.day, r.platform, r.issue_id, r.kind) for r in jobs.issue_timeline(spark, sf01, state_root=str(tmp_path)).collect()}
    assert {g for g in got if g[3] in ("new", "resolved", "spiked")} == {e for e in expected if e[3] in ("new", "resolved", "spiked")}
    assert {g[1:] for g in got} <= {e[1:] for e in expected} and got
