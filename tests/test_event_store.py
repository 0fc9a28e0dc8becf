"""The store of detailed crash events after many weekly fetches, against a plain replay in Python."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from crashlens import jobs
from crashlens.operators.crashes import issue_snapshot
from crashlens.plans.event_store import fetch_events, stored_events
from crashlens.plans.store import RunStore
from crashlens.sources.tables import Tables

RUNS = [datetime(2026, 3, 16, tzinfo=timezone.utc) + timedelta(days=7 * i) for i in range(12)]


def plain(row):
    """A row that can be counted, maps included."""
    return tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in row)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_twelve_fetches_equal_a_plain_replay(spark, tables, request, tmp_path):
    folder = request.getfixturevalue(tables)
    t, store = Tables(spark, folder), RunStore(spark, str(tmp_path))
    details = t.details.orderBy("_file", "_row").drop("_file", "_row").collect()
    marks, kept, outcomes = {}, {}, {}
    for as_of in RUNS:
        now = Counter()
        for r in issue_snapshot(t.crashes, as_of).collect():
            now[r.platform, r.issue_id] += r.events
        due = {issue for issue, n in now.items() if issue not in marks or n > marks[issue]}
        outcomes[as_of.date()] = Counter("skipped" if i not in due else "partly" if i in marks else "fetched" for i in now)
        for r in details:
            issue = r.platform, r.issue_id
            if issue in due and r.event_time.replace(tzinfo=timezone.utc) < as_of:
                kept.setdefault((issue, r.event_id or (r.event_time, r.blame_frame)), (*plain(r), as_of.date()))
        marks |= {issue: now[issue] for issue in due}
    got = jobs.issue_event_store(spark, folder, state_root=str(tmp_path))
    assert Counter(map(plain, got.collect())) == Counter(kept.values())
    assert len({r[-1] for r in kept.values()}) > 5
    assert {day: Counter({r.outcome: r.issues for r in store.read("fetch_counts", day).collect()}) for day in outcomes} == outcomes
    before = Counter(map(plain, stored_events(store).collect()))
    fetch_events(t, store, RUNS[4])
    fetch_events(t, store, RUNS[-1])
    assert Counter(map(plain, stored_events(store).collect())) == before
