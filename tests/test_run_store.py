"""Tables of a run become visible together, or not at all."""

from datetime import datetime, timedelta, timezone

import pytest

from crashlens.operators import ledger
from crashlens.plans.store import RunStore
from crashlens.plans.weekly import replay_issue_weeks, weekly_issue_report
from crashlens.sources.tables import Tables

RUN = datetime(2026, 6, 1, tzinfo=timezone.utc)


def write(store, day, value, stop=False):
    with store.run(day) as run:
        for table in ("a", "b"):
            run.write(table, store.spark.createDataFrame([(table, value)], "name string, value int"))
            if stop:
                raise KeyboardInterrupt


def test_a_stopped_run_leaves_the_state_before_it(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    see = lambda day: [None if t is None else t.first().value for t in (store.run(day).previous(name) for name in ("a", "b", "c"))]
    assert see("2026-01-02") == [None, None, None]
    write(store, "2026-01-01", 1)
    with pytest.raises(KeyboardInterrupt):
        write(store, "2026-01-02", 2, stop=True)
    assert see("2026-01-03") == [1, 1, None]
    write(store, "2026-01-02", 3)
    assert see("2026-01-03") == [3, 3, None] and see("2026-01-02") == [1, 1, None]
    with pytest.raises(KeyboardInterrupt):
        write(store, "2026-01-02", 4, stop=True)
    assert see("2026-01-03") == [3, 3, None]
    write(store, "2026-01-02", 5)
    assert see("2026-01-03") == [5, 5, None] and store.read("a", "2026-01-01").first().value == 1


def test_a_weekly_report_that_stops_halfway_changes_no_later_week(spark, sf001, tmp_path, monkeypatch):
    tables = Tables(spark, sf001)

    def ledger_of(root, stop):
        store = RunStore(spark, f"{tmp_path}/{root}")
        weekly_issue_report(tables, store, RUN - timedelta(days=14))
        if stop:
            with monkeypatch.context() as patch:
                # The facts of that week are written by then, its ledger isn't.
                patch.setattr(ledger, "issue_ledger_update", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    weekly_issue_report(tables, store, RUN - timedelta(days=7))
            assert list((tmp_path / root / "facts").glob("run=2026-05-25/*/_SUCCESS"))
        _, week, _ = weekly_issue_report(tables, store, RUN)
        return sorted(map(str, week.ledger.collect())), sorted(map(str, week.facts.collect()))

    assert ledger_of("whole", False) == ledger_of("stopped", True)


def test_a_replay_writes_every_output_of_the_weekly_report(spark, sf001, tmp_path):
    tables, runs = Tables(spark, sf001), [RUN - timedelta(days=7), RUN]
    replayed, single = RunStore(spark, f"{tmp_path}/replay"), RunStore(spark, f"{tmp_path}/single")
    replay_issue_weeks(tables, replayed, runs, whole=True)
    for as_of in runs:
        weekly_issue_report(tables, single, as_of)
    for table in ("adoption", "weekly_perf", "perf_history", "ledger", "facts", "baseline", "snapshot"):
        for day in ("2026-05-25", "2026-06-01"):
            rows = [sorted(map(str, store.read(table, day).collect())) for store in (replayed, single)]
            assert rows[0] == rows[1] and rows[0]
