"""Column helpers on small hand-built rows, checked against plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from crashlens.functions.numeric import percent_half_up
from crashlens.functions.ordering import global_position, top_per_group
from crashlens.functions.versions import newest_first
from crashlens.operators.fixes import fix_references, latest_fix


def test_natural_version_order(spark):
    versions = ["1.9.9", "1.10.0", "1.9.10", "1.12.0", "1.12.0-rc1", "1.2", "1.2.0", "01.2.1", "2", None, "1.a", "1.0"]
    df = spark.createDataFrame([(v,) for v in versions], "version string")
    got = [r.version for r in df.orderBy(*newest_first("version")).collect()]
    # ".a" is a longer text run than ".", so 1.a sorts above every 1.<number>.
    assert got == ["2", "1.a", "1.12.0-rc1", "1.12.0", "1.10.0", "1.9.10", "1.9.9", "01.2.1", "1.2.0", "1.2", "1.0", None]


def test_percent_half_up(spark):
    cases = [(2, 1017, 0.20), (1, 800, 0.13), (1, 3, 33.33), (2, 3, 66.67), (5, 4, 125.0), (0, 7, 0.0), (3, 0, None), (None, 5, None)]
    df = spark.createDataFrame([(n, d) for n, d, _ in cases], "n long, d long")
    got = [r.p for r in df.select(percent_half_up(F.col("n"), F.col("d"), 2).alias("p")).collect()]
    assert got == [c[2] for c in cases]


def test_top_per_group_ties_and_limit(spark):
    rows = [("a", "x", 3), ("a", "y", 3), ("a", "w", 1), ("a", "z", 5), ("b", "q", 1)]
    df = spark.createDataFrame(rows, "g string, item string, n long")
    out = top_per_group(df, ["g"], [F.desc("n"), F.asc("item")], 2).orderBy("g", "rank").collect()
    assert [(r.g, r.item, r.rank) for r in out] == [("a", "z", 1), ("a", "x", 2), ("b", "q", 1)]


def test_global_position_numbers_every_row_once(spark):
    rng = random.Random(7)
    values = [rng.randint(0, 1000) for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long").repartition(5)
    out = global_position(df, [F.col("v").asc(), F.col("id").asc()]).collect()
    expected = {i: pos + 1 for pos, (v, i) in enumerate(sorted((v, i) for i, v in enumerate(values)))}
    assert {r.id: r.position for r in out} == expected


def test_fix_tags_are_exact(spark):
    # Made-up commit subjects for the test.
    t = datetime(2026, 5, 30, 12, tzinfo=timezone.utc)
    subjects = [
        ("aaaaaaaa1111", "[crash:ABCDEF12] deadbeef [crash:123]"),
        ("bbbbbbbb2222", "[Crash:abcdef12] [crash: abcdef12] [crash:abcdef123] (crash:abcdef12)"),
        ("cccccccc3333", "fix two [crash:0badf00d][crash:0BADF00D]"),
        ("dddddddd4444", "no tag here 0badf00d"),
    ]
    df = spark.createDataFrame([(h, "ios", t, s) for h, s in subjects], "commit_hash string, platform string, authored_at timestamp, subject string")
    refs = fix_references(df, datetime(2026, 6, 1, tzinfo=timezone.utc))
    got = sorted((r.short_id, r.fix_commit) for r in refs.collect())
    assert got == [("0badf00d", "cccccccc"), ("0badf00d", "cccccccc"), ("abcdef12", "aaaaaaaa")]
    assert sorted(r.short_id for r in latest_fix(refs).collect()) == ["0badf00d", "abcdef12"]


def test_fix_tags_outside_window_are_ignored(spark):
    # Made-up commits for the test: one just inside, one just outside the window.
    rows = [
        ("eeeeeeee", "android", datetime(2026, 5, 18, tzinfo=timezone.utc), "[crash:00000001]"),
        ("ffffffff", "android", datetime(2026, 5, 17, 23, 59, 59, tzinfo=timezone.utc), "[crash:00000002]"),
        ("99999999", "android", datetime(2026, 6, 1, tzinfo=timezone.utc), "[crash:00000003]"),
    ]
    df = spark.createDataFrame(rows, "commit_hash string, platform string, authored_at timestamp, subject string")
    refs = fix_references(df, datetime(2026, 6, 1, tzinfo=timezone.utc), 14)
    assert [r.short_id for r in refs.collect()] == ["00000001"]


def test_telemetry_scan_prefers_primary_and_falls_back_only_when_missing(spark, tmp_path):
    from datetime import datetime, timezone

    from crashlens.sources.schemas import TABLES
    from crashlens.sources.tables import telemetry_scan

    t = datetime(2026, 5, 30, tzinfo=timezone.utc)
    schema = TABLES["app_sessions"]
    names = [f.name for f in schema.fields]

    def session(sid, version):
        values = {"event_timestamp": t, "instance_id": "d1", "session_id": sid, "platform": "x", "application": (version, "1")}
        return tuple(values.get(n) for n in names)

    def write(path, rows):
        spark.createDataFrame(rows, schema).write.parquet(str(path))

    write(tmp_path / "ios_rt", [session("s1", "1.0")])
    write(tmp_path / "ios_batch", [session("old", "0.9")])
    write(tmp_path / "android_batch", [session("s2", "2.0"), session("s3", "2.0")])
    out = telemetry_scan(
        spark,
        "app_sessions",
        {
            "ios": [str(tmp_path / "ios_rt"), str(tmp_path / "ios_batch")],
            "android": [str(tmp_path / "android_rt_missing"), str(tmp_path / "android_batch")],
        },
    )
    got = sorted((r.platform, r.session_id, r.version, r.from_fallback) for r in out.collect())
    assert got == [("android", "s2", "2.0", True), ("android", "s3", "2.0", True), ("ios", "s1", "1.0", False)]


def test_stage_small_keeps_the_rows_and_drops_the_source_plan(spark):
    from pyspark.sql import functions as F

    from crashlens.session import stage_small

    source = spark.range(50).withColumn("double", F.col("id") * 2).where(F.col("id") % 3 != 0)
    staged = stage_small(source, "test_stage")
    assert sorted(staged.collect()) == sorted(source.collect())
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "Range" not in plan and "FileScan parquet" in plan
