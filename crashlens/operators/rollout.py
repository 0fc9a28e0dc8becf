"""Releases compared with each other: at the same age, and by what each one fixed and broke."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.timewin import before, day_start, ts_lit, utc_date, utc_date_of
from crashlens.functions.versions import version_key
from crashlens.session import stage_small

RELEASE = ["platform", "version"]


def _by_release(df: DataFrame) -> DataFrame:
    return df.withColumn("version", F.col("application.display_version"))


def tagged_releases(release_commits: DataFrame, as_of: datetime) -> DataFrame:
    """Every release tagged before the run: its first day and the next lower release of its platform."""
    first = release_commits.where(before(F.col("tagged_at"), as_of)).groupBy(*RELEASE).agg(utc_date(F.min("tagged_at")).alias("day_0"))
    below = F.lag("version").over(Window.partitionBy("platform").orderBy(version_key("version"), "version"))
    return first.withColumn("base_version", below)


def rollout_health(releases: DataFrame, sessions: DataFrame, crashes: DataFrame, as_of: datetime) -> DataFrame:
    """Each release's sessions, devices and fatal events from its first day up to every age, and the crash rate of the release before it.

    An id counts from the day it first occurs, so running sums over the days give distinct counts.
    """
    releases = stage_small(releases, "tagged_releases")
    last = utc_date_of(as_of) - timedelta(days=1)
    days = F.sequence(F.lit(0).cast("long"), F.datediff(F.lit(last), "day_0").cast("long"))
    ages = releases.where(F.col("day_0") <= F.lit(last)).select(*RELEASE, "base_version", F.explode(days).alias("age"))

    def first_seen(df: DataFrame, ids: str, name: str) -> DataFrame:
        rows = _by_release(df.where(F.col("event_timestamp") < ts_lit(day_start(last + timedelta(days=1))))).join(releases.select(*RELEASE, "day_0"), RELEASE)
        age = F.datediff(utc_date(F.col("event_timestamp")), F.col("day_0")).cast("long")
        firsts = rows.where(age >= 0).groupBy(*RELEASE, ids).agg(F.min(age).alias("age"))
        return firsts.groupBy(*RELEASE, "age").agg(F.count(ids).alias(name))

    upto = Window.partitionBy(*RELEASE).orderBy("age")
    rows = (
        ages.join(first_seen(sessions, "session_id", "sessions"), [*RELEASE, "age"], "left")
        .join(first_seen(sessions, "instance_id", "devices"), [*RELEASE, "age"], "left")
        .join(first_seen(crashes.where("is_fatal"), "event_id", "crash_events"), [*RELEASE, "age"], "left")
    )
    running = {name: F.coalesce(F.sum(name).over(upto), F.lit(0)) for name in ("sessions", "devices", "crash_events")}
    rows = rows.withColumns(running).withColumn("crash_rate", F.when(F.col("sessions") > 0, F.col("crash_events") / F.col("sessions") * 100))
    rows = stage_small(rows, "rollout")
    base = rows.select("platform", F.col("version").alias("base_version"), "age", F.col("crash_rate").alias("base_crash_rate"))
    return rows.join(base, ["platform", "base_version", "age"], "left").select(
        *RELEASE, "age", "sessions", "devices", "crash_events", "crash_rate", "base_version", "base_crash_rate"
    )


def release_issues(lifecycle: DataFrame, flow: DataFrame) -> DataFrame:
    """Issues that each release fixed, those that still crash with their fix, and those it introduced."""
    shipped = lifecycle.where("shipped_version is not null").select("platform", F.col("shipped_version").alias("version"), "issue_id", "stage")
    part = lambda df, role: df.select(*RELEASE, "issue_id", F.lit(role).alias("role"))
    return part(shipped, "fixed").unionByName(part(shipped.where("stage = 'under_watch'"), "failed")).unionByName(part(flow.where("introduced"), "introduced"))


def release_balance(issues: DataFrame, release_commits: DataFrame, sessions: DataFrame, crashes: DataFrame, as_of: datetime) -> DataFrame:
    """Per release in use: commits, issues by role, sessions, fatal events and crashes per hundred sessions."""
    seen = lambda df: _by_release(df.where(before(F.col("event_timestamp"), as_of))).groupBy(*RELEASE)
    used = seen(sessions).agg(F.count_distinct("session_id").alias("sessions")).where("version is not null")
    parts = [
        release_commits.groupBy(*RELEASE).agg(F.count_distinct("commit_hash").alias("commits")),
        issues.groupBy(*RELEASE).agg(*(F.count_if(F.col("role") == role).alias(role) for role in ("fixed", "failed", "introduced"))),
        seen(crashes.where("is_fatal")).agg(F.count_distinct("event_id").alias("crash_events")),
    ]
    for part in parts:
        used = used.join(part, RELEASE, "left")
    counts = ["commits", "fixed", "failed", "introduced", "sessions", "crash_events"]
    return used.fillna(0, counts).select(*RELEASE, *counts, (F.col("crash_events") / F.col("sessions") * 100).alias("crash_rate"))
