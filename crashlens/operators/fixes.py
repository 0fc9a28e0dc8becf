"""Crash fix tags in commit subjects, matched to issues and checked against later events.

A tag is the exact text ``[crash:`` followed by eight hex digits and ``]``.
Tags name an issue by its short id, the first eight characters of the issue
id; a short id shared by several issues is ambiguous and updates nothing.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens import config
from crashlens.functions.ordering import top_per_group
from crashlens.functions.timewin import before, rolling
from crashlens.functions.versions import version_key
from crashlens.operators.crashes import ISSUE_SNAPSHOT_SQL
from crashlens.session import stage_small

# A fix tag and its eight hex digits; bare hex, other brackets and other lengths do not match.
FIX_TAG = r"\[crash:([0-9a-fA-F]{8})\]"


def fix_references(commits: DataFrame, as_of: datetime, days: float = config.COMMIT_LOOKBACK_DAYS) -> DataFrame:
    """One row per fix tag occurrence in the subjects of recent commits."""
    recent = commits.where(rolling(F.col("authored_at"), as_of, days))
    tags = recent.select("*", F.explode(F.regexp_extract_all("subject", F.lit(FIX_TAG), 1)).alias("tag"))
    return tags.select(
        F.lower("tag").alias("short_id"),
        F.substring("commit_hash", 1, 8).alias("fix_commit"),
        "commit_hash",
        "platform",
        "authored_at",
        "subject",
    )


def latest_fix(references: DataFrame) -> DataFrame:
    """The newest tagged commit per short id over every repository; ties by hash."""
    return top_per_group(references, ["short_id"], [F.desc("authored_at"), F.asc("commit_hash")], 1).drop("rank")


def known_issues(facts: DataFrame, crashes: DataFrame, as_of: datetime, short_ids: DataFrame | None = None) -> DataFrame:
    """Issue ids known from the fact cache and from crashes before ``as_of``, with a platform.

    The platform is the fact cache's, else the platform most of the issue's
    crashes came from (ties by name).  With ``short_ids`` only issues whose
    prefix is one of them are resolved, so the crash table is cut before the
    per-issue aggregate.
    """
    crash_rows = crashes.where(before(F.col("event_timestamp"), as_of)).select("issue_id", "platform")
    fact_rows = facts.select("issue_id", F.col("platform").alias("fact_platform"))
    if short_ids is not None:
        ids = short_ids.select(F.col("short_id").alias("_sid")).distinct()
        crash_rows = crash_rows.join(ids, F.substring("issue_id", 1, 8) == F.col("_sid"), "left_semi")
        fact_rows = fact_rows.join(ids, F.substring("issue_id", 1, 8) == F.col("_sid"), "left_semi")
    by_platform = crash_rows.groupBy("issue_id", "platform").agg(F.count(F.lit(1)).alias("n"))
    main_platform = by_platform.groupBy("issue_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("platform").alias("p")))["p"].alias("crash_platform")
    )
    return main_platform.join(fact_rows, "issue_id", "full_outer").select(
        "issue_id", F.coalesce("fact_platform", "crash_platform").alias("platform")
    )


def fix_resolution(latest: DataFrame, known: DataFrame) -> DataFrame:
    """Map each short id to its issue: ``mapped`` for one candidate, ``ambiguous`` for several.

    Short ids naming no known issue give no row.
    """
    cand = known.select(F.substring("issue_id", 1, 8).alias("short_id"), "issue_id", F.col("platform").alias("issue_platform"))
    grouped = latest.join(cand, "short_id").groupBy("short_id", "fix_commit", "commit_hash", "platform", "authored_at", "subject").agg(
        F.array_sort(F.collect_set("issue_id")).alias("candidates"),
        F.min(F.struct("issue_id", "issue_platform"))["issue_platform"].alias("issue_platform"),
    )
    mapped = F.size("candidates") == 1
    return grouped.select(
        "short_id",
        F.when(mapped, F.lit("mapped")).otherwise(F.lit("ambiguous")).alias("status"),
        F.when(mapped, F.col("candidates")[0]).alias("issue_id"),
        "candidates",
        F.when(mapped, F.coalesce("issue_platform", "platform")).otherwise(F.col("platform")).alias("platform"),
        "fix_commit",
        "authored_at",
        "subject",
    )


def last_known_event(issue_ids: DataFrame, crashes: DataFrame, details: DataFrame, facts: DataFrame, as_of: datetime) -> DataFrame:
    """Latest instant known for each issue before ``as_of`` from crashes, fetched events and the fact cache."""
    ids = issue_ids.select("issue_id").distinct()
    sources = (
        crashes.where(before(F.col("event_timestamp"), as_of)).select("issue_id", F.col("event_timestamp").alias("t"))
        .unionByName(details.where(before(F.col("event_time"), as_of)).select("issue_id", F.col("event_time").alias("t")))
        .unionByName(facts.where(before(F.col("latest_event"), as_of)).select("issue_id", F.col("latest_event").alias("t")))
    )
    return sources.join(ids, "issue_id", "left_semi").groupBy("issue_id").agg(F.max("t").alias("last_event"))


def fix_status(resolution: DataFrame, crashes: DataFrame, details: DataFrame, facts: DataFrame, as_of: datetime) -> DataFrame:
    """``still_occurring`` when an event came strictly after the fix commit, else ``fixed_unverified``."""
    mapped = resolution.where(F.col("status") == "mapped")
    last = last_known_event(mapped, crashes, details, facts, as_of)
    j = mapped.join(last, "issue_id", "left")
    status = F.when(F.col("last_event") > F.col("authored_at"), F.lit("still_occurring")).otherwise(F.lit("fixed_unverified"))
    return j.select("issue_id", "platform", "fix_commit", "authored_at", "last_event", status.alias("status"), "subject")


def snapshot_with_fixes(snapshot: DataFrame, status: DataFrame) -> DataFrame:
    """Top issues with their fix commit, subject and status, matched on the full issue id."""
    fixes = status.select(
        "issue_id", "fix_commit", F.col("subject").alias("fix_subject"), F.col("status").alias("fix_status")
    )
    return snapshot.join(fixes, "issue_id", "left").select(
        "platform", "issue_id", "issue_title", "events", "users", "latest", "fix_commit", "fix_subject", "fix_status"
    )


def fix_map(resolution: DataFrame, status: DataFrame) -> DataFrame:
    """Resolved short ids with the fix status of the mapped ones."""
    st = status.select("issue_id", F.col("status").alias("fix_status"), "last_event")
    return resolution.join(st, "issue_id", "left").select(
        "short_id", "status", "issue_id", "candidates", "platform", "fix_commit", "authored_at", "fix_status", "last_event"
    )


def platforms_without_commits(commits: DataFrame, platforms: DataFrame, as_of: datetime, days: float = config.COMMIT_LOOKBACK_DAYS) -> DataFrame:
    """Platforms whose repository has no commit in the look-back window."""
    active = commits.where(rolling(F.col("authored_at"), as_of, days)).select("platform").distinct()
    return platforms.join(active, "platform", "left_anti")


def shipped_releases(fixes: DataFrame, release_commits: DataFrame, as_of: datetime) -> DataFrame:
    """For each fix the first release of its issue's platform whose change list holds the commit.

    ``fixes``: one row per issue with ``platform``, ``issue_id`` and the full ``commit_hash``.  A commit
    may stand in a later release too.  Releases tagged after the run don't count yet, and a fix
    that no release holds gives no row.
    """
    first = F.min(F.struct(F.col("tagged_at"), version_key("version").alias("key"), F.col("version")))
    holds = release_commits.where(before(F.col("tagged_at"), as_of)).groupBy("platform", "commit_hash").agg(first.alias("first"))
    return fixes.join(holds, ["platform", "commit_hash"]).select(
        "platform", "issue_id", F.col("first.version").alias("shipped_version"), F.col("first.tagged_at").alias("shipped_at")
    )


def version_ranks(tables: list[DataFrame]) -> DataFrame:
    """Every known version of each platform with its place in natural order; one short row per release."""
    known = reduce(DataFrame.unionByName, (t.select("platform", "version") for t in tables)).where("version is not null").distinct()
    place = F.row_number().over(Window.partitionBy("platform").orderBy(version_key("version"), "version"))
    return stage_small(known.withColumn("rank", place), "version_ranks")


def sessions_around(sessions: DataFrame, ranks: DataFrame) -> DataFrame:
    """For every version, the distinct sessions on lower ones (``sessions_before``) and on it or higher ones (``sessions_after``).

    A session id may occur on several versions.  It counts as lower where its lowest version is, and
    as higher where its highest one is, so two counts per version and their running sums give the
    distinct counts for all versions at once.
    """
    span = sessions.join(ranks, ["platform", "version"]).groupBy("platform", "session_id").agg(F.min("rank").alias("low"), F.max("rank").alias("high"))
    per = span.groupBy("platform", "low", "high").agg(F.count(F.lit(1)).alias("n"))
    lows = per.groupBy("platform", F.col("low").alias("rank")).agg(F.sum("n").alias("lows"))
    highs = per.groupBy("platform", F.col("high").alias("rank")).agg(F.sum("n").alias("highs"))
    order = Window.partitionBy("platform").orderBy("rank")
    all_ranks = ranks.join(lows, ["platform", "rank"], "left").join(highs, ["platform", "rank"], "left")
    total = lambda column, *rows: F.coalesce(F.sum(column).over(order.rowsBetween(*rows)), F.lit(0))
    return all_ranks.select(
        "platform",
        "version",
        "rank",
        total("lows", Window.unboundedPreceding, -1).alias("sessions_before"),
        total("highs", Window.currentRow, Window.unboundedFollowing).alias("sessions_after"),
    )


def fix_effect(shipped: DataFrame, release_commits: DataFrame, sessions: DataFrame, crashes: DataFrame, as_of: datetime) -> DataFrame:
    """Sessions and events of each fixed issue on the releases without its fix and on those with it.

    Releases split at ``shipped_version`` in natural version order; rows without a version are on
    neither side, and repeated rows count once.
    """
    by_version = lambda df, key: df.where(before(F.col("event_timestamp"), as_of)).select(
        "platform", F.col("application.display_version").alias("version"), key, *(c for c in ("issue_id", "is_fatal", "event_timestamp") if c in df.columns and key == "event_id")
    )
    users, events = by_version(sessions, "session_id"), by_version(crashes, "event_id")
    events = events.join(shipped.select("platform", "issue_id"), ["platform", "issue_id"], "left_semi")
    ranks = version_ranks([users, events, shipped.withColumnRenamed("shipped_version", "version"), release_commits])
    around = sessions_around(users, ranks)
    fixes = shipped.join(around.withColumnRenamed("version", "shipped_version"), ["platform", "shipped_version"])
    placed = events.join(ranks.withColumnRenamed("rank", "at"), ["platform", "version"]).join(fixes.select("platform", "issue_id", "rank"), ["platform", "issue_id"])
    # One row per event and side, so that copies of an event count once.
    sides = placed.groupBy("platform", "issue_id", "event_id", (F.col("at") >= F.col("rank")).alias("fixed")).agg(
        F.bool_or("is_fatal").alias("fatal"), F.max("event_timestamp").alias("t")
    )
    counts = sides.groupBy("platform", "issue_id").agg(
        F.count_if(~F.col("fixed")).alias("events_before"),
        F.count_if("fixed").alias("events_after"),
        F.count_if(F.col("fixed") & F.col("fatal")).alias("fatal_after"),
        F.max(F.when(F.col("fixed") & F.col("fatal"), F.col("t"))).alias("last_after"),
    )
    return fixes.drop("rank").join(counts, ["platform", "issue_id"], "left").fillna(0, ["events_before", "events_after", "fatal_after"])


def fix_verification(effect: DataFrame) -> DataFrame:
    """The issue's crashes per hundred sessions before and after its fix; NULL where there were no sessions."""
    rate = lambda side: F.when(F.col(f"sessions_{side}") > 0, F.col(f"events_{side}") / F.col(f"sessions_{side}") * 100).alias(f"rate_{side}")
    return effect.select(
        "issue_id", "platform", "shipped_version", "sessions_before", "events_before", rate("before"), "sessions_after", "events_after", rate("after")
    )


def fix_lifecycle(tracked: DataFrame, fixes: DataFrame, effect: DataFrame) -> DataFrame:
    """Where each tracked issue stands on the way from crash to shipped fix.

    ``unfixed``: no commit names the issue.  ``unreleased``: no release holds its newest fix.
    ``under_watch``: a release holds it, and the issue still has fatal events there or on a later
    one, or nobody has used them yet.  ``gone``: they are in use without a fatal event of the issue.
    """
    known = fixes.select("platform", "issue_id", "fix_commit", "authored_at")
    unfixed = tracked.select("platform", "issue_id").distinct().join(fixes, "issue_id", "left_anti")
    rows = known.unionByName(unfixed, allowMissingColumns=True).join(effect, ["platform", "issue_id"], "left")
    stage = (
        F.when(F.col("fix_commit").isNull(), "unfixed")
        .when(F.col("shipped_version").isNull(), "unreleased")
        .when((F.col("fatal_after") > 0) | (F.col("sessions_after") == 0), "under_watch")
        .otherwise("gone")
    )
    return rows.select(
        "platform",
        "issue_id",
        "fix_commit",
        "authored_at",
        "shipped_version",
        "shipped_at",
        F.col("fatal_after").alias("events_after_fix"),
        F.col("last_after").alias("last_after_fix"),
        stage.alias("stage"),
    )


# Plain SQL (DuckDB) stating the fix tags at the default run instant,
# 2026-06-01 00:00 UTC, with the two-week commit window.

FIX_REFERENCES_SQL = r"""
SELECT lower(tag) AS short_id, substr(commit_hash, 1, 8) AS fix_commit, commit_hash, platform,
       authored_at, subject
FROM (SELECT *, unnest(regexp_extract_all(subject, '\[crash:([0-9a-fA-F]{8})\]', 1)) AS tag
      FROM commit_log
      WHERE authored_at >= TIMESTAMPTZ '2026-05-18 00:00:00+00'
        AND authored_at < TIMESTAMPTZ '2026-06-01 00:00:00+00')
"""

LATEST_FIX_SQL = f"""
SELECT short_id, fix_commit, commit_hash, platform, authored_at, subject FROM (
  SELECT *, row_number() OVER (PARTITION BY short_id ORDER BY authored_at DESC, commit_hash ASC) AS k
  FROM ({FIX_REFERENCES_SQL}))
WHERE k = 1
"""

_BEFORE_RUN = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"

FIX_RESOLUTION_SQL = f"""
WITH lf AS ({LATEST_FIX_SQL}),
     crash_counts AS (
       SELECT issue_id, platform, count(*) AS n FROM crash_events
       WHERE event_timestamp < {_BEFORE_RUN} GROUP BY 1, 2),
     crash_platform AS (
       SELECT issue_id, first(platform ORDER BY n DESC, platform ASC) AS platform
       FROM crash_counts GROUP BY 1),
     known AS (
       SELECT coalesce(f.issue_id, c.issue_id) AS issue_id, coalesce(f.platform, c.platform) AS platform
       FROM issue_facts f FULL OUTER JOIN crash_platform c ON f.issue_id = c.issue_id)
SELECT lf.short_id,
       CASE WHEN count(*) = 1 THEN 'mapped' ELSE 'ambiguous' END AS status,
       CASE WHEN count(*) = 1 THEN min(k.issue_id) END AS issue_id,
       list_sort(list(k.issue_id)) AS candidates,
       CASE WHEN count(*) = 1 THEN min(k.platform) ELSE lf.platform END AS platform,
       lf.fix_commit, lf.authored_at, lf.subject
FROM lf JOIN known k ON substr(k.issue_id, 1, 8) = lf.short_id
GROUP BY lf.short_id, lf.platform, lf.fix_commit, lf.authored_at, lf.subject
"""

_FIX_STATUS_WITH_SUBJECT_SQL = f"""
WITH r AS (SELECT * FROM ({FIX_RESOLUTION_SQL}) WHERE status = 'mapped'),
     ev AS (
       SELECT issue_id, event_timestamp AS t FROM crash_events WHERE event_timestamp < {_BEFORE_RUN}
       UNION ALL
       SELECT issue_id, event_time FROM issue_event_details WHERE event_time < {_BEFORE_RUN}
       UNION ALL
       SELECT issue_id, latest_event FROM issue_facts WHERE latest_event < {_BEFORE_RUN}),
     last AS (SELECT issue_id, max(t) AS last_event FROM ev GROUP BY 1)
SELECT r.issue_id, r.platform, r.fix_commit, r.authored_at, l.last_event,
       CASE WHEN l.last_event > r.authored_at THEN 'still_occurring' ELSE 'fixed_unverified' END AS status,
       r.subject
FROM r LEFT JOIN last l USING (issue_id)
"""

FIX_STATUS_SQL = f"""
SELECT issue_id, platform, fix_commit, authored_at, last_event, status FROM ({_FIX_STATUS_WITH_SUBJECT_SQL})
"""

SNAPSHOT_WITH_FIXES_SQL = f"""
SELECT s.platform, s.issue_id, s.issue_title, s.events, s.users, s.latest,
       f.fix_commit, f.subject AS fix_subject, f.status AS fix_status
FROM ({ISSUE_SNAPSHOT_SQL}) s
LEFT JOIN ({_FIX_STATUS_WITH_SUBJECT_SQL}) f USING (issue_id)
"""
