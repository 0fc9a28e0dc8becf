"""The weekly issue ledger and its append-only timeline.

The ledger holds one row per current issue: when it was first seen in its
current streak, its disposition, whether it is new this week, and the note a
person left on it, which is never overwritten.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.crashes import collapse_titles
from crashlens.operators.fixes import SNAPSHOT_WITH_FIXES_SQL

LEDGER_COLUMNS = [
    "issue_id", "platform", "title", "type", "first_seen", "disposition", "badge", "events", "note", "fix_commit", "fix_subject",
]


def _current_issues(snapshot_fixes: DataFrame) -> DataFrame:
    titles = collapse_titles(snapshot_fixes.select("platform", "issue_id", "issue_title", "events"))
    fixes = snapshot_fixes.groupBy("platform", "issue_id").agg(
        F.max("fix_commit").alias("cur_fix_commit"),
        F.max("fix_subject").alias("cur_fix_subject"),
        F.max("fix_status").alias("fix_status"),
    )
    return titles.join(fixes, ["platform", "issue_id"])


def issue_ledger_update(snapshot_fixes: DataFrame, previous: DataFrame, run_day: date) -> DataFrame:
    """The new ledger: current issues only, carrying first sighting, disposition and note."""
    cur = _current_issues(snapshot_fixes)
    prev = previous.select(
        "issue_id",
        "platform",
        F.col("first_seen").alias("prev_first_seen"),
        F.col("disposition").alias("prev_disposition"),
        F.col("note").alias("prev_note"),
        F.col("fix_commit").alias("prev_fix_commit"),
        F.col("fix_subject").alias("prev_fix_subject"),
        F.lit(True).alias("known"),
    )
    j = cur.join(prev, ["issue_id", "platform"], "left")
    return j.select(
        "issue_id",
        "platform",
        "title",
        F.lit("FATAL").alias("type"),
        F.coalesce("prev_first_seen", F.lit(run_day)).alias("first_seen"),
        F.coalesce(F.col("fix_status"), F.nullif(F.col("prev_disposition"), F.lit("")), F.lit("unhandled")).alias("disposition"),
        F.when(F.col("known"), F.lit("carried")).otherwise(F.lit("new")).alias("badge"),
        F.col("events").cast("long").alias("events"),
        F.col("prev_note").alias("note"),
        F.coalesce("cur_fix_commit", "prev_fix_commit").alias("fix_commit"),
        F.coalesce("cur_fix_subject", "prev_fix_subject").alias("fix_subject"),
    )


def timeline_entries(changes: DataFrame, snapshot_fixes: DataFrame, run_day: date) -> DataFrame:
    """Candidate entries of one run: every issue change and every fix status."""
    change_rows = changes.select(
        F.lit(run_day).alias("day"), "platform", "issue_id", "kind", "title",
        F.col("events").cast("long").alias("events"), F.lit(None).cast("string").alias("fix_commit"),
    )
    cur = _current_issues(snapshot_fixes).where(F.col("fix_status").isNotNull())
    fix_rows = cur.select(
        F.lit(run_day).alias("day"), "platform", "issue_id", F.col("fix_status").alias("kind"), "title",
        F.col("events").cast("long").alias("events"), F.col("cur_fix_commit").alias("fix_commit"),
    )
    return change_rows.unionByName(fix_rows)


def issue_timeline(log: DataFrame, changes: DataFrame, snapshot_fixes: DataFrame, run_day: date) -> DataFrame:
    """The log with this run's entries appended; earlier entries never change.

    A fix status is logged once per (issue, commit, status); a rerun of the
    same day adds nothing.
    """
    entries = timeline_entries(changes, snapshot_fixes, run_day)
    logged_fixes = log.where(F.col("fix_commit").isNotNull()).select("issue_id", "fix_commit", "kind").distinct()
    fresh_fixes = entries.where(F.col("fix_commit").isNotNull()).join(logged_fixes, ["issue_id", "fix_commit", "kind"], "left_anti")
    fresh = entries.where(F.col("fix_commit").isNull()).unionByName(fresh_fixes).join(
        log.select("day", "platform", "issue_id", "kind"), ["day", "platform", "issue_id", "kind"], "left_anti"
    )
    return log.unionByName(fresh)


# Plain SQL (DuckDB) at the default run instant, 2026-06-01 00:00 UTC, over
# tables registered as views under their names; tests compare with it.
ISSUE_LEDGER_UPDATE_SQL = f"""
WITH cur AS (
  SELECT platform, issue_id,
         first(issue_title ORDER BY events DESC, issue_title ASC NULLS LAST) AS title,
         sum(events) AS events, max(fix_status) AS fix_status,
         max(fix_commit) AS fix_commit, max(fix_subject) AS fix_subject
  FROM ({SNAPSHOT_WITH_FIXES_SQL})
  GROUP BY 1, 2)
SELECT c.issue_id, c.platform, c.title, 'FATAL' AS type,
       coalesce(p.first_seen, DATE '2026-06-01') AS first_seen,
       coalesce(c.fix_status, nullif(p.disposition, ''), 'unhandled') AS disposition,
       CASE WHEN p.issue_id IS NOT NULL THEN 'carried' ELSE 'new' END AS badge,
       c.events, p.note,
       coalesce(c.fix_commit, p.fix_commit) AS fix_commit,
       coalesce(c.fix_subject, p.fix_subject) AS fix_subject
FROM cur c LEFT JOIN issue_ledger p ON p.issue_id = c.issue_id AND p.platform = c.platform
"""
