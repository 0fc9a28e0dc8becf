"""Merging a run's results into state kept between runs.

These are pure DataFrame functions; ``crashlens.plans.store`` decides where
each run's state is written.  Every merge is repeatable: applying the same
run twice gives the same table.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import config
from crashlens.functions.ordering import FILE_COL, ROW_COL
from crashlens.functions.timewin import ts_lit
from crashlens.sources.history import keep_last_days
from crashlens.sources.schemas import HISTORY, PERF_HISTORY


class EmptySnapshotError(RuntimeError):
    """A snapshot empty on every platform: a failed fetch, not a week without crashes."""


def history_upsert(stored: DataFrame, fresh: DataFrame, run_day: date, keep: int = config.HISTORY_KEEP_DAYS) -> DataFrame:
    """Replace the whole run day with fresh rows, then keep the last ``keep`` run days."""
    cols = [f.name for f in HISTORY.fields]
    merged = stored.select(*cols).where(F.col("day") != F.lit(run_day)).unionByName(fresh.select(*cols))
    return keep_last_days(merged, keep)


def perf_history_append(stored: DataFrame, week: DataFrame, run_day: date, keep: int = config.WEEKLY_HISTORY_KEEP) -> DataFrame:
    """Add this week's start-up percentiles per release, replacing the same day, keeping ``keep`` days each."""
    cols = [f.name for f in PERF_HISTORY.fields]
    rows = week.where(F.col("start_p50_ms").isNotNull() | F.col("start_p95_ms").isNotNull()).select(
        "platform", "version", F.lit(run_day).alias("day"),
        F.col("start_p50_ms").alias("p50"), F.col("start_p95_ms").alias("p95"),
    )
    merged = stored.select(*cols).join(rows.select("platform", "version", "day"), ["platform", "version", "day"], "left_anti")
    merged = merged.unionByName(rows)
    latest = Window.partitionBy("platform", "version").orderBy(F.desc("day"))
    return merged.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= keep).drop("_r")


def issue_fact_upsert(facts: DataFrame, incoming: DataFrame, as_of: datetime, force: bool = False, source: str = "warehouse") -> DataFrame:
    """Insert new issues, update issues whose event count grew, leave the rest; never delete.

    ``incoming`` has one row per issue: platform, title, events, users, latest.
    The ``action`` column says what happened to each row.
    """
    st = facts.select(
        "issue_id", "platform", "title", "events_count_last_seen", "users_last_seen", "latest_event", "source", "last_synced",
        F.lit(True).alias("_stored"),
    )
    inc = incoming.select(
        "issue_id",
        F.col("platform").alias("i_platform"),
        F.col("title").alias("i_title"),
        F.col("events").alias("i_events"),
        F.col("users").alias("i_users"),
        F.col("latest").alias("i_latest"),
        F.lit(True).alias("_incoming"),
    )
    j = st.join(inc, "issue_id", "full_outer")
    action = (
        F.when(F.col("_incoming").isNull(), F.lit("kept"))
        .when(F.col("_stored").isNull() | F.lit(force), F.lit("insert"))
        .when(F.col("i_events") > F.col("events_count_last_seen"), F.lit("update"))
        .otherwise(F.lit("hit"))
    )
    j = j.withColumn("action", action)
    ins = F.col("action") == "insert"
    upd = ins | (F.col("action") == "update")
    now = ts_lit(as_of)
    return j.select(
        "issue_id",
        F.when(ins, F.col("i_platform")).otherwise(F.col("platform")).alias("platform"),
        F.when(ins, F.col("i_title")).otherwise(F.col("title")).alias("title"),
        F.when(upd, F.col("i_events")).otherwise(F.col("events_count_last_seen")).cast("long").alias("events_count_last_seen"),
        F.when(upd, F.col("i_users")).otherwise(F.col("users_last_seen")).cast("long").alias("users_last_seen"),
        F.when(upd, F.col("i_latest")).otherwise(F.col("latest_event")).alias("latest_event"),
        F.when(ins, F.lit(source)).otherwise(F.col("source")).alias("source"),
        F.when(upd, now).otherwise(F.col("last_synced")).alias("last_synced"),
        "action",
    )


def fact_upsert_counts(upserted: DataFrame) -> DataFrame:
    return upserted.groupBy("action").agg(F.count(F.lit(1)).alias("issues"))


def event_identity() -> F.Column:
    """An event is its id; without one, its time plus blame frame."""
    has_id = F.col("event_id").isNotNull()
    return F.struct(
        F.col("event_id").alias("id"),
        F.when(~has_id, F.col("event_time")).alias("t"),
        F.when(~has_id, F.col("blame_frame.symbol")).alias("symbol"),
        F.when(~has_id, F.col("blame_frame.library")).alias("library"),
    )


def first_per_identity(events: DataFrame) -> DataFrame:
    """One whole row ``r`` per ``identity``, the first in file order; a partial aggregate, so copies collapse map-side."""
    row = F.struct(*(c for c in events.columns if c not in (FILE_COL, ROW_COL)))
    pos = F.struct(F.col(FILE_COL), F.col(ROW_COL))
    return events.withColumn("identity", event_identity()).groupBy("identity").agg(F.min_by(row, pos).alias("r"))


def _content(side: str, row: T.StructType) -> F.Column:
    """A stored row in a form that can be compared; maps become sorted lists."""
    column = {f.name: F.col(f"{side}.r.{f.name}") for f in row}
    column |= {f.name: F.array_sort(F.map_entries(column[f.name])) for f in row if isinstance(f.dataType, T.MapType)}
    return F.struct(*(c.alias(name) for name, c in column.items()))


def issue_event_merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored events plus incoming events not stored yet; stored rows win.

    Returns one whole row per identity with a ``origin`` column (``stored`` or
    ``added``) and ``changed`` set on stored rows that came again with
    different content.
    """
    st = first_per_identity(stored)
    inc = first_per_identity(incoming)
    both = st.alias("s").join(inc.alias("i"), "identity", "full_outer")
    changed = F.col("s.r").isNotNull() & F.col("i.r").isNotNull() & ~_content("s", st.schema["r"].dataType).eqNullSafe(_content("i", inc.schema["r"].dataType))
    return both.select(
        F.coalesce(F.col("s.r"), F.col("i.r")).alias("r"),
        F.when(F.col("s.r").isNotNull(), F.lit("stored")).otherwise(F.lit("added")).alias("origin"),
        changed.alias("changed"),
        F.col("i.r").isNotNull().alias("incoming"),
    ).select("r.*", "origin", "changed", "incoming")


def merge_counts(merged: DataFrame) -> DataFrame:
    """How many incoming events were new, already stored, or stored but changed."""
    return merged.agg(
        F.count_if(F.col("origin") == "added").alias("new"),
        F.count_if((F.col("origin") == "stored") & F.col("incoming")).alias("already_stored"),
        F.count_if(F.col("changed")).alias("changed"),
    )


def promoted_baseline(snapshot_rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """This run's snapshot for the platforms it covers; earlier rows for the platforms it lacks."""
    if earlier is None:
        return snapshot_rows
    covered = snapshot_rows.select("platform").distinct()
    return snapshot_rows.unionByName(earlier.join(covered, "platform", "left_anti"))


def require_rows(snapshot_rows: DataFrame) -> None:
    """Refuse a snapshot with no row on any platform."""
    if snapshot_rows.isEmpty():
        raise EmptySnapshotError("the issue snapshot is empty on every platform; the previous baseline is kept")
