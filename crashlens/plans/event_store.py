"""A lasting store of detailed crash events that fetches only what has news.

Every run adds a part with just the events it brought; no stored event is touched again.  Beside
it lies a mark per issue: how many events the issue had when it was last fetched.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.ordering import FILE_COL, ROW_COL
from crashlens.functions.timewin import before, utc_date_of
from crashlens.operators import crashes as C
from crashlens.operators.state import event_identity
from crashlens.plans.store import RunStore
from crashlens.sources.schemas import ISSUE_EVENT_DETAILS
from crashlens.sources.tables import Tables

STORED_EVENTS = T.StructType([*ISSUE_EVENT_DETAILS, T.StructField("fetched_on", T.DateType())])
FETCH_MARKS = "platform string, issue_id string, events long"
_ISSUE = ["platform", "issue_id"]


def fetch_plan(snapshot: DataFrame, marks: DataFrame) -> DataFrame:
    """What to do with each top issue: ``fetched`` for the first time, ``partly`` as it has news, or ``skipped``."""
    now = snapshot.groupBy(*_ISSUE).agg(F.sum("events").alias("events"))
    last = marks.select(*_ISSUE, F.col("events").alias("last_events"))
    outcome = F.when(F.col("last_events").isNull(), "fetched").when(F.col("events") > F.col("last_events"), "partly").otherwise("skipped")
    return now.join(last, _ISSUE, "left").select(*_ISSUE, "events", outcome.alias("outcome"))


def events_to_add(details: DataFrame, stored: DataFrame) -> DataFrame:
    """Whole events whose identity isn't stored yet, each from its first row in file order.

    Within an issue an event is its id, or without one its time and blame frame.  Stored rows are
    read for their identity only, and both steps use one partitioning.
    """
    key = [*_ISSUE, "identity"]
    row = F.struct(*ISSUE_EVENT_DETAILS.names)
    known = stored.withColumn("identity", event_identity()).select(*key)
    fresh = details.withColumn("identity", event_identity()).join(known, key, "left_anti")
    return fresh.groupBy(*key).agg(F.min_by(row, F.struct(FILE_COL, ROW_COL)).alias("row")).select("row.*")


def fetch_events(tables: Tables, store: RunStore, as_of: datetime) -> None:
    """One weekly fetch: the details before ``as_of`` of every top issue that is new or has more events than at its last fetch.

    Also writes how many issues were fetched, partly fetched and skipped.  A rerun starts from the
    same earlier runs and so writes the same.
    """
    day = utc_date_of(as_of)
    with store.run(day) as run:
        marks = run.previous("fetch_marks")
        marks = marks if marks is not None else store.spark.createDataFrame([], FETCH_MARKS)
        plan = run.write("fetch_plan", fetch_plan(C.issue_snapshot(tables.crashes, as_of), marks))
        due = plan.where("outcome != 'skipped'").select(*_ISSUE, "events")
        details = tables.details.where(before(F.col("event_time"), as_of)).join(due.select(*_ISSUE), _ISSUE, "left_semi")
        run.write("events", events_to_add(details, stored_events(store, run.day)).withColumn("fetched_on", F.lit(day)))
        run.write("fetch_marks", marks.join(due, _ISSUE, "left_anti").unionByName(due))
        run.write("fetch_counts", plan.groupBy("outcome").agg(F.count(F.lit(1)).alias("issues")))


def stored_events(store: RunStore, before_day: str | None = None) -> DataFrame:
    """Every stored event, or those that the runs before a day brought."""
    paths = store.earlier("events", before_day) if before_day else store.runs("events").values()
    parts = (store.spark.read.schema(STORED_EVENTS).parquet(path) for path in paths)
    return reduce(DataFrame.unionByName, parts, store.spark.createDataFrame([], STORED_EVENTS))
