"""Loads of JSON-lines exports into typed tables that grow from load to load."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.timewin import utc_date_of
from crashlens.plans.store import RunStore
from crashlens.sources.ingest import SOURCES
from crashlens.sources.raw_exports import judge_lines, loaded_schema, typed_rows


def load_exports(lines: DataFrame, store: RunStore, as_of: datetime) -> DataFrame:
    """One load of the exports into the store; returns the state of every line used.

    Writes a table per kind, partitioned by platform and UTC date, the quarantined lines as they
    came with their reasons, and the platforms whose sessions fell back to the batch feed.  They
    become visible together.  A rerun replaces its own load, and a later load leaves out what
    earlier ones hold, so no record is added twice.  A source that can't be read fails the load.
    """
    with store.run(utc_date_of(as_of)) as run:
        states = run.write("line_states", judge_lines(lines, as_of, loaded_keys(store, run.day)))
        outcome = states.select("line_id", "state", "reason", "event_timestamp", "line_sha256")
        held = lines.join(outcome.where("state != 'duplicate'"), "line_id")
        # Rows of one day go to few files, and a huge day is split.
        for kind in SOURCES:
            run.write(kind, typed_rows(held.where("state = 'loaded'"), kind).hint("rebalance", "platform", "date"), ["platform", "date"])
        run.write("quarantine", held.where("state = 'quarantined'").select(*lines.columns, "reason"), ["kind", "platform"])
        run.write("batch_fallback", states.where("fallback").groupBy("platform").agg(F.count(F.lit(1)).alias("lines")))
    return states.drop("reason", "line_sha256")


def loaded_keys(store: RunStore, before: str) -> DataFrame:
    """Platform, kind and digest of every line that the loads before a day brought."""
    kinds = (loaded_table(store, kind, before).select("platform", F.lit(kind).alias("kind"), "line_sha256") for kind in SOURCES)
    return reduce(DataFrame.unionByName, kinds)


def loaded_table(store: RunStore, kind: str, before: str | None = None) -> DataFrame:
    """All rows of one kind that complete loads have brought, or those before a day."""
    paths = store.earlier(kind, before) if before else store.runs(kind).values()
    loads = (store.spark.read.schema(loaded_schema(kind)).parquet(path) for path in paths)
    return reduce(DataFrame.unionByName, loads, store.spark.createDataFrame([], loaded_schema(kind)))
