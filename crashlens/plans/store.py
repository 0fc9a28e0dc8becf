"""State kept between runs: one folder per table, run day and attempt, made visible run by run.

A run writes all its tables into folders of its own attempt, then one small marker names the
attempt.  Only marked attempts are read, so a run that stops between two tables leaves nothing
behind that a later run reads, and a rerun of a day replaces that day's tables all at once: up
to its last step readers still get the earlier attempt.  A run reads the newest marked run
strictly before its own day, so a rerun reads what the first attempt read.  Paths may be on any
file system that Hadoop can reach.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MARKERS = "_runs"


class RunStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, pattern: str) -> list[list[str]]:
        """The last two parts of every path that fits, found with one listing."""
        p, fs = self._fs(f"{self.root}/{pattern}")
        return sorted([st.getPath().getParent().getName(), st.getPath().getName()] for st in fs.globStatus(p) or [])

    def run(self, day: date | str) -> Run:
        """A new attempt at one day's run, to be used in a ``with`` block; its end marks the run complete."""
        return Run(self, str(day))

    def attempts(self) -> dict[str, str]:
        """The attempt that counts for every complete run, by run day."""
        marked = self._names(f"{_MARKERS}/run=*/*")
        return {run.removeprefix("run="): marker.split("-", 1)[1] for run, marker in marked}

    def runs(self, table: str) -> dict[str, str]:
        """Folders of a table's complete runs by run day, oldest first."""
        attempts = self.attempts()
        written = {tuple(names) for names in self._names(f"{table}/run=*/*")}
        return {run: f"{self.root}/{table}/run={run}/{name}" for run, name in sorted(attempts.items()) if (f"run={run}", name) in written}

    def read(self, table: str, run: date | str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.runs(table)[str(run)])

    def earlier(self, table: str, run: date | str) -> list[str]:
        """Folders of a table's complete runs before ``run``, oldest first."""
        return [path for day, path in self.runs(table).items() if day < str(run)]


class Run:
    """One attempt at a run: what it writes, and the state that earlier runs left."""

    def __init__(self, store: RunStore, day: str):
        self.store, self.day, self.attempt = store, day, uuid.uuid4().hex[:12]

    def __enter__(self) -> Run:
        return self

    def __exit__(self, error, *_) -> None:
        if error is None:
            self._mark()

    def path(self, table: str) -> str:
        return f"{self.store.root}/{table}/run={self.day}/{self.attempt}"

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write one table of the run and read it back, so that later steps start from stored rows."""
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(self.path(table))
        return self.store.spark.read.schema(df.schema).parquet(self.path(table))

    def previous(self, table: str, schema: StructType | None = None) -> DataFrame | None:
        """The table as the newest complete run before this one left it."""
        earlier = self.store.earlier(table, self.day)
        if not earlier:
            return None
        reader = self.store.spark.read if schema is None else self.store.spark.read.schema(schema)
        return reader.parquet(earlier[-1])

    def previous_day(self, table: str) -> date | None:
        """The day of the run that :meth:`previous` reads."""
        earlier = [day for day in self.store.runs(table) if day < self.day]
        return date.fromisoformat(earlier[-1]) if earlier else None

    def _mark(self) -> None:
        """Markers are numbered, so the last attempt counts; creating one is a single step on any file system."""
        number = len(self.store._names(f"{_MARKERS}/run={self.day}/*"))
        path, fs = self.store._fs(f"{self.store.root}/{_MARKERS}/run={self.day}/{number:06d}-{self.attempt}")
        fs.create(path, False).close()
