"""Reading the telemetry, commit and state tables of one folder.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of files) and is
read with its explicit schema.  Tables whose meaning depends on line order
(report archive, history file, fetched event details) can carry their file
position as two extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.ordering import FILE_COL, ROW_COL
from crashlens.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, with_file_order: bool = False) -> DataFrame:
    """Read one named table with its fixed schema."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(folder, name))
    if with_file_order:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(FILE_COL),
            F.col("_metadata.row_index").alias(ROW_COL),
        )
    return df


class Tables:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def get(self, name: str, with_file_order: bool = False) -> DataFrame:
        return read_table(self.spark, self.folder, name, with_file_order)

    @property
    def sessions(self) -> DataFrame:
        return self.get("app_sessions")

    @property
    def crashes(self) -> DataFrame:
        return self.get("crash_events")

    @property
    def perf(self) -> DataFrame:
        return self.get("perf_events")

    @property
    def details(self) -> DataFrame:
        return self.get("issue_event_details", with_file_order=True)

    @property
    def commits(self) -> DataFrame:
        return self.get("commit_log")

    @property
    def facts(self) -> DataFrame:
        return self.get("issue_facts")

    @property
    def ledger(self) -> DataFrame:
        return self.get("issue_ledger")

    @property
    def history_file(self) -> DataFrame:
        return self.get("daily_history", with_file_order=True)

    @property
    def archive(self) -> DataFrame:
        return self.get("report_index", with_file_order=True)

    @property
    def release_commits(self) -> DataFrame:
        return self.get("release_commits")

    @property
    def raw_exports(self) -> DataFrame:
        return self.get("raw_exports")


def stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path a file stream can watch for one table.

    A table stored as a folder is watched as is; a table stored as a single
    file is watched through a glob that matches only that file.
    """
    path = table_path(folder, name)
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


# Where each telemetry kind keeps its release version.
VERSION_PATHS = {
    "app_sessions": "application.display_version",
    "crash_events": "application.display_version",
    "perf_events": "app_display_version",
}


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def telemetry_scan(spark: SparkSession, table: str, sources: dict[str, list[str]]) -> DataFrame:
    """One telemetry table over all platforms, each read from its own export.

    ``sources`` maps a platform to its export paths, preferred first (for
    sessions: the real-time export, then the batch one).  A later path is used
    only when every earlier one is confirmed missing; any other read error is
    raised, never answered with a fallback.  Rows carry their ``platform``,
    a ``version`` taken from the kind's own version field, and ``from_fallback``
    telling whether a later path was used.
    """
    parts = []
    for platform, paths in sources.items():
        chosen = next((i for i, p in enumerate(paths) if path_exists(spark, p)), None)
        if chosen is None:
            raise FileNotFoundError(f"no export of {table} for {platform}: {paths}")
        df = spark.read.schema(TABLES[table]).parquet(paths[chosen])
        parts.append(
            df.withColumn("platform", F.lit(platform))
            .withColumn("version", F.col(VERSION_PATHS[table]))
            .withColumn("from_fallback", F.lit(chosen > 0))
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
