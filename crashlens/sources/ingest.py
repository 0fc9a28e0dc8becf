"""Loading raw telemetry exports into date-partitioned tables.

Exports are read with their fixed schemas.  Rows whose event time is
missing or outside ``[2000-01-01, as_of + 1 day)`` are set aside in a
quarantine table; exact repeated rows are dropped; each source is written
partitioned by platform and UTC date.  Writes replace only the partitions
they produce, so a restart after a stop rewrites those partitions instead of
adding to them.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import DateType, StringType, StructField, StructType

from crashlens.functions.timewin import ts_lit, utc, utc_date
from crashlens.sources.schemas import TABLES

SOURCES = {"sessions": "app_sessions", "crashes": "crash_events", "perf": "perf_events"}
EARLIEST = datetime(2000, 1, 1, tzinfo=timezone.utc)


def usable_time(ts, as_of: datetime):
    return ts.isNotNull() & (ts >= ts_lit(EARLIEST)) & (ts < ts_lit(utc(as_of) + timedelta(days=1)))


def read_export(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw export with its fixed schema (parquet or JSON lines)."""
    reader = spark.read.schema(TABLES[table])
    return reader.parquet(path) if fmt == "parquet" else reader.json(path)


def split_rows(raw: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """(kept rows without exact repeats, quarantined rows)."""
    ok = usable_time(F.col("event_timestamp"), as_of)
    kept = raw.where(ok).dropDuplicates().withColumn("date", utc_date(F.col("event_timestamp")))
    return kept, raw.where(~ok | F.col("event_timestamp").isNull())


def ingest_source(raw: DataFrame, as_of: datetime, out_dir: str, source: str) -> DataFrame:
    """Write one source's kept and quarantined rows; return its per-date row counts."""
    spark = raw.sparkSession
    kept, bad = split_rows(raw, as_of)
    for rows, keys, path in (
        (kept, ["platform", "date"], f"{out_dir}/{source}"),
        (bad.withColumn("reason", F.lit("event_time")), ["platform"], f"{out_dir}/quarantine/{source}"),
    ):
        # Only the partitions that have new rows are replaced.  A day's rows are brought together first,
        # so it gets few files; Spark splits days that are too large for one task.
        rows.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)
    kept_schema = StructType(raw.schema.fields + [StructField("date", DateType())])
    held_schema = StructType(raw.schema.fields + [StructField("reason", StringType())])
    written = spark.read.schema(kept_schema).parquet(f"{out_dir}/{source}")
    per_date = written.groupBy("platform", "date").agg(F.count(F.lit(1)).alias("rows"))
    held = (
        spark.read.schema(held_schema).parquet(f"{out_dir}/quarantine/{source}")
        .groupBy("platform")
        .agg(F.count(F.lit(1)).alias("quarantined"))
    )
    return (
        per_date.select(F.lit(source).alias("source"), "platform", F.col("date").cast("date"), "rows", F.lit(0).cast("long").alias("quarantined"))
        .unionByName(
            held.select(F.lit(source).alias("source"), "platform", F.lit(None).cast("date").alias("date"),
                        F.lit(0).cast("long").alias("rows"), F.col("quarantined").cast("long"))
        )
    )


def telemetry_ingest(spark: SparkSession, in_dir: str, out_dir: str, as_of: datetime, fmt: str = "parquet") -> DataFrame:
    """Ingest sessions, crashes and performance exports; one count row per source, platform and date."""
    out = None
    for source, table in SOURCES.items():
        raw = read_export(spark, f"{in_dir.rstrip('/')}/{table}.{fmt}", table, fmt)
        counts = ingest_source(raw, as_of, out_dir, source)
        out = counts if out is None else out.unionByName(counts)
    return out
