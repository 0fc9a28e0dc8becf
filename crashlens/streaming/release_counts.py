"""Daily release counts kept current from the session and crash streams.

Per (platform, version, UTC day): distinct sessions, distinct fatal events
and distinct affected installations.  Both streams become one stream of
(key, kind, id) records; a stateful de-duplication keeps the first sighting
of each id, and a running count per key follows.  There is no watermark:
late rows count in their own day however late they arrive, and the state
holds one entry per distinct id (kept in the state store, which spills to
disk with the RocksDB provider).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.timewin import utc_date
from crashlens.sources.schemas import APP_SESSIONS, CRASH_EVENTS
from crashlens.streaming.sink import current_rows, epoch_writer, run_to_end

KEYS = ["platform", "version", "day"]


def count_records(sessions: DataFrame, crashes: DataFrame) -> DataFrame:
    s = sessions.select(
        "platform", F.col("application.display_version").alias("version"), utc_date(F.col("event_timestamp")).alias("day"),
        F.lit("s").alias("kind"), F.col("session_id").alias("id"),
    )
    fatal = F.col("is_fatal")
    c = crashes.select(
        "platform", F.col("application.display_version").alias("version"), utc_date(F.col("event_timestamp")).alias("day"),
        F.inline(F.array(
            F.struct(F.lit("c").alias("kind"), F.when(fatal, F.col("event_id")).alias("id")),
            F.struct(F.lit("i").alias("kind"), F.when(fatal, F.col("installation_uuid")).alias("id")),
            # Keeps the key of a day that has only non-fatal crashes.
            F.struct(F.lit("k").alias("kind"), F.lit("").alias("id")),
        )),
    ).where(F.col("id").isNotNull())
    return s.unionByName(c)


def release_counts(records: DataFrame) -> DataFrame:
    firsts = records.dropDuplicates([*KEYS, "kind", "id"])
    return firsts.groupBy(*KEYS).agg(
        F.count_if(F.col("kind") == "s").alias("sessions"),
        F.count_if(F.col("kind") == "c").alias("crash_events"),
        F.count_if(F.col("kind") == "i").alias("affected_installs"),
    )


def run_release_counts(spark: SparkSession, sessions_path: str, crashes_path: str, work_dir: str) -> DataFrame:
    sessions = spark.readStream.schema(APP_SESSIONS).parquet(sessions_path)
    crashes = spark.readStream.schema(CRASH_EVENTS).parquet(crashes_path)
    counts = release_counts(count_records(sessions, crashes))
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(epoch_writer(f"{work_dir}/out")), f"{work_dir}/checkpoint")
    rows = current_rows(spark, f"{work_dir}/out", KEYS)
    return rows.select(
        *KEYS, *[F.col(c).cast("long").alias(c) for c in ("sessions", "crash_events", "affected_installs")]
    )
