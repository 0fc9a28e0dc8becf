"""Daily performance per release kept current from the performance stream.

The aggregate state is one small buffer per (platform, version, day), so no
watermark is needed: the source lags about 36 hours, and no day is closed
before its rows arrive.  Percentiles come from the mergeable sketch; the
rest is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.timewin import utc_date
from crashlens.operators.performance import daily_perf_stats
from crashlens.sources.schemas import PERF_EVENTS
from crashlens.streaming.sink import current_rows, epoch_writer, run_to_end

KEYS = ["platform", "version", "day"]


def perf_daily(perf: DataFrame) -> DataFrame:
    keyed = perf.select(
        "platform", F.col("app_display_version").alias("version"), utc_date(F.col("event_timestamp")).alias("day"),
        "event_type", "event_name", "trace_info", "network_info",
    )
    return daily_perf_stats(keyed, KEYS)


def run_perf_daily(spark: SparkSession, perf_path: str, work_dir: str) -> DataFrame:
    perf = spark.readStream.schema(PERF_EVENTS).parquet(perf_path)
    run_to_end(perf_daily(perf).writeStream.outputMode("update").foreachBatch(epoch_writer(f"{work_dir}/out")), f"{work_dir}/checkpoint")
    return current_rows(spark, f"{work_dir}/out", KEYS)
