"""Active devices over long windows, from small daily sketches that can be merged.

Each day's devices are kept as one sketch per platform.  A window of days is the union of its
sketches, so a device counts once however often it comes back, and no old session is read again.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.timewin import day_start, ts_lit, utc_date

#: 2 ** 14 registers: a standard error of 0.8 %.
SKETCH_BITS = 14
ACTIVE_DAYS = (1, 7, 28, 90)


def device_sketches(sessions: DataFrame, first: date, until: date) -> DataFrame:
    """One sketch of the devices per platform and UTC day in ``[first, until)``."""
    ts = F.col("event_timestamp")
    rows = sessions.where((ts >= ts_lit(day_start(first))) & (ts < ts_lit(day_start(until))))
    return rows.groupBy("platform", utc_date(ts).alias("day")).agg(F.hll_sketch_agg("instance_id", SKETCH_BITS).alias("devices"))


def rolling_devices(sketches: DataFrame, platforms: DataFrame, first: date, last: date, windows: tuple[int, ...] = ACTIVE_DAYS) -> DataFrame:
    """Per platform and day in ``[first, last]``, about how many devices were active in the days up to it."""
    start = first - timedelta(days=max(windows) - 1)
    days = platforms.select("platform", F.explode(F.sequence(F.lit(start), F.lit(last))).alias("day"))
    held = days.join(sketches, ["platform", "day"], "left")
    # A platform has one short row per day, whatever its number of sessions.
    upto = Window.partitionBy("platform").orderBy("day")
    count = lambda n: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("devices").over(upto.rowsBetween(1 - n, 0))), F.lit(0))
    return held.select("platform", "day", *(count(n).cast("long").alias(f"devices_{n}d") for n in windows)).where(F.col("day") >= F.lit(first))
