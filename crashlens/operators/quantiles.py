"""Exact percentiles of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import stage_small


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, percents: tuple[int, ...] = (50, 95)) -> DataFrame:
    """Per group ``n`` and ``q``: the values at positions ``ceil(percent * n / 100)`` in ascending order.

    Equal values collapse into counts first.  The counts are then split by ranges of group and
    value, so even a huge group lies in many partitions.  A small table of totals says how many
    values precede each part; the wanted value is the lowest one whose running count reaches its
    position.  Rows without a value are left out, and a group without any gives no row.
    """
    order = [*keys, value]
    counts = rows.where(F.col(value).isNotNull()).groupBy(*order).agg(F.count(F.lit(1)).alias("_n"))
    # Written once, since drawing the borders again could move them.
    parts = stage_small(counts.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "value_counts")
    group = Window.partitionBy(*keys)
    totals = parts.groupBy(*keys, "_part").agg(F.sum("_n").alias("_in_part"))
    totals = totals.select(
        *keys,
        "_part",
        F.coalesce(F.sum("_in_part").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_in_part").over(group).alias("n"),
    )
    within = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumn("_upto", F.sum("_n").over(within)).join(totals, [*keys, "_part"]).withColumn("_upto", F.col("_upto") + F.col("_before"))
    position = lambda p: F.expr(f"({p} * n + 99) div 100")
    found = [F.min(F.when(F.col("_upto") >= position(p), F.col(value))) for p in percents]
    return placed.groupBy(*keys, "n").agg(F.array(*found).alias("q"))
