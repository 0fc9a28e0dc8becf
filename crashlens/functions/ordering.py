"""Order-dependent helpers that stay distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import new_run_root

FILE_COL = "_file"
ROW_COL = "_row"


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """Rank rows within each group by ``order`` and keep the first ``k`` (all when ``k`` is None).

    Spark plans this as a per-group limit before the window, so each task
    keeps at most ``k`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("long"))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)


def file_order() -> list[Column]:
    """Ascending file order: file path, then row position within the file."""
    return [F.col(FILE_COL).asc(), F.col(ROW_COL).asc()]


def global_position(df: DataFrame, order: list[Column], col: str = "position") -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them into one task.

    Rows are range-partitioned, sorted and written once with their partition and
    place in it, since partitioning them again could draw other borders.  The small
    table of counts gives each partition its offset, and a row's number is that plus its place.
    """
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    sorted_rows = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    path = new_run_root(df.sparkSession, "positions")
    sorted_rows.write.parquet(path)
    sorted_rows = df.sparkSession.read.schema(sorted_rows.schema).parquet(path)
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna({"_off": 0})
    local = F.col("_mid") - (F.col("_pid").cast("long") * F.lit(1 << 33))
    return (
        sorted_rows.join(F.broadcast(offsets), "_pid")
        .withColumn(col, (F.col("_off") + local + 1).cast("long"))
        .drop("_pid", "_mid", "_off")
    )
