"""The tables behind the daily and weekly report cards, in one long table.

Sections: ``matrix`` (scorecard metrics by release), ``trend`` (sparkline of
each stored metric series), ``verdict`` (worse and better metrics per
platform) and ``archive`` (links to recent reports).  Each row is
(section, platform, item, detail, position) so a renderer can lay out any
card from it without further joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fmt(v):
    return F.coalesce(F.format_number(v, 2), F.lit("—"))


def delivery_tables(matrix: DataFrame, levels: DataFrame, verdict: DataFrame, recent: DataFrame) -> DataFrame:
    m = matrix.select(
        F.lit("matrix").alias("section"), "platform", F.col("metric").alias("item"),
        F.concat_ws(
            " | ",
            *[F.concat_ws(" ", F.coalesce(F.col(f"version{i}"), F.lit("—")), _fmt(F.col(f"v{i}"))) for i in range(1, 5)],
            F.concat(F.lit("Δ "), _fmt(F.col("delta"))),
        ).alias("detail"),
        F.lit(None).cast("long").alias("position"),
    )
    t = levels.select(
        F.lit("trend").alias("section"), "platform", F.concat_ws(" ", "version", "metric").alias("item"),
        F.col("sparkline").alias("detail"), F.lit(None).cast("long").alias("position"),
    )
    v = verdict.select(
        F.lit("verdict").alias("section"), "platform", F.col("state").alias("item"),
        F.concat(
            F.lit("worse: "), F.array_join("worse", ", "), F.lit("; better: "), F.array_join("better", ", ")
        ).alias("detail"),
        F.lit(None).cast("long").alias("position"),
    )
    a = recent.select(
        F.lit("archive").alias("section"), F.lit("all").alias("platform"),
        F.concat_ws(" ", "type", "day", "at").alias("item"), F.col("url").alias("detail"), "position",
    )
    return m.unionByName(t).unionByName(v).unionByName(a)
