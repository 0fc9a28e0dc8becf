"""The archive of published reports: union, last-write-wins, retention and recent list.

The archive is one row per published report.  Legacy lines have no type and
are weekly reports.  Within a (type, day) the last line in file order wins.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens import config
from crashlens.functions.ordering import FILE_COL, ROW_COL, global_position
from crashlens.functions.timewin import utc_date_of

ARCHIVE_COLUMNS = ["type", "day", "url", "at", "versions", "ios", "android"]
# A key ends in -YYYY-MM-DD when it is dated.
DATED_KEY = r"-(\d{4}-\d{2}-\d{2})$"


def archive_union(archive: DataFrame) -> DataFrame:
    """Every line once, duplicates kept; untyped legacy lines become weekly."""
    return archive.withColumn("type", F.coalesce(F.col("type"), F.lit("weekly")))


def archive_upsert(archive: DataFrame) -> DataFrame:
    """The last line in file order of each (type, day); NULL type is a value of its own."""
    pos = F.struct(F.col(FILE_COL), F.col(ROW_COL))
    last = archive.groupBy("type", "day").agg(F.max_by(F.struct(*[c for c in archive.columns]), pos).alias("r"))
    return last.select("r.*")


def retention_filter(archive: DataFrame, as_of: datetime, days: int = config.ARCHIVE_KEEP_DAYS) -> DataFrame:
    """Drop lines whose key is dated before the cut-off; undated keys stay."""
    cutoff = utc_date_of(as_of) - timedelta(days=days)
    key = F.concat(F.coalesce(F.col("type"), F.lit("legacy")), F.lit("-"), F.col("day"))
    dated = F.try_to_date(F.regexp_extract(key, DATED_KEY, 1), "yyyy-MM-dd")
    ok = F.regexp_extract(key, DATED_KEY, 1) != ""
    return archive.where(~ok | dated.isNull() | (dated >= F.lit(cutoff)))


def archive_recent(archive: DataFrame, daily_keep: int = config.ARCHIVE_DAILY_SHOWN) -> DataFrame:
    """The last ``daily_keep`` daily entries and all weekly ones, numbered newest first."""
    newest = [F.desc("day"), F.desc_nulls_last("at")]
    daily_rank = F.row_number().over(Window.partitionBy("type").orderBy(*newest, F.asc("url")))
    kept = archive.withColumn("_r", daily_rank).where((F.col("type") != "daily") | (F.col("_r") <= daily_keep)).drop("_r")
    numbered = global_position(kept, [F.desc("day"), F.desc_nulls_last("at"), F.asc("type"), F.asc("url")])
    newest_weekly = F.max(F.struct(F.col("day"), F.coalesce(F.col("at"), F.lit("")), F.col("url"))).over(
        Window.partitionBy("type")
    )["url"]
    return numbered.withColumn("latest_weekly", (F.col("type") == "weekly") & (F.col("url") == newest_weekly))


# Plain SQL (DuckDB) over the archive registered as a view under its name,
# at the default run instant 2026-06-01 00:00 UTC; tests compare with it.
ARCHIVE_UNION_SQL = """
SELECT coalesce(type, 'weekly') AS type, day, url, "at", versions, ios, android FROM report_index
"""

RETENTION_FILTER_SQL = r"""
SELECT type, day, url, "at", versions, ios, android FROM report_index
WHERE coalesce(TRY_CAST(regexp_extract(coalesce(type, 'legacy') || '-' || day, '-(\d{4}-\d{2}-\d{2})$', 1) AS DATE)
               >= DATE '2026-03-03', true)
"""
