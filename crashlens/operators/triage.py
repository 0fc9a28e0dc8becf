"""Root-cause leads for top issues from their fetched crash events.

For each tracked issue the fetched events are summarised into the most
common blame frame, the most common frame of the crashed thread, the device
model, OS version, process state and last breadcrumb before the crash, each
with its share, and one plain-language summary line.  Every feature is a
(issue, feature, value) count, so an issue with many events costs one
partial aggregate, not a collected list.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.ordering import top_per_group
from crashlens.functions.timewin import before
from crashlens.operators.state import first_per_identity

# The crashed thread is the block before the first "Thread <n>:" header that follows it.
CRASHED_BLOCK = r"(?s)^(.*?)(?:\nThread \d+:|$)"
# A stack frame line: index, image, address, symbol, offset.
FRAME = r"(?m)^\d+\s+\S+\s+0x[0-9a-fA-F]+\s+(.+?) \+ \d+\s*$"
FEATURES = ("blame", "frame", "device", "os", "process_state", "last_breadcrumb")


def _features(details: DataFrame) -> DataFrame:
    crashed = F.regexp_extract(F.col("threads"), CRASHED_BLOCK, 1)
    frames = F.array_distinct(F.regexp_extract_all(crashed, F.lit(FRAME), 1))
    steps = F.split(F.col("breadcrumbs"), ";")
    base = details.select(
        "issue_id",
        F.inline(F.array(
            F.struct(F.lit("blame").alias("feature"),
                     F.array(F.concat_ws(" @ ", F.col("blame_frame.symbol"), F.col("blame_frame.library"))).alias("values")),
            F.struct(F.lit("frame").alias("feature"), frames.alias("values")),
            F.struct(F.lit("device").alias("feature"), F.array(F.col("device.model")).alias("values")),
            F.struct(F.lit("os").alias("feature"), F.array(F.col("os_version")).alias("values")),
            F.struct(F.lit("process_state").alias("feature"), F.array(F.col("process_state")).alias("values")),
            F.struct(F.lit("last_breadcrumb").alias("feature"),
                     F.array(F.when(F.size(steps) > 0, F.element_at(steps, -1))).alias("values")),
        )),
    )
    return base.select("issue_id", "feature", F.explode("values").alias("value")).where(
        F.col("value").isNotNull() & (F.col("value") != "")
    )


def root_cause_leads(tracked: DataFrame, details: DataFrame, as_of: datetime) -> DataFrame:
    """One row per tracked issue with its strongest leads and a summary sentence.

    Events fetched twice count once, and events from ``as_of`` on don't count.
    """
    ids = tracked.select("issue_id").distinct()
    rows = first_per_identity(details.where(before(F.col("event_time"), as_of)).join(ids, "issue_id", "left_semi")).select("r.*")
    fetched = rows.groupBy("issue_id").agg(F.count(F.lit(1)).alias("fetched"))
    counts = _features(rows).groupBy("issue_id", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    top = top_per_group(counts, ["issue_id", "feature"], [F.desc("n"), F.asc("value")], 1).drop("rank")
    wide = top.groupBy("issue_id").agg(
        *[F.max(F.when(F.col("feature") == f, F.col("value"))).alias(f) for f in FEATURES],
        *[F.max(F.when(F.col("feature") == f, F.col("n"))).alias(f"{f}_n") for f in FEATURES],
    )
    j = tracked.join(fetched, "issue_id", "left").join(wide, "issue_id", "left")

    def share(f: str):
        return F.round(F.col(f"{f}_n").cast("double") * 100 / F.col("fetched"), 1)

    def clause(text: str, f: str):
        return F.when(F.col(f).isNotNull(), F.format_string(text, F.col(f), share(f)))

    summary = F.when(
        F.coalesce(F.col("fetched"), F.lit(0)) == 0, F.lit("No detailed events fetched yet.")
    ).otherwise(
        F.concat_ws(
            " ",
            F.format_string("%d fetched events.", F.col("fetched")),
            clause("Blamed on %s (%.1f%%).", "blame"),
            clause("Crashed thread passes through %s (%.1f%%).", "frame"),
            clause("Device %s (%.1f%%),", "device"),
            clause("OS %s (%.1f%%).", "os"),
            clause("Process state %s (%.1f%%).", "process_state"),
            clause("Last step before the crash: %s (%.1f%%).", "last_breadcrumb"),
        )
    )
    return j.select(
        "platform", "issue_id", "title", "events",
        F.coalesce("fetched", F.lit(0)).cast("long").alias("fetched"),
        F.col("blame").alias("blame_frame"), share("blame").alias("blame_share"),
        F.col("frame").alias("top_frame"), share("frame").alias("frame_share"),
        F.col("device").alias("device_model"), share("device").alias("device_share"),
        F.col("os").alias("os_version"), share("os").alias("os_share"),
        "process_state", "last_breadcrumb", share("last_breadcrumb").alias("breadcrumb_share"),
        summary.alias("summary"),
    )
