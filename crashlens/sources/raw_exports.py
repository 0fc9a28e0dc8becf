"""Loading telemetry that arrives as lines of JSON.

Every line used is judged first: is it one JSON object, does it name a real event time, and has
the same text been loaded before?  Only then are the good lines turned into typed rows.  Nothing
is dropped silently: lines that can't be used are kept as they came, each with its reason.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.timewin import ts_lit, utc, utc_date
from crashlens.sources.ingest import EARLIEST, SOURCES
from crashlens.sources.schemas import TABLES

#: Spark's reader is more lenient than the JSON standard unless told so.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_broken"}
#: The one form of a time, digit by digit; a line end after it doesn't pass.
_TIME_FORM = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z\z"
_LINE_KEY = ["platform", "kind", "line_sha256"]


def used_lines(lines: DataFrame) -> DataFrame:
    """The lines to load, with ``fallback``: each platform's sessions come from one feed only.

    A platform that has any real-time session line uses just those, since its batch feed repeats
    them; the others use their batch lines, which is marked as a fallback.
    """
    sessions = F.col("kind") == "sessions"
    live = lines.where(sessions & (F.col("feed") == "realtime")).select("platform").distinct().withColumn("live", F.lit(True))
    feed = F.when(F.col("live"), "realtime").otherwise("batch")
    return lines.join(live, "platform", "left").where(~sessions | (F.col("feed") == feed)).withColumn("fallback", sessions & F.col("live").isNull()).drop("live")


def read_lines(lines: DataFrame, as_of: datetime) -> DataFrame:
    """``event_timestamp``, ``version`` and ``reason`` of each line; the reason is NULL for a usable one.

    The reader stops after the first value, so text after it would go unseen.  Each line is
    therefore read twice, as the only element of a list and as the only member of an object: no
    text can close both.  An object may hold unknown fields, in any order; if a name comes twice,
    the last one counts.  Values nested deeper than 1,000 levels and numbers of more than 1,000
    digits are more than the reader takes, and make a line unusable.
    """
    fields = "array<struct<event_timestamp:variant,application:variant,app_display_version:variant>>"
    parsed = lines.withColumns(
        {
            "_list": F.from_json(F.concat(F.lit("["), "line", F.lit("]")), fields, _STRICT),
            "_member": F.from_json(F.concat(F.lit('{"value":'), "line", F.lit("}")), "_broken string", _STRICT),
        }
    ).withColumn("_record", F.get("_list", F.lit(0)))
    is_object = (F.size("_list") == 1) & F.col("_member._broken").isNull() & F.col("line").rlike(r"\A[ \t\r\n]*\{")
    text = lambda value: F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    time = text(F.col("_record.event_timestamp"))
    nested = F.try_variant_get(F.col("_record.application"), "$.display_version", "variant")
    version = text(F.when(F.col("kind") == "perf", F.col("_record.app_display_version")).otherwise(nested))
    read = parsed.withColumns({"_object": F.coalesce(is_object, F.lit(False)), "_time": F.when(time.rlike(_TIME_FORM), time).try_cast("timestamp"), "_version": version})
    in_range = (F.col("_time") >= ts_lit(EARLIEST)) & (F.col("_time") <= ts_lit(utc(as_of) + timedelta(days=1)))
    reason = F.when(~F.col("_object"), "not_one_object").when(F.col("_time").isNull(), "no_event_time").when(~in_range, "time_out_of_range")
    usable = reason.isNull()
    return read.select(
        *lines.columns, F.when(usable, F.col("_time")).alias("event_timestamp"), F.when(usable, F.col("_version")).alias("version"), reason.alias("reason")
    )


def judge_lines(lines: DataFrame, as_of: datetime, loaded: DataFrame | None = None) -> DataFrame:
    """``state`` of every line used: ``loaded``, ``duplicate`` or ``quarantined``, with what was read from it.

    Of usable lines with equal platform, kind and text the one with the lowest ``line_id`` is
    loaded, unless ``loaded``, the keys of earlier loads, holds that text.  The texts stay behind;
    only their digests are compared.
    """
    read = read_lines(used_lines(lines), as_of).withColumn("line_sha256", F.sha2("line", 256)).drop("line", "feed")
    usable = read.where("reason is null")
    if loaded is not None:
        usable = usable.join(loaded.select(*_LINE_KEY), _LINE_KEY, "left_anti")
    # Copies collapse before the shuffle, and line ids are unique: a line repeated very often burdens no single task.
    first = usable.groupBy(*_LINE_KEY).agg(F.min("line_id").alias("line_id")).select("line_id", F.lit(True).alias("_first"))
    state = F.when(F.col("reason").isNotNull(), "quarantined").when(F.col("_first"), "loaded").otherwise("duplicate")
    return read.join(first, "line_id", "left").select(
        "line_id", "kind", "platform", state.alias("state"), "event_timestamp", "version", "fallback", "reason", "line_sha256"
    )


def loaded_schema(kind: str) -> T.StructType:
    """A kind's table as it is stored: with the digest of each row's line, and its UTC date."""
    return T.StructType([*TABLES[SOURCES[kind]], T.StructField("line_sha256", T.StringType()), T.StructField("date", T.DateType())])


def typed_rows(lines: DataFrame, kind: str) -> DataFrame:
    """Good lines of one kind as rows of its table; fields that are missing or of another type are NULL."""
    table = TABLES[SOURCES[kind]]
    own = T.StructType([f for f in table if f.name not in ("platform", "event_timestamp")])
    record = F.from_json("line", own, _STRICT)
    rows = lines.where(F.col("kind") == kind).withColumn("_record", record)
    columns = [F.col(f.name) if f.name not in own.names else F.col(f"_record.{f.name}") for f in table]
    return rows.select(*columns, "line_sha256", utc_date(F.col("event_timestamp")).alias("date"))
