"""Writing result tables as files that read back unchanged.

Scorecards go out as JSON partitioned by platform and version; issue rows
as CSV with a header.  The CSV options keep commas, quotes, line breaks,
non-ASCII text and leading or trailing spaces intact, and tell a NULL title
(written as \\N) from an empty one (a quoted empty field).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
}


class ExportMismatch(RuntimeError):
    """Rows read back differ from the rows written."""


def write_json(df: DataFrame, path: str, partition_by: list[str]) -> None:
    df.write.mode("overwrite").partitionBy(*partition_by).option("ignoreNullFields", "false").json(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS, emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue="").csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def check_round_trip(written: DataFrame, read_back: DataFrame) -> None:
    """Raise unless both sides hold the same rows, repeats included."""
    cols = written.columns
    a, b = written.select(*cols), read_back.select(*cols)
    if not a.exceptAll(b).isEmpty() or not b.exceptAll(a).isEmpty():
        raise ExportMismatch("exported rows do not read back unchanged")
