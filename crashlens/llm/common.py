"""Helpers shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.session import new_run_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, and work that
    several of them need is done once.
    """
    path = new_run_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_crc32(id_col: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``; the fold of a row."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``mapInArrow`` on executors that get this library with the job, so that none needs it installed."""
    context = df.sparkSession.sparkContext
    _send_library(context.applicationId, context.addPyFile)
    return df.mapInArrow(function, schema)


@lru_cache(maxsize=1)
def _send_library(application: str, add: Callable[[str], None]) -> None:
    package = Path(__file__).resolve().parents[1]
    add(shutil.make_archive(f"{tempfile.mkdtemp(prefix='library-')}/{package.name}", "zip", package.parent, package.name))
