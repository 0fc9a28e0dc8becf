"""Exact duplicate removal by sorting content.

Rows are range-partitioned on (first bytes, digest, id) of the normalised text and
sorted on disk where memory runs out, so equal texts end up next to each other and each
row needs comparing only with its neighbour.  The id is part of the key, so the range
splitters can cut a huge group of copies into many tasks; its pieces are put together
from one row per piece.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.common import map_batches, stage

_WHITE_SPACE = re.compile(r"[\x20\x09-\x0D]+")
#: Splitters are sampled through Spark's driver, so the sort key holds only this much text.
_HEAD_CHARS = 16


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Texts are equal when they are the same after each run of ASCII white space becomes one
    space; NULL counts as empty.  Of each group the row with the smallest id stays; a NULL id
    stays only where the group has no other, and of rows that share the smallest id one stays.

    Returns ``row`` (a struct of the columns in ``carry``, by default the id), ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text in UTF-8).
    """
    normal = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    keyed = (
        docs.select(
            F.struct(*(F.col(f"`{c}`") for c in carry or [id_col])).alias("row"),
            F.col(id_col).alias("id"),
            F.col(text_col).alias("text"),
            normal.alias("normal"),
        )
        .withColumns({"head": F.substring("normal", 1, _HEAD_CHARS), "text_sha256": F.sha2("normal", 256)})
        .drop("normal", *(["text"] if carry and text_col in carry else []))
    )
    order = [F.col("head"), F.col("text_sha256"), F.asc_nulls_last("id")]
    placed = keyed.repartitionByRange(*order).sortWithinPartitions(*order).drop("head")
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [
            placed.schema["row"],
            placed.schema["text_sha256"],
            T.StructField("run_id", id_type),
            T.StructField("run_size", T.LongType()),
            T.StructField("part", T.IntegerType()),
            T.StructField("first", T.BooleanType()),
            T.StructField("outer", T.BooleanType()),
        ]
    )
    runs = stage(map_batches(placed, _mark_runs(text_col), schema), "content-runs")
    # At most two runs a partition touch its borders, so this stays small at any input size.
    across = (
        runs.where("outer and first")
        .groupBy("text_sha256")
        .agg(F.min(F.struct("part", "run_id")).alias("lead"), F.sum("run_size").alias("total"), F.lit(True).alias("outer"))
    )
    return runs.join(F.broadcast(across), ["text_sha256", "outer"], "left").select(
        "row",
        F.when(F.col("lead").isNull(), F.col("run_id")).otherwise(F.col("lead.run_id")).alias("keep_id"),
        F.coalesce("total", "run_size").alias("group_size"),
        (F.col("first") & F.coalesce(F.col("part") == F.col("lead.part"), F.lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns unchanged."""
    return mark_copies(docs, id_col, text_col, carry=docs.columns).where("kept").select("row.*")


def _mark_runs(text_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["row", "text_sha256", "run_id", "run_size", "part", "first", "outer"]

    def same_text(a: str | None, b: str | None) -> bool:
        a, b = a or "", b or ""
        return a == b or _WHITE_SPACE.sub(" ", a) == _WHITE_SPACE.sub(" ", b)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.scalar(TaskContext.get().partitionId(), pa.int32())
        digest = text = None  # of the row before
        held: list[pa.RecordBatch] = []  # the run still open at the end of the last batch
        lead, outer = None, True

        def close(last: bool) -> Iterator[pa.RecordBatch]:
            size = sum(len(b) for b in held)
            for k, b in enumerate(held):
                n = len(b)
                first = pa.array([k == 0] + [False] * (n - 1))
                yield pa.RecordBatch.from_arrays(
                    [b["row"], b["text_sha256"], pa.repeat(lead, n), pa.repeat(size, n), pa.repeat(part, n), first, pa.repeat(outer or last, n)], names
                )

        for batch in batches:
            if not len(batch):
                continue
            rows, ids, digests = batch["row"], batch["id"], batch["text_sha256"]
            texts = batch["text"] if "text" in batch.schema.names else rows.field(text_col)
            equal = [digest == digests[0].as_py(), *pc.equal(digests[1:], digests[:-1]).to_pylist()]
            begins = [i for i, same in enumerate(equal) if not same or not same_text(texts[i - 1].as_py() if i else text, texts[i].as_py())]
            digest, text = digests[-1].as_py(), texts[-1].as_py()
            if not begins:
                held.append(batch)
                continue
            if begins[0]:
                held.append(batch.slice(0, begins[0]))
            if held:
                yield from close(last=False)
                outer = False
            starts = np.array(begins)
            sizes, n = np.diff(starts), begins[-1] - begins[0]
            if n:
                first = np.zeros(n, dtype=bool)
                first[starts[:-1] - starts[0]] = True
                at_border = np.zeros(n, dtype=bool)
                at_border[: sizes[0]] = outer
                done = batch.slice(begins[0], n)
                columns = [ids.take(pa.array(np.repeat(starts[:-1], sizes))), pa.array(np.repeat(sizes, sizes)), pa.repeat(part, n), pa.array(first), pa.array(at_border)]
                yield pa.RecordBatch.from_arrays([done["row"], done["text_sha256"], *columns], names)
                outer = False
            held, lead = [batch.slice(begins[-1])], ids[begins[-1]]
        if held:
            yield from close(last=True)

    return mark
