"""Merkle manifest of a table: one digest for all rows, and a proof for each of them.

Rows of one tree (a source, say) are ordered and cut into aligned blocks.  A block hashes its
own subtree.  Then the blocks swap digests in a butterfly: in every round each block gets one
digest from each sibling subtree, from the block in the same place there, and hashes the common
ancestor itself.  So after the last round every block knows the tree's root and all siblings on
its own way up, and nothing has to be sent back down.  The roots of the trees make up one more
tree in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.common import map_batches, stage

PROOF = "array<struct<left:string,right:string>>"


def row_digest(columns: list[Column]) -> Column:
    """sha256 of a row: ``-`` for each NULL, else the value's UTF-8 length, a colon and the value."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text)), 256)


def build_manifest(rows: DataFrame, tree_col: str, order_col: str, leaf_col: str, fanout: int = 3, block_levels: int = 7) -> DataFrame:
    """Root and proof for every row of ``rows``, whose digests stand in ``leaf_col``.

    In each tree (equal ``tree_col``, NULL being one of its own) leaves ascend by ``order_col``,
    rows that tie by digest.  As long as several nodes remain, every ``fanout`` neighbours become
    the digest of their joined digests, the last ones also if they are fewer.  The trees' roots,
    ascending by ``tree_col`` with NULL first, are joined likewise.  A task works on whole blocks
    of ``fanout ** block_levels`` rows; this doesn't change the result.

    Returns ``row`` (a struct of the columns of ``rows``), ``leaf``, ``subroot``, ``root`` and
    ``proof``: for each level on the way up, the joined digests to the left and to the right.
    """
    shape = (fanout, block_levels)
    named = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"), F.col(tree_col).alias("tree"), F.col(order_col).alias("place"), F.col(leaf_col).alias("leaf"))
    blocks = _cut_blocks(named, shape)
    ways = _swap_roots(blocks, shape)
    tops = ways.where("block = 0").select(F.struct("tree").alias("row"), F.lit(0).alias("tree"), F.col("tree").alias("place"), F.col("digest").alias("leaf"))
    top_blocks = _cut_blocks(tops, shape)
    above = _join_ways(top_blocks, _swap_roots(top_blocks, shape), shape)
    above = above.select(F.col("row.tree").alias("top_tree"), F.col("digest").alias("root"), F.col("proof").alias("top_proof"))
    ways = ways.join(above, F.col("tree").eqNullSafe(F.col("top_tree"))).withColumn("proof", F.concat("proof", "top_proof"))
    return _join_ways(blocks, ways, shape).select("row", "leaf", F.col("digest").alias("subroot"), "root", "proof")


def folded(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def proof_digest(proof: Column | str = "proof") -> Column:
    """sha256 of all siblings, from the lowest level up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _cut_blocks(rows: DataFrame, shape: tuple[int, int]) -> DataFrame:
    """One row per aligned block: its tree, number, the tree's size and the block's rows with their ranks.

    Ranks come from a range partitioning that also splits a huge tree: a row's place in its
    partition plus what the partitions before hold of the tree.
    """
    order = [F.asc_nulls_first("tree"), F.asc_nulls_first("place"), F.col("leaf")]
    # Staged first, since drawing the borders would otherwise read and hash all texts once more.
    placed = stage(rows, "leaves").repartitionByRange(*order).sortWithinPartitions(*order).drop("place").withColumn("at", F.monotonically_increasing_id())
    placed = stage(placed, "placed-leaves").withColumn("part", F.shiftright("at", 33))
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(F.col("tree").alias("run_tree"), F.col("part").alias("run_part"), (before - F.col("start")).alias("shift"), F.sum("n").over(tree).alias("size"))
    ranked = placed.join(runs, (F.col("part") == F.col("run_part")) & F.col("tree").eqNullSafe(F.col("run_tree"))).withColumn("rank", F.col("at") + F.col("shift"))
    blocks = ranked.groupBy("tree", F.floor(F.col("rank") / shape[0] ** shape[1]).alias("block")).agg(
        F.first("size").alias("size"), F.collect_list(F.struct("rank", "leaf", "row")).alias("members")
    )
    return stage(blocks.hint("rebalance"), "leaf-blocks")


def _swap_roots(blocks: DataFrame, shape: tuple[int, int]) -> DataFrame:
    """Each block's tree, number, root of the tree (``digest``) and siblings above the block (``proof``)."""
    schema = T.StructType([blocks.schema["tree"], blocks.schema["block"], T.StructField("blocks", T.LongType()), T.StructField("digest", T.StringType())])
    state = map_batches(blocks, _block_roots(shape), schema).withColumn("proof", F.array().cast(PROOF))
    most = blocks.agg(F.max("size")).first()[0] or 0
    fanout, block_levels = shape
    rounds = _height(most, fanout) - block_levels
    for k in range(max(rounds, 0)):
        state = _swap(state, fanout, fanout**k)
    return stage(state, "ways-up")


def _swap(state: DataFrame, fanout: int, unit: int) -> DataFrame:
    """One round: subtrees of ``unit`` blocks have their digests; each block learns its siblings' and hashes the parent.

    A block sends its digest to the block in the same place of each sibling subtree.  A last
    subtree may be smaller; its blocks then serve the places that it lacks in turn.
    """
    state = state.withColumns({"own": F.floor(F.col("block") / unit), "offset": F.col("block") % unit}).withColumns(
        {"step": F.least(F.lit(unit), F.col("blocks") - F.col("own") * unit), "first": F.col("own") - F.col("own") % fanout}
    )

    def places(sibling: Column) -> Column:
        start, end = sibling * unit + F.col("offset"), F.least((sibling + 1) * unit, F.col("blocks")) - 1
        return F.when(start <= end, F.sequence(start, end, F.col("step"))).otherwise(F.array().cast("array<bigint>"))

    to = F.flatten(F.transform(F.sequence(F.col("first"), F.col("first") + fanout - 1), places))
    sent = state.select("tree", "blocks", "own", "digest", F.explode(to).alias("to"), F.when(F.col("to") == F.col("block"), F.col("proof")).alias("proof"))
    got = sent.groupBy("tree", F.col("to").alias("block")).agg(
        F.first("blocks").alias("blocks"), F.array_sort(F.collect_list(F.struct("own", "digest"))).alias("nodes"), F.first("proof", ignorenulls=True).alias("proof")
    )
    own = F.floor(F.col("block") / unit)
    joined = lambda keep: F.array_join(F.transform(F.filter("nodes", keep), lambda n: n["digest"]), "")
    level = F.struct(joined(lambda n: n["own"] < own).alias("left"), joined(lambda n: n["own"] > own).alias("right"))
    going_on = F.col("blocks") > unit
    return got.select(
        "tree",
        "block",
        "blocks",
        F.when(going_on, F.sha2(joined(lambda n: F.lit(True)), 256)).otherwise(F.col("nodes")[0]["digest"]).alias("digest"),
        F.when(going_on, F.concat("proof", F.array(level))).otherwise(F.col("proof")).cast(PROOF).alias("proof"),
    )


def _join_ways(blocks: DataFrame, ways: DataFrame, shape: tuple[int, int]) -> DataFrame:
    """Every row of the blocks with its tree's ``digest`` and whole ``proof``, and what else ``ways`` holds."""
    ways = ways.select(F.col("tree").alias("way_tree"), F.col("block").alias("way_block"), F.struct(*(c for c in ways.columns if c not in ("tree", "block", "top_tree"))).alias("way"))
    met = blocks.join(ways, (F.col("block") == F.col("way_block")) & F.col("tree").eqNullSafe(F.col("way_tree"))).select("size", "members", "way")
    member = blocks.schema["members"].dataType.elementType
    lower = T.StructField("lower", T._parse_datatype_string(PROOF))
    rows = map_batches(met, _lower_proofs(shape), T.StructType([member["row"], member["leaf"], lower, met.schema["way"]]))
    return rows.select("row", "leaf", "way.*", "lower").withColumn("proof", F.concat("lower", "proof")).drop("lower")


def _height(leaves: int, fanout: int) -> int:
    height = 0
    while fanout**height < leaves:
        height += 1
    return height


def _levels(members: pa.StructArray, size: int, shape: tuple[int, int]) -> tuple[np.ndarray, list[list[str]]]:
    """The order of a block's rows, and the digests of each level of its subtree."""
    fanout, block_levels = shape
    order = np.argsort(members.field("rank").to_numpy())
    levels = [members.field("leaf").take(pa.array(order)).to_pylist()]
    for _ in range(min(_height(size, fanout), block_levels)):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return order, levels


def _block_roots(shape: tuple[int, int]):
    most = shape[0] ** shape[1]

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_pylist()
            digests = [_levels(members.values, size, shape)[1][-1][0] for members, size in zip(batch["members"], sizes, strict=True)]
            counts = [-(-size // most) for size in sizes]
            yield pa.RecordBatch.from_arrays([batch["tree"], batch["block"], pa.array(counts, pa.int64()), pa.array(digests, pa.string())], ["tree", "block", "blocks", "digest"])

    return roots


def _lower_proofs(shape: tuple[int, int]):
    fanout = shape[0]

    def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (members, size) in enumerate(zip(batch["members"], batch["size"], strict=True)):
                order, levels = _levels(members.values, size.as_py(), shape)
                n, height = len(order), len(levels) - 1
                left, right, starts = [], [], []
                for below in levels[:-1]:
                    starts.append(len(left))
                    for node in range(len(below)):
                        first = node - node % fanout
                        left.append("".join(below[first:node]))
                        right.append("".join(below[node + 1 : first + fanout]))
                # A row's ancestor on level k is node rank // fanout ** k there.
                nodes = np.arange(n)[:, None] // fanout ** np.arange(height) + np.array(starts, dtype=np.int64)
                at = pa.array(nodes.ravel().astype(np.int64))
                pairs = pa.StructArray.from_arrays([pa.array(left, pa.string()).take(at), pa.array(right, pa.string()).take(at)], ["left", "right"])
                lower = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * height, pa.int32()), pairs)
                rows = members.values.take(pa.array(order))
                way = batch["way"].take(pa.array(np.full(n, i)))
                yield pa.RecordBatch.from_arrays([rows.field("row"), rows.field("leaf"), lower, way], ["row", "leaf", "lower", "way"])

    return proofs
