"""Fill-in-the-middle training texts: cut each text twice and move its middle to the end.

The cuts are ranks among a text's tokens, while the pieces are taken by code points.  An
indexable skip list turns one into the other: every link of every lane knows how many tokens
and how many code points it passes, so going down from the top lane and adding up both widths
ends exactly at the cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.common import map_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Links of a lane that one link of the lane above passes.
STRIDE = 16

Lanes = list[tuple[np.ndarray, np.ndarray]]


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, moved_percent: int = 50, suffix_first_percent: int = 80
) -> DataFrame:
    """One training text per row of ``docs``, whole texts, chosen and cut by a hash of ``seed`` and the id.

    A token is a run of other characters with the ASCII white space before it, or white space at
    the end of the text.  ``moved_percent`` of the texts get their middle moved: most as suffix,
    prefix, middle (``spm``), the others as prefix, suffix, middle (``psm``).  The rest, empty and
    NULL texts and those that hold a marker already stay as they are (``plain``).  A NULL id is
    hashed as an empty one; rows that repeat an id are cut alike if their texts are equal.

    Returns ``row`` (a struct of the columns of ``docs`` but the text), ``output``, ``form``,
    ``n_tokens``, and ``prefix_chars`` and ``middle_chars``, which are NULL for ``plain``.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")
    text = F.col("source_text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (draw(2) % 100 >= moved_percent), "plain").when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    )
    drawn = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row"),
        F.coalesce(F.col(text_col), F.lit("")).alias("source_text"),
        digest.alias("digest"),
    ).select("row", "source_text", form.alias("form"), draw(0).alias("one"), draw(1).alias("other"))
    long = T.LongType()
    cuts = [T.StructField("n_tokens", long), T.StructField("first_cut", long), T.StructField("second_cut", long)]
    cut = map_batches(drawn, _cut, T.StructType([*drawn.schema.fields[:3], *cuts]))
    first, second = F.col("first_cut").cast("int"), F.col("second_cut").cast("int")
    prefix, middle = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(text)
    )
    moved = F.col("form") != "plain"
    return cut.select(
        "row",
        output.alias("output"),
        "form",
        "n_tokens",
        F.when(moved, F.col("first_cut")).alias("prefix_chars"),
        F.when(moved, F.col("second_cut") - F.col("first_cut")).alias("middle_chars"),
    )


def restored(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The text that an output was made from; markers can't stand inside its pieces."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    piece = F.split(output, "<[PSM]>", -1)
    return F.when(form == "psm", F.concat(piece[1], piece[3], piece[2])).when(form == "spm", F.concat(piece[2], piece[3], piece[1])).otherwise(output)


def token_ends(text: str) -> np.ndarray:
    """Where each token of a text ends, in code points."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if not len(points):
        return np.zeros(0, dtype=np.int64)
    white = (points == 0x20) | ((points >= 0x09) & (points <= 0x0D))
    last = np.append(white[1:] & ~white[:-1], True)
    return np.flatnonzero(last) + 1


def build_lanes(ends: np.ndarray) -> Lanes:
    """Lanes of links (tokens passed, code points passed), from single tokens up to the widest links."""
    lanes = [(np.ones(len(ends), dtype=np.int64), np.diff(ends, prepend=0))]
    while len(lanes[-1][0]) > STRIDE:
        starts = np.arange(0, len(lanes[-1][0]), STRIDE)
        lanes.append((np.add.reduceat(lanes[-1][0], starts), np.add.reduceat(lanes[-1][1], starts)))
    return lanes


def seek(lanes: Lanes, rank: int) -> int:
    """Code points before the token of a given rank."""
    link = tokens = points = 0
    for passes, widths in reversed(lanes):
        link *= STRIDE
        while link < len(passes) and tokens + passes[link] <= rank:
            tokens += passes[link]
            points += widths[link]
            link += 1
    return int(points)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text, form, one, other in zip(*(batch[c] for c in ("source_text", "form", "one", "other")), strict=True):
            ends = token_ends(text.as_py())
            n = len(ends)
            if form.as_py() == "plain":
                found.append((n, 0, 0))
                continue
            lanes = build_lanes(ends)
            found.append((n, *(seek(lanes, rank) for rank in sorted((one.as_py() % (n + 1), other.as_py() % (n + 1))))))
        columns = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], [*batch.schema.names[:3], "n_tokens", "first_cut", "second_cut"])
