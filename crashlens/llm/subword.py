"""Subword encoding with a SentencePiece vocabulary, as a max-plus parallel scan.

The best segmentation of a text maximises the sum of its pieces' scores.  A long text is cut
into chunks.  Each chunk yields a matrix: the best score from every way a piece may reach in
from the left to every way one may reach out to the right.  Such matrices combine
associatively with (max, +), which fixes the piece at every border; the chunks are then traced
back independently of each other, on any executor.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import map_batches, stage

#: Texts with more characters are cut into chunks of this size.
CHUNK_CHARS = 16_384
#: Words a task remembers the pieces of.
_REMEMBERED = 300_000
#: A space belongs to the word after it, so no piece reaches across a space.
_WORD = re.compile(" [^ ]*|[^ ]+")
#: Runs of letters, of digits and of other characters; for vocabularies whose pieces never mix them.
_RUN = re.compile(r" ?(?:[^\W\d_¹²³]+|\d+|(?:[^\w ]|[_¹²³])+)| ")


class Pieces:
    """Pieces with their ids and scores; a space stands for the mark that SentencePiece gives it."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.text = [model.id_to_piece(i).replace("▁", " ") for i in range(len(model))]
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {*self.bytes, *(i for i in range(len(model)) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.known = {t: (model.get_score(i), i) for i, t in enumerate(self.text) if i not in special and " " not in t[1:]}
        self.longest = max(map(len, self.known))
        self.word = _RUN if all(map(_RUN.fullmatch, self.known)) else _WORD
        #: Character by character: the score of the piece that ends here (or None), and what may follow.
        self.tree: dict[str, list] = {}
        for t, (score, _) in self.known.items():
            below = self.tree
            for c in t[:-1]:
                below = below.setdefault(c, [None, {}])[1]
            below.setdefault(t[-1], [None, {}])[0] = score
        self.unknown = min(score for score, _ in self.known.values()) - 10
        self.byte_of = {i: b for b, i in enumerate(self.bytes)}

    def paths(self, text: str, start: int = 0) -> tuple[list[float], list[int]]:
        """Best score from ``start`` to each position of ``text``, and where its last piece begins."""
        n, tree = len(text), self.tree
        best, back = [-np.inf] * (n + 1), [0] * (n + 1)
        best[start] = 0.0
        for i in range(start, n):
            if (here := best[i]) == -np.inf:
                continue
            below, j = tree, i
            while j < n and (node := below.get(text[j])):
                j += 1
                score, below = node
                if score is not None and here + score > best[j]:
                    best[j], back[j] = here + score, i
            if here + self.unknown > best[i + 1] and text[i] not in self.known:
                best[i + 1], back[i + 1] = here + self.unknown, i
        return best, back

    def trace(self, text: str) -> list[int]:
        """The pieces of ``text``; a character without a piece becomes its UTF-8 bytes."""
        back, end, out = self.paths(text)[1], len(text), []
        while end:
            part = text[back[end] : end]
            out += [self.known[part][1]] if part in self.known else [self.bytes[b] for b in reversed(part.encode("utf-8", "surrogatepass"))]
            end = back[end]
        return out[::-1]

    def encode(self, text: str, seen: dict[str, bytes]) -> bytes:
        """Piece ids as 32-bit numbers."""
        out = []
        for word in self.word.findall(text):
            ids = seen.get(word)
            if ids is None:
                ids = np.array(self.trace(word), dtype=np.int32).tobytes()
                if len(seen) >= _REMEMBERED:
                    seen.clear()
                seen[word] = ids
            out.append(ids)
        return b"".join(out)

    def total(self, text: str, seen: dict[str, float]) -> float:
        """The score of the best segmentation of whole words."""
        out = 0.0
        for word in self.word.findall(text):
            score = seen.get(word)
            if score is None:
                if len(seen) >= _REMEMBERED:
                    seen.clear()
                score = seen[word] = self.paths(word)[0][-1]
            out += score
        return out

    def transfer(self, chunk: str, ahead: str, seen: dict[str, float]) -> np.ndarray:
        """Best scores from each number of characters taken on the left to each number taken from ``ahead``."""
        size, n = self.longest, len(chunk)
        out = np.full((size, size), -np.inf)
        first = chunk.find(" ", size)
        last = max(chunk.rfind(" "), first)
        middle = self.total(chunk[first:last], seen) if first >= 0 else 0.0
        tail = self.reach(chunk[last:], ahead, 0) if first >= 0 else None
        for s in range(min(size, n + 1)):
            out[s] = self.paths(chunk[:first], s)[0][-1] + middle + tail if first >= 0 else self.reach(chunk, ahead, s)
        return out

    def reach(self, text: str, ahead: str, start: int) -> np.ndarray:
        """Scores of the paths over ``text`` whose last piece begins in it and takes 0, 1, ... characters of ``ahead``."""
        best, n = self.paths(text, start)[0], len(text)
        out = np.full(self.longest, -np.inf)
        out[0] = best[n]
        for i in range(max(start, n - self.longest + 1), n):
            for k in range(1, min(len(ahead), self.longest - (n - i)) + 1):
                if piece := self.known.get(text[i:] + ahead[:k]):
                    out[k] = max(out[k], best[i] + piece[0])
        return out

    def spellings(self) -> pa.Array:
        """The bytes that each piece stands for."""
        return pa.array([bytes([self.byte_of[i]]) if i in self.byte_of else t.encode() for i, t in enumerate(self.text)], pa.binary())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def borders(matrices: list[np.ndarray]) -> list[int]:
    """Characters that the piece at each border takes from the right, on the best path through all chunks."""
    reached = [np.where(np.arange(len(matrices[0])) == 0, 0.0, -np.inf)]
    for m in matrices:
        reached.append((reached[-1][:, None] + m).max(axis=0))
    taken = [0]
    for before, m in zip(reached[-2::-1], matrices[::-1], strict=True):
        taken.append(int(np.argmax(before + m[:, taken[-1]])))
    return taken[::-1]


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_file: str | None = None, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """The id and ``pieces`` (ids of the best segmentation) of every row's whole text.

    Decoding gives the text back exactly.  NULL and empty texts have no pieces.
    """
    pieces = Pieces(model_file or default_model())
    shared = docs.sparkSession.sparkContext.broadcast(vars(pieces))
    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    whole = rows.where(F.length("text") <= chunk_chars).select("id", F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise("").alias("text"))
    short = map_batches(whole, _encode(shared), f"id {kind}, pieces array<int>")

    spaced = rows.where(F.length("text") > chunk_chars).select(F.monotonically_increasing_id().alias("row"), "id", F.concat(F.lit(" "), "text").alias("text"))
    begins = F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(chunk_chars))).alias("begin")
    cut = spaced.select("row", "id", begins, "text").select("row", "id", "begin", F.substring("text", F.col("begin"), F.lit(chunk_chars)).alias("chunk"), F.substring("text", F.col("begin") + chunk_chars, F.lit(pieces.longest)).alias("ahead"))
    chunks = stage(cut, "text-chunks")
    matrices = map_batches(chunks.select("row", "begin", "chunk", "ahead").repartition("row", "begin"), _transfers(shared), "row bigint, begin int, matrix binary")
    taken = matrices.groupBy("row").applyInArrow(_borders, "row bigint, begin int, left int, right int")
    bounded = chunks.join(taken, ["row", "begin"]).select("row", "id", "begin", F.expr("concat(substring(chunk, left + 1), substring(ahead, 1, right))").alias("text"))
    traced = map_batches(bounded, _encode(shared), f"row bigint, id {kind}, begin int, pieces array<int>")
    long = traced.groupBy("row").agg(F.first("id").alias("id"), F.array_sort(F.collect_list(F.struct("begin", "pieces"))).alias("parts"))
    return short.unionByName(long.select("id", F.flatten("parts.pieces").alias("pieces"))).withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, id_col: str = "doc_id", model_file: str | None = None) -> DataFrame:
    """The id, ``pieces`` and the ``text`` that they give; no pieces give an empty text."""
    spellings = encoded.sparkSession.sparkContext.broadcast(Pieces(model_file or default_model()).spellings())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                # The bytes of all pieces one after another are the texts one after another.
                lists = part.column(1).fill_null([])
                raw = spellings.value.take(lists.flatten())
                ends = np.cumsum([0, *pc.list_value_length(lists).to_pylist()])
                at = np.frombuffer(raw.buffers()[1], np.int32, len(raw) + 1, raw.offset * 4)[ends].tolist() if len(raw) else [0] * len(ends)
                joined = memoryview(raw.buffers()[2]) if len(raw) else b""
                # Encoding puts a space first.
                texts = pa.array([str(joined[a + 1 : b], "utf-8") for a, b in zip(at, at[1:])], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [id_col, "pieces", "text"])

    kind = encoded.select(F.col(id_col)).schema[0].dataType.simpleString()
    return map_batches(encoded.select(F.col(id_col), "pieces"), decode, f"`{id_col}` {kind}, pieces array<int>, text string")


def _loaded(shared: Broadcast[dict]) -> Pieces:
    pieces = Pieces.__new__(Pieces)
    vars(pieces).update(shared.value)
    return pieces


def _encode(shared: Broadcast[dict]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, seen = _loaded(shared), {}
        for batch in batches:
            for a in range(0, len(batch), 500):  # pieces take several times the room of their text
                part = batch.slice(a, 500)
                data = [pieces.encode(t, seen) for t in part["text"].to_pylist()]
                offsets = np.cumsum([0, *(len(d) // 4 for d in data)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(data), dtype=np.int32)))
                names = [n for n in part.schema.names if n != "text"]
                yield pa.RecordBatch.from_arrays([*(part[n] for n in names), ids], [*names, "pieces"])

    return encode


def _transfers(shared: Broadcast[dict]):
    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, seen = _loaded(shared), {}
        for batch in batches:
            data = [pieces.transfer(c, a, seen).tobytes() for c, a in zip(batch["chunk"].to_pylist(), batch["ahead"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["begin"], pa.array(data, pa.binary())], ["row", "begin", "matrix"])

    return transfers


def _borders(group: pa.Table) -> pa.Table:
    group = group.sort_by("begin")
    matrices = [np.frombuffer(m) for m in group["matrix"].to_pylist()]
    size = int(len(matrices[0]) ** 0.5)
    taken = borders([m.reshape(size, size) for m in matrices])
    return pa.table({"row": group["row"], "begin": group["begin"], "left": pa.array(taken[:-1], pa.int32()), "right": pa.array(taken[1:], pa.int32())})
