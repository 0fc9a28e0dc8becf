"""Language-model scores of texts from a weighted backoff automaton.

Every word is a state with an arc for each word seen after it.  Where there is no arc, a
failure arc with its own weight leads to the root, which has an arc for every word.  Reading a
text once from left to right adds up log-probabilities; the state after a word depends on that
word alone.

All words and all pairs of neighbours are counted, and their number grows with the corpus, so no
task holds them all: texts are tokenised once into blocks, and each block gets the counts of just
its own words and pairs.  Both are summed in ranges of their hashes, as compressed arrays.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import id_crc32, map_batches, stage
from crashlens.llm.wordhash import in_blocks, mix, word_hashes

#: Rows of this fold (crc32 of the id, modulo 7) are never learned from.
FOLDS, HELD_OUT_FOLD = 7, 2
#: Taken from the count of each seen pair and given to all words by their frequency.
DISCOUNT = 0.75
_BLOCK_CHARS = 12_000_000
#: Characters whose words are hashed at once, for about forty times that many bytes.
_HASHED_CHARS = 500_000
#: Tokens of the corpus for each range of pair hashes; bounds what one task sums.
_RANGE_TOKENS = 2_000_000
_END = np.uint64(1)  # ends each text, and is the state in which the next one begins


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log-probabilities (base 10) of every row's whole text, learned from all rows but the held-out fold.

    Tokens are runs without ASCII white space, with A-Z in lower case, then one end; NULL and empty
    texts have just the end.  Rows with a NULL id are learned from.  ``base_score`` uses single words
    only, with one added to each count; ``score`` is the automaton's.  Returns the id, ``held_out``,
    ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.
    """
    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(id_crc32(id_col, FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    layout = f"block bigint, ids array<{kind}>, held_out array<boolean>, ends array<int>, words binary, tokens binary"
    blocks = stage(map_batches(rows, _tokenise, layout), "token-blocks")

    learned = blocks.select("block", "held_out", "ends", "words", "tokens")
    tokens = blocks.agg(F.coalesce(F.sum(F.element_at("ends", -1).cast("long")), F.lit(0))).first()[0]
    ranges = 1 + tokens // _RANGE_TOKENS
    own_pairs = map_batches(learned, _count_pairs(ranges), "range int, block bigint, pairs binary, tags binary, n binary")
    pairs = stage(own_pairs.groupBy("range").applyInArrow(_sum_pairs, "range int, block bigint, words binary, n binary"), "pair-counts")
    followers = map_batches(pairs.where("block IS NULL").select("words", "n"), _deal_followers(ranges), "range int, block bigint, words binary, n binary")
    own_words = map_batches(learned, _count_words(ranges), "range int, block bigint, words binary, n binary").union(followers)
    words = stage(own_words.groupBy("range").applyInArrow(_sum_words, "range int, block bigint, n binary, followers binary, total bigint, different bigint"), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("different"), F.lit(0))).first()

    answers = words.select("block", "range", "n", "followers").union(pairs.select("block", "range", "n", F.lit(None).cast("binary"))).where("block IS NOT NULL")
    schema = f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score(total, distinct), schema)
    return scored.withColumnRenamed("id", id_col)


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers: first the lowest byte of each, then the next one, since high bytes are mostly alike."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: pa.BinaryScalar, kind: type) -> np.ndarray:
    packed, width = data.as_buffer(), np.dtype(kind).itemsize
    size = int.from_bytes(packed[:8], "little")
    if not size:
        return np.array([], dtype=kind)
    planes = np.frombuffer(pa.decompress(packed.slice(8), size * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def _pack_sorted(hashes: np.ndarray) -> bytes:
    """Ascending hashes as their distances."""
    return _pack(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_sorted(data: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _deal(hashes: np.ndarray, ranges: int, block: int | None, names: list[str], *values: np.ndarray) -> pa.RecordBatch:
    """A row for each range of hashes that ``hashes``, in ascending order, has some in; masked values are left out."""
    cuts = [*np.searchsorted(hashes, np.array([(k << 64) // ranges for k in range(ranges)], dtype=np.uint64)).tolist(), len(hashes)]
    own = [k for k in range(ranges) if cuts[k] < cuts[k + 1]]
    parts = [slice(cuts[k], cuts[k + 1]) for k in own]
    data = [pa.array([_pack_sorted(hashes[p]) for p in parts], pa.binary()), *(pa.array([_pack(np.ma.compressed(x[p])) for p in parts], pa.binary()) for x in values)]
    return pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array([block] * len(own), pa.int64()), *data], ["range", "block", *names])


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its texts as positions in the sorted list of its distinct words."""
    names = ["block", "ids", "held_out", "ends", "words", "tokens"]
    held: list[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]] = []
    size = 0
    numbers = itertools.count(TaskContext.get().partitionId() << 32)

    def packed() -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate([h[2] for h in held]), return_inverse=True)
        lists = [pa.concat_arrays([h[k] for h in held]) for k in (0, 1)] + [pa.array(np.cumsum(np.concatenate([h[3] for h in held])), pa.int32())]
        columns = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
        data = [pa.array([x], pa.binary()) for x in (_pack_sorted(words), _pack(tokens.astype(np.int32)))]
        return pa.RecordBatch.from_arrays([pa.array([next(numbers)], pa.int64()), *columns, *data], names)

    for batch in batches:
        texts = batch["text"].to_pylist()
        for a, b in in_blocks(texts, _HASHED_CHARS):
            words, at = word_hashes(texts[a:b])
            held.append((batch["id"].slice(a, b - a), batch["held_out"].slice(a, b - a), np.insert(words, at[1:], _END), np.diff(at) + 1))
            size += sum(len(t or "") for t in texts[a:b])
            if size >= _BLOCK_CHARS:
                yield packed()
                held, size = [], 0
    if held:
        yield packed()


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Number, words and tokens of each block, and which tokens are learned from."""
    for batch in batches:
        for block, held_out, ends, words, tokens in zip(*(batch[c] for c in ("block", "held_out", "ends", "words", "tokens")), strict=True):
            sizes, left_out = np.diff(ends.values.to_numpy(), prepend=0), held_out.values.to_numpy(zero_copy_only=False)
            yield block.as_py(), _unpack_sorted(words), _unpack(tokens, np.int32), np.repeat(~left_out.astype(bool), sizes)


def _count_words(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All distinct words of each block, in a row for each range; those of held-out texts alone count 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, tokens, learned in _unpacked(batches):
            yield _deal(words, ranges, block, ["words", "n"], np.bincount(tokens[learned], minlength=len(words)))

    return count


def _before(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The token before each token; a block begins as after an end."""
    return np.concatenate([np.searchsorted(words, [_END]), tokens[:-1]])


def _tags(words: np.ndarray) -> np.ndarray:
    """48 bits of each word's hash, which tell the words after one word apart."""
    return words >> np.uint64(16)


def _pair_hashes(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A hash of each token and the one before it; with the token's tag it gives the word before back, which then needs no sending."""
    return words[_before(words, tokens)] ^ mix(_tags(words))[tokens]


def _count_pairs(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All distinct pairs of each block by hash, in a row for each range; those of held-out texts alone count 0 and have no tag."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, tokens, learned in _unpacked(batches):
            hashes = _pair_hashes(words, tokens)
            order = np.argsort(hashes)
            hashes = hashes[order]
            first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            pairs, n = hashes[first], np.add.reduceat(learned[order], first, dtype=np.int32)
            tags = np.ma.array(_tags(words)[tokens[order[first]]], mask=n == 0)
            del hashes, order, first
            yield _deal(pairs, ranges, block, ["pairs", "tags", "n"], tags, n)

    return count


def _sum_pairs(group: pa.Table) -> pa.Table:
    """The corpus's count of each block's pairs, in the block's order; then, without a block, how many words follow each word."""
    own = [_unpack_sorted(x) for x in group["pairs"]]
    ends = np.cumsum([len(x) for x in own])
    pairs, at = np.unique(np.concatenate(own), return_inverse=True)
    del own
    counts = np.concatenate([_unpack(x, np.int32) for x in group["n"]])
    n = np.bincount(at, counts, len(pairs)).astype(np.int64)
    tags = np.zeros(len(pairs), np.uint64)
    tags[at[counts > 0]] = np.concatenate([_unpack(x, np.uint64) for x in group["tags"]])
    words, followers = np.unique((pairs ^ mix(tags))[n > 0], return_counts=True)
    sums = [_pack(n[x]) for x in np.split(at, ends[:-1])]
    size = len(sums) + 1
    return pa.table(
        {
            "range": pa.repeat(group["range"][0], size),
            "block": pa.array([*group["block"].to_pylist(), None], pa.int64()),
            "words": pa.array([None] * len(sums) + [_pack_sorted(words)], pa.binary()),
            "n": pa.array([*sums, _pack(followers.astype(np.int64))], pa.binary()),
        }
    )


def _deal_followers(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, followers in zip(batch["words"], batch["n"], strict=True):
                yield _deal(_unpack_sorted(words), ranges, None, ["words", "n"], _unpack(followers, np.int64))

    return deal


def _sum_words(group: pa.Table) -> pa.Table:
    """The corpus's count of each block's words and of the words that follow them, in the block's order; then, without a block, totals."""
    group = group.sort_by("block")  # rows without a block, which hold followers, come last
    blocks = group["block"].drop_null().to_pylist()
    own = [_unpack_sorted(x) for x in group["words"]]
    ends = np.cumsum([0, *(len(x) for x in own)])
    words, at = np.unique(np.concatenate(own), return_inverse=True)
    values, counted = np.concatenate([_unpack(x, np.int64) for x in group["n"]]), ends[len(blocks)]
    n, followers = (np.bincount(at[part], values[part], len(words)).astype(np.int64) for part in (slice(counted), slice(counted, None)))
    parts = [at[a:b] for a, b in zip(ends[: len(blocks)], ends[1 : len(blocks) + 1], strict=True)]
    return pa.table(
        {
            "range": pa.repeat(group["range"][0], len(blocks) + 1),
            "block": pa.array([*blocks, None], pa.int64()),
            "n": pa.array([*(_pack(n[p]) for p in parts), None], pa.binary()),
            "followers": pa.array([*(_pack(followers[p]) for p in parts), None], pa.binary()),
            "total": pa.array([None] * len(blocks) + [int(n.sum())], pa.int64()),
            "different": pa.array([None] * len(blocks) + [int((n > 0).sum())], pa.int64()),
        }
    )


def _score(total: int, distinct: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        words, tokens = _unpack_sorted(block["words"][0]), _unpack(block["tokens"][0], np.int32)
        answers = answers.sort_by("range")
        of_words, of_pairs = answers.filter(pc.is_valid(answers["followers"])), answers.filter(pc.is_null(answers["followers"]))
        n, followers, of_each = (np.concatenate([_unpack(x, np.int64) for x in c]) for c in (of_words["n"], of_words["followers"], of_pairs["n"]))
        seen = of_each[np.unique(_pair_hashes(words, tokens), return_inverse=True)[1]]
        begins = np.array([0, *block["ends"][0].as_py()[:-1]])
        root = ((n + 1) / (total + distinct + 1))[tokens]
        before = _before(words, tokens)
        fail = np.where(n > 0, DISCOUNT * followers / np.maximum(n, 1), 1.0)[before]
        path = np.maximum(seen - DISCOUNT, 0) / np.maximum(n, 1)[before] + fail * root
        per_text = lambda x: pa.array(np.add.reduceat(x, begins))
        ids = [block[c].combine_chunks().flatten() for c in ("ids", "held_out")]
        return pa.table(
            {"id": ids[0], "held_out": ids[1], "n_tokens": per_text(np.ones(len(tokens), np.int64)), "n_known": per_text((n > 0)[tokens].astype(np.int64)), "train_tokens": pa.repeat(total, len(begins)), "base_score": per_text(np.log10(root)), "score": per_text(np.log10(path))}
        )

    return score
