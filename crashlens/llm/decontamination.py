"""Benchmark decontamination with suffix arrays over the training text.

Each task cuts its documents into shards, sorts the suffixes of each shard that begin at a
word, and binary-searches every suffix of the benchmark items in that order.  Suffixes that
begin with the same window lie next to each other, so one search gives all places where a
window occurs; each match is then followed word by word to its full verbatim length.

A document suffix whose first words are not all in the benchmark's vocabulary can't match,
so it is left out of the array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.common import map_batches
from crashlens.llm.wordhash import in_blocks

#: Consecutive words that make a verbatim match.
WINDOW = 13
#: A document is contaminated when at least one of so many words is hit.
WORDS_PER_HIT = 20
#: Benchmark text searched at once, in characters; a larger benchmark is searched block after block.
BLOCK_CHARS = 8_000_000
#: Document text in one suffix array, in characters; a longer document has an array of its own.
SHARD_CHARS = 8_000_000
#: Matches followed at once, which bounds memory where a passage is very common.
_MATCHES_AT_ONCE = 500_000

#: A-Z to lower case; every other ASCII character but digits and a-z ends a word.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_BREAK = b"-"  # stands between texts; no word looks like it


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


@dataclass
class Items:
    """Benchmark items as one array of word numbers, from 1; a 0 ends each item."""

    ids: list[str]
    vocabulary: dict[bytes, int]
    words: np.ndarray
    suffixes: np.ndarray  # where each searched suffix begins
    lengths: np.ndarray  # words of it that must match
    owners: np.ndarray  # its item

    @classmethod
    def of(cls, rows: list[tuple[str, str | None]], window: int) -> Items:
        vocabulary: dict[bytes, int] = {}
        words, suffixes, lengths, owners = [0], [], [], []
        for owner, (_, text) in enumerate(rows):
            own = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in _words(text)]
            n = max(len(own) - window + 1, min(1, len(own)))
            suffixes += range(len(words), len(words) + n)
            lengths += [min(window, len(own))] * n
            owners += [owner] * n
            words += [*own, 0]
        return cls([i for i, _ in rows], vocabulary, *(np.array(x, dtype=np.int64) for x in (words, suffixes, lengths, owners)))


def find_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: list[str] | None = None, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Where the texts of ``items`` (item_id, text) occur verbatim in each row of ``docs``.

    Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z in lower case.
    A match is ``window`` consecutive words of an item, or a whole item that has fewer; NULL texts
    and texts without a word match nothing.

    Returns the columns in ``carry`` (by default the id) as struct ``row``, then ``n_words``,
    ``n_hit`` (words inside any match), ``item_ids`` (items with a match, sorted as strings),
    ``longest_match`` (words of the longest passage shared with one item) and ``hits`` (runs of
    hit words as first word and length).
    """
    hit = T.StructType([T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType())])
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in carry or [id_col])).alias("row"), F.col(text_col).alias("text"))
    results = [T.StructField("n_words", T.LongType()), T.StructField("item_ids", T.ArrayType(T.StringType())), T.StructField("longest_match", T.LongType()), T.StructField("hits", T.ArrayType(hit))]
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(Items.of(block, window)) for block in _item_blocks(items, block_chars)]
    for i, block in enumerate(blocks):
        last = i + 1 == len(blocks)
        schema = T.StructType([found.schema["row"], *([] if last else [found.schema["text"]]), *results])
        found = map_batches(found, _search(block, schema.names), schema)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["n_words"])
    return found.select("row", "n_words", n_hit.alias("n_hit"), F.array_sort("item_ids").alias("item_ids"), "longest_match", "hits")


def _item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[str, str | None]]]:
    """The items in blocks of bounded size, each of which goes to every executor; at least one block."""
    block, size, given = [], 0, False
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((item_id, text))
        size += len(text or "")
        if size >= block_chars:
            yield block
            block, size, given = [], 0, True
    if block or not given:
        yield block


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: list[str] | None = None, words_per_hit: int = WORDS_PER_HIT) -> DataFrame:
    """``find_matches`` with ``contaminated``: hit in at least one of ``words_per_hit`` words."""
    hit = (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words"))
    return find_matches(docs, items, id_col, text_col, carry).withColumn("contaminated", hit)


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns unchanged."""
    return contamination(docs, items, id_col, text_col, carry=docs.columns).where("not contaminated").select("row.*")


def item_digest(item_ids: str = "item_ids") -> Column:
    """SHA-256 of the matched item ids, comma-joined."""
    return F.sha2(F.array_join(item_ids, ","), 256)


def _search(shared: Broadcast[Items], names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            texts = batch["text"].to_pylist()
            before = batch.select(["item_ids", "longest_match", "hits"]).to_pylist() if "hits" in batch.schema.names else None
            n_words, results = [], []
            for a, b in in_blocks(texts, SHARD_CHARS):
                shard = _search_shard(texts[a:b], items, before and before[a:b])
                n_words += shard[0]
                results += shard[1]
            columns = {"row": batch["row"], "text": batch["text"], "n_words": n_words}
            columns |= {name: [r[i] for r in results] for i, name in enumerate(("item_ids", "longest_match", "hits"))}
            yield pa.RecordBatch.from_arrays([x if isinstance(x := columns[n], pa.Array) else pa.array(x, _TYPES[n]) for n in names], names)

    return search


_TYPES = {
    "n_words": pa.int64(),
    "item_ids": pa.list_(pa.string()),
    "longest_match": pa.int64(),
    "hits": pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())])),
}


def _search_shard(texts: list[str | None], items: Items, before: list[dict] | None) -> tuple[list[int], list[tuple[list[str], int, list[dict]]]]:
    """Word counts and matches of each text, together with what earlier blocks of items gave."""
    words_of = [_words(t) for t in texts]
    counts = [len(w) for w in words_of]
    begins = np.cumsum([0, *(n + 1 for n in counts)])
    stream = chain.from_iterable(chain(w, (_BREAK,)) for w in words_of)
    words = np.fromiter(map(items.vocabulary.get, stream, repeat(0)), dtype=np.int64, count=int(begins[-1]))

    found_items: dict[int, set[str]] = {}
    longest = np.zeros(len(texts), dtype=np.int64)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for i, old in enumerate(before or []):
        if old["hits"]:
            found_items[i], longest[i] = set(old["item_ids"]), old["longest_match"]
            for h in old["hits"]:
                change[begins[i] + h["first_word"]] += 1
                change[begins[i] + h["first_word"] + h["n_words"]] -= 1
    for at, length, owner in _matches(words, items):
        np.add.at(change, at, 1)
        np.add.at(change, at + length, -1)
        text = np.searchsorted(begins, at, side="right") - 1
        np.maximum.at(longest, text, length)
        for t, o in np.unique(np.stack([text, owner], axis=1), axis=0).tolist():
            found_items.setdefault(t, set()).add(items.ids[o])

    hit = np.cumsum(change) > 0
    results: list[tuple[list[str], int, list[dict]]] = [([], 0, [])] * len(texts)
    for t, ids in found_items.items():
        own = np.concatenate([[False], hit[begins[t] : begins[t + 1]]])
        edges = np.flatnonzero(own[1:] != own[:-1])
        runs = [{"first_word": a, "n_words": b - a} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)]
        results[t] = (list(ids), int(longest[t]), runs)
    return counts, results


def _matches(words: np.ndarray, items: Items) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First word, length and item of every longest match that no word before it extends."""
    if not len(items.suffixes):
        return
    # Only runs of known words that are long enough can hold a match; the 0 after each run parts them.
    known = np.concatenate([[False], words > 0, [False]])
    edges = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= items.lengths.min()]
    if not len(edges):
        return
    sizes = edges[:, 1] - edges[:, 0] + 1
    origin = np.repeat(edges[:, 0] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    text = words[origin]
    n = len(text)
    both = np.concatenate([text, items.words])  # one numbering of passages for both sides
    ranks = {1: both}
    for length in np.unique(items.lengths).tolist():
        half = 1 << (length.bit_length() - 1)
        for k in (1 << j for j in range(1, half.bit_length())):
            if k not in ranks:
                ranks[k] = np.unique(_pairs(ranks[k // 2], k // 2), return_inverse=True)[1]
        order_key = _pairs(ranks[half], length - half)
        suffix_array = np.argsort(order_key[:n], kind="stable")
        in_order = order_key[:n][suffix_array]
        mine = items.lengths == length
        suffixes, owners = items.suffixes[mine], items.owners[mine]
        low, high = (np.searchsorted(in_order, order_key[n + suffixes], side) for side in ("left", "right"))
        places = high - low
        if not places.any():
            continue
        cuts = np.searchsorted(np.cumsum(places), np.arange(0, places.sum(), _MATCHES_AT_ONCE) + 1)
        for a, b in zip(cuts, [*cuts[1:], len(places)], strict=True):
            count = places[a:b]
            which = np.repeat(np.arange(a, b), count)
            at = suffix_array[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[which]]
            there = n + suffixes[which]
            new = (at == 0) | (both[at - 1] != both[there - 1]) | (both[there - 1] == 0)
            at, there, which = at[new], there[new], which[new]
            size, going = np.full(len(at), length), np.arange(len(at))
            while len(going):
                one, other = both[at[going] + size[going]], both[there[going] + size[going]]
                going = going[(one == other) & (one > 0)]
                size[going] += 1
            yield origin[at], size, owners[which]


def _pairs(rank: np.ndarray, ahead: int) -> np.ndarray:
    """Orders positions by their own rank, then by the rank ``ahead`` words on."""
    if not ahead:
        return rank
    return rank * (int(rank.max()) + 1) + np.concatenate([rank[ahead:], np.zeros(ahead, dtype=np.int64)])
