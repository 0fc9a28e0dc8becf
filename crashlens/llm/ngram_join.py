"""Near-duplicate documents by a prefix-tree join over their word n-grams.

Each text is the set of its distinct n-grams, in one order that all texts share: n-grams that
repeat often come last.  Two sets this similar must share some of the first few, so texts meet
only where they do.  There, sets are stored in a tree in which common beginnings are stored and
counted once, and a branch is left as soon as what remains is too short for enough overlap.

Texts with the same set count as one throughout.  Inside a tree only links that join two
groups are looked for, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import map_batches, stage
from crashlens.llm.wordhash import in_blocks, mix, shingle_sets

NGRAM = 5
#: So many n-grams that texts repeat are put last, the most frequent ones.
#: This order decides how many texts meet, not which are linked.
_NOTED = 50_000
#: Distinct n-grams of texts for each bucket in which n-grams of different tasks meet; about a fifth of them get there.
BUCKET_NGRAMS = 2_000_000
#: First n-grams that a task gathers before it deals them to the buckets.
_GATHERED = 1_000_000
_ENTRY = np.dtype([("gram", "<u8"), ("set_id", "<i8"), ("level", "u1"), ("several", "?")])
#: Sizes of similar sets differ by a quarter at most, so by less than one such level.
_LEVEL = 1.2501
#: One more of so many n-grams goes among a set's first ones, and similar sets then share one more of them.
#: This keeps apart long texts that share only a passage.
_EXTRA = 20
#: Sets in one tree; where more meet, every two blocks of them share a tree.
TREE_SETS = 4_000
#: Slots in which sets that meet others are marked, 32 MB of bits at most.  Where more sets share a slot, more are sent in vain.
_MOST_SLOTS = 1 << 28
#: Slots in one row of Spark's bitmap functions.
_PART_SLOTS = 32_768


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = NGRAM) -> DataFrame:
    """The group of similar texts that each row of ``docs`` belongs to.

    Words are runs without ASCII white space, with A-Z in lower case.  A text with fewer than ``ngram``
    words has one n-gram of all its words; NULL and texts without a word have none and no links.  Texts
    are linked when their sets' intersection is at least 0.8 of the union.

    Returns the id, ``n_shingles`` and ``component_id``, the smallest id that links lead to.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    repeated = map_batches(texts, _repeated(ngram), "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    often = np.sort(np.array([r.gram for r in repeated.orderBy(F.desc("n"), "gram").limit(_NOTED).collect()], dtype=np.int64).view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast(often)

    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sizes = stage(map_batches(named, _sizes(ngram), f"id {kind}, n_shingles bigint, set_id bigint"), "set-sizes")
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    links = _links(texts, shared, ngram, 1 + total // BUCKET_NGRAMS)
    roots = connected(links)

    grouped = sizes.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    first = grouped.where("root is not null").groupBy("root").agg(F.min("id").alias("first"))
    return grouped.join(first, "root", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("first", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of similar texts, that with the smallest id; columns are unchanged.

    Ids may repeat or be NULL: of equal ids any one row stays, and a NULL id comes after all others.
    """
    rows = stage(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-rows")
    own = F.col("row").getField(id_col)
    order = F.struct(own.isNull().alias("missing"), own.alias("id"), "key")
    near = near_duplicates(rows.select(order.alias("place"), F.col("row").getField(text_col).alias("text")), "place", "text")
    others = near.where("place.key != component_id.key").select("place.key")
    return rows.join(others, "key", "left_anti").select("row.*")


def _links(texts: DataFrame, shared, ngram: int, buckets: int) -> DataFrame:
    """Pairs of set ids (a, b) that join all similar sets into groups."""
    dealt = map_batches(texts, _deal_prefixes(shared, ngram, buckets), "bucket int, known boolean, entries binary")
    # Most n-grams stand in one set only; they end here, before they become rows.
    common = dealt.groupBy("bucket", "known").applyInArrow(_common_ngrams, "gram bigint, set_id bigint, level int")
    # Similar sets are of the same level of size or of two adjacent ones.
    near = stage(common, "common-ngrams").select("gram", "set_id", F.col("level").alias("own"), F.explode(F.array(F.col("level"), F.col("level") + 1)).alias("level"))
    meeting = near.groupBy("gram", "level").agg(F.min("set_id").alias("place"), F.max("set_id").alias("last")).where("place < last").drop("last")
    # A similar set has at least 0.8 times this one's n-grams, and shares one first n-gram and one more for each _EXTRA of them.
    least = 1 + F.floor(0.8 * 0.999 * F.pow(F.lit(_LEVEL), F.col("own")) / _EXTRA)
    met = near.join(meeting, ["gram", "level"]).groupBy("set_id", "own", "level").agg(F.sort_array(F.collect_list("place"), asc=False).alias("places"))
    # Of at least so many shared places, the lowest has all others before it in both sets' lists; so these two still meet there.
    lowest = F.slice("places", least.cast("int"), F.size("places"))
    places = stage(met.where(F.size("places") >= least).select("set_id", F.explode(F.array_distinct(lowest)).alias("place")).distinct(), "meeting-places")
    blocks = places.groupBy("place").agg(F.ceil(F.count("*") / TREE_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    trees = places.join(blocks, "place").select("set_id", "place", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    trees = trees.select("set_id", "place", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    slots, marked = _marked(places)
    sets = map_batches(texts, _ordered_sets(shared, ngram, slots, texts.sparkSession.sparkContext.broadcast(marked)), "set_id bigint, grams binary")
    different = sets.groupBy("set_id").agg(F.first("grams").alias("grams"))
    return different.join(trees, "set_id").groupBy("place", "low", "high").applyInArrow(_join_tree, "a bigint, b bigint")


def _marked(places: DataFrame) -> tuple[int, np.ndarray]:
    """A bit for each slot that a set in ``places`` falls into; tells most other sets before they are sent anywhere."""
    slots = min(_MOST_SLOTS, 32 * places.count() + 1)
    slot = F.pmod("set_id", F.lit(slots)) + 1
    parts = places.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    marked = np.zeros((slots // _PART_SLOTS + 1, _PART_SLOTS // 8), dtype=np.uint8)
    for row in parts.collect():
        marked[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return slots, marked.ravel()


def connected(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (a, b): ``set_id`` and ``root``, the smallest id of its connected component.

    Every round ties each id's neighbours to the smallest of them, first the larger ones, then the
    smaller ones, until nothing changes; the number of rounds grows with the logarithm of the input.
    """
    pairs = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("p"))
        pairs = stage(smaller.select("p.*").where("a != b").distinct(), "links")
        before, state = state, pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("set_id"), F.col("b").alias("root"))


def _sets(batches: Iterator[pa.RecordBatch], ngram: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        for a, b in in_blocks(texts):
            yield batch.slice(a, b - a), shingle_sets(texts[a:b], ngram)


def _set_id(grams: np.ndarray) -> int:
    """A 64-bit hash of the whole set."""
    return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))], dtype=np.uint64)).view(np.int64)[0])


def _sizes(ngram: int) -> Callable:
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, ngram):
            ids = [_set_id(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64())], ["id", "n_shingles", "set_id"])

    return sizes


def _repeated(ngram: int) -> Callable:
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, ngram):
            grams = np.sort(np.concatenate(sets))
            begins, n = _runs(grams)
            yield pa.RecordBatch.from_arrays([pa.array(grams[begins[n > 1]].view(np.int64)), pa.array(n[n > 1])], ["gram", "n"])

    return repeated


def _ordered(grams: np.ndarray, often: np.ndarray) -> np.ndarray:
    """The set in the common order, as numbers that carry it: frequent n-grams have the highest bit."""
    last = often[np.minimum(np.searchsorted(often, grams), len(often) - 1)] == grams if len(often) else np.zeros(len(grams), dtype=bool)
    return np.sort((grams >> np.uint64(1)) | (last.astype(np.uint64) << np.uint64(63)))


def _prefixes(batches: Iterator[pa.RecordBatch], often: np.ndarray, ngram: int) -> Iterator[np.ndarray]:
    """Entries of the first n-grams of many different sets at a time."""
    gathered: dict[int, np.ndarray] = {}
    total = 0
    for _, sets in _sets(batches, ngram):
        for grams in sets:
            name = _set_id(grams) if len(grams) else None
            if name is None or name in gathered:
                continue
            firsts = _ordered(grams, often)[: len(grams) - (4 * len(grams) + 4) // 5 + 1 + len(grams) // _EXTRA]
            entries = np.zeros(len(firsts), dtype=_ENTRY)
            # The order's highest bit becomes the lowest, so that the high bits are spread evenly.
            entries["gram"] = (firsts << np.uint64(1)) | (firsts >> np.uint64(63))
            entries["set_id"], entries["level"] = name, int(np.log(len(grams)) / np.log(_LEVEL))
            gathered[name] = entries
            total += len(entries)
            if total >= _GATHERED:
                yield np.concatenate(list(gathered.values()))
                gathered, total = {}, 0
    if gathered:
        yield np.concatenate(list(gathered.values()))


def _deal_prefixes(shared, ngram: int, buckets: int) -> Callable:
    """One entry of each n-gram goes to the n-gram's bucket; those of n-grams known to be in several sets also go, all of them, to any bucket."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, entries in enumerate(_prefixes(batches, shared.value, ngram), TaskContext.get().partitionId()):
            entries = entries[np.argsort(entries["gram"])]
            begins, n = _runs(entries["gram"])
            ones = entries[begins]
            ones["several"] = n > 1
            bucket = ((ones["gram"] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
            ends = np.append(_runs(bucket)[0], len(ones))
            packed = [ones[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield _dealt(bucket[ends[:-1]], False, packed)
            yield _dealt([turn % buckets], True, [entries[np.repeat(n > 1, n)].tobytes()])

    return deal


def _dealt(buckets: np.ndarray | list[int], known: bool, packed: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), pa.repeat(known, len(packed)), pa.array(packed, pa.binary())], ["bucket", "known", "entries"])


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins, and its length."""
    begins = np.flatnonzero(np.concatenate([[len(ordered) > 0], ordered[1:] != ordered[:-1]])[: len(ordered)])
    return begins, np.diff(np.append(begins, len(ordered)))


def _common_ngrams(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """The entries whose n-gram is in more than one set."""
    entries = np.frombuffer(b"".join(rows["entries"].to_pylist()), dtype=_ENTRY)
    if not key[1].as_py():
        entries = entries[np.argsort(entries["gram"])]
        begins, n = _runs(entries["gram"])
        differs = entries["several"] | (entries["set_id"] != np.repeat(entries["set_id"][begins], n))
        # Entries marked "several" have also come with the known ones.
        entries = entries[np.repeat(np.logical_or.reduceat(differs, begins), n) & ~entries["several"]]
    columns = [entries["gram"].astype(np.uint64).view(np.int64), entries["set_id"].astype(np.int64), entries["level"].astype(np.int32)]
    return pa.table([pa.array(c) for c in columns], ["gram", "set_id", "level"])


def _ordered_sets(shared, ngram: int, slots: int, marked) -> Callable:
    """The different sets in marked slots."""

    def meets(name: int) -> bool:
        slot = name % slots
        return bool(marked.value[slot >> 3] >> (slot & 7) & 1)

    def ordered_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, ngram):
            different = {name: s for name, s in ((_set_id(s), s) for s in sets if len(s)) if meets(name)}
            grams = [(_ordered(s, shared.value) >> np.uint64(32)).astype(np.uint32).tobytes() for s in different.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(different), pa.int64()), pa.array(grams, pa.binary())], ["set_id", "grams"])

    return ordered_sets


class _Node:
    """A run of n-grams that all sets below it continue with."""

    __slots__ = ("grams", "below", "sets", "shortest", "longest", "group")

    def __init__(self, grams: np.ndarray, size: int, group: int | None) -> None:
        self.grams, self.below, self.sets = grams, {}, []
        self.shortest = self.longest = size
        self.group = group  # a set below; None once the sets below may be in several groups


def _join_tree(rows: pa.Table) -> pa.Table:
    """Links between the groups of similar sets in one tree."""
    sets = sorted(((np.frombuffer(g, np.uint32), i) for g, i in zip(rows["grams"].to_pylist(), rows["set_id"].to_pylist(), strict=True)), key=lambda s: (len(s[0]), s[1]))
    leader = {i: i for _, i in sets}
    links: list[tuple[int, int]] = []

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = i = leader[leader[i]]
        return i

    root = _Node(np.array([], np.uint32), 0, None)
    for grams, name in sets:
        size = len(grams)
        stack = [(node, 0, 0) for node in root.below.values()]
        while stack:
            node, shared, depth = stack.pop()
            if 5 * node.longest < 4 * size or (node.group is not None and find(node.group) == find(name)):
                continue
            needed = -(-4 * (size + max(node.shortest, -(-4 * size // 5))) // 9)
            # First the beginning of the run alone: most branches end there.
            first = size // 4 + 1
            for part in (node.grams[:first], node.grams[first:]):
                if len(part):
                    depth += len(part)
                    at = np.searchsorted(grams, part)
                    shared += int((grams[np.minimum(at, size - 1)] == part).sum())
                    if shared + min(node.longest - depth, size - int(at[-1])) < needed:
                        break
            else:
                for other in node.sets:
                    if 9 * shared >= 4 * (size + depth) and find(other) != find(name):
                        leader[find(name)] = find(other)
                        links.append((name, other))
                stack += [(n, shared, depth) for n in node.below.values()]
        _insert(root, grams, name, lambda g, n=name: find(g) == find(n))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _insert(node: _Node, grams: np.ndarray, name: int, same_group: Callable[[int], bool]) -> None:
    size, at = len(grams), 0
    while at < size:
        below = node.below.get(int(grams[at]))
        if below is None:
            below = node.below[int(grams[at])] = _Node(grams[at:], size, name)
            below.sets.append(name)
            return
        run = min(len(below.grams), size - at)
        differs = np.flatnonzero(below.grams[:run] != grams[at : at + run])
        run = int(differs[0]) if len(differs) else run
        if run < len(below.grams):  # the run splits where the new set leaves it
            upper = _Node(below.grams[:run], below.shortest, below.group)
            upper.longest = below.longest
            below.grams = below.grams[run:]
            upper.below[int(below.grams[0])] = below
            node.below[int(grams[at])] = below = upper
        below.shortest, below.longest = min(below.shortest, size), max(below.longest, size)
        if below.group is not None and not same_group(below.group):
            below.group = None
        node, at = below, at + run
    node.sets.append(name)
