"""64-bit hashes of the words and word windows of many texts at once, in numpy.

One pass over the joined bytes of a batch gives every word's hash, so no word ever
becomes a Python object.  A word's hash depends on its bytes alone, never on its
position, process or machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
#: Bytes of text hashed at once; bounds a task's memory at about forty times this.
BLOCK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_FOLD = bytes(32 if b in WHITE_SPACE else b + 32 if 65 <= b <= 90 else b for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64, in a table that grows in doubling steps."""
    return _power_table(base, 1 << (n - 1).bit_length())[:n]


@lru_cache(maxsize=4)
def _power_table(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin.

    Words are runs without ASCII white space, with A-Z in lower case.  The second
    array has one entry more than there are texts; a NULL text has no words.
    """
    raw = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    text_at = np.cumsum([0, *(len(r) + 1 for r in raw)])
    data = np.frombuffer(b" ".join([b"", *raw, b""]).translate(_FOLD), dtype=np.uint8)
    inside = data != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    power = _powers(_BASE, len(data) + 1)
    summed = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[:-1], out=summed[1:])
    shift_back = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    words = mix((summed[ends] - summed[starts]) * shift_back[starts])
    return words, np.searchsorted(starts, text_at + 1)


def shingle_sets(texts: Sequence[str | None], size: int) -> list[np.ndarray]:
    """Each text's distinct hashes of ``size`` consecutive words, in ascending order.

    A text with fewer words has one hash, of all its words; one without words has none.
    """
    words, at = word_hashes(texts)
    n = len(words)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    hashed = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        hashed = mix(hashed * np.uint64(3) + padded[k : k + n])
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a >= size:
            own = np.sort(hashed[a : b - size + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            out.append(mix(np.bitwise_xor.reduce(mix(words[a:b] + np.arange(b - a, dtype=np.uint64)), keepdims=True)))
        else:
            out.append(words[a:a])
    return out


def in_blocks(texts: Sequence[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` characters; one longer text stands alone."""
    begin = total = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if total and total + n > limit:
            yield begin, i
            begin, total = i, 0
        total += n
    if begin < len(texts):
        yield begin, len(texts)
