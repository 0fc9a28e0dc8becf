"""Secret scan: fixed patterns, and strings that zstandard finds new in their surroundings.

A password or key shares nothing with the text around it or with common identifiers.  So a
candidate near a sensitive word is measured by the compressed bytes it adds to its own
surroundings, with a dictionary of identifiers loaded: ordinary words and names add few.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.common import map_batches

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Words near which a new string is taken for a secret, and how far before or after them.
SENSITIVE = ("passw", "passphrase", "secret", "token", "api_key", "apikey", "api-key", "access_key", "private_key", "credential", "bearer")
_NEAR = re.compile("(?:" + "|".join(SENSITIVE) + ")", re.ASCII | re.IGNORECASE)
_REACH = 60
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
#: Compressed bytes a character that a candidate must add.  Set on labelled examples: 99.7 % or more of random
#: strings of letters, or of letters and digits, add as much (hexadecimal 98 %, lower-case letters 91 %), and
#: 6 % of the names beside sensitive words in source code.
LEAST_NOVELTY = 0.75
#: High levels also find matches of three characters, as ordinary words have them.
_LEVEL = 19
_CONTEXT = 400
#: Names and values that stand beside secrets in code and settings without being secret, and long ordinary words.
IDENTIFIERS = (
    "username password passwd secret token api_key apikey access_key secret_key private_key public_key client_id client_secret "
    "authorization bearer credential credentials getenv environ config settings default example placeholder changeme undefined "
    "localhost database connection string request response header session cookie value null none true false "
    "refresh_token access_token id_token token_type expires_in oauth_callback password_hash password_reset forgot_password "
    "information international organization application administration documentation implementation communication responsibility understanding "
    "development environment management performance government requirements particularly approximately immediately unfortunately successfully "
    "independent significant professional technological characteristics relationship circumstances representative establishment comprehensive"
)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in each row's whole text, as spans (kind, first code point, end) by start, then kind.

    Kinds: ``assign`` (a value of 8 or more characters set to a sensitive name), ``access`` (access
    key ids), ``hex`` (32 or more hexadecimal digits) and ``novel`` (found by compression alone, where
    no other span lies).  A NULL text has none.  Returns the id and ``spans``.
    """
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([docs.select(F.col(id_col)).schema[0], T.StructField("spans", T.ArrayType(span))])
    return map_batches(docs.select(F.col(id_col), F.col(text_col).alias("__text")), _scan, schema)


def joined(spans: str, kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans of ``kinds`` as text: kind:start:end, comma-joined."""
    own = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(own, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    dictionary = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=_LEVEL, dict_data=dictionary, write_checksum=False, write_content_size=False)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in _spans(t or "", compressor)] for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], [batch.schema.names[0], "spans"])


def _spans(text: str, compressor: zstandard.ZstdCompressor) -> list[tuple[int, int, int]]:
    found = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    lower = text.lower()
    if any(word in lower for word in (*SENSITIVE, "api")):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
        known = _merged(found)
        starts = [a for a, _ in known]
        for a, b in _candidates(text):
            before = bisect_left(starts, b)  # the last known span that begins before the candidate ends
            if (not before or known[before - 1][1] <= a) and _novelty(text, a, b, compressor) >= LEAST_NOVELTY:
                found.append((a, 3, b))
    return sorted(found)


def _merged(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The stretches of text that the spans cover."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((a, b) for a, _, b in spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Strings within reach of a sensitive word, which they don't contain; one pass over the text."""
    words = [m.span() for m in _NEAR.finditer(text)]
    far = _REACH + 1
    for (_, left), (right, _) in zip([(-far, -far), *words], [*words, (len(text) + far, 0)], strict=True):
        for m in _CANDIDATE.finditer(text, max(left, 0), min(right, len(text))):
            if m.start() - left <= _REACH or right - m.end() <= _REACH:
                yield m.span()


def _novelty(text: str, start: int, end: int, compressor: zstandard.ZstdCompressor) -> float:
    """Compressed bytes that each character adds to the text before and after."""
    around = text[max(0, start - _CONTEXT) : start], text[end : end + _CONTEXT]
    size = lambda *parts: len(compressor.compress("".join(parts).encode("utf-8", "surrogatepass")))
    return (size(*around, text[start:end]) - size(*around)) / (end - start)
