"""License scan by conditional compression.

A block of text that repeats a license's wording shrinks much more when zstandard may refer
to that wording as a dictionary.  The wordings that shrink a block are then compared with it word
by word, so that one changed term (say NC in a Creative Commons name, or a version) decides.
Licenses that begin alike are told apart by their whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import map_batches

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. '
    "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_MIT_GRANT = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, '
    "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
_MIT_NOTICE = ", subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_AS_IS = (
    '. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. '
    "IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_ADVERTS = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization. "
_BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
_BSD_AS_IS = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. '
    "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
#: SPDX identifier, name and version of the GNU licenses.
_GNU = [
    ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]
_LEADS = ("This work is licensed", "licensed")
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Public license notices and texts by SPDX identifier.
WORDINGS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", _MIT_GRANT + _MIT_NOTICE + _AS_IS),
    ("MIT-0", f"{_MIT_GRANT}. {_AS_IS}"),
    ("JSON", f"{_MIT_GRANT}{_MIT_NOTICE}The Software shall be used for Good, not Evil. {_AS_IS}"),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    *((spdx, f"{lead} under the GNU {name} Public License, version {version}.") for lead in _LEADS for spdx, name, version in _GNU),
    *((f"{spdx}-or-later", f"{lead} under the GNU {name} Public License, version {version} {later}.") for lead in _LEADS for spdx, name, version in _GNU for later in ("or later", "or any later version", "or (at your option) any later version")),
    *((spdx, f"under the terms of the GNU {name} Public License version {version} as published by the Free Software Foundation") for spdx, name, version in _GNU),
    *(
        (f"{spdx}-or-later", f"under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version")
        for spdx, name, version in _GNU
    ),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", _BSD_GRANT + _BSD_AS_IS),
    ("BSD-3-Clause", f"{_BSD_GRANT}3. {_BSD_NAMES}{_BSD_AS_IS}"),
    ("BSD-4-Clause", f"{_BSD_GRANT}{_BSD_ADVERTS}4. {_BSD_NAMES}{_BSD_AS_IS}"),
    ("ISC", _ISC_GRANT + _ISC_NOTICE + _ISC_AS_IS),
    ("0BSD", _ISC_GRANT + _ISC_AS_IS),
    *((f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.") for kind in _CC for version in ("1.0", "2.0", "2.5", "3.0", "4.0")),
    *((f"CC-{kind}-{version}", f"licensed under a Creative Commons {name} {version} {scope} License") for kind, name in _CC.items() for version, scope in (("3.0", "Unported"), ("4.0", "International"))),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
]
_LONGEST = max(len(wording) for _, wording in WORDINGS)
_MARKER = re.compile(r"licen[sc]e|released under|permission (?:is hereby|to use)|redistribution and use|mozilla public", re.IGNORECASE)
_WORD = re.compile(r"[\w.+]*\w")
#: Share of a wording's words that may be changed, beside terms that name the license.
MAX_CHANGED = 0.1
#: Terms that name a license; in a wording with one of them, neither these nor numbers may differ.
_NAMING = set("mit apache gnu lesser library affero mozilla cc cc0 creative commons attribution sharealike noncommercial noderivatives nc nd sa".split())
_NUMBER = re.compile(r"v?\d[\d.]*")


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each license notice in the whole texts of ``docs``; NULL and empty texts give none.

    Returns the id, ``license``, ``start`` and ``end`` (code points), ``size_reduction`` (share of the
    compressed size saved by the wording) and ``changes`` (words that differ from the wording).
    """
    name, kind = id_col, docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    schema = f"`{name}` {kind}, license string, start bigint, `end` bigint, size_reduction double, changes array<string>"
    return map_batches(docs.where(F.col(text_col).rlike("(?i)licen[sc]e|released under|permission|redistribution|mozilla")).select(F.col(id_col), F.col(text_col).alias("__text")), _scan, schema)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    plain = zstandard.ZstdCompressor(level=3)
    primed = [(name, wording, _WORD.findall(wording.lower()), zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))) for name, wording in WORDINGS]
    for batch in batches:
        rows = [(i, *notice) for i, text in enumerate(batch.column(1).to_pylist()) for notice in _notices(text or "", plain, primed)]
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        types = [pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.string())]
        names = [batch.schema.names[0], "license", "start", "end", "size_reduction", "changes"]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(columns[0], pa.int64())), *(pa.array(c, t) for c, t in zip(columns[1:], types, strict=True))], names)


def _notices(text: str, plain: zstandard.ZstdCompressor, primed: list) -> Iterator[tuple[str, int, int, float, list[str]]]:
    done = 0
    for marker in _MARKER.finditer(text):
        if marker.start() < done:
            continue
        best = None
        around = Counter(w.lower() for w in _WORD.findall(text[max(done, marker.start() - _LONGEST) : marker.start() + 2 * _LONGEST]))
        for name, wording, words, compressor in primed:
            if (Counter(words) - around).total() > MAX_CHANGED * len(words) + 1:
                continue
            first = max(done, marker.start() - len(wording))
            block = text[first : marker.start() + len(wording) + max(20, len(wording) // 4)]
            data = block.encode("utf-8", "surrogatepass")
            size = len(plain.compress(data))
            reduction = (size - len(compressor.compress(data))) / size
            own = list(_WORD.finditer(block))
            theirs = [m[0].lower() for m in own]
            if reduction <= 0 or (Counter(words) - Counter(theirs)).total() > MAX_CHANGED * len(words):
                continue
            a, b, changes = _compare(words, theirs)
            if len(changes) > MAX_CHANGED * len(words) or (not _NAMING.isdisjoint(words) and any(w in _NAMING or _NUMBER.fullmatch(w) for w in changes)):
                continue
            if best is None or (len(changes), -len(words)) < best[0]:
                best = (len(changes), -len(words)), name, first + own[a].start(), first + own[b - 1].end(), reduction, changes
        if best:
            yield best[1:]
            done = best[3]


def _compare(words: list[str], text: list[str]) -> tuple[int, int, list[str]]:
    """Where the wording begins and ends in the text, at its full length, and the words that differ."""
    matches = SequenceMatcher(None, words, text, autojunk=False).get_matching_blocks()[:-1]
    # A word far from the rest that happens to be in the wording is no part of it.
    apart = lambda x, y: (y.b - x.b - x.size) - (y.a - x.a - x.size)
    while len(matches) > 1 and apart(*matches[:2]) > matches[0].size:
        del matches[0]
    while len(matches) > 1 and apart(*matches[-2:]) > matches[-1].size:
        del matches[-1]
    begin = max(0, matches[0].b - matches[0].a)
    end = min(len(text), matches[-1].b + len(words) - matches[-1].a)
    kept = {i for m in matches for i in range(m.a, m.a + m.size)}
    theirs = {i for m in matches for i in range(m.b, m.b + m.size)}
    return begin, end, [w for i, w in enumerate(words) if i not in kept] + [text[i] for i in range(begin, end) if i not in theirs]
