"""WARC archives of web pages, and a two-level index to read single captures from them.

Every task writes the pages it holds into one archive of separately compressed records.  The
index lists all captures sorted by their URL with the host reversed, so that a domain's pages
stand together.  Its lines form compressed blocks, and a sparse directory names the first line
of each block.  A lookup searches the directory, reads one block, searches its lines, and then
reads just the record's own range of the archive.

Files are written under names of their own by each attempt at a task.  Only what Spark takes
from the attempt that counts leads to a file, so a file that a lost executor left is never read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import map_batches, stage
from crashlens.session import new_run_root

BLOCK_LINES = 3000
#: The time written where pages carry none.
NO_DATE = "1970-01-01T00:00:00Z"
#: Records are handed to Spark in batches of about this many bytes.
_BATCH_BYTES = 8_000_000
#: Payloads shared by more than one row in this many are looked up in a broadcast table, which so has a bounded length.
_HOT_SHARE = 1000

_CAPTURE = "key string, id string, archive string, start long, length long"
_RECORD = "id string, url string, record_type string, payload string, payload_bytes long, payload_digest string, refers_to string, refers_to_url string"


@dataclass(frozen=True)
class CaptureIndex:
    """The parts of an index in order: (first key, first id, file of blocks, file of the directory), one per task."""

    parts: list[tuple[str, str, str, str]]


def url_key(url: Column | str) -> Column:
    """``com,example,www)/path`` for ``https://www.example.com/path``; empty for NULL, the text itself where there is no host."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    parts = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)([\s\S]*)$"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")), ",")
    return F.when(url.rlike(parts), F.concat(host, F.lit(")"), F.regexp_extract(url, parts, 2))).otherwise(url)


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", date_col: str | None = None, min_bytes: int = 0) -> DataFrame:
    """One WARC record per row of ``pages``, payload in UTF-8, NULL as an empty one.

    Of records with equal payloads of at least ``min_bytes`` bytes the one with the smallest id is
    a ``response``; the others are ``revisit`` records, which name it and leave the payload out.
    A NULL id counts as the greatest and is written as an empty one.  Rows that repeat both id and
    URL are written alike.  Line ends in a URL are percent-encoded.  Other columns aren't stored.

    Returns where each capture lies: ``key``, ``id``, ``archive``, ``start`` and ``length``.
    """
    date = F.lit(NO_DATE) if date_col is None else F.coalesce(F.date_format(date_col, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(NO_DATE))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"), date.alias("date")
    ).withColumn("digest", F.when(F.octet_length("payload") >= min_bytes, F.sha2("payload", 256)))
    rank = F.struct(F.col("id").isNull(), "id", "url")
    shared = rows.where("digest is not null").groupBy("digest").agg(F.min_by(F.struct("id", "url"), rank).alias("first"), F.count(F.lit(1)).alias("copies"))
    shared = stage(shared.where("copies > 1"), "shared-payloads")
    hot = F.col("copies") * _HOT_SHARE > pages.count()
    widely = shared.where(hot).select(F.col("digest").alias("hot_digest"), F.col("first").alias("hot_first"))
    others = shared.where(~hot).select(F.col("digest").alias("join_key"), "first")
    # Rows with a payload found already get a key of their own, so no task has to take them all.
    met = rows.join(F.broadcast(widely), F.col("digest") == F.col("hot_digest"), "left")
    met = met.withColumn("join_key", F.when(F.col("hot_first").isNull(), F.col("digest")).otherwise(F.concat(F.lit("-"), F.xxhash64("id", "url").cast("string"))))
    met = met.join(others, "join_key", "left").withColumn("first", F.coalesce("hot_first", "first"))
    again = F.col("first").isNotNull() & ~F.struct("id", "url").eqNullSafe(F.col("first"))
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    ready = met.select(
        url_key("url").alias("key"),
        text("id").alias("id"),
        "url",
        "payload",
        "date",
        F.when(again, text("first.id")).alias("refers_to"),
        F.when(again, F.col("first.url")).alias("refers_to_url"),
    )
    return stage(map_batches(ready, _write_records(new_run_root(pages.sparkSession, "archives")), _CAPTURE), "captures")


def build_index(captures: DataFrame) -> CaptureIndex:
    """Sorts captures into compressed blocks and writes the directory of the blocks beside them."""
    order = [F.col("key"), F.col("id")]
    placed = captures.repartitionByRange(*order).sortWithinPartitions(*order, "archive", "start")
    written = map_batches(placed, _write_blocks(new_run_root(captures.sparkSession, "capture-index")), "key string, id string, blocks string, directory string")
    return CaptureIndex(sorted(tuple(r) for r in stage(written, "index-parts").collect()))


def find_captures(wanted: DataFrame, index: CaptureIndex, url_col: str = "url", id_col: str | None = None) -> DataFrame:
    """Where the captures of the wanted URLs lie; with ``id_col`` only those with that id too.

    URLs that differ only in scheme or in the case of their host are the same; repeated rows are
    looked up once, and URLs without a capture give no row.
    """
    ids = F.lit(None).cast("string") if id_col is None else F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    keys = wanted.select(url_key(url_col).alias("key"), ids.alias("id"))
    order = [F.col("key"), F.col("id")]
    return map_batches(keys.repartitionByRange(*order).sortWithinPartitions(*order), _search(index), _CAPTURE)


def read_records(found: DataFrame) -> DataFrame:
    """The records that lie at the given places, each checked against its digest.

    ``payload`` is NULL for a revisit, while ``payload_bytes`` and ``payload_digest`` (SHA-1 in
    base32) always describe the whole payload.
    """
    order = [F.col("archive"), F.col("start")]
    return map_batches(found.repartitionByRange(*order).sortWithinPartitions(*order), _read_ranges, _RECORD)


def record_bytes(record_id: str, url: str | None, payload: bytes, date: str, refers_to: str | None = None, refers_to_url: str | None = None) -> bytes:
    """One WARC record: a response, or a revisit if it refers to another record."""
    revisit = refers_to is not None
    clean = lambda value: value.replace("\r", "%0D").replace("\n", "%0A")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + (b"" if revisit else payload)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{clean(record_id)}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else clean(url)),
        ("WARC-Payload-Digest", f"sha1:{base32_sha1(payload)}"),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("WARC-Refers-To", f"<urn:page:{clean(refers_to)}>" if revisit else None),
        ("WARC-Refers-To-Target-URI", clean(refers_to_url) if revisit and refers_to_url is not None else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The columns of ``read_records`` from one WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if not revisit and base32_sha1(payload) != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} differs from its digest")
    name = lambda field: fields[field].removeprefix("<urn:page:").removesuffix(">") if field in fields else None
    return {
        "id": name("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "payload": None if revisit else payload.decode(),
        "payload_bytes": int(_fields(http)["content-length"]),
        "payload_digest": digest,
        "refers_to": name("warc-refers-to"),
        "refers_to_url": fields.get("warc-refers-to-target-uri"),
    }


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value for name, value in pairs}


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


class _Output:
    """A new file of one task, made when first written to, that knows how long it is."""

    def __init__(self, root: str, name: str):
        self.path = f"{root}/{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.{name}"
        self.length = 0
        self.file = None

    def write(self, data: bytes) -> tuple[int, int]:
        """Appends one compressed piece; returns where it starts and how long it is."""
        if self.file is None:
            system, path = _open(self.path)
            system.create_dir(path.rsplit("/", 1)[0], recursive=True)
            self.file = system.open_output_stream(path, compression=None)
        packer = zlib.compressobj(wbits=31)
        packed = packer.compress(data) + packer.flush()
        self.file.write(packed)
        start, self.length = self.length, self.length + len(packed)
        return start, len(packed)

    def close(self) -> None:
        if self.file is not None:
            self.file.close()


class _Input:
    """Reads compressed pieces, keeping the file open while the pieces lie in the same one."""

    def __init__(self):
        self.path, self.file = None, None

    def read(self, path: str, start: int, length: int) -> bytes:
        if path != self.path:
            self.close()
            system, name = _open(path)
            self.path, self.file = path, io.BufferedReader(system.open_input_file(name), 1 << 18)
        self.file.seek(start)
        return zlib.decompress(self.file.read(length), wbits=31)

    def close(self) -> None:
        if self.file is not None:
            self.file.close()


def _write_records(root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["id", "url", "payload", "date", "refers_to", "refers_to_url"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = _Output(root, "warc.gz")
        for batch in batches:
            found = []
            for row in zip(*(batch[c] for c in names), strict=True):
                record_id, url, payload, date, refers_to, refers_to_url = (v.as_py() for v in row)
                found.append(archive.write(record_bytes(record_id, url, payload.encode(), date, refers_to, refers_to_url)))
            starts, lengths = (pa.array([f[k] for f in found], pa.int64()) for k in (0, 1))
            paths = pa.array([archive.path] * len(found), pa.string())
            yield pa.RecordBatch.from_arrays([batch["key"], batch["id"], paths, starts, lengths], ["key", "id", "archive", "start", "length"])
        archive.close()

    return write


def _write_blocks(root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, directory = _Output(root, "blocks.gz"), _Output(root, "directory.gz")
        entries, lines = [], []

        def close_block() -> None:
            place = blocks.write("\n".join(map(json.dumps, lines)).encode())
            entries.append([*lines[0][:2], *place])
            lines.clear()

        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                lines.append([v.as_py() for v in row])
                if len(lines) == BLOCK_LINES:
                    close_block()
        if lines:
            close_block()
        if entries:
            directory.write(json.dumps(entries).encode())
            blocks.close()
            directory.close()
            yield pa.RecordBatch.from_pylist([{"key": entries[0][0], "id": entries[0][1], "blocks": blocks.path, "directory": directory.path}])

    return write


def _search(index: CaptureIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Looks up sorted keys; what was read last is kept, as the next key often lies there too."""
    schema = pa.schema([("key", pa.string()), ("id", pa.string()), ("archive", pa.string()), ("start", pa.int64()), ("length", pa.int64())])
    firsts = [part[:2] for part in index.parts]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = _Input()
        directory: list[list] = []
        block: list[list] = []
        open_part = open_block = done = None

        def from_line(low: tuple[str, str]) -> Iterator[list]:
            """Lines of the index from the first one not below ``low``."""
            nonlocal directory, block, open_part, open_block
            for part in range(max(bisect_left(firsts, low) - 1, 0), len(firsts)):
                if part != open_part:
                    system, path = _open(index.parts[part][3])
                    directory = json.loads(source.read(index.parts[part][3], 0, system.get_file_info(path).size))
                    open_part, open_block = part, None
                for k in range(max(bisect_left(directory, low, key=lambda e: tuple(e[:2])) - 1, 0), len(directory)):
                    if k != open_block:
                        block = [json.loads(line) for line in source.read(index.parts[part][2], *directory[k][2:]).decode().split("\n")]
                        open_block = k
                    yield from block[bisect_left(block, low, key=lambda e: tuple(e[:2])) :]

        for batch in batches:
            found = []
            for wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if wanted == done:
                    continue
                done = key, record_id = wanted
                for line in from_line((key, record_id or "")):
                    if line[0] != key or record_id not in (None, line[1]):
                        break
                    found.append(line)
                    if len(found) == BLOCK_LINES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)
                        found = []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)
        source.close()

    return search


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text = ["id", "url", "record_type", "payload", "payload_digest", "refers_to", "refers_to_url"]
    names = ["id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to", "refers_to_url"]
    schema = pa.schema([(n, pa.string() if n in text else pa.int64()) for n in names])
    source, records, size = _Input(), [], 0
    for batch in batches:
        for row in zip(*(batch[c] for c in ("archive", "start", "length")), strict=True):
            records.append(parse_record(source.read(*(v.as_py() for v in row))))
            size += len(records[-1]["payload"] or "") + 500
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, size = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, schema)
    source.close()
