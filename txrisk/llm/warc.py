"""Archive web pages as WARC records in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames. Each frame holds a few
whole records, and a skippable frame at the end, the seek table, lists every
frame's compressed and uncompressed size. The index maps a record's identifier
to its bundle, its frame, and its offset and length inside the unpacked frame,
so one record is read by unpacking one frame. Any Zstandard tool can unpack a
bundle from start to end.

Of records with equal payloads one is a ``response`` and holds the payload; the
others are ``revisit`` records, which refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 26
SKIPPABLE_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = 0x8F92EAB1
RECORD_URI = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path inside it for a plain path or a URI (file, s3, gs, hdfs)."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", path):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return fs.LocalFileSystem(), path


def with_originals(pages: DataFrame) -> DataFrame:
    """``pages`` with ``payload`` and ``refers_to``: of equal payloads the largest ``page_id``, else null.

    The page with that id itself gets null too. Equal payloads are counted
    before any page text moves, so a payload that most pages share costs one row.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"),
    ).withColumn("same_payload", F.sha2("payload", 256))
    repeated = (
        rows.groupBy("same_payload")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    return rows.join(repeated, "same_payload", "left").select(
        "page_id", "url", "payload", F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to")
    )


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record holding an HTTP response; a revisit keeps the response's header alone."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_URI}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        # Control characters would end the header line early.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_URI}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


class BundleWriter:
    """Writes records into bundles under ``folder`` and gives back their index rows."""

    def __init__(self, folder: str, frame_bytes: int, bundle_bytes: int):
        self.system, self.folder = file_system(folder)
        self.frame_bytes, self.bundle_bytes = frame_bytes, bundle_bytes
        self.out = None
        self.pending: list[tuple[int | None, bytes]] = []
        self.pending_bytes = 0

    def add(self, page_id: int | None, record: bytes) -> list[tuple]:
        self.pending.append((page_id, record))
        self.pending_bytes += len(record)
        return self._frame() if self.pending_bytes >= self.frame_bytes else []

    def _frame(self) -> list[tuple]:
        if self.out is None:
            # A new name for every attempt: a repeated task leaves no half-written file in the index.
            self.name = f"{uuid.uuid4().hex}.warc.zst"
            self.out = self.system.open_output_stream(f"{self.folder}/{self.name}", compression=None)
            self.frames = []
        data = b"".join(record for _, record in self.pending)
        packed = zstandard.ZstdCompressor(level=3).compress(data)
        self.out.write(packed)
        rows, offset = [], 0
        for page_id, record in self.pending:
            rows.append((page_id, self.name, len(self.frames), offset, len(record)))
            offset += len(record)
        self.frames.append((len(packed), len(data)))
        self.pending, self.pending_bytes = [], 0
        if sum(size for size, _ in self.frames) >= self.bundle_bytes:
            self._end()
        return rows

    def _end(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.out.close()
        self.out = None

    def close(self) -> list[tuple]:
        rows = self._frame() if self.pending else []
        if self.out is not None:
            self._end()
        return rows


def write_bundles(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under ``folder`` and return the index.

    ``folder`` must be new and writable from every executor. The index is a
    Parquet table beside the bundles, so reading it never writes them again.
    A null html is an empty payload and a null url leaves the target out; a row
    without ``page_id`` is archived with an empty identifier. Rows that repeat
    an id are archived each.
    """
    system, path = file_system(folder)
    system.create_dir(f"{path}/bundles", recursive=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = BundleWriter(f"{folder}/bundles", frame_bytes, bundle_bytes)
        for batch in batches:
            rows = []
            for page_id, url, payload, refers_to in batch.itertuples(index=False):
                page_id = None if pd.isna(page_id) else int(page_id)
                refers_to = None if pd.isna(refers_to) else int(refers_to)
                rows += writer.add(page_id, record_bytes(page_id, url, payload, refers_to, date))
            yield _frame(rows, INDEX)
        yield _frame(writer.close(), INDEX)

    with_originals(pages).mapInPandas(run, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_seek_table(file) -> np.ndarray:
    """Start, compressed size and unpacked size of every frame of an open bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEK_TABLE_MAGIC:
        raise ValueError("the bundle has no seek table")
    file.seek(size - 9 - 8 * count)
    sizes = np.frombuffer(file.read(8 * count), dtype="<u4").reshape(-1, 2).astype(np.int64)
    return np.column_stack([np.cumsum(sizes[:, 0]) - sizes[:, 0], sizes])


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORDS`` for one record; a revisit has no payload but the original's size and digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, rest = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = rest[:size]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (_page_id(fields.get(name)) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return page_id, fields.get("WARC-Target-URI"), fields["WARC-Type"], refers_to, size, digest, payload


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(RECORD_URI)
    return int(number) if number else None


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name, each frame unpacked once.

    ``index`` may be any part of what ``write_bundles`` returned, such as the
    rows of a few pages.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = file_system(f"{folder}/bundles")
        name = frame = file = data = None
        for batch in batches:
            rows = []
            for _, bundle, number, offset, length in batch.itertuples(index=False):
                if bundle != name:
                    if file is not None:
                        file.close()
                    file, name, frame = system.open_input_file(f"{path}/{bundle}"), bundle, None
                    table = read_seek_table(file)
                if number != frame:
                    start, size, unpacked = table[number].tolist()
                    file.seek(start)
                    data = zstandard.ZstdDecompressor().decompress(file.read(size), max_output_size=unpacked)
                    frame = number
                rows.append(parse_record(data[offset: offset + length]))
            yield _frame(rows, RECORDS)
        if file is not None:
            file.close()

    dealt = index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
    return dealt.mapInPandas(run, RECORDS)


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    fields = [field.split() for field in schema.split(", ")]
    frame = pd.DataFrame(rows, columns=[name for name, _ in fields])
    return frame.astype({name: "Int64" for name, kind in fields if kind in ("long", "int")})
