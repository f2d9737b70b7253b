"""Web archives: WARC records packed into ZIP files, and a reader that fetches
records by byte range.

A package is a ZIP file whose members are stored, not deflated:
``archive/data.warc.gz`` (each record a gzip member of its own) and
``indexes/index.cdxj`` (one line per record: key, offset and length in the archive).
The reader parses the central directory, with its ZIP64 form for large files, finds
the members' byte ranges and reads single records without unpacking anything.
"""

from __future__ import annotations

import base64
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 64 << 20
DATE = "1970-01-01T00:00:00Z"  # pages carry no fetch time


def base32_digest(hex_digest: str) -> str:
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member. A revisit keeps the HTTP header, with the
    payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {DATE}", "WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url or ""), f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one gzip member."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, _headers(http), payload


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def stored_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Name, offset and length of the stored members of a ZIP file."""
    tail_at = max(0, size - (1 << 16) - 22)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HLL", tail, end + 10)
    if end >= 20 and tail[end - 20: end - 16] == b"PK\x06\x07":  # ZIP64: the end record is elsewhere
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    for _ in range(count):
        method, packed, full, name_len, extra_len, note_len = struct.unpack_from("<10xH8xLLHHH", directory, at)
        offset = struct.unpack_from("<L", directory, at + 42)[0]
        name = directory[at + 46: at + 46 + name_len].decode()
        extra = directory[at + 46 + name_len: at + 46 + name_len + extra_len]
        while len(extra) >= 4:  # ZIP64 values stand in for those fields that are full, in this order
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, offset = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, offset))
            extra = extra[4 + n:]
        if method == 0:
            file.seek(offset)
            local = struct.unpack("<HH", file.read(30)[26:30])
            members[name] = (offset + 30 + sum(local), packed)
        at += 46 + name_len + extra_len + note_len
    return members


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write a WARC record for every page (``page_id, url, html``) into packages in
    the folder, which all executors can reach, and return ``(package, records)``.

    Null html counts as empty. Of pages with equal payloads, that with the largest
    page_id is the response and the others revisit it; rows that repeat this page_id
    are responses too, and so are pages of a group without any id. Each task writes
    new packages of about PACKAGE_BYTES and reports those it completed, so a repeated
    attempt leaves only files that no result names. The list is stored before it is
    returned; reading it again writes nothing.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    first = hashed.groupBy("digest").agg(F.max("page_id").alias("response"))
    records = hashed.join(first, "digest").select("page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _folder(folder)
        members, index, size = [], [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                page_id, url, html, digest, refers_to = row
                member = write_record(page_id, url, html.encode(), base32_digest(digest), refers_to)
                index.append(json.dumps({"page_id": page_id, "offset": size, "length": len(member)}))
                members.append(member)
                size += len(member)
                if size >= PACKAGE_BYTES:
                    yield _pack(system, root, members, index)
                    members, index, size = [], [], 0
        if members:
            yield _pack(system, root, members, index)

    listed = f"{folder}/packages-{uuid.uuid4().hex}"
    records.mapInArrow(run, "package string, records long").write.parquet(listed)
    return pages.sparkSession.read.schema("package string, records long").parquet(listed)


def _pack(system: fs.FileSystem, root: str, members: list[bytes], index: list[str]) -> pa.RecordBatch:
    system.create_dir(root, recursive=True)
    path = f"{root}/{uuid.uuid4().hex}.wacz"
    with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        package.writestr(ARCHIVE, b"".join(members))
        package.writestr(INDEX, "\n".join(index))
    return pa.RecordBatch.from_pydict({"package": [path], "records": pa.array([len(members)], pa.int64())})


def read_archives(packages: DataFrame, folder: str) -> DataFrame:
    """All records of the packages: ``page_id, url, record_type, refers_to,
    payload_bytes, payload_digest, payload``. A revisit has the length and digest of
    the payload it refers to, and a null payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _folder(folder)
        for batch in batches:
            for path in batch.column("package").to_pylist():
                with system.open_input_file(path) as file:
                    members = stored_members(file, file.size())
                    at, length = members[INDEX]
                    file.seek(at)
                    entries = [json.loads(line) for line in file.read(length).decode().splitlines()]
                    for i in range(0, len(entries), 256):
                        yield _records(file, members[ARCHIVE][0], entries[i: i + 256])

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    spread = packages.select("package").repartition(packages.sparkSession.sparkContext.defaultParallelism, "package")
    return spread.mapInArrow(run, schema)


def _records(file: BinaryIO, start: int, entries: list[dict]) -> pa.RecordBatch:
    rows = []
    for entry in entries:
        file.seek(start + entry["offset"])
        warc, http, payload = read_record(file.read(entry["length"]))
        kind, refers_to = warc["WARC-Type"], warc.get("WARC-Refers-To")
        rows.append((_page(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], kind, _page(refers_to), int(http["Content-Length"]),
                     warc["WARC-Payload-Digest"].removeprefix("sha1:"), payload if kind == "response" else None))
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None
