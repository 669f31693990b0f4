"""Web archives (WARC files with a gzip member for each record), written and read in parallel.

The reader cuts files into byte ranges. A task looks for gzip's first bytes in its range, takes
a place as a record's start only if what follows decompresses to a WARC header, and from there
reads record after record. It owns the records that start in its range, however far they reach,
so every record is read once whatever the cut.

A page whose payload equals that of a page with a larger id is written as a revisit that refers
to the largest such page. Null payloads are empty. Files go to the folder that the caller
names, which all executors must share; a repeated task writes a file of its own, and only the
files of tasks that succeeded are listed.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.llm.staging import Workspace

GZIP = b"\x1f\x8b\x08"
LEVEL = 4
#: Compressed bytes in one archive file, and in one reading task.
ARCHIVE_BYTES, RANGE_BYTES = 1 << 30, 16 << 20
CHUNK = 1 << 14
DATE = "2026-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE = "path string, bytes long"
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it; Hadoop writes local paths as ``file:/...``."""
    if re.match("file:/+", path):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def record_id(page: int | str) -> str:
    return f"<urn:page:{page}>"


def record(page: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed WARC record: the HTTP response, or its head only for a revisit."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page)}", f"WARC-Date: {DATE}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {re.sub(r'\s', '%20', url)}")
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    whole = "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress(whole) + packer.flush()


def write_archives(pages: DataFrame, folder: str, work: Workspace) -> DataFrame:
    """Write (page_id, url, html) rows as archives under ``folder``; (path, bytes) of each file."""
    payload = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    groups = work.stage(pages.groupBy(payload.alias("payload")).agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1").select("payload", "latest"))
    rows = pages.select("page_id", "url", "html", payload.alias("payload")).join(groups, "payload", "left").select(
        "page_id", "url", "html", F.when(F.col("latest") != F.col("page_id"), F.col("latest")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name, file, size, done = "", None, 0, []
        for batch in batches:
            for page, url, html, refers_to in zip(*(column for column in batch.columns)):
                if file is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    file = store.open_output_stream(f"{root}/{name}", compression=None)
                packed = record(page.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py())
                file.write(packed)
                size += len(packed)
                if size >= ARCHIVE_BYTES:
                    file.close()
                    done.append((f"{folder}/{name}", size))
                    file = None
        if file is not None:
            file.close()
            done.append((f"{folder}/{name}", size))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "bytes"])

    return work.stage(rows.mapInArrow(write, ARCHIVE))


def first_record(data: bytes, end: int) -> int | None:
    """Offset of the first true record start before ``end``."""
    at = data.find(GZIP)
    while 0 <= at < end:
        try:
            if zlib.decompressobj(31).decompress(data[at:at + CHUNK], 16).startswith(b"WARC/1."):
                return at
        except zlib.error:
            pass
        at = data.find(GZIP, at + 1)
    return None


def members(file, start: int, end: int) -> Iterator[bytes]:
    """Decompressed records that start in ``[start, end)`` of an open archive."""
    file.seek(start)
    at = first_record(file.read(end - start + CHUNK), end - start)
    if at is None:
        return
    at += start
    file.seek(at)
    data = b""
    while at < end:
        reader, parts, used = zlib.decompressobj(31), [], 0
        while not reader.eof:
            data = data or file.read(CHUNK)
            if not data:
                return
            parts.append(reader.decompress(data))
            used += len(data) - len(reader.unused_data)
            data = reader.unused_data
        yield b"".join(parts)
        at += used


def parse(raw: bytes) -> tuple:
    """The columns of ``RECORD`` from one record of any type. The payload of an HTTP message is its
    body, that of other records their whole block. A revisit has none; its size is what the message
    states. A SHA-1 digest, where there is one, must fit the payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    kind, payload, http = fields["warc-type"], rest[:int(fields["content-length"])], b""
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    size, digest = len(payload), fields.get("warc-payload-digest")
    if kind == "revisit":
        sizes = re.search(rb"(?im)^content-length: *(\d+)", http)
        size, payload = int(sizes[1]) if sizes else None, None
    elif kind in ("response", "resource") and digest and digest.startswith("sha1:") and not re.search(rb"(?im)^transfer-encoding:", http):
        if digest.removeprefix("sha1:").upper() != base64.b32encode(hashlib.sha1(payload).digest()).decode():
            raise ValueError(f"payload of {fields.get('warc-record-id')} does not match its digest")
    return (fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"), size,
            digest and digest.removeprefix("sha1:"), payload)


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of gzip archives, given as (path, bytes) rows; columns as in ``RECORD``."""
    ranges = archives.where("bytes > 0").select("path", "bytes", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(range_bytes))).alias("start"))
    names = ["record_id", "record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for row in part.to_pylist():
                store, path = open_store(row["path"])
                held, size = [], 0
                with store.open_input_file(path) as file:
                    for raw in members(file, row["start"], min(row["start"] + range_bytes, row["bytes"])):
                        held.append(parse(raw))
                        size += len(raw)
                        if size > 4_000_000:
                            yield batch(held)
                            held, size = [], 0
                if held:
                    yield batch(held)

    tasks = ranges.count()
    return ranges.repartition(max(1, min(tasks, 20_000))).mapInArrow(read, RECORD)
