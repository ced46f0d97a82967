"""Web archives packed in ZIP files, written and read in place.

A package holds WARC records, each compressed by itself, in one stored
member and their index in another.  Since stored members lie in the file
as they are, a reader that knows the package's directory fetches the index
and then any record with one range read each, and unpacks nothing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import written
from vitrine.session import new_work_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
LEAST_REVISIT_BYTES = 0     # smaller payloads are always stored in full
DATE = "1970-01-01T00:00:00Z"   # of records whose capture time is not known
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Member(NamedTuple):
    start: int
    size: int


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """A WARC record of a page; a revisit has the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}",
             f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url:
        lines.append("WARC-Target-URI: " + "".join(url.split()))
    if revisit:
        lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_record_id(refers_to)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """What a record says; the payload of a response is checked against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or base32_sha1(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": _page_id(fields["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": _page_id(fields.get("WARC-Refers-To")),
            "payload": payload if fields["WARC-Type"] == "response" else None}


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def members(file: pa.NativeFile) -> dict[str, Member]:
    """Where the stored members of a ZIP file lie, from its directories."""
    size = file.size()
    tail_at = max(0, size - 65_557)   # the end record and the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    n, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == n or 0xFFFFFFFF in (length, start):
        # The ZIP64 locator stands before the end record and leads to the larger one.
        locator = tail_at + end - 20
        mark, _, where, _ = struct.unpack("<4sIQI", file.read_at(20, locator))
        if mark != b"PK\x06\x07":
            raise ValueError("no ZIP64 directory")
        n, length, start = struct.unpack_from("<QQQ", file.read_at(56, where), 32)
    directory, found, at = file.read_at(length, start), {}, 0
    for _ in range(n):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name_len, extra_len, note_len = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + name_len].decode("utf-8" if flags & 0x800 else "cp437")
        extra, at = directory[at + 46 + name_len:at + 46 + name_len + extra_len], at + 46 + name_len + extra_len + note_len
        while len(extra) >= 4:
            kind, long = struct.unpack_from("<HH", extra)
            if kind == 1:   # ZIP64: only the fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{long // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + long:]
        if method == zipfile.ZIP_STORED:
            skip = sum(struct.unpack("<HH", file.read_at(4, header + 26)))
            found[name] = Member(header + 30 + skip, packed)
    return found


def write_packages(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a package for each partition into ``folder`` (a path or URI
    that all executors reach) and return their ``path`` and ``n_records``.

    Of records with equal payloads, the one with the largest id is written
    in full and the others refer to it.  A null page has an empty payload.
    Rows without an id never refer to one another, and repeated rows are
    written each.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    full = rows.groupBy("sha1").agg(F.max("id").alias("keeper"))
    rows = rows.join(full, "sha1").withColumn("revisit", (F.octet_length("html") >= LEAST_REVISIT_BYTES) & F.coalesce(
        F.col("id") != F.col("keeper"), F.col("keeper").isNotNull()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        index: list[str] = []
        # Whole packages appear under their names at once, so a task that is
        # run again leaves no half of one behind that a reader could take.
        name = f"{root}/{uuid.uuid4().hex}"
        with store.open_output_stream(name + ".partial") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as archive:
                at = 0
                for batch in batches:
                    for row in batch.to_pylist():
                        payload = row["html"].encode()
                        digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                        data = gzip.compress(record(row["id"], row["url"], payload, digest, row["keeper"], row["revisit"]), 1, mtime=0)
                        archive.write(data)
                        index.append(json.dumps({"page_id": row["id"], "offset": at, "length": len(data)}))
                        at += len(data)
            package.writestr(INDEX, "\n".join(index))
        store.move(name + ".partial", name + ".wacz")
        yield pa.RecordBatch.from_pydict({"path": [name + ".wacz"], "n_records": [len(index)]})

    return rows.mapInArrow(run, "path string, n_records long")


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """The records of the packages whose ``path`` is given, read in place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (p.as_py() for batch in batches for p in batch.column("path")):
            with store.open_input_file(path) as file:
                where = members(file)
                index = file.read_at(where[INDEX].size, where[INDEX].start).decode().splitlines()
                for k in range(0, len(index), 256):
                    entries = map(json.loads, index[k:k + 256])
                    found = [parse_record(gzip.decompress(file.read_at(e["length"], where[RECORDS].start + e["offset"]))) for e in entries]
                    yield pa.RecordBatch.from_pylist(found, _RECORD)

    return packages.select("path").mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, "
                                                   "record_type string, refers_to long, payload binary")


_RECORD = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def archived(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Pages written to packages in a fresh folder under
    ``spark.checkpoint.dir`` and the records read back from there."""
    spark = pages.sparkSession
    folder = new_work_dir(spark, "web_archive")
    folder = folder if "://" in folder or folder.startswith("/") else folder.replace("file:", "file://", 1)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    # Only packages named by finished tasks are read.
    packages = written(write_packages(pages, folder, page_id, url, html), "web_archive_list")
    return read_packages(packages.repartition(max(packages.count(), 1)), folder)
