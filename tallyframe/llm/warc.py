"""WARC archives: web pages written and read back one record at a time.

Every record is a gzip member of its own. Pages with the same content are stored
once: the page with the smallest id is a response, the others are revisits that name
it. The reader walks through an archive from start to end, inflating a little at a
time; it frames records by their content length and checks their digests, so its
memory does not grow with the archive or the record.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.frames import col, scratch_path, stored
from tallyframe.sources.tables import read_table

#: Shorter payloads are always stored in full.
REVISIT_BYTES = 100
READ_BYTES = 1 << 18

RECORDS = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint"


class ArchiveError(ValueError):
    """An archive that ends early, is framed wrongly or fails a digest."""


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _header_value(text: str) -> str:
    """The text without characters that would end a header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One gzip member: a response with the payload, or a revisit of page ``first`` without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: {_urn(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header_value(url)}")
    if first is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: {_urn(first)}")
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    record = "\r\n".join(lines).encode() + b"\r\n\r\n"
    return deflate.compress(record) + deflate.compress(block) + deflate.compress(b"\r\n\r\n") + deflate.flush()


class _Member:
    """Reads the inflated bytes of one gzip member after the other."""

    def __init__(self, source: BinaryIO):
        self.source, self.packed, self.plain = source, b"", b""
        self.inflate = None

    def open(self) -> bool:
        """Start with the next member; False at the end of the archive."""
        self.packed = self.packed or self.source.read(READ_BYTES)
        self.inflate, self.plain = zlib.decompressobj(31), b""
        return bool(self.packed)

    def _more(self) -> bool:
        if self.inflate.eof:
            return False
        self.packed = self.packed or self.source.read(READ_BYTES)
        if not self.packed:
            raise ArchiveError("the archive ends within a record")
        self.plain += self.inflate.decompress(self.packed, READ_BYTES)
        self.packed = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        return True

    def headers(self) -> list[str]:
        """Lines up to the next empty one."""
        while b"\r\n\r\n" not in self.plain:
            if not self._more():
                raise ArchiveError("a record ends within its header")
        head, self.plain = self.plain.split(b"\r\n\r\n", 1)
        return head.decode().split("\r\n")

    def take(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes, in parts."""
        while length:
            if not self.plain and not self._more():
                raise ArchiveError("a record is shorter than its content length")
            part, self.plain = self.plain[:length], self.plain[length:]
            length -= len(part)
            yield part

    def close(self) -> None:
        """Check that only the record's end mark is left."""
        while self._more():
            if len(self.plain) > 4:
                break
        if self.plain != b"\r\n\r\n":
            raise ArchiveError("a record is longer than its content length")


def _fields(lines: list[str]) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def read_records(source: BinaryIO) -> Iterator[dict]:
    """The records of an archive in order, as rows of ``RECORDS``; raises ``ArchiveError`` where it is damaged."""
    member = _Member(source)
    while member.open():
        record = _fields(member.headers())
        length, block, payload = int(record["content-length"]), hashlib.sha256(), hashlib.sha256()
        head = b""
        size = 0
        for part in member.take(length):
            block.update(part)
            if b"\r\n\r\n" not in head:
                head += part
                part = head.split(b"\r\n\r\n", 1)[1] if b"\r\n\r\n" in head else b""
            payload.update(part)
            size += len(part)
        member.close()
        revisit = record["warc-type"] == "revisit"
        stated = record["warc-payload-digest"].removeprefix("sha256:")
        if "sha256:" + block.hexdigest() != record["warc-block-digest"] or not revisit and payload.hexdigest() != stated:
            raise ArchiveError(f"record {record['warc-record-id']} fails its digest")
        http = _fields(head.split(b"\r\n\r\n", 1)[0].decode().split("\r\n"))
        yield {
            "page_id": _page_id(record["warc-record-id"]),
            "url": record.get("warc-target-uri"),
            "record_type": record["warc-type"],
            "payload_bytes": int(http["content-length"]) if revisit else size,
            "payload_digest": stated if revisit else payload.hexdigest(),
            "refers_to": _page_id(record["warc-refers-to"]) if revisit else None,
        }


def _open_folder(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(uri)


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``path``; returns their names and record counts.

    One archive per partition. A null html has an empty payload. A task that is run
    again writes an archive under a new name, and only archives of the returned table
    count. ``path`` must be open to all executors and to pyarrow, such as ``file:``,
    ``hdfs:``, ``s3:`` or ``gs:``.
    """
    hashed = pages.select(
        col("page_id"), col("url"), F.coalesce(col("html"), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    long = hashed.where(F.octet_length("payload") >= REVISIT_BYTES)
    firsts = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = hashed.join(firsts, "digest", "left").withColumn("first", F.expr("nullif(first, page_id)"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _open_folder(path)
        name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        files.create_dir(folder)
        with files.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                for row in range(batch.num_rows):
                    page = {field: batch.column(field)[row].as_py() for field in ("page_id", "url", "payload", "digest", "first")}
                    out.write(record_bytes(**page, date=date))
                    records += 1
        if records:
            yield pa.RecordBatch.from_pylist([{"archive": name, "records": records}])

    return stored(marked.mapInArrow(write, "archive string, records long"), "archives")


def read_archives(archives: DataFrame, path: str) -> DataFrame:
    """Rows of ``RECORDS`` for every record of the named archives below ``path``, one archive at a time in a task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _open_folder(path)
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())]
        )
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                rows = []
                with files.open_input_stream(f"{folder}/{name}", compression=None) as source:
                    for record in read_records(source):
                        rows.append(record)
                        if len(rows) == 5_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    names = archives.select("archive")
    return names.repartition(max(1, names.count()), "archive").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read them back, and return what the records say.

    Columns: page_id, url, record_type (response or revisit), payload_bytes and
    payload_digest (SHA-256) of the full payload, and refers_to, the response that holds
    a revisit's payload.
    """
    pages = read_table(spark, folder, "pages")
    path = scratch_path(pages, "warc")
    return read_archives(write_archives(pages, path), path)
