"""WARC archives as a Spark data source, for reading and writing.

A read plans one partition per archive file. Filters on header columns are
pushed into it: each record's headers are parsed first, and the payload of a
record that they rule out is skipped. Records written here are gzip members that
state their packed length, so that skipped ones are not even unpacked. Archives of
other tools, compressed or not, are read as well.
"""

from __future__ import annotations

import gzip
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from eventlink.llm.identity import keys_repeat
from eventlink.llm.storage import written
from eventlink.operators.sizing import ensure_checkpoint_dir

# Columns that come from headers, with the header's name.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload binary"
SUFFIX = ".warc.gz"
READABLE = (SUFFIX, ".warc")
_NAMES = {name.lower(): name for name in [*HEADERS.values(), "Content-Length", "Content-Type"]}
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
BATCH_BYTES = 8_000_000
# Payloads shorter than this are stored even if they repeat an earlier one.
SHORTEST_REVISIT = 100


def pack(headers: dict[str, str | None], payload: bytes | None) -> bytes:
    """One record as a gzip member whose extra field holds its packed and unpacked length."""
    block = b"" if payload is None else HTTP + payload
    lines = [f"{name}: {' '.join(value.split())}" for name, value in headers.items() if value is not None]
    kind = "application/http; msgtype=response"
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Type: {kind}", f"Content-Length: {len(block)}", "", ""]).encode()
    record = head + block + b"\r\n\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    extra = b"sl" + struct.pack("<HII", 8, 24 + len(body) + 8, len(record) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    return {_NAMES.get(name.strip().lower(), name.strip()): value.strip() for name, _, value in pairs}


def _payload(headers: dict[str, str], block: bytes) -> bytes | None:
    """A record's content, without the headers of the HTTP response that brought it; null where there is none."""
    if not block:
        return None
    return block.partition(b"\r\n\r\n")[2] if headers.get("Content-Type", "").startswith("application/http") else block


def _stream_records(stream, wanted) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Records that follow each other in a stream of unpacked bytes."""
    rest = b""
    while True:
        while b"\r\n\r\n" not in (rest := rest.lstrip(b"\r\n")):
            part = stream.read(2_048)
            if not part:
                if rest:
                    raise ValueError("the last record has no end of headers")
                return
            rest += part
        head, _, rest = rest.partition(b"\r\n\r\n")
        headers = _headers(head)
        length = int(headers["Content-Length"])
        missing = max(0, length - len(rest))
        if wanted(headers):
            block = rest[:length] + stream.read(missing)
            yield headers, _payload(headers, block)
        else:
            stream.seek(missing, 1)
        rest = rest[length:]


def _packed_records(file, wanted) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Records whose gzip members state their packed length."""
    at = 0
    while True:
        file.seek(at)
        start = file.read(24)
        if not start:
            return
        if start[:4] != b"\x1f\x8b\x08\x04" or start[12:14] != b"sl":
            raise ValueError(f"no record with a packed length at byte {at}")
        size = struct.unpack("<I", start[16:20])[0]
        unpacker, record, packed = zlib.decompressobj(-15), b"", 24
        while b"\r\n\r\n" not in record:
            part = file.read(min(2_048, size - packed))
            packed += len(part)
            record += unpacker.decompress(part)
            if not part:
                raise ValueError(f"the record at byte {at} has no end of headers")
        head, _, block = record.partition(b"\r\n\r\n")
        headers = _headers(head)
        if wanted(headers):
            block += unpacker.decompress(file.read(size - packed))
            yield headers, _payload(headers, block[: int(headers["Content-Length"])])
        at += size


def unpack(file, wanted) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers and payload of the records whose headers are ``wanted``."""
    start = file.read(24)
    file.seek(0)
    if start[:4] == b"\x1f\x8b\x08\x04" and start[12:14] == b"sl":
        return _packed_records(file, wanted)
    return _stream_records(gzip.GzipFile(fileobj=file) if start[:2] == b"\x1f\x8b" else file, wanted)


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path
        self.allowed: list[tuple[str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes equality and membership tests on header columns; Spark applies the rest."""
        for test in filters:
            if isinstance(test, EqualTo | In) and len(test.attribute) == 1 and test.attribute[0] in HEADERS:
                values = test.value if isinstance(test, In) else (test.value,)
                self.allowed.append((HEADERS[test.attribute[0]], tuple(values)))
            else:
                yield test

    def partitions(self) -> list[InputPartition]:
        store, root = fs.FileSystem.from_uri(self.path)
        place = store.get_file_info(root)
        files = [place] if place.is_file else store.get_file_info(fs.FileSelector(root, recursive=True))
        return [ArchiveFile(f.path) for f in files if f.path.endswith(READABLE)] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        rows: list[list] = []
        size = 0
        with store.open_input_file(partition.path) as file:
            for headers, payload in unpack(file, lambda h: all(h.get(name) in values for name, values in self.allowed)):
                rows.append([*(headers.get(name) for name in HEADERS.values()), payload])
                size += len(payload or b"") + 500
                if size > BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[list]) -> pa.RecordBatch:
    kinds = [pa.string()] * len(HEADERS) + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], [*HEADERS, "payload"])


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a file under a name of its own; files get their archive suffix once all tasks are done."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        name = f"{root}/part-{uuid.uuid4()}"
        with store.open_output_stream(f"{name}.pending") as file:
            for batch in iterator:
                for row in batch.to_pylist():
                    file.write(pack({header: row[column] for column, header in HEADERS.items()}, row["payload"]))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message:
                store.move(f"{message.name}.pending", f"{message.name}{SUFFIX}")

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message:
                store.delete_file(f"{message.name}.pending")


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)`` and ``df.write.format("warc").mode("append").save(folder)``.

    Archives are never deleted, so ``overwrite`` works only where there are none yet.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            store, root = fs.FileSystem.from_uri(self.options["path"])
            if any(f.path.endswith(READABLE) for f in store.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True))):
                raise ValueError(f"{root} already holds archives, which are not replaced: append to them or name another folder")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Makes the format known to a session and lets Spark push filters into it."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def _record_id(page: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))


def _page_id(record: str) -> Column:
    return F.regexp_extract(record, r"(-?\d+)>$", 1).cast("long")


def as_records(pages: DataFrame, payload: Column, digest: Column) -> DataFrame:
    """WARC rows for ``page_id`` and ``url``: a payload held by an earlier page becomes a revisit of that page.

    Of equal payloads of at least 100 bytes, the page with the smallest id is
    the response. Only ids and digests are grouped, so a payload that very many
    pages share gathers no texts. Of rows that share an id, the one with the
    smallest url and payload is kept; those without an id are left out.
    """
    full = pages.select("page_id", "url", payload.alias("payload")).filter("page_id IS NOT NULL")
    if keys_repeat(full, "page_id"):
        full = written(full.groupBy("page_id").agg(F.min(F.struct("url", "payload")).alias("row")).select("page_id", "row.*"))
    digests = written(full.select("page_id", digest.alias("digest"), F.octet_length("payload").alias("size")))
    long = digests.filter(F.col("size") >= SHORTEST_REVISIT).select("page_id", "digest")
    first = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    revisits = long.join(first, "digest").filter("page_id != first").select("page_id", "first")
    return full.join(digests.join(revisits, "page_id", "left"), "page_id").select(
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.col("url").alias("target_uri"),
        _record_id("first").alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.col("size").cast("string").alias("payload_bytes"),
        F.when(F.col("first").isNull(), F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to WARC archives and reads them back.

    Length and digest of a response are taken from the payload read, those of a
    revisit from its headers.
    """
    register(spark)
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/archive-{uuid.uuid4()}"
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    as_records(pages, payload, F.sha2("payload", 256)).write.format("warc").mode("append").save(path)
    read = spark.read.format("warc").load(path)
    return read.select(
        _page_id("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        _page_id("refers_to").alias("refers_to"),
    )
