"""WARC archives as a Spark data source, with revisit records for repeated payloads.

``spark.read.format("warc")`` plans partitions over the files of a folder, takes
filters on header columns into the scan, and parses each record's header first;
payloads of unwanted records are passed over without decompression. Writing makes
one gzip member per record. Tasks write files of their own names, and only those
that a finished write lists in its ``_written`` file count, so lost or repeated
tasks leave nothing behind that a reader would see.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from careflow.llm.stored import stored

#: Compressed bytes after which a task begins another file, and those read by one partition.
FILE_BYTES = 64 << 20
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 5_000
_LISTS = "_written"

HEADER_COLUMNS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join([*(f"{c} string" for c in HEADER_COLUMNS), "payload_bytes long", "payload binary"])


def _clean(value: str) -> str:
    """A header value on one line: control characters and spaces are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record_bytes(row: dict, date: str) -> bytes:
    """One record as a gzip member. Its header's "sl" field has the member's and the content's length.

    A revisit has no payload; the HTTP header it keeps still tells the payload's length.
    """
    payload = b"" if row["record_type"] == "revisit" else row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{_clean(row['record_id'])}>", f"WARC-Date: {date}"]
    if row["target_uri"] is not None:
        lines.append(f"WARC-Target-URI: {_clean(row['target_uri'])}")
    if row["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <{_clean(row['refers_to'])}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}", "", ""]
    content = "\r\n".join(lines).encode() + http + payload + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(content) + packer.flush()
    size = 24 + len(body) + 8
    lengths = struct.pack("<II", *(n if max(size, len(content)) < 2**32 else 0 for n in (size, len(content))))
    header = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", 12) + b"sl" + struct.pack("<H", 8) + lengths
    return header + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _columns(headers: dict[str, str]) -> dict:
    row = {c: headers.get(h.lower()) for c, h in HEADER_COLUMNS.items()}
    for c in ("record_id", "refers_to"):
        row[c] = row[c] and row[c].strip("<>")
    kind, _, digest = (row["payload_digest"] or "").partition(":")
    if kind == "sha1" and len(digest) == 32:
        row["payload_digest"] = base64.b32decode(digest).hex()
    return row


@dataclass
class Wanted:
    """What the scan keeps: accepted values by header column, and whether payloads are read or checked."""

    values: dict[str, set]
    payload: bool
    verify: bool

    def takes(self, row: dict) -> bool:
        return all(row[c] in accepted for c, accepted in self.values.items())

    def finish(self, row: dict, http: dict[str, str], payload: bytes | None) -> dict:
        """Adds the payload's length, and checks or keeps the payload of a full record."""
        length = http.get("content-length")
        row |= {"payload_bytes": int(length) if length else None, "payload": None}
        if payload is not None and row["record_type"] != "revisit":
            row["payload_bytes"] = len(payload)
            if self.verify and row["payload_digest"] and hashlib.sha1(payload).hexdigest() != row["payload_digest"]:
                raise ValueError(f"record {row['record_id']}: the payload doesn't match its digest")
            row["payload"] = payload if self.payload else None
        return row


def _read_members(source, wanted: Wanted) -> Iterator[dict]:
    """Records of a file whose gzip members tell their lengths."""
    while len(start := source.read(24)) == 24:
        size, _ = struct.unpack("<II", start[16:24])
        packed = source.read(size - 24)
        opener = zlib.decompressobj(-15)
        head = opener.decompress(packed, 2048)
        while head.count(b"\r\n\r\n") < 2 and opener.unconsumed_tail:
            head += opener.decompress(opener.unconsumed_tail, 2048)
        block, _, rest = head.partition(b"\r\n\r\n")
        row = _columns(_headers(block))
        if wanted.takes(row):
            http, _, payload = rest.partition(b"\r\n\r\n")
            full = wanted.payload or wanted.verify
            yield wanted.finish(row, _headers(http), (payload + opener.decompress(opener.unconsumed_tail))[:-4] if full else None)


def _read_stream(source, wanted: Wanted) -> Iterator[dict]:
    """Records of any other archive, read in order."""
    while first := source.readline():
        if not first.strip():
            continue
        lines = [first]
        while (line := source.readline()).strip():
            lines.append(line)
        headers = _headers(b"".join(lines))
        row, length = _columns(headers), int(headers.get("content-length", 0))
        if not wanted.takes(row):
            source.seek(length, 1)
            continue
        content = source.read(length)
        http, payload = {}, content
        if headers.get("content-type", "").startswith("application/http"):
            block, _, payload = content.partition(b"\r\n\r\n")
            http = _headers(block)
        yield wanted.finish(row, http, payload)


def read_archive(path: str, wanted: Wanted) -> Iterator[dict]:
    """The wanted records of one archive, compressed or not."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_stream(name, compression=None, buffer_size=1 << 20) as source:
        start = source.read(16)
    with system.open_input_stream(name, compression=None, buffer_size=1 << 20) as source:
        if start[:4] == b"\x1f\x8b\x08\x04" and start[12:14] == b"sl":
            yield from _read_members(source, wanted)
        elif start[:2] == b"\x1f\x8b":
            yield from _read_stream(gzip.GzipFile(fileobj=source), wanted)
        else:
            yield from _read_stream(io.BytesIO(source.read()), wanted)


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"].rstrip("/")
        flag = lambda name, default: str(options.get(name, default)).lower() == "true"
        self.wanted = Wanted({}, flag("payload", True), flag("verify", False))

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column not in HEADER_COLUMNS:
                yield f
                continue
            values = {f.value} if isinstance(f, EqualTo) else set(f.value)
            self.wanted.values[column] = self.wanted.values.get(column, values) & values

    def partitions(self) -> list[Files]:
        """Files in runs of about ``FILE_BYTES``; a folder without lists of written files is read whole."""
        system, root = fs.FileSystem.from_uri(self.path)
        found = {f.base_name: f.size for f in system.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.File}
        if lists := sorted(n for n in found if n.startswith(_LISTS)):
            names = [x for n in lists for x in json.loads(system.open_input_stream(f"{root}/{n}").read())]
        else:
            names = sorted(n for n in found if n.endswith((".warc", ".warc.gz")))
        parts, room = [], 0
        for name in names:
            if room < found[name]:
                parts.append(Files([]))
                room = FILE_BYTES
            parts[-1].paths.append(f"{self.path}/{name}")
            room -= found[name]
        return parts

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([*((c, pa.string()) for c in HEADER_COLUMNS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        rows, size = [], 0
        for path in partition.paths if partition else ():
            for row in read_archive(path, self.wanted):
                rows.append(row)
                size += len(row["payload"] or b"")
                if size >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, kinds)


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path = options["path"].rstrip("/")
        self.date = options.get("date", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = fs.FileSystem.from_uri(self.path)
        system.create_dir(root, recursive=True)
        names, out, size = [], None, 0
        try:
            for batch in iterator:
                for row in batch.to_pylist():
                    if out is None or size >= FILE_BYTES:
                        if out:
                            out.close()
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        out, size = system.open_output_stream(f"{root}/{names[-1]}", compression=None, buffer_size=1 << 20), 0
                    size += out.write(data := record_bytes(row, self.date)) or len(data)
        finally:
            if out:
                out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = fs.FileSystem.from_uri(self.path)
        system.create_dir(root, recursive=True)
        with system.open_output_stream(f"{root}/{_LISTS}-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([n for m in messages if m for n in m.names]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        system, root = fs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m for n in m.names):
            system.delete_file(f"{root}/{name}")


class WarcSource(DataSource):
    """Options: ``path``; for reading ``payload`` (false: none are returned) and ``verify`` (true: digests are checked)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Makes the format ``warc`` known to the session and lets filters into its scan."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """A WARC record for each page (``page_id``, ``url``, ``html``).

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id keeps the payload, and the others revisit it. A null text is an
    empty payload. Pages without an id never keep a payload for others; rows that
    repeat an id and its payload are treated alike. Other columns are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    large = pages.where(F.col("payload_bytes") >= least_bytes).select("page_id", "payload_digest")
    keepers = large.groupBy("payload_digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies")).where("copies > 1")
    # Stored, so that the join can split a payload with very many copies.
    keepers = stored(keepers, "keepers")
    revisits = large.join(keepers, "payload_digest").where(~F.col("page_id").eqNullSafe(F.col("keeper")))
    revisits = revisits.select(F.col("page_id").alias("id"), F.col("payload_digest").alias("digest"), "keeper").distinct()
    same = F.col("page_id").eqNullSafe(F.col("id")) & (F.col("payload_digest") == F.col("digest"))
    name = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")))
    return pages.join(revisits, same, "left").select(
        F.when(F.col("keeper").isNull(), "response").otherwise("revisit").alias("record_type"),
        name("page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(F.col("keeper").isNotNull(), name("keeper")).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(F.col("keeper").isNull(), F.col("payload")).alias("payload"),
    )


def page_number(column: str):
    """The page id in a record's name; null for pages without one."""
    return F.expr(f"try_cast(substring({column}, 10) AS bigint)")
