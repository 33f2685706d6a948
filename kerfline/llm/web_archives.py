"""ZIP-packaged web archives: write records, and range-read them without extraction."""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from base64 import b32encode
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.llm.common import staged
from kerfline.session import scratch_folder

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
SPAN_BYTES = 8 << 20
_CONTROLS = re.compile("[\x00-\x1f\x7f]")
_RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload binary, payload_bytes long, payload_digest string"


def _opened(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path[len("file:") :]
    return pa.fs.FileSystem.from_uri(path)


def digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """A WARC record with its HTTP header; a revisit leaves the payload out.

    The HTTP header of either states the full payload's length, and the record
    header its digest.  Control characters in the address are percent-encoded, as they
    would end its header line.
    """
    uri = _CONTROLS.sub(lambda c: f"%{ord(c[0]):02X}", uri)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to:
        head.append(f"WARC-Refers-To: <{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parsed_record(data: bytes) -> tuple:
    """record_id, type, uri, refers_to, payload, full payload length and digest of a record.

    Not every writer states the length and digest.  They are then taken from the payload,
    and are null for a revisit.  Only a stated SHA-1 is compared with the payload.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    kind, refers_to = fields["warc-type"], fields.get("warc-refers-to")
    algorithm, _, full = fields.get("warc-payload-digest", "").partition(":")
    if not http.startswith(b"HTTP/"):  # such as the record that describes the archive
        payload = rest[: int(fields["content-length"])]
    if kind == "revisit":
        lengths = (x.split(b":")[1] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        return _named(fields, refers_to, None, next((int(x) for x in lengths if x.strip().isdigit()), None), full or None)
    if algorithm.lower() == "sha1" and full.upper() != digest(payload):
        raise ValueError(f"damaged record {fields['warc-record-id']}")
    return _named(fields, refers_to, payload, len(payload), digest(payload))


def _named(fields: dict[str, str], refers_to: str | None, *rest) -> tuple:
    uri = fields.get("warc-target-uri")
    return fields["warc-record-id"].strip("<>"), fields["warc-type"], uri and uri.strip("<>"), refers_to and refers_to.strip("<>"), *rest


def write_archives(records: DataFrame) -> DataFrame:
    """Write records to ZIP packages under the shared checkpoint folder; their paths.

    ``records`` has record_id, target_uri, date, payload (binary, null: empty) and
    refers_to (the record that a revisit repeats, else null).  Every task writes one
    package: a stored member of gzipped WARC records, and an index of their places.
    A task that runs again writes a package of its own; only those of tasks that
    Spark committed are returned.  An empty table gives no or empty packages.
    """
    folder = scratch_folder(records.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = _opened(folder)
        system.create_dir(top)
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        index, offset = [], 0
        with system.open_output_stream(_opened(path)[1]) as file, zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as member:
                for batch in batches:
                    for record_id, uri, date, payload, refers_to in zip(*(batch.column(i) for i in range(5))):
                        plain = record_bytes(record_id.as_py(), uri.as_py() or "", date.as_py(), payload.as_py() or b"", refers_to.as_py())
                        packed = gzip.compress(plain, 4, mtime=0)
                        member.write(packed)
                        index.append(json.dumps({"filename": ARCHIVE, "offset": offset, "length": len(packed)}))
                        offset += len(packed)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    rows = records.select("record_id", "target_uri", "date", "payload", "refers_to")
    return staged(rows.mapInArrow(write, "path string"), "packages")


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and length of each stored member's data, from the package's directory.

    Reads the central directory (with its ZIP64 form) and each member's local header,
    no data.  Compressed members have no bytes that could be read in place.
    """
    found = {}
    for member in zipfile.ZipFile(file).infolist():
        if member.is_dir():
            continue
        if member.compress_type != zipfile.ZIP_STORED:
            if member.filename.startswith(("archive/", "indexes/")):
                raise ValueError(f"{member.filename} is compressed in its package")
            continue
        file.seek(member.header_offset)
        name, extra = struct.unpack("<26xHH", file.read(30))
        found[member.filename] = (member.header_offset + 30 + name + extra, member.file_size)
    return found


def record_places(packages: DataFrame) -> DataFrame:
    """path, start and length of every record that the packages' indexes name.

    An index may be gzipped, and may name archives with or without their folder.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, inner = _opened(path)
                with system.open_input_file(inner) as file:
                    members = stored_members(file)
                    for name, (start, length) in members.items():
                        if not name.startswith("indexes/") or not name.endswith((".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")):
                            continue
                        file.seek(start)
                        data = file.read(length)
                        data = gzip.decompress(data) if name.endswith(".gz") else data
                        lines = [json.loads(x[x.index(b"{") :]) for x in data.splitlines() if b"{" in x and not x.startswith(b"!")]
                        archives = [members.get(x["filename"]) or members["archive/" + x["filename"]] for x in lines]
                        starts = [archive[0] + int(x["offset"]) for archive, x in zip(archives, lines)]
                        columns = [pa.array([path] * len(lines), pa.string()), pa.array(starts, pa.int64())]
                        lengths = pa.array([int(x["length"]) for x in lines], pa.int64())
                        yield pa.RecordBatch.from_arrays([*columns, lengths], ["path", "start", "length"])

    return packages.select("path").mapInArrow(read, "path string, start long, length long")


def read_archives(packages: DataFrame, span_bytes: int = SPAN_BYTES) -> DataFrame:
    """The records of ZIP-packaged web archives, range-read in place.

    ``packages`` has a ``path`` or URI per package.  Tasks take spans of
    ``span_bytes`` of a package, so one large package is read by many; their number
    follows from the size of all records.  Returns
    record_id, record_type, target_uri, refers_to, payload (null for a revisit),
    payload_bytes and payload_digest; both describe the full payload.  A package
    without an index has no known records; damaged records raise an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string()]
        names = [x.split()[0] for x in _RECORD.split(", ")]
        at, file = None, None
        for batch in batches:
            rows, held = [], 0
            for path, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if path != at:
                    if file:
                        file.close()
                    system, inner = _opened(path)
                    at, file = path, system.open_input_file(inner)
                file.seek(start)
                data = file.read(length)
                rows.append(parsed_record(gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data))
                held += length + (rows[-1][5] or 0)
                if held > 16 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        if file:
            file.close()

    places = staged(record_places(packages), "places")
    tasks = ceil((places.agg(F.sum("length")).first()[0] or 1) / span_bytes)
    spans = places.repartition(tasks, "path", F.floor(F.col("start") / span_bytes)).sortWithinPartitions("path", "start")
    return spans.mapInArrow(read, _RECORD)


def as_records(pages: DataFrame, least_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Records of pages (page_id, url, html), each payload of ``least_bytes`` or more stored once.

    Of pages with equal payloads the one with the smallest page_id is a response, and
    the others refer to it.  A null html is an empty payload, a null url an empty one.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("sum"))
    copies = rows.filter(F.length("payload") >= least_bytes).groupBy("sum")
    firsts = staged(copies.agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1"), "copies")
    again = F.col("first") != F.col("page_id")
    return rows.join(firsts, "sum", "left").select(
        F.concat(F.lit("urn:page:"), "page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.lit(date).alias("date"),
        "payload",
        F.when(again, F.concat(F.lit("urn:page:"), "first")).alias("refers_to"),
    )


def archived_pages(records: DataFrame) -> DataFrame:
    """What read-back archives say of each page: its payload's length and digest, and what it repeats."""
    page = lambda column: F.substring_index(column, ":", -1).cast("long")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
