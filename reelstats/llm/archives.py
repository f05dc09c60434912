"""WARC archives: written with an index, read back by byte ranges.

Each task writes its records into archives of its own, every record compressed by itself, and lists
where each one is. The index is a table that Spark commits, so archives of tasks that failed or ran
twice are never read. A reader takes the index rows it wants, sorted by place, and fetches records
that lie close together in one request.

Of records with equal payloads only one holds it; the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import materialize

#: Bytes after which a task begins a new archive.
ARCHIVE = 256 << 20
#: Largest gap between two records that are read together, and most bytes of one request.
GAP, REQUEST = 64 << 10, 8 << 20
#: Bytes of an archive that one group of index rows covers when reading.
SPAN = 32 << 20
#: Time of capture, for pages without one.
DATE = "1970-01-01T00:00:00Z"

INDEX = "file string, offset long, length long, page_id long, url string, payload_digest string, record_type string"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(folder: str) -> tuple[FileSystem, str]:
    """File system and path of a folder or file given as a URI or a path."""
    if re.match(r"file:|/", folder):
        return FileSystem.from_uri(re.sub(r"^file:/*|^/+", "/", folder))
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))  # Spark's names for the same store


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> tuple[bytes, str]:
    """One record and the digest of its payload; with `refers_to` a revisit without the payload."""
    digest, revisit = digest_of(payload), refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": DATE,
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]+", " ", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _IDENTICAL if revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if revisit else None,
        "Page-Id": page_id,
        "Refers-To-Page-Id": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", digest


def parse_record(record: bytes) -> tuple:
    """A row of RECORDS; raises ValueError if the payload doesn't match its digest or length."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError(f"no WARC record: {lines[0][:40]!r}")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(fields[name]) if name in fields else None
    if fields["WARC-Type"] == "revisit":
        payload = None
    elif len(payload) != size or digest_of(payload) != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return (
        number("Page-Id"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("Refers-To-Page-Id"), size, digest, payload,
    )


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [()] * (schema.count(",") + 1)
    named = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, named, strict=True)], [name for name, _ in named]
    )


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                rows = []
                columns = (batch.column(c) for c in ("page_id", "url", "html", "refers_to"))
                for page_id, url, html, refers_to in zip(*columns, strict=True):
                    if out is None or offset >= ARCHIVE:
                        if out is not None:
                            out.close()
                        name, offset = f"{path}/{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(name, compression=None)
                    payload = (html.as_py() or "").encode()
                    record, digest = build_record(page_id.as_py(), url.as_py(), payload, refers_to.as_py())
                    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                    packed = packer.compress(record) + packer.flush()
                    out.write(packed)
                    kind = "response" if refers_to.as_py() is None else "revisit"
                    rows.append((name, offset, len(packed), page_id.as_py(), url.as_py(), digest, kind))
                    offset += len(packed)
                yield _batch(rows, INDEX)
        finally:
            if out is not None:
                out.close()

    return run


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html) and return their index (INDEX).

    Among equal payloads of at least `least` bytes, that with the smallest page_id is a response
    and the others revisit it; shorter payloads are all responses. A null html is an empty payload.
    Rows without a page_id, and rows that repeat the smallest one, are responses.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    digests = pages.where(F.octet_length("html") >= least).select("page_id", "digest")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    revisits = digests.join(first, "digest").where("page_id > refers_to").distinct()
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    rows = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    return materialize(rows.mapInArrow(_write(folder), INDEX), "archive-index")


def _ranges(rows: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Runs of records (offset, length), in order, that one request fetches."""
    run: list[tuple[int, int]] = []
    for offset, length in rows:
        if run and (offset - sum(run[-1]) > GAP or offset + length - run[0][0] > REQUEST):
            yield run
            run = []
        run.append((offset, length))
    if run:
        yield run


def _read(folder: str, with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _open(folder)
        source, name = None, None
        try:
            for batch in batches:
                places: dict[str, list[tuple[int, int]]] = {}
                for file, *place in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True):
                    places.setdefault(file, []).append(tuple(place))
                for file, rows in places.items():
                    if file != name:
                        if source is not None:
                            source.close()
                        source, name = system.open_input_file(file), file
                    for near in _ranges(rows):
                        start = near[0][0]
                        data = source.read_at(sum(near[-1]) - start, start)
                        found = [parse_record(zlib.decompress(data[a - start : a - start + n], 31)) for a, n in near]
                        yield _batch(found if with_payload else [(*x[:-1], None) for x in found], RECORDS)
        finally:
            if source is not None:
                source.close()

    return run


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records (RECORDS) of the given rows of an index; any selection of rows will do.

    Revisits have a null payload, but its size and digest. Damaged records raise an error.
    """
    places = index.select("file", "offset", "length", F.expr(f"offset div {SPAN}").alias("span"))
    places = places.repartition("file", "span").sortWithinPartitions("file", "offset")
    return places.mapInArrow(_read(folder, with_payload), RECORDS)
