"""Web pages as WARC archives whose records can be read one by one.

Archives often arrive as one gzip stream over the whole file, which can only be
read from its start. The normaliser inflates such a stream once, record by
record, writes every record as a gzip member of its own and puts the members'
places into a sidecar index, so any record is one seek away.

Archives and indexes are files in a shared folder. A task names its files
itself, and only the names that finished tasks return are read later, so a task
that runs again does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.llm.tables import fixed, table, text_of
from joblens.session import work_path

# Payloads from this size on are written once; later copies only refer to them.
REVISIT_BYTES = 1000
# Groups of equal payloads up to this many are small enough to send to every task.
BROADCAST_ROWS = 10_000
_URL_SAFE = "".join(map(chr, range(33, 127))).replace("%", "")


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def _record_id(page_id: int | None) -> str:
    """Named after the page, so that a revisit can name a record in any archive; rows that share an id share it."""
    return f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"


def _record(page: dict, date: str) -> bytes:
    payload = page["html"].encode()
    sha1 = base64.b32encode(bytes.fromhex(page["payload_digest"])).decode()
    revisit = page["refers_to"] is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe=_URL_SAFE),
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": _record_id(page["refers_to"]) if revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _read(stream) -> tuple[dict[str, str], bytes, bytes] | None:
    """The next record of an inflated stream: its fields, its block, and all its bytes."""
    raw = [stream.readline()]
    if not raw[0]:
        return None
    if not raw[0].startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {raw[0][:40]!r}")
    fields = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode().partition(":")
        fields[name] = value.strip()
        raw.append(line)
    block = stream.read(int(fields["Content-Length"]))
    return fields, block, b"".join([*raw, line, block, stream.read(4)])


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Writes every page as a record; returns the ``archive`` files, each one gzip stream.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` the one with the
    largest ``page_id`` is a response and the others are revisits of it.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = text_of("html")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), html.alias("html"),
                        F.sha1(html).alias("payload_digest"), F.octet_length(html).alias("payload_bytes"))
    copies = fixed(rows.filter(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest")
                   .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    marked = rows.join(F.broadcast(copies) if copies.count() <= BROADCAST_ROWS else copies, "payload_digest", "left")
    marked = marked.select("page_id", "url", "html", "payload_digest",
                           F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = f"{folder}/{uuid.uuid4().hex}.stream.warc.gz"
        files, path = _open(archive)
        batch = next(batches, None)
        if batch is None:
            return
        files.create_dir(path.rpartition("/")[0], recursive=True)
        with files.open_output_stream(path, compression=None) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1) as stream:
            while batch is not None:
                for i in range(batch.num_rows):
                    stream.write(_record(batch.slice(i, 1).to_pylist()[0], date))
                batch = next(batches, None)
        yield pa.RecordBatch.from_pylist([{"archive": archive}])

    return marked.mapInArrow(write, "archive string")


def normalise(archives: DataFrame) -> DataFrame:
    """Rewrites each ``archive`` with a gzip member per record; returns ``archive`` and its ``index``.

    The index has a line per record: offset and length of its member.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for old in batch.column("archive").to_pylist():
                new = f"{old.rpartition('/')[0]}/{uuid.uuid4().hex}.warc.gz"
                (files, source), (_, target) = _open(old), _open(new)
                with (files.open_input_stream(source, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream,
                      files.open_output_stream(target, compression=None) as out,
                      files.open_output_stream(f"{target}.idx") as index):
                    at = 0
                    while record := _read(stream):
                        member = gzip.compress(record[2], 5, mtime=0)
                        out.write(member)
                        index.write(f"{at} {len(member)}\n".encode())
                        at += len(member)
                yield pa.RecordBatch.from_pylist([{"archive": new, "index": f"{new}.idx"}])

    return archives.select("archive").mapInArrow(rewrite, "archive string, index string")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record found through the index of its ``archive``.

    ``page_id, url, payload_bytes, payload_digest`` (hexadecimal SHA-1),
    ``record_type, refers_to, html``; a revisit has the size and digest of the
    full payload, but no html.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                (files, archive), (_, index) = _open(pair["archive"]), _open(pair["index"])
                with files.open_input_file(archive) as data, files.open_input_stream(index) as places:
                    for line in places.read().splitlines():
                        at, length = map(int, line.split())
                        with gzip.GzipFile(fileobj=pa.BufferReader(data.read_at(length, at))) as member:
                            fields, block, _ = _read(member)
                        yield pa.RecordBatch.from_pylist([_page(fields, block)], schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("html", pa.string())])
    return archives.select("archive", "index").mapInArrow(
        read, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to bigint, html string")


def _page(fields: dict[str, str], block: bytes) -> dict:
    head, _, payload = block.partition(b"\r\n\r\n")
    size = int(head.lower().partition(b"content-length:")[2].split()[0])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload of page {fields.get('Page-ID')}")
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": unquote(fields["WARC-Target-URI"]) if "WARC-Target-URI" in fields else None,
        "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"],
        "refers_to": int(fields["WARC-Refers-To"].strip("<>").rpartition(":")[2]) if revisit else None,
        "html": None if revisit else payload.decode(),
    }


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Pages written as normalised archives under ``folder`` and read back.

    Null html is an empty payload; a null url or id stays null; repeated rows
    are records of their own, all responses where they share the largest id;
    other columns are ignored; no pages write no archive.
    """
    return read_archives(fixed(normalise(fixed(write_archives(pages, folder)))))


def page_archives(spark, tables_dir: str) -> DataFrame:
    """All pages through an archive and back: the record that each became."""
    return archive_pages(table(spark, tables_dir, "pages"), work_path(spark, "warc")).drop("html")
