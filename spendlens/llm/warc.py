"""Writes web pages as WARC archives with a two-level capture index, and reads them back through it.

Archives are gzip files with one member per record, so that a record can be read alone. The index
lists captures by reversed-host URL key (`com,example)/path`) in sorted, compressed blocks; a sparse
directory holds only each block's place, first and last key. A lookup searches the directory, then
the block, and reads just the bytes of the record it wants.

Files go to a folder that all executors share, through Arrow's file systems. A task that is run again
writes new files; the tables written afterwards name only those of tasks that ended well.
"""

import base64
import bisect
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.session import checkpoint_dir

#: Captures in a block of the index.
BLOCK_LINES = 1000
CAPTURE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


class Archive(NamedTuple):
    """A written archive: its folder and the block directory."""

    folder: str
    directory: DataFrame


def url_key(url: str | None) -> str:
    """Sort key of a URL: scheme and `www.` dropped, host reversed, lower case; an unreadable URL is its own key."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}".lower()


def _record(page: dict, date: str) -> bytes:
    """A response with its HTTP message, or a revisit with the HTTP headers only; Content-Length in those is the payload's."""
    payload, revisit = page["payload"], page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    uri = "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"] or "")
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page['page_id']}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}", f"Content-Length: {len(block)}",
    ]
    if revisit:
        head[4:4] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: None if (x := fields.get(name, "None>")[:-1].rpartition(":")[2]) == "None" else int(x)
    response = fields["WARC-Type"] == "response"
    return {
        "page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "url": fields["WARC-Target-URI"],
        "payload_bytes": len(payload) if response else int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode() if response else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if response else None,
    }


def _rows(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


_ENTRY = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("start", pa.int64()), ("size", pa.int64())])
_BLOCK = pa.schema([("first_key", pa.string()), ("last_key", pa.string()), ("file", pa.string()), ("start", pa.int64()), ("size", pa.int64())])
_CAPTURE = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
])


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> Archive:
    """Write a WARC record for each row of `pages` (`page_id` integer, `url`, `html`; others are ignored).

    The payload is the html in UTF-8; null is empty. Of equal payloads of at least `least_bytes`, the
    page with the smallest id becomes a response and the others revisits of it; smaller payloads are all
    responses. Rows that repeat the smallest id are all responses. A null id is a revisit where an equal
    payload has an id. An empty table gives an archive without records. `folder` must not exist yet.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first"))
    again = (F.length("payload") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    pages = pages.join(first, "digest").select("page_id", "url", "payload", F.when(again, F.col("first")).alias("refers_to"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, start, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None:
                store.create_dir(path)
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            entries = []
            for page in (row for piece in _pieces(batch) for row in piece.to_pylist()):
                record = gzip.compress(_record(page, date), 4, mtime=0)
                out.write(record)
                entries.append({"key": url_key(page["url"]), "page_id": page["page_id"], "file": name, "start": start, "size": len(record)})
                start += len(record)
            yield _rows(entries, _ENTRY)
        if out is not None:
            out.close()

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, start, blocks = f"index-{uuid.uuid4().hex}.cdx.gz", 0, []
        lines = (row for batch in batches for row in batch.to_pylist())
        if (line := next(lines, None)) is None:
            return
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            while line is not None:
                chunk = []
                while line is not None and len(chunk) < BLOCK_LINES:
                    chunk.append(line)
                    line = next(lines, None)
                data = gzip.compress("\n".join(json.dumps([x[c] for c in _ENTRY.names], ensure_ascii=False) for x in chunk).encode(), mtime=0)
                out.write(data)
                blocks.append({"first_key": chunk[0]["key"], "last_key": chunk[-1]["key"], "file": name, "start": start, "size": len(data)})
                start += len(data)
        yield _rows(blocks, _BLOCK)

    pages.mapInArrow(archive, "key string, page_id long, file string, start long, size long").write.parquet(f"{folder}/captures")
    captures = spark.read.parquet(f"{folder}/captures").repartitionByRange("key", "page_id", "file", "start")
    blocks = captures.sortWithinPartitions("key", "page_id", "file", "start").mapInArrow(
        block, "first_key string, last_key string, file string, start long, size long"
    )
    blocks.write.parquet(f"{folder}/directory")
    return open_archive(spark, folder)


def open_archive(spark: SparkSession, folder: str) -> Archive:
    return Archive(folder, spark.read.parquet(f"{folder}/directory"))


def _pieces(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, rows) for k in range(0, batch.num_rows, rows))


def _read(folder: str, blocks: DataFrame) -> DataFrame:
    """The records listed in index blocks; where a block row names a `key`, only those under that key."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{path}/{row['file']}") as index:
                lines = [json.loads(x) for x in gzip.decompress(index.read_at(row["size"], row["start"])).decode().split("\n")]
            if "key" in row:
                keys = [x[0] for x in lines]
                lines = lines[bisect.bisect_left(keys, row["key"]) : bisect.bisect_right(keys, row["key"])]
            lines.sort(key=lambda x: x[2:])
            file, name, found = None, None, []
            for _, _, of, start, size in lines:
                if of != name:
                    file, name = store.open_input_file(f"{path}/{of}"), of
                found.append(_parse(gzip.decompress(file.read_at(size, start))))
                if len(found) == 256:
                    yield _rows(found, _CAPTURE)
                    found = []
            yield _rows(found, _CAPTURE)

    return blocks.mapInArrow(read, CAPTURE)


def read_archive(archive: Archive) -> DataFrame:
    """Every record, read block by block; payload is null for revisits."""
    tasks = int(archive.directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _read(archive.folder, archive.directory.repartition(tasks, "file", "start"))


def look_up(archive: Archive, urls: list[str]) -> DataFrame:
    """The captures of the given URLs; schemes, `www.` and letter case do not matter."""
    spark = archive.directory.sparkSession
    keys = spark.createDataFrame([(k,) for k in {url_key(u) for u in urls}], "key string")
    return _read(archive.folder, archive.directory.join(F.broadcast(keys), F.expr("key between first_key and last_key")))


def page_archive_report(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages under the shared checkpoint folder and describe each record as read back."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    archive = write_archive(spark.read.parquet(f"{base}/pages.parquet"), folder)
    return read_archive(archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
