"""Web pages as WARC archives: a sharded writer and a streaming reader.

Pages are sorted by id across the cluster. Every task writes its range as gzip
members, one per record, and starts a new file when the compressed size reaches
the limit. A file is written under a temporary name and renamed when complete;
the manifest, written last, lists the files of the finished archive. The same
pages give the same headers, digests and bytes, so a repeated task replaces a
file by itself.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.common import read
from custodia.session import shared_dir

#: Payloads below this size are always written in full.
REVISIT_BYTES = 100
FILE_BYTES = 256 << 20
DATE = "2026-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
MANIFEST = "file string, first_id string, records long, bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _record(page_id: int | None, url: str | None, payload: bytes, first_ids: dict[str, int]) -> bytes:
    """One record as a gzip member: a revisit if ``first_ids`` names a page for the payload's digest."""
    digest = hashlib.sha256(payload).hexdigest()
    first_id = first_ids.get(digest)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first_id is not None else http + payload
    head = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": DATE,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url) if url else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Profile": PROFILE if first_id is not None else None,
        "WARC-Refers-To": _record_id(first_id, digest) if first_id is not None else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": first_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write columns page_id, url and html of ``pages`` into ``folder``; returns the manifest.

    Of pages with equal html of at least ``REVISIT_BYTES`` bytes the one with
    the smallest id is a response and the others are revisits without payload.
    A null html is an empty payload. Blanks and control characters of a URL are
    percent-encoded. Rows without an id, and repeated rows of
    the smallest id, are responses. An empty table gives an empty manifest.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    large = pages.where(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", F.sha2("payload", 256).alias("digest"))
    first = large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    # A page's reference travels as a row of its own and is sorted just before the page, so payloads are moved once.
    references = large.join(first, "digest").where("page_id > first_id").select("page_id", "digest", "first_id").distinct()
    rows = references.unionByName(pages, allowMissingColumns=True).repartitionByRange("page_id").sortWithinPartitions("page_id", F.col("payload").isNotNull(), "url")
    target, root = fs.FileSystem.from_uri(folder)
    target.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        number, out, done, last_id, first_ids = 0, None, [], None, {}

        def close():
            nonlocal out, number
            out.close()
            name = f"{root}/{task.partitionId():06d}-{number:04d}.warc.gz"
            store.move(temporary, name)
            done.append({"file": name.removeprefix(f"{root}/"), "first_id": str(first_id), "records": records, "bytes": size})
            out, number = None, number + 1

        for batch in batches:
            for row in batch.to_pylist():
                if row["page_id"] != last_id:
                    last_id, first_ids = row["page_id"], {}
                if row["payload"] is None:
                    first_ids[row["digest"]] = row["first_id"]
                    continue
                if out is None:
                    temporary = f"{root}/{task.partitionId():06d}-{number:04d}.{task.taskAttemptId()}.tmp"
                    out, size, records, first_id = store.open_output_stream(temporary, compression=None), 0, 0, row["page_id"]
                record = _record(row["page_id"], row["url"], row["payload"], first_ids)
                out.write(record)
                size, records = size + len(record), records + 1
                if size >= file_bytes:
                    close()
        if out is not None:
            close()
        if done:
            yield pa.RecordBatch.from_pylist(done, pa.schema([("file", pa.string()), ("first_id", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _members(stream, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The gzip members of a stream, one at a time."""
    data, part, unzip = b"", [], zlib.decompressobj(31)
    while data or (data := stream.read(chunk)):
        part.append(unzip.decompress(data))
        data = unzip.unused_data
        if unzip.eof:
            yield b"".join(part)
            part, unzip = [], zlib.decompressobj(31)
    if part:
        raise ValueError("the archive ends within a record")


def _parsed(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return {
        "page_id": number("Page-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": number("Refers-To-Page-ID"), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest, "payload": None if revisit else payload,
    }


def read_archive(spark: SparkSession, folder: str, batch_bytes: int = 16 << 20) -> DataFrame:
    """The records of all files in the archive's manifest, with payloads checked against their digests."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.column("file").to_pylist():
                with store.open_input_stream(f"{root}/{file}", compression=None) as stream:
                    rows, size = [], 0
                    for record in _members(stream):
                        rows.append(_parsed(record))
                        size += len(record)
                        if size >= batch_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    files = manifest.select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(parse, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages and list the records as they read back."""
    folder = folder or shared_dir(spark, "warc")
    write_archive(read(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
