"""Web archives: write pages as WARC records with an index, and read selected records by byte range.

Each record is a gzip member of its own, so it can be read without the rest of its
file.  The index has a record's file, offset, length, URL and digest.  Readers sort the
index entries they want by place and fetch neighbours with one read.

Workers write and read the archive themselves.  Its folder can be any that pyarrow
reaches: a shared mount, HDFS, S3 or GCS.  A task that is run again writes new files; the
index names only those of the run that counted.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import bound_batches, filesystem, materialize, work_dir

#: An archive file is closed beyond this size.
FILE_BYTES = 256 << 20
#: Records with at most this gap between them are fetched at once, up to so many bytes.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 1000

INDEX = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("page", pa.string())])
RECORD = pa.schema([("page", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())])


def make_record(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit without the payload if ``refers_to`` names another page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:page:{page or ''}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    head.append(f"WARC-Payload-Digest: sha1:{digest}")
    if refers_to:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """What ``make_record`` wrote; the digest of a response is taken from its payload."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.rpartition(b"Content-Length: ")[2])
    page = lambda name: fields.get(name, "<urn:page:>")[len("<urn:page:") : -1] or None
    if not revisit and len(payload) != size:
        raise ValueError(f"record of page {page('WARC-Record-ID')} is cut off")
    return {"page": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload": None if revisit else payload}


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record per row under ``folder`` and return the stored index.

    Of rows with equal payloads of ``LEAST_SHARED`` bytes or more, that with the greatest
    id holds the payload and the others refer to it.  Null payloads are empty ones.  Rows
    repeated with one id are stored alike.  Rows without an id keep their own payload if
    no row with an id has it.
    """
    bound_batches(pages.sparkSession)
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = own.filter(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.max("id").alias("holder"), F.count("*").alias("n")).filter("n > 1")
    refers = F.when(~F.col("id").eqNullSafe(F.col("holder")), F.col("holder")).cast("string")
    rows = own.join(shared, "digest", "left").select(F.col("id").cast("string").alias("page"), "url", "payload", "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        store.create_dir(path, recursive=True)
        name, out, at = "", None, 0
        try:
            for batch in batches:
                index = []
                for row in batch.to_pylist():
                    if out is None or at > FILE_BYTES:
                        if out:
                            out.close()
                        name, at = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    gzip = zlib.compressobj(4, wbits=31)
                    data = gzip.compress(make_record(**row, date=date)) + gzip.flush()
                    out.write(data)
                    index.append((name, at, len(data), row["url"], row["digest"], row["page"]))
                    at += len(data)
                yield pa.RecordBatch.from_pylist([dict(zip(INDEX.names, r, strict=True)) for r in index], INDEX)
        finally:
            if out:
                out.close()

    return materialize(rows.mapInArrow(write, "file string, offset bigint, length bigint, url string, digest string, page string"), "warc-index")


def read_archive(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of ``index`` rows: ``page, url, payload_bytes, payload_digest, record_type, refers_to, payload``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)

        def fetch(file: str, rows: list[tuple[int, int]]) -> pa.RecordBatch:
            start = rows[0][0]
            with store.open_input_file(f"{path}/{file}") as source:
                data = source.read_at(rows[-1][0] + rows[-1][1] - start, start)
            found = [parse_record(zlib.decompress(data[a - start : a - start + n], wbits=31)) for a, n in rows]
            return pa.RecordBatch.from_pylist([r if with_payload else r | {"payload": None} for r in found], RECORD)

        near: list[tuple[int, int]] = []
        file = ""
        for batch in batches:
            for name, at, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if near and (name != file or at - sum(near[-1]) > GAP_BYTES or at + size - near[0][0] > READ_BYTES):
                    yield fetch(file, near)
                    near = []
                near.append((at, size))
                file = name
        if near:
            yield fetch(file, near)

    placed = index.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return placed.mapInArrow(read, "page string, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to string, payload binary")


def archive_folder(spark) -> str:
    """A new folder for an archive in the session's shared folder."""
    return work_dir(spark, "warc")
