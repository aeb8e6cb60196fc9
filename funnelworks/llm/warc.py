"""Web archives (WARC, one gzip member per record), written and read in parallel.

Pages with equal payloads are stored once: one record is the response, the
others revisit it.  The reader splits an archive by byte ranges.  A task looks
for the bytes that begin a gzip member, takes a place as a record only if the
header decoded there is one, and then reads every record that begins in its
range, the last one to its end beyond it.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_output_folder
from ..sources.tables import table_path
from .files import attempt_file, make_folder, open_to_read, open_to_write

MAGIC = b"\x1f\x8b\x08"

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One record as a gzip member.  Characters that may not stand in a header
    line are left out of the address."""
    digest = payload_digest(payload)
    name = "none" if page_id is None else page_id
    address = "".join(c for c in url or f"urn:page:{name}" if c > " ")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{name}>",
             f"WARC-Target-URI: {address}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    coder = zlib.compressobj(6, zlib.DEFLATED, 31)
    return coder.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + coder.flush()


def decode_record(record: bytes) -> tuple:
    """A record's fields in the order of ``RECORD``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda field: None if (x := fields.get(field, "<urn:page:none>")[10:-1]) == "none" else int(x)
    size = int(dict(line.split(b": ", 1) for line in http.split(b"\r\n")[1:])[b"Content-Length"])
    response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if response and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} differs from its digest")
    return (page("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], size, digest,
            page("WARC-Refers-To"), payload if response else None)


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Write a record per row of pages (page_id, url, html) and return the
    stored list of files: path, size.

    Of rows with equal payloads of at least ``least`` bytes the largest
    page_id is the response (rows that repeat it too), the others revisit it;
    smaller payloads are all responses.  A null html is an empty payload.
    """
    spark, files = pages.sparkSession, make_folder(f"{folder}/archives")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    digest = F.sha1("payload").alias("digest")
    kept = (rows.select("page_id", digest, F.octet_length("payload").alias("size")).where(F.col("size") >= least)
            .groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    records = rows.select("*", digest).join(kept, "digest", "left").select(
        "page_id", "url", "payload", "kept", F.expr("kept IS NOT NULL AND NOT page_id <=> kept").alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, size = attempt_file(files, ".warc.gz"), 0
        with open_to_write(path) as out:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "kept", "revisit"))):
                    record = encode_record(*(v.as_py() for v in row))
                    out.write(record)
                    size += len(record)
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size])], names=["path", "size"])

    records.mapInArrow(write, "path string, size long").write.parquet(f"{folder}/list")
    return spark.read.parquet(f"{folder}/list")


def records_between(file, start: int, end: int, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The records whose first byte lies in ``start`` to ``end`` (exclusive).
    A record that begins well but does not decode to its end is an error."""
    file.seek(start)
    data, at = file.read(end - start + 2), 0  # a first byte may be the range's last
    while True:
        at = data.find(MAGIC, at)
        if at < 0 or start + at >= end:
            return
        decoder, record, used, begun = zlib.decompressobj(31), [], at, False
        try:
            record.append(decoder.decompress(data[at:at + 4096], 16))
            if len(record[0]) < 5:  # the range ends within the header
                file.seek(start + at)
                decoder = zlib.decompressobj(31)
                record = [decoder.decompress(file.read(4096), 16)]
            if not record[0].startswith(b"WARC/"):
                raise zlib.error("not a record")
            begun = True
            # Decode again from the start, reading on beyond the range where needed.
            decoder, record = zlib.decompressobj(31), []
            while not decoder.eof:
                piece = data[used:used + chunk]
                if not piece:
                    file.seek(start + used)
                    piece = file.read(chunk)
                    if not piece:
                        raise EOFError("an archive ends within a record")
                record.append(decoder.decompress(piece))
                used += len(piece)
            used -= len(decoder.unused_data)
        except zlib.error as damage:
            if begun:
                raise ValueError(f"the record at byte {start + at} is damaged") from damage
            at += 1
            continue
        yield b"".join(record)
        at = used
        if start + at >= end:
            return


def read_archives(archives: DataFrame, split: int = 8 << 20) -> DataFrame:
    """Every record of archives (path, size) once, whatever ``split`` in bytes:
    page_id, url, record_type, payload_bytes and payload_digest of the full
    payload, refers_to, and payload (null for a revisit)."""
    ranges = archives.where("size > 0").select("path", F.col("size"), F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("size") - 1, F.lit(split).cast("long"))).alias("start"))
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                              names=[c.split()[0] for c in RECORD.split(", ")])

        for batch in batches:
            for part in batch.to_pylist():
                rows, waiting = [], 0
                with open_to_read(part["path"]) as file:
                    for record in records_between(file, part["start"], min(part["start"] + split, part["size"])):
                        rows.append(decode_record(record))
                        waiting += len(record)
                        if waiting > 16 << 20:
                            yield out(rows)
                            rows, waiting = [], 0
                if rows:
                    yield out(rows)

    parts = archives.sparkSession.sparkContext.defaultParallelism * 4
    return ranges.repartition(parts, "path", "start").mapInArrow(read, RECORD)


def run_archives(spark, root: str) -> DataFrame:
    """Write all pages to archives and list the records read back."""
    pages = spark.read.parquet(table_path(root, "pages"))
    return read_archives(write_archives(pages, new_output_folder(spark, "archives"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
