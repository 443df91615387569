"""Writes web pages as WARC archives and reads archives back in parallel.

Every record is a gzip member of its own, so an archive can be read from any
record on. Readers share one large file: a task scans its byte range for the
gzip magic number, accepts a candidate only if it inflates to a WARC header, and
owns the records that start inside its range, reading past the end to finish the
last one.

Pages with equal payloads are stored once, in the record of the smallest page
id; the others become ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
#: Bytes that one task scans for records.
RANGE_BYTES = 32 << 20
READ_BYTES = 1 << 20
#: A gzip member of no bytes. Like every member under 16 MiB, it ends in a zero byte.
EMPTY_MEMBER = zlib.compress(b"", wbits=31)

RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, archive string, record_offset long")


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _page_urn(page_id: int | None) -> str:
    return "<urn:page:unknown>" if page_id is None else f"<urn:page:{page_id}>"


def _page_id(urn: str | None) -> int | None:
    name = (urn or "").strip("<>").rpartition(":")[2]
    return int(name) if name.lstrip("-").isdigit() else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One gzip member with the page's response, or with the headers alone if it revisits another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _page_urn(page_id)), ("WARC-Date", date),
            ("WARC-Payload-Digest", "sha1:" + base32_sha1(payload))]
    if url is not None:
        head.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if revisit:
        head += [("WARC-Refers-To", _page_urn(refers_to)),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    record = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    member = zlib.compress(record.encode() + body + b"\r\n\r\n", level=6, wbits=31)
    return member if member[-1] == 0 else member + EMPTY_MEMBER


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def decode_record(record: bytes) -> tuple | None:
    """Page id, url, payload size, payload digest, type and referred page of an inflated record."""
    head, _, block = record.partition(b"\r\n\r\n")
    named = _headers(head)
    block = block[: int(named.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n")
    if named.get("warc-type") == "revisit":
        size, digest = int(_headers(http).get("content-length", 0)), named.get("warc-payload-digest", "").removeprefix("sha1:")
    elif named.get("warc-type") == "response":
        size, digest = len(payload), base32_sha1(payload)
    else:
        return None
    return (_page_id(named.get("warc-record-id")), named.get("warc-target-uri"), size, digest, named["warc-type"],
            _page_id(named.get("warc-refers-to")))


def write_archives(pages: DataFrame, path: str, smallest: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes one record per row of ``pages`` (page_id, url, html) to new archive files under ``path``.

    Payloads are the html in UTF-8, empty for null. Of records with equal
    payloads of at least ``smallest`` bytes, the one with the smallest page id is
    the response; rows that share this id are all responses. Without any id in
    such a group, all are responses. An empty table writes no records.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids = [None if pd.isna(i) else int(i) for i in rows["page_id"]]
            firsts = [None if pd.isna(i) else int(i) for i in rows["first_id"]]
            yield pd.DataFrame({"member": [
                encode_record(i, u, (h or "").encode(), f, f is not None and f != i, date)
                for i, u, h, f in zip(ids, rows["url"], rows["html"], firsts)]})

    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", "html", F.sha1(payload).alias("digest"),
                         (F.octet_length(payload) >= smallest).alias("shared"))
    # Ids travel as text: pandas has no integer column with nulls that keeps all digits.
    firsts = keyed.where("shared").groupBy("digest").agg(F.min(F.col("page_id").cast("long")).cast("string").alias("first_id"),
                                                         F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = keyed.join(firsts, ["digest"], "left").select(
        "page_id", "url", "html", F.when(F.col("shared"), F.col("first_id")).alias("first_id")).mapInPandas(encode, "member binary")
    # Spark's text writer commits whole files on any store. It ends each row with a separator: here
    # the zero byte that ends every member, which the row itself leaves out.
    members.select(F.expr("cast(substring(member, 1, length(member) - 1) as string)")).write.option("lineSep", "\0").text(path)


def _inflate(source, offset: int, buffer: bytes) -> tuple[bytes | None, int]:
    """The member at ``offset`` if it holds a WARC record, and its compressed size; ``buffer`` has its first bytes."""
    inflater, parts, used, checked = zlib.decompressobj(wbits=31), [], 0, False
    chunk = buffer
    try:
        while chunk:
            parts.append(inflater.decompress(chunk))
            used += len(chunk)
            if not checked and sum(map(len, parts)) >= 5:
                if not b"".join(parts).startswith(b"WARC/"):
                    return None, 0
                checked = True
            if inflater.eof:
                return (b"".join(parts), used - len(inflater.unused_data)) if checked else (None, 0)
            source.seek(offset + used)
            chunk = source.read(READ_BYTES)
    except zlib.error:
        pass
    return None, 0


def scan_range(source, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every record whose member starts in ``[start, end)``."""
    at, buffer, base = start, b"", start
    while at < end:
        if at < base or at + len(MAGIC) > base + len(buffer):
            source.seek(at)
            base, buffer = at, source.read(READ_BYTES)
            if len(buffer) < len(MAGIC):
                return
        found = buffer.find(MAGIC, at - base)
        if found < 0:
            at = base + len(buffer) - len(MAGIC) + 1
            continue
        at = base + found
        if at >= end:
            return
        record, size = _inflate(source, at, buffer[found:])
        if record is None:
            at += 1
        else:
            yield at, record
            at += size


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per response or revisit record of all archives under ``path``; damaged members are passed over."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORDS.split(", ")]
        for ranges in batches:
            for archive, start, end in zip(ranges["path"], ranges["start"], ranges["end"]):
                store, name = fs.FileSystem.from_uri(archive)
                rows = []
                with store.open_input_file(name) as source:
                    for offset, record in scan_range(source, int(start), int(end)):
                        if (read := decode_record(record)) is not None:
                            rows.append((*read, archive, offset))
                        if len(rows) == 5000:
                            yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                            rows = []
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    starts = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    ranges = starts.withColumn("end", F.col("start") + range_bytes)
    tasks = max(1, spark.sparkContext.defaultParallelism * 4)
    return ranges.repartition(tasks, "path", "start").mapInPandas(scan, RECORDS)
