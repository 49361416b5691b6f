"""Web archives: one WARC record for each page, compressed with a shared dictionary.

A sample of the records gives a Zstandard dictionary. Every archive file starts
with it, in a skippable frame, and holds each record as a frame of its own, so any
record can be read alone. Pages whose payload an earlier page has already are
written as revisits of that one.

Spark's text writer stores the frames, so archives get to any file system that
Spark writes to, and files of lost or repeated tasks never show up. Where text has
a line break the files have an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.llm.text import table
from royalty_mart.session import require_checkpoint_root
from royalty_mart.sources.store import materialize

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = bytes.fromhex("5D2A4D18")

#: An empty skippable frame; it stands between any two frames.
BETWEEN = bytes.fromhex("502A4D18") + bytes(4)

#: The dictionary's size, and how much of how many records it is built from.
DICTIONARY_BYTES, SAMPLE_RECORDS, SAMPLE_BYTES = 110_000, 1_000, 16_000

LEVEL = 3

RECORD = ("page_id long, url string, record_type string, refers_to long, payload string, "
          "payload_bytes long, payload_digest string")


def record_id(page_id: int | None) -> str:
    """A record's URN: a free-form UUID (version 8) that holds the page's number, or says that it has none."""
    number = (page_id or 0) & 0xFFFFFFFFFFFFFFFF
    return f"<urn:uuid:{uuid.UUID(int=number >> 16 << 80 | 8 << 76 | (page_id is None) << 64 | 2 << 62 | number & 0xFFFF)}>"


def page_of(urn: str) -> int | None:
    """The page number in a record's URN."""
    number = uuid.UUID(urn[len("<urn:uuid:"):-1]).int
    if number >> 64 & 1:
        return None
    return struct.unpack("<q", struct.pack("<Q", number >> 80 << 16 | number & 0xFFFF))[0]


def in_header(text: str) -> str:
    """``text`` with blanks and control characters percent-encoded, so that it stays on its line."""
    return "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in text)


def warc_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """The record of a page; one that refers to another page has no payload of its own."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    named = record_id(page_id)
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {named}",
             f"WARC-Target-URI: {in_header(url) if url else named[1:-1]}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
             "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {record_id(refers_to)}"]
        payload = b""
    lines.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def read_record(record: bytes) -> tuple:
    """A record's values in the order of ``RECORD``; fails where a payload does not have its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    named, uri = fields["WARC-Record-ID"], fields["WARC-Target-URI"]
    size = int(_fields(http)["Content-Length"])
    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"record {named} does not hold the payload that it names")
    refers_to = page_of(fields["WARC-Refers-To"]) if kind == "revisit" else None
    return (page_of(named), None if uri == named[1:-1] else uri, kind, refers_to,
            payload.decode() if kind == "response" else None, size, digest)


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: the lowest page_id of an equal payload, null on that page itself.

    Payloads below ``least_bytes`` refer to none, and neither do pages without page_id.
    Only numbers and digests are grouped, and pages then find theirs by both, so that
    many equal payloads never meet in one task.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("payload"))
    ids = materialize(pages.where(F.octet_length(html) >= least_bytes).select("page_id", "payload"))
    first = ids.groupBy("payload").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = (ids.join(first, "payload").where(F.col("page_id") > F.col("refers_to"))
             .select("page_id", "payload", "refers_to").distinct())
    return pages.join(later, ["page_id", "payload"], "left").select("page_id", "url", "html", "refers_to")


def build_dictionary(pages: DataFrame, date: str) -> bytes:
    """A dictionary from the first parts of about ``SAMPLE_RECORDS`` records; empty where they are too few to learn from."""
    share = min(1.0, SAMPLE_RECORDS / max(1, pages.count()))
    sample = pages.sample(share, seed=0).select("page_id", "url", F.substring("html", 1, SAMPLE_BYTES).alias("html")).collect()
    records = [warc_record(r.page_id, r.url, r.html, None, date) for r in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


class FrameWriter:
    """Compresses each record to a frame that does not hold the bytes between frames."""

    def __init__(self, dictionary: bytes):
        self.compressor = zstandard.ZstdCompressor(
            LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def frame(self, record: bytes) -> bytes:
        found, size = self.compressor.compress(record), len(record)
        while BETWEEN in found:  # ever shorter blocks, whose headers get between those bytes in the end
            size = -(-size // 2)
            stream = self.compressor.compressobj(size=len(record))
            found = b"".join(stream.compress(record[at:at + size]) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
                             for at in range(0, len(record), size)) + stream.flush()
        return found


def dictionary_frame(dictionary: bytes) -> bytes:
    """The frame in front of an archive; the dictionary in it is compressed too."""
    packed = FrameWriter(b"").frame(dictionary)
    return DICTIONARY_FRAME + struct.pack("<I", len(packed)) + packed


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as WARC records to new files in the folder ``path``.

    A null html is an empty payload. Of equal payloads of at least ``least_bytes`` the
    page with the lowest page_id has the response record and others revisit it. Rows
    that repeat a page_id get the same record id. An empty table gives no records.
    Files get the names Spark gives to text; other tools want them to end in .warc.zst.
    """
    date = date or dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = build_dictionary(pages, date)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = FrameWriter(dictionary)
        head = [dictionary_frame(dictionary)] if dictionary else []
        for batch in batches:
            found = [writer.frame(warc_record(r["page_id"], r["url"], r["html"], r["refers_to"], date)) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pydict({"frame": head + found})
            head = []

    (with_originals(pages, least_bytes).mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", BETWEEN.decode()).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in the folder ``path``, with the columns of ``RECORD``.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in base32) are those of the page's full
    payload; ``payload`` itself is null on revisits. Each write has one dictionary.
    """
    frames = spark.read.option("lineSep", BETWEEN.decode()).text(path).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY_FRAME)
    dictionaries = [zstandard.decompress(r.frame[8:]) for r in frames.where(is_dictionary).distinct().collect()]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [zstandard.ZstdCompressionDict(d) for d in dictionaries]
        readers = {d.dict_id(): zstandard.ZstdDecompressor(d) for d in known} | {0: zstandard.ZstdDecompressor()}
        schema = pa.schema([(c, pa.int64() if kind == "long" else pa.string()) for c, kind in map(str.split, RECORD.split(", "))])
        for batch in batches:
            found = [read_record(readers[zstandard.get_frame_parameters(f).dict_id].decompress(f)) for f in batch["frame"].to_pylist()]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in found], schema)

    return frames.where(~is_dictionary).mapInArrow(records, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives and read back: each page's record without its payload."""
    path = f"{require_checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(table(spark, root, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
