"""Web archives: exact round trips, revisits, and files that any Zstandard reader can read."""

from __future__ import annotations

import base64
import glob
import hashlib
import os

import pytest
import zstandard

from royalty_mart.llm import archives

PAGE = "page_id long, url string, html string, payload string, frame string"


def page_rows(pages):
    return [(*p, "x", "x") for p in pages]


# Made up for the test: repeated, empty and null payloads, urls that break out of a header,
# the bytes that part frames, and numbers at both ends of their range.
ODD = [(5, "http://a.example/1", "<p>same</p>"), (3, "http://a.example/2", "<p>same</p>"), (9, None, "<p>same</p>"), (7, "http://b.example/\r\nWARC-Type: x y", None),
       (8, "http://b.example/", ""), (10, "", "\r\n\r\nWARC/1.1\r\n\r\n"), (None, "http://c.example/", "<p>same</p>"), (-(2**63), "u", "low"), (2**63 - 1, "u", "é" * 50_000),
       (11, "u", archives.BETWEEN.decode()), (12, "u", "".join(chr(33 + i * i % 90) + archives.BETWEEN.decode() for i in range(60))), (3, "http://a.example/2", "<p>same</p>")]


def expected(pages):
    found = []
    for page_id, _, html in pages:
        same = [p for p, _, h in pages if (h or "") == (html or "") and p is not None]
        to = min(same) if page_id is not None and page_id > min(same) else None
        data = (html or "").encode()
        found.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if to is not None else "response", to,
                      None if to is not None else html or ""))
    return sorted(found, key=str)


def read(spark, path):
    return sorted((tuple(r) for r in archives.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()), key=str)


@pytest.mark.parametrize("more", [0, 400])
def test_pages_come_back_whole(spark, scratch_dir, more):
    pages = ODD + [(100 + i, f"http://d.example/{i}", f"<html><head><title>{i}</title></head><body>" + f"<p>text {i % 50}</p>" * 40) for i in range(more)]
    path = os.path.join(scratch_dir, "archives")
    archives.write_archives(spark.createDataFrame(page_rows(pages), PAGE).repartition(3), path)
    assert read(spark, path) == expected(pages)
    assert {r.url for r in archives.read_archives(spark, path).where("page_id = 9 or page_id = 7").collect()} == {
        None, "http://b.example/%0D%0AWARC-Type:%20x%20y"}


def test_files_stand_alone(spark, scratch_dir):
    """A reader that knows nothing but the file finds the dictionary in front and then one record in each frame."""
    pages = [(i, f"http://d.example/{i}", f"<html><title>{i}</title>" + f"<p>words {i * 7 % 90}</p>" * 30) for i in range(600)]
    path, records = os.path.join(scratch_dir, "archives"), []
    archives.write_archives(spark.createDataFrame(page_rows(pages), PAGE).repartition(2), path)
    for name in glob.glob(f"{path}/part-*"):
        with open(name, "rb") as file:
            data = file.read()
        assert data[:4] == archives.DICTIONARY_FRAME
        size = int.from_bytes(data[4:8], "little")
        known, rest = zstandard.ZstdCompressionDict(zstandard.decompress(data[8:8 + size])), data[8 + size:]
        while rest:
            if rest[1:4] == bytes.fromhex("2A4D18"):
                rest = rest[8 + int.from_bytes(rest[4:8], "little"):]
                continue
            frame = zstandard.ZstdDecompressor(known).decompressobj()
            records.append(frame.decompress(rest))
            rest = frame.unused_data
    assert len(records) == 600 and all(r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records)
    assert sum(map(len, records)) > 3 * sum(os.path.getsize(f) for f in glob.glob(f"{path}/part-*"))


def test_small_payloads_do_not_refer_to_others(spark):
    pages = spark.createDataFrame(page_rows([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]), PAGE)
    assert {r.page_id: r.refers_to for r in archives.with_originals(pages, least_bytes=3).collect()} == {1: None, 2: None, 3: None, 4: 3}


def test_an_empty_table_gives_no_records(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archives")
    archives.write_archives(spark.createDataFrame([], PAGE), path)
    assert archives.read_archives(spark, path).count() == 0


def test_a_damaged_payload_is_noticed():
    record = archives.warc_record(1, "u", "<p>text</p>", None, "2020-01-01T00:00:00Z")
    assert archives.read_record(record)[4] == "<p>text</p>"
    with pytest.raises(ValueError, match="does not hold the payload"):
        archives.read_record(record.replace(b"text", b"test"))
