"""Archives: exact round trip, revisits and reading of single frames."""

import base64
import hashlib

import zstandard
from pyarrow import fs

from rosterflow.llm import warc


def test_round_trip_revisits_and_seeking(spark, monkeypatch):
    html = {1: "same é", 2: "same é", 5: None, 6: "", 7: "x\r\n\r\ny" * 9, 8: "long" * 400_000, 9: "same é"}
    rows = [(i, None if i == 2 else f"http://a.example/{i}", h, "clash") for i, h in html.items()]
    rows += [(None, "http://b.example", "same é", ""), (1, "http://a.example/1", "same é", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string")
    index = warc.archive(pages)
    records = warc.read_archives(index).collect()
    assert len(records) == len(rows)
    assert index.count() == len(rows)
    origin = {2: 1, 9: 1, 6: 5}
    for r in records:
        payload = ("same é" if r.page_id is None else html[r.page_id] or "").encode()
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.refers_to == origin.get(r.page_id)
        assert (r.record_type, r.payload) == (("revisit", None) if r.page_id in origin else ("response", payload))
    assert {r.url for r in records if r.page_id == 2} == {None}

    for row in index.collect():
        start, size = warc.frame_table(row.bundle)[row.frame]
        assert (start, size) == (row.frame_start, row.frame_bytes)
        files, path = fs.FileSystem.from_uri(row.bundle)
        with files.open_input_file(path) as file:
            frame = zstandard.ZstdDecompressor().decompress(file.read_at(size, start))
        assert next(warc._records(frame[row.place:]))["page_id"] == row.page_id


def test_small_payloads_may_stay_apart_and_empty_table(spark):
    pages = spark.createDataFrame([(i, "u", "ab") for i in range(3)], "page_id long, url string, html string")
    found = warc.read_archives(warc.archive(pages, least_shared=3))
    assert {r.record_type for r in found.collect()} == {"response"}
    assert warc.read_archives(warc.archive(pages.limit(0))).count() == 0


def test_names_of_stores():
    assert warc.arrow_uri("s3a://bucket/a b/c") == "s3://bucket/a b/c"
    assert warc.arrow_uri("dbfs:/tmp/c") == warc.arrow_uri("dbfs:///tmp/c") == "/dbfs/tmp/c"
    assert warc.arrow_uri("file:/tmp/c") == "file:/tmp/c"
    assert warc.arrow_uri("/tmp/c") == "/tmp/c"
