import hashlib

import numpy as np

from kestrel.llm import warc
from tests.llm.corpus import words

SCHEMA = "page_id long, url string, html string"
LONG = " ".join(words(3, 400))


def test_records_are_read_back(spark, scratch):
    record = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    # Made-up pages; some hold records or their first lines themselves.
    htmls = [None, "", "short", "short", LONG, LONG, LONG, "WARC/1.0\r\n", record, record * 3 + LONG, "é" * 600,
             "x\r\n\r\nWARC/1.0\r\nContent-Length: 99999999999999999999\r\n\r\n", "WARC/1.0\r\n" * 40 + LONG, "\r\n\r\n"]
    pages = [(i, None if i % 3 else f"http://e/{i}\r\nx", h) for i, h in enumerate(htmls)]
    folder = scratch + "/archives"
    warc.write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), folder)
    rows = warc.read_archives(spark, folder).collect()
    expected = {}
    for i, h in enumerate(htmls):
        data = (h or "").encode()
        same = [j for j, o in enumerate(htmls) if o == h and len(data) >= 1000]
        keep = max(same, default=i)
        expected[i] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if i != keep else "response",
                       keep if i != keep else None)
    assert {r.page_id: tuple(r)[1:] for r in rows} == expected
    assert len(rows) == len(htmls)


def test_split_size_may_change_between_scans(spark, scratch, monkeypatch):
    # Made-up pages that hold first lines of records, under addresses outside ASCII.
    pages = [(i, f"http://é/{i}", f"é{i} WARC/1.0\r\n" * 9 + LONG) for i in range(60)]
    warc.write_archives(spark.createDataFrame(pages, SCHEMA).coalesce(2), scratch + "/archives")
    sizes, pieces = iter(["10000b", "37000b"]), warc._pieces

    def other_splits(*args):
        spark.conf.set("spark.sql.files.maxPartitionBytes", next(sizes))
        found = pieces(*args)
        found.rdd.getNumPartitions()  # plans the scan under this size
        return found

    monkeypatch.setattr(warc, "_pieces", other_splits)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        rows = warc.read_archives(spark, scratch + "/archives").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.page_id: r.payload_digest for r in rows} == {
        i: hashlib.sha1(html.encode()).hexdigest() for i, _, html in pages}


def test_repeated_and_missing_ids(spark, scratch):
    pages = spark.createDataFrame([(1, "u", LONG), (1, "u", LONG), (None, None, LONG), (None, "v", "x")], SCHEMA)
    warc.write_archives(pages, scratch + "/archives")
    rows = warc.read_archives(spark, scratch + "/archives").collect()
    assert sorted((str(r.page_id), r.record_type, r.payload_bytes, str(r.refers_to)) for r in rows) == [
        ("1", "response", len(LONG), "None"), ("1", "response", len(LONG), "None"),
        ("None", "response", 1, "None"), ("None", "revisit", len(LONG), "1")]


def test_empty_table(spark, scratch):
    warc.write_archives(spark.createDataFrame([], SCHEMA), scratch + "/archives")
    assert warc.read_archives(spark, scratch + "/archives").count() == 0


def test_chains_of_any_length():
    start = np.arange(0, 1000, 10)
    successor = start + 10
    successor[50] = 700  # skips what lies inside a payload
    successor[55] = -1
    expected = (start <= 500) | (start >= 700)
    assert (warc.reached(start, successor) == expected).all()
    assert not warc.reached(start + 1, successor).any()
    assert warc.reached(np.array([], int), np.array([], int)).size == 0
