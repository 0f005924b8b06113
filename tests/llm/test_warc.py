"""Archives written and read back, against the payloads they were made from."""

import hashlib
from base64 import b32encode

from martloom.llm.warc import read_archives, record_key, write_archives

PAGES = [
    (1, "http://a.example/x y", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://b.example/", None), (4, "http://c.example/\r\nX: y", ""),
    (5, "u", "éWARC/1.1\r\n\r\n" * 500), (6, "u", "x" * 64), (7, "u", "éWARC/1.1\r\n\r\n" * 500),
]


def test_chunks_carry_payloads_and_digests(spark, scratch):
    pages = spark.createDataFrame([(*p, "z") for p in PAGES], "page_id long, url string, html string, chunk string").repartition(3)
    archives = write_archives(pages, f"{scratch}/warc", "page_id", "url", "html", chunk_bytes=64)
    rows = read_archives(archives, chunk_bytes=50).withColumn("id", record_key("record_id").cast("long")).withColumn("to", record_key("refers_to").cast("long")).collect()
    first = {}
    for id_, _, html in PAGES:
        data = (html or "").encode()
        source = first.setdefault(data, id_)
        own = sorted((r for r in rows if r.id == id_), key=lambda r: r.chunk)
        assert b"".join(bytes(r.data) for r in own) == (data if source == id_ else b"")
        assert [r.last for r in own] == [False] * (len(own) - 1) + [True]
        digest = b32encode(hashlib.sha1(data).digest()).decode()
        assert (own[-1].payload_bytes, own[-1].payload_digest) == (len(data), digest)
        assert (own[-1].record_type, own[-1].to) == (("response", None) if source == id_ else ("revisit", source))
        assert max(len(r.data) for r in own) <= 50
    assert sum(r.records for r in archives.collect()) == len(PAGES)


def test_small_payloads_are_not_revisited_and_empty_table(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    rows = read_archives(write_archives(pages, f"{scratch}/w", "page_id", "url", "html", least_revisit=100)).where("last").collect()
    assert {r.record_id: r.record_type for r in rows if r.record_type == "revisit"} == {"urn:record:7": "revisit"}
    assert read_archives(write_archives(pages.limit(0), f"{scratch}/e", "page_id", "url", "html")).collect() == []


def test_repeated_rows_are_written_once_each(spark, scratch):
    pages = spark.createDataFrame([PAGES[0], PAGES[0], PAGES[1]], "page_id long, url string, html string")
    rows = read_archives(write_archives(pages, f"{scratch}/r", "page_id", "url", "html")).where("last").collect()
    assert sorted((r.record_id, r.record_type) for r in rows) == [("urn:record:1", "response")] * 2 + [("urn:record:2", "revisit")]
