import gzip
import hashlib
import zlib

from marginlab.llm.warc import read_archives, write_archives

COLUMNS = "page_id long, url string, html string, payload string"


def _pages(spark):
    long_text = "page text " * 150
    rows = [(1, "http://a.example/x y", long_text, "other"), (2, "http://b.example/", long_text, None), (3, None, "short", None),
            (4, "http://c.example/", "short", None), (5, "http://d.example/", None, None), (6, "http://e.example/\n", "", None),
            (7, "http://f.example/", "é" * 700, None), (None, None, long_text, None)]
    return spark.createDataFrame(rows, COLUMNS)


def test_round_trip_with_revisits(spark, tmp_path):
    write_archives(spark, _pages(spark), str(tmp_path / "w"))
    found = {row.record_id: row for row in read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(found) == 8
    first, last = found["urn:page:1"], found["urn:page:2"]
    assert (first.record_type, first.refers_to, first.payload_bytes) == ("revisit", "urn:page:2", 1500)
    assert last.record_type == "response" and last.payload.decode() == "page text " * 150
    assert first.payload_digest == last.payload_digest == hashlib.sha1(last.payload).hexdigest()
    assert found["urn:page:3"].record_type == found["urn:page:4"].record_type == "response"
    assert found["urn:page:5"].payload == found["urn:page:6"].payload == b""
    assert found["urn:page:1"].url == "http://a.example/x%20y" and found["urn:page:3"].url is None
    assert found["urn:page:"].record_type == "response"


def test_any_tool_can_unpack_the_archives(spark, tmp_path):
    write_archives(spark, _pages(spark).coalesce(1), str(tmp_path / "w"))
    data = b"".join(gzip.decompress(x.read_bytes()) for x in (tmp_path / "w").glob("part-*"))
    assert data.count(b"WARC/1.1\r\n") == 8 and data.endswith(b"\r\n\r\n")


def test_splits_and_chance_signatures(spark, tmp_path):
    """Stored, not compressed, members keep the signatures that the made-up payloads contain."""
    data, expected = b"", {}
    for number in range(60):
        payload = b"\x1f\x8b\x08".join([b"x%d" % number * 40] * (number % 7))
        block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
        record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
            number, len(block), block)
        pack = zlib.compressobj(0, zlib.DEFLATED, 31)
        data += pack.compress(record) + pack.flush()
        expected[f"urn:page:{number}"] = payload
    (tmp_path / "one.warc").write_bytes(data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (97, 500, 1009, 10**8):
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
            rows = read_archives(spark, str(tmp_path / "one.warc")).collect()
            assert len(rows) == 60 and {x.record_id: x.payload for x in rows} == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_signatures_before_the_first_decoded_byte(spark, tmp_path):
    """The made-up members have the signature in an extra field of their gzip header, up to three times."""
    data = b""
    for number in range(60):
        record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody" % number
        extra = b"\x1f\x8b\x08ab" * (number % 4)
        plain = gzip.compress(record, mtime=0)
        data += plain[:3] + b"\x04" + plain[4:10] + len(extra).to_bytes(2, "little") + extra + plain[10:] + gzip.compress(b"\r\n\r\n", mtime=0)
    (tmp_path / "one.warc").write_bytes(data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (211, 1009, 10**8):
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
            rows = read_archives(spark, str(tmp_path / "one.warc")).collect()
            assert sorted(x.record_id for x in rows) == sorted(f"urn:page:{number}" for number in range(60))
            assert {bytes(x.payload) for x in rows} == {b"body"}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_empty_table(spark, tmp_path):
    write_archives(spark, spark.createDataFrame([], COLUMNS), str(tmp_path / "w"))
    assert read_archives(spark, str(tmp_path / "w")).count() == 0
