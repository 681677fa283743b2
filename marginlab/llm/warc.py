"""WARC archives: compressed records written and read back in splits of any size.

Every record is a gzip member of its own, so a reader can start anywhere: a
task scans its byte range for the gzip signature, tries to decode a WARC
header behind each one, and owns the records that start inside its range.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlab.llm.words import text_slices
from marginlab.session import fresh_folder
from marginlab.sources.sinks import stage

GZIP = b"\x1f\x8b\x08"
#: Payloads from this size on are stored once; later captures refer to the first.
REVISIT_BYTES = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"


def _gzip(data: bytes) -> bytes:
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


#: The blank lines after a record, as the member that ends it.
_RECORD_END = _gzip(b"\r\n\r\n")


def _record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One response record, or a revisit record without the payload."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n").encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", url))
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <{_ID}{refers_to}>"]
    return _gzip("\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block)


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write a record for every row to new archives below ``folder``.

    Of rows with equal payloads of at least ``revisit_bytes``, that with the
    largest id is a response and the others are revisits of it.  A null payload
    is empty and a null url is left out; of rows that repeat both id and payload
    each becomes a response.  Rows without an id are always responses.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"))
    large = rows.where((F.octet_length("payload") >= revisit_bytes) & F.col("page_id").isNotNull()).select(
        "page_id", F.sha1(F.col("payload").cast("binary")).alias("digest"))
    large = stage(spark, large.distinct(), "digests")
    last = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = large.join(last, "digest").where("page_id < refers_to").select(F.col("page_id").alias("again"), "refers_to")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "payload"):
            out = []
            for row in batch.to_pylist():
                payload = row["payload"].encode()
                refers_to = row["refers_to"] if len(payload) >= revisit_bytes else None
                out.append(_record(row["page_id"], row["url"], payload, len(payload), hashlib.sha1(payload).hexdigest(), refers_to))
            yield pa.record_batch([pa.array(out, pa.binary())], names=["value"])

    joined = rows.join(again, F.col("page_id") == F.col("again"), "left").select("page_id", "url", "payload", "refers_to")
    # The text writer ends each row with a separator: here the member that ends a record.
    joined.mapInArrow(pack, "value binary").select(F.col("value").cast("string")).write.option(
        "encoding", "ISO-8859-1").option("lineSep", _RECORD_END.decode("latin-1")).text(folder)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _starts_record(piece: bytes) -> bool | None:
    """Whether a gzip member that decodes to a WARC header or to a record's end starts with this piece; None if it is too short to tell."""
    unpack = zlib.decompressobj(31)
    try:
        start = unpack.decompress(piece, 5)
    except zlib.error:
        return False
    if start == b"WARC/" or start == b"\r\n\r\n" and unpack.eof:
        return True
    return None if not unpack.eof and (b"WARC/".startswith(start) or b"\r\n\r\n".startswith(start)) else False


def _parse(data: bytes) -> list[dict]:
    """The records in gzip members that follow each other; ValueError if the first member is not whole."""
    found, rest = [], data
    while rest.startswith(GZIP):
        unpack = zlib.decompressobj(31)
        try:
            content = unpack.decompress(rest)
        except zlib.error as error:
            if rest is data:
                raise ValueError("broken gzip member") from error
            break
        if not unpack.eof:
            if rest is data:
                raise ValueError("cut gzip member")
            break
        if record := _record_in(content):
            found.append(record)
        rest = unpack.unused_data
    return found


def _record_in(data: bytes) -> dict | None:
    """The record that a member holds; None for a record's end."""
    if not data.startswith(b"WARC/"):
        return None
    head, _, block = data.partition(b"\r\n\r\n")
    fields = _headers(head)
    block = block[:int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields.get("warc-type")
    return {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": kind,
            "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload_bytes": int(_headers(http).get("content-length", len(payload))) if kind == "revisit" else len(payload),
            "payload": None if kind == "revisit" else payload}


_SCHEMA = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
                     ("file", pa.string()), ("split", pa.int64()), ("part", pa.int64()), ("piece", pa.binary())])
_DDL = ("record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, "
        "payload binary, file string, split long, part long, piece binary")


def _members(pieces: Iterator[tuple[str, int, bytes]]) -> Iterator[dict]:
    """Records of the pieces between signatures, in file order.

    A signature can also occur by chance within compressed data, so pieces
    that start no record belong to the one before.  A piece too short to tell
    waits for the next ones.  What a split's edge cuts apart comes out as
    numbered pieces instead.
    """
    place, held, opened, waiting = None, [], False, []

    def close(rest: list[bytes]) -> Iterator[dict]:
        cut = held
        if opened:
            try:
                yield from _parse(GZIP + GZIP.join(held))
                cut = []
            except ValueError:
                pass
        for part, piece in enumerate(cut + rest):
            late = opened or part >= len(cut)
            yield {"file": place[0], "split": place[1], "part": part + (1 << 40 if late else 0), "piece": piece}

    for file, split, piece in pieces:
        if (file, split) != place:
            if place:
                yield from close(waiting)
            place, held, opened, waiting = (file, split), [], False, []
        waiting.append(piece)
        while waiting:
            starts = _starts_record(GZIP + waiting[0])
            if starts is None and len(waiting) > 1:
                starts = _starts_record(GZIP + GZIP.join(waiting))
            if starts is None:
                break
            if starts:
                yield from close([])
                held, opened = [], True
            held.append(waiting.pop(0))
    if place:
        yield from close(waiting)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives below ``folder``, one row each.

    Spark's text source cuts files into splits and hands each task the bytes
    between gzip signatures, on any file system.  Names ending in ``.gz`` make
    it unpack a file as a whole, so give splittable archives another ending.
    Records that a chance signature behind a split's edge cuts apart are put
    together from their pieces; members that cannot be decoded are left out.
    """
    lines = spark.read.option("encoding", "ISO-8859-1").option("lineSep", GZIP.decode("latin-1")).text(folder).select(
        F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"))

    def rows(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for record in records:
            if not with_payload:
                record.pop("payload", None)
            held.append(record)
            size += len(record.get("payload") or b"") + 1000
            if size > 4 << 20:
                yield pa.RecordBatch.from_pylist(held, _SCHEMA)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, _SCHEMA)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((file.as_py(), split.as_py(), piece.as_py()) for batch in batches for piece, file, split in zip(*batch.columns))
        yield from rows(_members((f, s, p) for f, s, p in pieces if p))

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((row["file"], 0, row["piece"]) for batch in batches for row in batch.to_pylist())
        yield from rows(_members(pieces))

    found = stage(spark, lines.mapInArrow(scan, _DDL), "records")
    cut = found.where(F.col("piece").isNotNull()).select("file", "split", "part", "piece")
    mended = cut.repartition("file").sortWithinPartitions("file", "split", "part").mapInArrow(mend, _DDL)
    whole = found.where(F.col("piece").isNull()).unionByName(mended.where(F.col("piece").isNull()))
    return whole.drop("file", "split", "part", "piece")


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Archive all pages and list the records read back: payload size and digest, and which page a revisit repeats."""
    folder = fresh_folder(spark, "archives")
    write_archives(spark, spark.read.parquet(os.path.join(source, "pages.parquet")), folder)
    def number(name: str):
        return F.substring_index(name, ":", -1).cast("long")

    return read_archives(spark, folder, with_payload=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
