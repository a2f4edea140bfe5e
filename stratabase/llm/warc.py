"""Web archives (WARC): writing pages as records, and reading archives back.

A page's HTTP response is framed in chunks and, if it is long, spread over
segments: a first record and continuation records that name its id. The reader
groups segments by the id of their origin, orders them by number, verifies the
total length, and decodes the chunks.

Any archive of version 1.0 or 1.1 can be read, compressed or not. Files are cut
at version lines, and pieces are joined again as long as a record's stated length asks for more: pages may contain such
lines themselves. One task reads a compressed archive from start to end, holding
a record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratabase.llm.tables import table
from stratabase.operators.joins import keyed_join
from stratabase.session import scratch_path, stored

VERSION, END = b"WARC/1.1\r\n", "\r\n\r\n"
#: Where files are cut: the start of a version line, up to its last digit. No part of it repeats its
#: beginning; the text reader can overlook a separator that does.
BORDER = "\nWARC/1."
#: Payload bytes in a chunk, and block bytes in a segment.
CHUNK, SEGMENT = 8 << 10, 16 << 10

#: Records that hold a page. The others describe the crawl.
PAGE_TYPES = ("response", "revisit", "resource", "conversion")

_SEGMENTS = "record string, number int, total long, type string, page_id long, refers_to long, digest string, url string, block binary, cut string"
_PAGES = ("page_id long, payload binary, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long, url string, problem string")
_ARROW = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}


def frame(payload: bytes) -> bytes:
    """Chunked transfer framing."""
    chunks = [b"%x\r\n%s\r\n" % (len(part), part) for part in (payload[at:at + CHUNK] for at in range(0, len(payload), CHUNK))]
    return b"".join(chunks) + b"0\r\n\r\n"


def unframe(body: bytes) -> bytes:
    """The payload of a chunked body; raises ValueError if the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk is shorter than its size says")
        parts.append(body[line + 2:at])
        at += 2


def records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> Iterator[bytes]:
    """The record of a page, without the empty line after it, or its segments."""
    digest, name = hashlib.sha1(payload), f"<urn:uuid:{uuid.uuid4()}>"
    common = {"WARC-Date": "1970-01-01T00:00:00Z", "Page-ID": page_id}
    first = {"WARC-Payload-Digest": "sha1:" + base64.b32encode(digest.digest()).decode(), "Refers-To-Page-ID": refers_to,
             "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
             "Content-Type": "application/http;msgtype=response"}
    if refers_to is not None:  # a revisit has the response's head only, with the length of what it leaves out
        first["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", name, {**common, **first}, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n" + frame(payload)
    if len(block) <= SEGMENT:
        yield _record("response", name, {**common, **first}, block)
        return
    for number, at in enumerate(range(0, len(block), SEGMENT), 1):
        own = {**common, "WARC-Segment-Number": number}
        if at + SEGMENT >= len(block):
            own["WARC-Segment-Total-Length"] = len(block)
        if number == 1:
            yield _record("response", name, {**own, **first}, block[:SEGMENT])
        else:
            yield _record("continuation", f"<urn:uuid:{uuid.uuid4()}>", {**own, "WARC-Segment-Origin-ID": name},
                          block[at:at + SEGMENT])


def _record(kind: str, name: str, fields: dict, block: bytes) -> bytes:
    lines = {"WARC-Type": kind, "WARC-Record-ID": name, **fields, "Content-Length": len(block)}
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None).encode() + b"\r\n" + block


def write_archives(pages: DataFrame, path: str, shared_from: int = 1000, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write one record for every row to gzipped archives under ``path``.

    Of equal payloads of at least ``shared_from`` bytes, that with the largest
    id is stored and the others become revisits of it; a null id is smaller
    than any other. Rows that repeat id and payload are stored each. A null
    payload is written as an empty one.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    shared = (rows.where(F.octet_length("payload") >= shared_from).groupBy(F.sha1("payload").alias("digest"))
              .agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").select("digest", "original"))
    planned = rows.withColumn("digest", F.sha1("payload")).join(shared, "digest", "left").select(
        "id", "url", "payload", F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = zip(*(c.to_pylist() for c in batch.slice(at, 500).columns), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array([r for row in rows for r in records(*row)], pa.binary())], ["value"])

    (planned.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


def _batches(rows: Iterable[tuple], ddl: str) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of a few megabytes."""
    names, kinds = zip(*(part.split() for part in ddl.split(", ")), strict=True)

    def batch(held: list[tuple]) -> pa.RecordBatch:
        columns = zip(*held, strict=True) if held else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[k]) for c, k in zip(columns, kinds, strict=True)], list(names))

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + sum(len(v) for v in row if isinstance(v, bytes))
        if size > 8 << 20:
            yield batch(held)
            held, size = [], 0
    yield batch(held)


def split_records(pieces: Iterable[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Header fields, block and damage of each record, from (file, piece) in the order of the files.

    A piece is what lies between two borders. Where a block is shorter than
    its record says, the border was part of it.
    """
    border, source, fields, start, parts, missing = BORDER.encode(), None, {}, 0, [], 0
    for file, piece in pieces:
        if missing > 0 and file == source:
            parts += [border, piece]
            missing -= len(border) + len(piece)
        else:
            if missing > 0:
                yield fields, b"".join(parts)[start:], "the record is cut short"
                missing = 0
            if not piece.strip():
                continue
            head = (piece + b"\n").partition(b"\r\n\r\n")[0]
            lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
            fields = {key.strip().lower(): value.strip() for key, _, value in lines}
            start, length = len(head) + 4, fields.get("content-length", "")
            if not length.isdecimal() or "warc-type" not in fields:
                yield fields, piece[start:], "the record's header is damaged"
                continue
            # If the block starts with a version line, the border took the end of the empty line before it.
            source, parts, missing = file, [piece], start + int(length) - len(piece)
        if missing <= 0:
            record, end = b"".join(parts), start + int(fields["content-length"])
            yield fields, record[start:end], "the record is longer than it says" if record[end:].strip() else None
    if missing > 0:
        yield fields, b"".join(parts)[start:], "the record is cut short"


def _described(fields: dict[str, str]) -> tuple:
    """Type, page id, id of the page it repeats, payload digest and address of a record."""
    number = lambda key: int(fields[key]) if fields.get(key, "").isdecimal() or fields.get(key, "").startswith("-") else None
    return (fields.get("warc-type"), number("page-id"), number("refers-to-page-id"), fields.get("warc-payload-digest"),
            fields.get("warc-target-uri"))


def sha1_of(digest: str | None) -> str | None:
    """A stated digest as lower-case hex; null if it is not SHA-1."""
    kind, _, value = (digest or "").partition(":")
    if kind.lower() != "sha1":
        return None
    if re.fullmatch("[0-9a-fA-F]{40}", value):
        return value.lower()
    return base64.b32decode(value.upper()).hex() if re.fullmatch("[2-7a-zA-Z]{32}", value) else None


def _page(kind: str | None, page_id: int | None, refers_to: int | None, digest: str | None, url: str | None, block: bytes,
          problem: str | None) -> tuple:
    """The page that a whole record holds."""
    head, _, body = block.partition(b"\r\n\r\n")
    stated, payload = sha1_of(digest), None
    if kind == "revisit" and not problem:
        length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
        return page_id, None, int(length[1]) if length else None, stated, kind, refers_to, url, None
    if not problem:
        if kind != "response" or not head.startswith(b"HTTP/"):
            body = payload = block
        elif re.search(rb"(?i)\r\ntransfer-encoding: *chunked", head):
            try:
                payload = unframe(body)
            except ValueError:
                problem = "the chunk framing is broken"
        else:
            payload = body
    found = None if payload is None else hashlib.sha1(payload).hexdigest()
    # Some crawlers take the digest before they remove the framing.
    if found and stated and stated not in (found, hashlib.sha1(body).hexdigest()):
        problem = "the payload doesn't have its digest"
    return page_id, payload, None if payload is None else len(payload), found, kind, refers_to, url, problem


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 500).columns), strict=True)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages of the records that have no segments."""
    yield from _batches((_page(*_described(fields), block, damage) for fields, block, damage in split_records(_pieces(batches))
                         if "warc-segment-number" not in fields and fields.get("warc-type", "response") in PAGE_TYPES), _PAGES)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of all others."""
    def number(fields: dict[str, str], key: str) -> int | None:
        return int(fields[key]) if fields.get(key, "").isdecimal() else None

    yield from _batches(((fields.get("warc-segment-origin-id", fields.get("warc-record-id")), number(fields, "warc-segment-number"),
                          number(fields, "warc-segment-total-length"), *_described(fields), block, damage)
                         for fields, block, damage in split_records(_pieces(batches)) if "warc-segment-number" in fields), _SEGMENTS)


def _reassembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages from the ordered segments of their records."""
    def pages() -> Iterator[tuple]:
        for batch in batches:
            for at in range(batch.num_rows):
                total, numbers, blocks, damage, *described = (c[0].as_py() for c in batch.slice(at, 1).columns)
                whole = numbers == list(range(1, len(numbers) + 1)) and total == sum(map(len, blocks))
                yield _page(*described, b"".join(blocks), damage or (None if whole else "segments are missing"))

    yield from _batches(pages(), _PAGES)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page: page_id, payload, payload_bytes, payload_digest, record_type, refers_to, url, problem.

    Page ids are those that ``write_archives`` notes; archives from elsewhere
    have none. A revisit has no payload of its own; length and digest are those
    of the full payload. ``problem`` says what is wrong with a record that
    can't be restored, and is null for all others; see ``with_lost_responses``
    for revisits. In an uncompressed archive that several tasks read, a record
    that holds a border is reported as cut short if two of them share it.
    """
    place = F.concat_ws(":", "_metadata.file_path", "_metadata.file_block_start").alias("place")
    pieces = spark.read.option("lineSep", BORDER).text(path).select(place, F.col("value").cast("binary"))
    described = ("type", "page_id", "refers_to", "digest", "url")
    segments = pieces.mapInArrow(_segments, _SEGMENTS).groupBy("record").agg(
        F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts"), F.max("cut").alias("cut"),
        *[F.min_by(c, "number").alias(c) for c in described])
    long = segments.select("total", "parts.number", "parts.block", "cut", *described).mapInArrow(_reassembled, _PAGES)
    return pieces.mapInArrow(_whole, _PAGES).unionByName(long)


def with_lost_responses(pages: DataFrame) -> DataFrame:
    """``pages``, as read but without payloads, with a problem for each revisit whose payload no intact response holds."""
    held = pages.where("record_type <> 'revisit' and problem is null").select(F.col("payload_digest").alias("held")).distinct()
    lost = (F.col("record_type") == "revisit") & F.col("problem").isNull() & F.col("held").isNull()
    joined = keyed_join(pages.withColumn("wanted", F.when(F.col("record_type") == "revisit", F.col("payload_digest"))),
                        held, "wanted", "held", "left")
    return joined.withColumn("problem", F.when(lost, "the response it repeats is missing").otherwise(F.col("problem"))).select(pages.columns)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each page's record holds."""
    path = scratch_path(spark, "archives")
    write_archives(table(spark, source_dir, "pages"), path)
    return with_lost_responses(stored(read_archives(spark, path).drop("payload"), "archived-pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")
