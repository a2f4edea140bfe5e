import gzip
import hashlib
import os
from collections import Counter

import pytest

from stratabase.llm import warc


def expected(pages, least=1000):
    payloads = [(i, (html or "").encode()) for i, html in pages]
    out = []
    for page_id, payload in payloads:
        ids = [i for i, p in payloads if p == payload and i is not None]
        last = max(ids) if ids and len(payload) >= least else None
        revisit = last is not None and page_id != last
        out.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response",
                    last if revisit else None, None))
    return sorted(out, key=str)


def result(spark, path):
    read = warc.read_archives(spark, path)
    return sorted(map(tuple, warc.with_lost_responses(read.drop("payload", "url")).collect()), key=str), {r.payload_digest: r.payload for r in read.collect() if r.payload}


def test_pages(spark, sf_dir, scratch):
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    warc.write_archives(pages.repartition(3), f"{scratch}/w")
    assert result(spark, f"{scratch}/w")[0] == expected(pages.select("page_id", "html").collect())


def test_odd_pages(spark, scratch):
    """Made-up pages: separators inside the payload, null and empty ones, copies, repeated rows, null ids."""
    nasty = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nWARC-Segment-Number: 1\r\n\r\n"
    texts = [(1, nasty), (2, nasty * 900), (3, nasty * 900), (4, None), (5, ""), (6, "é" * 500), (7, "é" * 500), (7, "é" * 500),
             (None, "no id"), (None, "z" * 3000), (8, "z" * 3000), (9, "\0\r\n\r\n"), (10, "WARC/1.1\r\n" * 9000)]
    pages = spark.createDataFrame([(i, f"http://a.b/ü?q=\r\n{i}", t, "x", 1) for i, t in texts],
                                  "page_id long, url string, html string, digest string, payload int")
    warc.write_archives(pages, f"{scratch}/odd")
    rows, payloads = result(spark, f"{scratch}/odd")
    assert rows == expected(texts)
    assert payloads[hashlib.sha1((nasty * 900).encode()).hexdigest()] == (nasty * 900).encode()
    warc.write_archives(pages.where("false"), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_lost_segment_is_reported(spark, scratch):
    parts = list(warc.records(1, None, b"some text " * 9000, None))
    text = [(p.decode(),) for i, p in enumerate(parts) if i != 2]
    spark.createDataFrame(text, "value string").write.option("lineSep", warc.END).text(f"{scratch}/lost")
    assert [r.problem for r in warc.read_archives(spark, f"{scratch}/lost").collect()] == ["segments are missing"]


def foreign(version, kind, block, **fields):
    """A record as other programs write it, invented for the test."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": "<urn:x>", "Content-Length": len(block), **{k.replace("_", "-"): v for k, v in fields.items()}}
    return f"WARC/{version}\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in lines.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [True, False])
@pytest.mark.parametrize("version", ["1.0", "1.1"])
def test_archives_of_other_programs(spark, scratch, version, packed):
    """Lengths decide where a record ends, whatever its page contains; every damaged record is reported."""
    http, inner = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n", foreign(version, "response", b"HTTP/1.1 200 OK\r\n\r\ninner")
    pages = [b"one", b"two\r\n\r\n" + inner + inner, b"", b"\xff\x00 no text"]
    sha1 = lambda p: hashlib.sha1(p).hexdigest()
    good = [foreign(version, "warcinfo", b"software: x"), foreign(version, "request", b"GET / HTTP/1.1\r\n\r\n"),
            *[foreign(version, "response", http + p, WARC_Payload_Digest="sha1:" + sha1(p), WARC_Target_URI=f"http://a/{i}") for i, p in enumerate(pages)],
            foreign(version, "resource", b"plain\r\n\r\nfile"), foreign(version, "revisit", http, WARC_Payload_Digest="sha1:" + sha1(b"one")),
            foreign(version, "revisit", http, WARC_Payload_Digest="sha1:" + sha1(b"elsewhere"))]
    bad = [foreign(version, "response", http + b"short", Content_Length=9), foreign(version, "response", http + b"x", WARC_Payload_Digest="sha1:" + "0" * 40),
           f"WARC/{version}\r\nnothing here\r\n\r\n\r\n\r\n".encode(), foreign(version, "response", http + b"cut off")[:-9]]
    os.makedirs(f"{scratch}/in")
    for name, records in (("a", good), ("b", bad), ("c", good[:3])):
        data = b"".join(map(gzip.compress, records)) if packed else b"".join(records)
        with open(f"{scratch}/in/{name}.warc" + ".gz" * packed, "wb") as file:
            file.write(data)
    read = warc.read_archives(spark, f"{scratch}/in")
    rows = read.collect()
    assert sorted(r.payload for r in rows if r.payload is not None and not r.problem) == sorted([*pages, b"one", b"plain\r\n\r\nfile"])
    assert {r.url: r.payload for r in rows if r.url} == {f"http://a/{i}": p for i, p in enumerate(pages)}
    assert Counter(r.problem for r in warc.with_lost_responses(read.drop("payload")).collect()) == {
        None: 7, "the response it repeats is missing": 1, "the record is longer than it says": 1, "the payload doesn't have its digest": 1,
        "the record's header is damaged": 1, "the record is cut short": 1}
