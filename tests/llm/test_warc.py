"""Archives: exact round trips, and damaged files whose other records are recovered."""

import gzip
import random

from pyspark.sql import functions as F

from keyline.llm import warc
from tests.llm.documents import sentence

# Made-up pages; the damage below is done on purpose.
RECORDS = [warc._record(str(k), f"http://example.com/{k}", f"<p>{k} {sentence(random.Random(k), 20)}</p>", None)
           .encode() + b"\r\n\r\n" for k in range(6)]


def ids(data: bytes) -> list[str]:
    return [p.headers["warc-record-id"] for p in warc.read_archive(data) if not p.gap]


def gaps(data: bytes) -> list[tuple[int, int]]:
    return [(p.start, p.end) for p in warc.read_archive(data) if p.gap]


def test_every_page_comes_back_and_copies_refer_to_the_largest_id(spark, scratch):
    pages = [(1, "u1", "same\r\n\r\nWARC/1.1\r\n"), (2, "u2", "same\r\n\r\nWARC/1.1\r\n"), (3, None, None), (4, "u4", ""),
             (5, "a\nb", "é" * 5000), (6, "u6", "x"), (6, "u6", "x"), (None, "u7", "y")]
    for compression in ("none", "gzip"):
        path = f"{scratch}/{compression}"
        warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path,
                            compression=compression)
        rows = warc.read_archives(spark, path).withColumn("page", warc.page_of(F.col("record_id"))).withColumn(
            "original", warc.page_of(F.col("refers_to"))).collect()
        assert not any(r.gap for r in rows)
        got = sorted(((r.page, r.record_type, r.original, r.payload_bytes, r.payload_digest) for r in rows), key=str)
        digest = {k: "sha1:" + warc.payload_digest((html or "").encode()) for k, _, html in pages}
        want = [("1", "revisit", "2", 18, digest[1]), ("2", "response", None, 18, digest[2]),
                ("3", "revisit", "4", 0, digest[3]), ("4", "response", None, 0, digest[4]),
                ("5", "response", None, 10000, digest[5]), ("6", "response", None, 1, digest[6]),
                ("6", "response", None, 1, digest[6]), (None, "response", None, 1, digest[None])]
        assert got == sorted(want, key=str)


def test_an_intact_archive_has_no_gaps():
    members = b"".join(map(gzip.compress, RECORDS))
    for data in (b"".join(RECORDS), members, gzip.compress(b"".join(RECORDS))):
        assert len(ids(data)) == 6 and gaps(data) == []
    assert ids(b"") == gaps(b"") == []


def test_records_after_a_damaged_one_are_recovered():
    start, end = len(RECORDS[0] + RECORDS[1]), len(b"".join(RECORDS[:3]))
    whole = b"".join(RECORDS)
    flipped = whole[: end - 30] + b"#" + whole[end - 29 :]
    cut = whole[: end - 40] + whole[end:]
    assert len(ids(flipped)) == 5 and gaps(flipped) == [(start, end)]
    assert len(ids(cut)) == 5 and gaps(cut) == [(start, end - 40)]
    assert len(ids(b"noise" + whole + b"noise")) == 6 and len(gaps(b"noise" + whole + b"noise")) == 2


def test_members_after_a_damaged_one_are_recovered():
    members = [gzip.compress(r, mtime=0) for r in RECORDS]
    broken = members[2][:40] + bytes(20) + members[2][60:]
    data = b"".join([*members[:2], broken, *members[3:]])
    start = len(members[0] + members[1])
    assert len(ids(data)) == 5 and gaps(data) == [(start, start + len(broken))]
    assert len(ids(data[:-10])) == 4


def test_a_url_cannot_add_headers():
    odd = "http://example.com/a\u2028WARC-Type: revisit\x85WARC-Type: revisit\x0bWARC-Type: revisit\r\nWARC-Type: revisit"
    record = warc._record("1", odd, "x", None).encode()
    raw = record.replace(b"http://example.com/a", "http://example.com/\u2028WARC-Type: revisit".encode())  # as others may write it
    for data in (record, raw):
        assert [p.headers["warc-type"] for p in warc.read_archive(data)] == ["response"]


def test_compressed_archives_are_read_in_linear_time():
    class Counted(bytes):
        copied = 0

        def __getitem__(self, key):
            part = bytes.__getitem__(self, key)
            Counted.copied += len(part) if isinstance(part, bytes) else 1
            return part

    data = Counted(b"".join(gzip.compress(random.Random(k).randbytes(3000) + RECORDS[0], 1) for k in range(500)))
    at = 0
    while at < len(data):
        at = warc._read_member(data, at)[1]
    assert Counted.copied < 4 * len(data)
