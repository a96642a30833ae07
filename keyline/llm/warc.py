"""Web archives: pages written as WARC records, and a reader that salvages damaged files.

The writer stores each payload once; other pages with the same payload become
revisit records that refer to it.  The reader checks every record.  Where a check
fails it searches for the next place that begins a valid gzip member or record,
goes on from there and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.tables import written

END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
FILE_BYTES = 64_000_000
MAX_HELD_REPEATS = 500_000
GZIP = b"\x1f\x8b\x08"
START = re.compile(rb"\x1f\x8b\x08|WARC/[0-9]+\.[0-9]+\r?\n")
VERSION = re.compile(rb"WARC/[0-9]+\.[0-9]+\r?\n")
HEAD_END = re.compile(rb"\r?\n\r?\n")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: str | None, url: str | None, html: str | None, original: str | None) -> str:
    """One record without the blank lines that end it; ``original`` is the page that holds the payload."""
    payload = (html or "").encode()
    address = quote(url or "", safe=string.punctuation)
    head = [f"WARC-Type: {'response' if original is None else 'revisit'}",
            *([f"WARC-Record-ID: <urn:page:{page_id}>"] if page_id is not None else []),
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {address}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"X-Payload-Length: {len(payload)}"]
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = HTTP_HEAD + (html or "" if original is None else "")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body.encode())}"]
    return "WARC/1.1\r\n" + "\r\n".join(head) + END + body


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_bytes: int = 0, compression: str = "none") -> None:
    """Write a record for each page into WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    largest id holds the payload (all of them, if it repeats) and the others
    refer to it.  A null html is an empty payload.  Characters that a URL can't hold are
    percent-encoded.  Repeated payloads are found
    by their digests; no text is shuffled while there are at most
    ``MAX_HELD_REPEATS`` of them.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"),
                         F.col(html_col).alias("html"),
                         F.when(F.length(payload) >= min_bytes, F.sha1(payload)).alias("digest"))
    repeats = written(pages.where("digest is not null").groupBy("digest")
                      .agg(F.max("page_id").alias("original"), F.count("*").alias("n"),
                           F.sum(F.length(payload)).alias("bytes")), "repeats")
    size = repeats.agg(F.sum("bytes") / F.sum("n")).first()[0] or 1
    repeats = repeats.where("n > 1").select("digest", "original")
    if repeats.count() <= MAX_HELD_REPEATS:
        repeats = F.broadcast(repeats)
    original = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).cast("string")

    @F.pandas_udf("string")
    def record(ids: pd.Series, urls: pd.Series, htmls: pd.Series, originals: pd.Series) -> pd.Series:
        return pd.Series([_record(*row) for row in zip(ids, urls, htmls, originals)], dtype=object)

    (pages.join(repeats, "digest", "left")
     .select(record(F.col("page_id").cast("string"), "url", "html", original).alias("record"))
     .write.option("lineSep", END).option("maxRecordsPerFile", int(FILE_BYTES // size) + 1)
     .option("compression", compression).text(path))


class Part(NamedTuple):
    """A record, or with ``gap`` set the reason why these bytes were skipped."""

    start: int
    end: int
    gap: str | None = None
    headers: dict[str, str] | None = None
    payload: bytes | None = None


def _read_record(data: bytes, at: int) -> Part:
    """The record at ``at``; raises ValueError if a check fails."""
    version, head_end = VERSION.match(data, at), HEAD_END.search(data, at)
    if not version or not head_end:
        raise ValueError("no record header")
    lines = data[version.end() : head_end.start()].decode("utf-8", "replace").split("\n")
    headers = {k.strip().lower(): v.strip(" \t\r") for k, colon, v in (x.partition(":") for x in lines) if colon}
    if "warc-type" not in headers or not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise ValueError("header without type or length")
    end = head_end.end() + int(headers["content-length"])
    if end > len(data):
        raise ValueError("truncated record")
    close = re.compile(rb"(\r?\n){2}|\Z").match(data, end)
    if not close:
        raise ValueError("wrong length")
    payload = data[head_end.end() : end]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    digest = headers.get("warc-payload-digest", "")
    if headers["warc-type"] != "revisit" and digest.startswith("sha1:") and digest[5:] != payload_digest(payload):
        raise ValueError("wrong digest")
    return Part(at, close.end(), None, headers, payload)


def _read_member(data: bytes, at: int) -> tuple[bytes, int]:
    """What the gzip member at ``at`` holds, and where it ends; raises ValueError if it is damaged."""
    stream, held, step = zlib.decompressobj(31), [], 4096
    while not stream.eof:  # in growing steps, since what follows the member is copied each time
        if at >= len(data):
            raise ValueError("truncated member")
        try:
            held.append(stream.decompress(data[at : at + step]))
        except zlib.error as e:
            raise ValueError(f"damaged member: {e}") from e
        at, step = min(at + step, len(data)), min(2 * step, 1 << 20)
    return b"".join(held), at - len(stream.unused_data)


def read_archive(data: bytes) -> Iterator[Part]:
    """All valid records of a plain or gzip-compressed archive in order, and the gaps between them.

    Offsets count the bytes of the file; records of one gzip member share its
    offsets, and so do gaps inside it.
    """
    at, bad_from, reason = 0, None, ""
    while at < len(data):
        try:
            if data.startswith(GZIP, at):
                held, end = _read_member(data, at)
                parts = [p._replace(start=at, end=end) for p in read_archive(held)]
            else:
                parts = [_read_record(data, at)]
                end = parts[0].end
        except ValueError as e:
            if bad_from is None:
                bad_from, reason = at, str(e)
            found = START.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if bad_from is not None:
            yield Part(bad_from, at, reason)
            bad_from = None
        yield from parts
        at = end
    if bad_from is not None:
        yield Part(bad_from, len(data), reason)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record and gap of the archives in ``path``.

    Records have ``record_type``, ``record_id``, ``url``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` and, but for revisits, ``payload``; gaps
    have ``gap``, the reason.  Both have ``file``, ``start_at`` and ``end_at``.
    """
    names = ["warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to", "warc-payload-digest"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                rows = []
                for p in read_archive(data):
                    known = p.headers or {}
                    length = known.get("x-payload-length") or (None if p.gap else str(len(p.payload or b"")))
                    rows.append((file, p.start, p.end, p.gap, *map(known.get, names), length,
                                 None if known.get("warc-type") == "revisit" else p.payload))
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows)
                        rows = []
                yield pd.DataFrame(rows, columns=range(11))

    files = (spark.read.format("binaryFile").load(path).select("path", "content"))
    return (files.mapInPandas(read, "file string, start_at long, end_at long, gap string, record_type string, "
                                    "record_id string, url string, refers_to string, payload_digest string, "
                                    "payload_bytes string, payload binary")
            .withColumn("payload_bytes", F.col("payload_bytes").cast("long")))


def page_of(reference: Column) -> Column:
    """The page id in a record id that ``write_archives`` made; null for any other."""
    return F.nullif(F.regexp_extract(reference, "^<urn:page:(.*)>$", 1), F.lit(""))
