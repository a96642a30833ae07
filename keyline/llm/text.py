"""Words and lines of a text, split at ASCII white space only.

Other white space (no-break spaces, line separators) belongs to words.  All
functions take null as an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text, unchanged."""
    return (text or "").encode().split()


def lower_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text with A-Z lower-cased; other letters stay."""
    return (text or "").encode().lower().split()


def word_count(text: Column) -> Column:
    """The number of words, as a Spark expression (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def in_bucket(doc_id: Column, buckets: int, bucket: int) -> Column:
    """Whether crc32 of the id's text falls into one of ``buckets`` (null id: no)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % buckets == bucket, F.lit(False))
