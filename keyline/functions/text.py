"""String predicates and splitters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's notion of whitespace (Character.isWhitespace): space, tab, line feed,
# vertical tab, form feed, carriage return, U+001C..U+001F and the Unicode
# space separators except the three no-break spaces.  Spark's regex engine is
# java.util.regex, which names exactly this class.
_BLANK_RE = r"\A\p{javaWhitespace}*\z"
# Characters at or below U+0020, which String.trim() strips from both ends.
_CONTROL_EDGES_RE = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
# Separators of the name lists: runs of space, tab, LF, VT, FF or CR.
_NAME_SPLIT_RE = r"[ \t\n\x0B\f\r]+"


def is_blank(c: Column) -> Column:
    """True when the string is empty or only whitespace (a null is not blank)."""
    return F.coalesce(c.rlike(_BLANK_RE), F.lit(False))


def java_trim(c: Column) -> Column:
    """Strip characters at or below U+0020 from both ends."""
    return F.regexp_replace(c, _CONTROL_EDGES_RE, "")


def split_first_last(c: Column) -> tuple[Column, Column]:
    """First and second whitespace-separated pieces; the second defaults to ''."""
    parts = F.split(c, _NAME_SPLIT_RE)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


def split_name_address(c: Column) -> tuple[Column, Column]:
    """Split at the first '|'; the address defaults to ''."""
    parts = F.split(c, r"\|", 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name (a null side prints as 'null')."""
    return F.format_string("%s %s", first, last)
