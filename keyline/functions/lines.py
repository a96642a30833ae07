"""Formatted one-line renderings of join results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tagged_line(tag: str, fields: list[tuple[str, Column]]) -> Column:
    """'<tag> label=value | label=value ...'; a null value prints as 'null'."""
    pattern = tag + " " + " | ".join(f"{label}=%s" for label, _ in fields)
    return F.format_string(pattern, *[c for _, c in fields])
