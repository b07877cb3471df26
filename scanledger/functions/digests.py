"""Digest expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_digest(text: Column) -> Column:
    """A watchlist digest trimmed of white space and lower-cased; NULL unless 32 hex digits."""
    cleaned = F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
    return F.when(cleaned.rlike("^[0-9a-f]{32}$"), cleaned)


def md5_hex(content: Column) -> Column:
    """MD5 of binary content as 32 lower-case hex digits."""
    return F.md5(content)
