"""Decode message bodies and compute payload IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_payload(column: str) -> Column:
    """Decode a binary body as UTF-8. Invalid bytes become U+FFFD and null becomes an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def payload_id(column: str) -> Column:
    """Return the MD5 hex digest of the exact payload text, used as its key in the history table."""
    return F.md5(column)
