"""Portable hashes, reproducible in any SQL engine that has MD5."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**32 - 1, the largest value of the 8-hex-digit hash.
UINT32_MAX = 4294967295


def md5_prefix_uint32(text: Column) -> Column:
    """The first 8 hex digits of the lower-case MD5 of ``text`` read as an
    unsigned 32-bit integer (bigint)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def row_text(cols: list[Column]) -> Column:
    """Values as text joined by '|', NULL written as \\N; dates as yyyy-MM-dd,
    decimals with their full scale, integers plainly."""
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("\\N")) for c in cols])
