"""Byte-level helpers for wide-column cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(c: Column) -> Column:
    """Decodes UTF-8 bytes to text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))


def be_bytes_to_long(c: Column) -> Column:
    """An 8-byte big-endian two's-complement value as a BIGINT."""
    return F.conv(F.hex(c), 16, -10).cast("bigint")


def long_to_be_bytes(c: Column) -> Column:
    """A BIGINT as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(c), 16, "0"))
