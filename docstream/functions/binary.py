"""Expressions over file bytes: signatures and digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading bytes that identify a format, as hex, and the MIME type they show.
SIGNATURES = [
    ("49492A00", "image/tiff"),          # little-endian TIFF
    ("4D4D002A", "image/tiff"),          # big-endian TIFF
    ("255044462D", "application/pdf"),   # %PDF-
    ("89504E470D0A1A0A", "image/png"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def starts_with_bytes(content: Column | str, hex_prefix: str) -> Column:
    """True when the binary value begins with the given bytes."""
    width = len(hex_prefix) // 2
    return F.coalesce(F.substring(_col(content), 1, width) == F.unhex(F.lit(hex_prefix)), F.lit(False))


def sniff_mime(content: Column | str) -> Column:
    """MIME type shown by the leading bytes, or NULL when none is recognised."""
    result = F.lit(None).cast("string")
    for hex_prefix, mime in reversed(SIGNATURES):
        result = F.when(starts_with_bytes(content, hex_prefix), F.lit(mime)).otherwise(result)
    return result


def sha256_hex(content: Column | str) -> Column:
    """Lower-case hex SHA-256 of a binary value."""
    return F.sha2(_col(content), 256)
