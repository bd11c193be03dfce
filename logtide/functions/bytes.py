"""Column expressions reading fixed-layout fields out of binary event bodies.

These keep simple fixed-offset decoding (headers of Query, GTID, XID, Rotate,
XA and format-description events) inside the JVM. Offsets are 0-based.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def byte_slice(body: Column, offset: int | Column, length: int | Column) -> Column:
    off = F.lit(offset) if isinstance(offset, int) else offset
    ln = F.lit(length) if isinstance(length, int) else length
    return F.substring(body, off + 1, ln)


def le_uint(body: Column, offset: int | Column, size: int) -> Column:
    """Unsigned little-endian integer of ``size`` bytes (as a long; u64 above 2^63 is null)."""
    off = F.lit(offset) if isinstance(offset, int) else offset
    parts = [F.substring(body, off + (size - k), 1) for k in range(size)]
    digits = F.conv(F.hex(F.concat(*parts)), 16, 10)
    return digits.cast("decimal(20,0)").try_cast("bigint")


def u8(body: Column, offset: int | Column) -> Column:
    return le_uint(body, offset, 1)


def text(body: Column, offset: int | Column, length: int | Column | None = None) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    off = F.lit(offset) if isinstance(offset, int) else offset
    if length is None:
        raw = F.substring(body, off + 1, F.greatest(F.length(body) - off, F.lit(0)))
    else:
        raw = byte_slice(body, off, length)
    return F.make_valid_utf8(raw.cast("string"))


def uuid_text(body: Column, offset: int) -> Column:
    """16 bytes as a lower-case 8-4-4-4-12 UUID."""
    h = F.lower(F.hex(byte_slice(body, offset, 16)))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )
