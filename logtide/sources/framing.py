"""Event framing of MySQL v4 binary log files.

A binlog file is the magic ``FE 62 69 6E`` followed by events. Each event is
a 19-byte little-endian header (u32 timestamp, u8 type code, u32 server id,
u32 event length, u32 next position, u16 flags), a body, and a 4-byte CRC32
when the file's format description enables checksums. Events carry no sync
marker, so a file is framed sequentially by one task; this module reads it
as a stream and never needs the whole file in memory.
"""

from __future__ import annotations

import contextlib
import io
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

MAGIC = b"\xfebin"
HEADER_LEN = 19
FORMAT_DESCRIPTION = 15
ROTATE = 4
TABLE_MAP = 19
ROW_EVENTS = frozenset({23, 24, 25, 30, 31, 32})
CHECKSUM_LEN = 4
CHECKSUM_CRC32 = 1
_HEADER = struct.Struct("<IBIIIH")


class BadMagic(ValueError):
    pass


class BadLength(ValueError):
    """An event whose length is damaged: what follows it cannot be found."""


@dataclass
class Event:
    start: int
    end: int
    timestamp: int
    type_code: int
    server_id: int
    length: int
    flags: int
    body: bytes
    checksum_ok: bool | None


def _checksum_algorithm(raw: bytes) -> tuple[bool, bool]:
    """From a whole format-description event: (crc32 enabled, 4-byte checksum field present).

    The algorithm byte precedes the 4-byte checksum field. A checksum-free
    file may still carry the field (algorithm 0, non-zero field) or end the
    event with the algorithm byte itself.
    """
    body = raw[HEADER_LEN:]
    if len(body) >= 5 and body[-5] == CHECKSUM_CRC32:
        return True, True
    if len(body) >= 5 and body[-5] == 0 and body[-1] != 0:
        return False, True
    return False, False


def read_events(
    stream: io.RawIOBase | io.BufferedIOBase, name: str = "", verify: bool = False, start: int = 4, end: int | None = None, wanted=None
) -> Iterator[Event]:
    """Frame the events of one binlog file read from ``stream``.

    Raises :class:`BadMagic` when the file does not start with the binlog
    magic, and :class:`BadLength` where events cannot be followed further. A
    partial event at the end (of a file cut or still being written) is dropped.
    ``checksum_ok`` is set when ``verify`` is on and the file has checksums.
    ``start`` is the place of an event to begin with; what lies between it and
    the file's format description is not read. Events that reach past ``end``
    count as partial. With ``end``, ``wanted`` can choose events by their header
    (start, end, timestamp, type code, server id, length, flags); the bodies of
    others are skipped.
    """
    if stream.read(4) != MAGIC:
        raise BadMagic(f"{name}: not a binary log file (bad magic)")
    pos = 4
    crc = False
    while True:
        header = stream.read(HEADER_LEN)
        if len(header) < HEADER_LEN:
            return
        ts, code, server_id, length, following, flags = _HEADER.unpack(header)
        if length < HEADER_LEN:
            raise BadLength(f"{name}: event of {length} bytes at {pos}")
        chosen = wanted is None or wanted(pos, pos + length, ts, code, server_id, length, flags)
        if not chosen and code != FORMAT_DESCRIPTION and pos + length <= end:
            stream.seek(length - HEADER_LEN, io.SEEK_CUR)
            pos += length
            continue
        rest = stream.read(length - HEADER_LEN)
        if len(rest) < length - HEADER_LEN or end is not None and pos + length > end:
            # An event that is only cut off still tells rightly where the next one would be.
            if following and following != (pos + length) % (1 << 32):
                raise BadLength(f"{name}: event of {length} bytes at {pos}, but the next one at {following}")
            return
        raw = header + rest
        if code == FORMAT_DESCRIPTION:
            crc, has_trailer = _checksum_algorithm(raw)
            cut = CHECKSUM_LEN if (crc or has_trailer) else 0
        else:
            cut = CHECKSUM_LEN if crc else 0
        if pos < start:
            stream.seek(start)
            pos = start
            continue
        ok = None
        if verify and crc:
            ok = zlib.crc32(raw[:-CHECKSUM_LEN]) & 0xFFFFFFFF == int.from_bytes(raw[-CHECKSUM_LEN:], "little")
        if chosen:
            yield Event(pos, pos + length, ts, code, server_id, length, flags, raw[HEADER_LEN : length - cut], ok)
        pos += length


class TableMapBinder:
    """Binds row events to table maps while a file is read in order.

    Called with each event's start, type code and body, it returns the start
    and body of the latest earlier table map with the row event's table id
    (``(None, None)`` for other events or when no map came first). A later
    map with the same id replaces the earlier one, even for another table.
    Binding here costs one dictionary lookup per event and spares every
    later job an as-of shuffle of the row bodies; it holds one map per
    table id in use, so its memory is bounded by the schema, not the file.
    """

    def __init__(self) -> None:
        self._latest: dict[int, tuple[int, bytes]] = {}

    def __call__(self, start: int, code: int, body: bytes) -> tuple[int | None, bytes | None]:
        if code == TABLE_MAP:
            self._latest[int.from_bytes(body[:6], "little")] = (start, body)
        elif code in ROW_EVENTS:
            return self._latest.get(int.from_bytes(body[:6], "little"), (None, None))
        return None, None


def events_of_bytes(data: bytes, name: str = "", verify: bool = False) -> Iterator[Event]:
    return read_events(io.BytesIO(data), name, verify)


@dataclass
class FileCheck:
    status: str
    event_count: int | None
    last_good_position: int | None
    crc32: bool
    rotate_target: str | None
    ends_with_rotate: bool = False


def check_file(stream: io.RawIOBase | io.BufferedIOBase, size: int, name: str = "") -> FileCheck:
    """Walk a file's events read from ``stream`` (``size`` bytes long): magic,
    whole events, checksums and its final Rotate."""
    if stream.read(4) != MAGIC:
        return FileCheck("bad_magic", None, None, False, None)
    stream.seek(0)
    count, last, bad_crc, crc, target, rotated = 0, 4, False, False, None, False
    with contextlib.suppress(BadLength):  # the walk then ends before the file does
        for ev in read_events(stream, name, verify=True):
            count += 1
            last = ev.end
            if ev.type_code == FORMAT_DESCRIPTION:
                crc = ev.checksum_ok is not None
            if ev.checksum_ok is False:
                bad_crc = True
            rotated = ev.type_code == ROTATE
            if rotated:
                target = ev.body[8:].decode("utf-8", "replace")
    if last != size:
        status = "truncated"
    elif bad_crc:
        status = "bad_checksum"
    else:
        status = "ok"
    return FileCheck(status, count, last, crc, target, rotated)
