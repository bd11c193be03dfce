"""A small binlog file writer used only by the tests, written from the format description.

It encodes events the way a MySQL 8 server lays them out (v4 header, v2
rows events, optional CRC32), so decoding can be checked by exact round trip
on rows the tests build. Values are given already typed per column.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass, field

import zstandard

MAGIC = b"\xfebin"


def packed(n: int) -> bytes:
    if n < 0xFB:
        return bytes([n])
    if n < 1 << 16:
        return b"\xfc" + n.to_bytes(2, "little")
    if n < 1 << 24:
        return b"\xfd" + n.to_bytes(3, "little")
    return b"\xfe" + n.to_bytes(8, "little")


def bits(flags: list[bool]) -> bytes:
    out = bytearray((len(flags) + 7) // 8)
    for i, f in enumerate(flags):
        if f:
            out[i // 8] |= 1 << (i % 8)
    return bytes(out)


def decimal_bytes(text: str, precision: int, scale: int) -> bytes:
    neg = text.startswith("-")
    text = text.lstrip("-")
    ip, _, fp = text.partition(".")
    fp = (fp + "0" * scale)[:scale]
    intg = precision - scale
    ip = ip.rjust(intg, "0")
    dig2 = [0, 1, 1, 2, 2, 3, 3, 4, 4, 4]
    out = bytearray()
    lead = intg % 9
    if lead:
        out += int(ip[:lead]).to_bytes(dig2[lead], "big")
    for i in range(lead, intg, 9):
        out += int(ip[i : i + 9]).to_bytes(4, "big")
    for i in range(0, scale - scale % 9, 9):
        out += int(fp[i : i + 9]).to_bytes(4, "big")
    if scale % 9:
        out += int(fp[scale - scale % 9 :]).to_bytes(dig2[scale % 9], "big")
    if neg:
        out = bytearray(b ^ 0xFF for b in out)
    out[0] ^= 0x80
    return bytes(out)


def datetime2_bytes(y, mo, d, h, mi, s, micros=0, fsp=0) -> bytes:
    intpart = ((y * 13 + mo) << 22) | (d << 17) | (h << 12) | (mi << 6) | s
    out = (intpart + 0x8000000000).to_bytes(5, "big")
    n = (fsp + 1) // 2
    if n:
        out += (micros // 10 ** (6 - 2 * n)).to_bytes(n, "big")
    return out


def json_object(items: dict) -> bytes:
    """Small binary JSON object with string keys and int16 / string values."""
    keys = list(items)
    n = len(keys)
    header = 4 + n * 4 + n * 3
    key_blob = b"".join(k.encode() for k in keys)
    entries_k, entries_v, values = b"", b"", b""
    koff = header
    for k in keys:
        entries_k += koff.to_bytes(2, "little") + len(k.encode()).to_bytes(2, "little")
        koff += len(k.encode())
    voff = header + len(key_blob)
    for k in keys:
        v = items[k]
        if isinstance(v, bool) or v is None:
            entries_v += b"\x04" + {None: 0, True: 1, False: 2}[v].to_bytes(2, "little")
        elif isinstance(v, int):
            entries_v += b"\x05" + v.to_bytes(2, "little", signed=True)
        else:
            raw = v.encode()
            blob = packed_varlen(len(raw)) + raw
            entries_v += b"\x0c" + (voff + len(values)).to_bytes(2, "little")
            values += blob
    body = entries_k + entries_v + key_blob + values
    total = 4 + len(body)
    return b"\x00" + n.to_bytes(2, "little") + total.to_bytes(2, "little") + body


def packed_varlen(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


# Column specs: (type code, metadata int, encoder of a python value)
def col_longlong(unsigned=False):
    return (8, 0, lambda v: v.to_bytes(8, "little", signed=not unsigned))


def col_long():
    return (3, 0, lambda v: v.to_bytes(4, "little", signed=True))


def col_varchar(max_len=32):
    width = 1 if max_len < 256 else 2
    return (15, max_len, lambda v: len(v.encode()).to_bytes(width, "little") + v.encode())


def col_decimal(p, s):
    return (246, p | (s << 8), lambda v: decimal_bytes(v, p, s))


def col_datetime2():
    return (18, 0, lambda v: datetime2_bytes(*v))


def col_double():
    return (5, 8, lambda v: struct.pack("<d", v))


def col_enum(n_bytes=1):
    return (254, (0xF7 << 8) | n_bytes, lambda v: v.to_bytes(n_bytes, "little"))


def col_json():
    return (245, 4, lambda v: len(v).to_bytes(4, "little") + v)


def col_blob():
    return (252, 2, lambda v: len(v).to_bytes(2, "little") + v)


def meta_bytes(t: int, m: int) -> bytes:
    if t in (4, 5, 249, 250, 251, 252, 245, 255, 17, 18, 19):
        return bytes([m])
    if t in (16, 15, 253, 246):
        return m.to_bytes(2, "little")
    if t in (247, 248, 254):
        return m.to_bytes(2, "big")
    return b""


@dataclass
class FileWriter:
    name: str
    crc: bool = True
    server_id: int = 7
    ts: int = 1772323476
    buf: bytearray = field(default_factory=lambda: bytearray(MAGIC))

    def add(self, code: int, body: bytes, ts: int | None = None) -> int:
        """Append an event; returns its start offset."""
        start = len(self.buf)
        length = 19 + len(body) + (4 if self.crc else 0)
        header = struct.pack("<IBIIIH", ts or self.ts, code, self.server_id, length, start + length, 0)
        raw = header + body
        if self.crc:
            raw += (zlib.crc32(raw) & 0xFFFFFFFF).to_bytes(4, "little")
        self.buf += raw
        return start

    def format_description(self) -> int:
        body = struct.pack("<H", 4) + b"8.0.36-test".ljust(50, b"\0") + struct.pack("<I", self.ts) + bytes([19])
        body += bytes(41) + bytes([1 if self.crc else 0])
        return self.add(15, body)

    def previous_gtids(self, sets: list[tuple[bytes, list[tuple[int, int]]]]) -> int:
        body = len(sets).to_bytes(8, "little")
        for uuid, ivs in sets:
            body += uuid + len(ivs).to_bytes(8, "little")
            for a, b in ivs:
                body += a.to_bytes(8, "little") + (b + 1).to_bytes(8, "little")
        return self.add(35, body)

    def gtid(self, uuid: bytes, n: int) -> int:
        return self.add(33, b"\x01" + uuid + n.to_bytes(8, "little") + b"\x02" + bytes(16))

    def anonymous_gtid(self) -> int:
        return self.add(34, b"\x01" + bytes(24) + b"\x02" + bytes(16))

    def query(self, schema: str, sql: str, thread: int = 11) -> int:
        status = b"\x00\x00\x00\x00\x00"
        body = struct.pack("<IIBHH", thread, 0, len(schema.encode()), 0, len(status)) + status
        return self.add(2, body + schema.encode() + b"\0" + sql.encode())

    def table_map(self, table_id: int, db: str, table: str, cols: list, nullable: list[bool]) -> int:
        meta = b"".join(meta_bytes(t, m) for t, m, _ in cols)
        body = table_id.to_bytes(6, "little") + b"\x01\x00"
        body += bytes([len(db.encode())]) + db.encode() + b"\0" + bytes([len(table.encode())]) + table.encode() + b"\0"
        body += packed(len(cols)) + bytes(t for t, _, _ in cols) + packed(len(meta)) + meta + bits(nullable)
        return self.add(19, body)

    @staticmethod
    def _image(cols: list, present: list[bool], values: list) -> bytes:
        logged = [i for i, p in enumerate(present) if p]
        nulls = [values[i] is None for i in logged]
        out = bits(nulls)
        for i in logged:
            if values[i] is not None:
                out += cols[i][2](values[i])
        return out

    def rows(self, code: int, table_id: int, cols: list, images: list, present=None, present_after=None) -> int:
        """``images``: list of values lists (INSERT/DELETE) or (before, after) pairs (UPDATE)."""
        n = len(cols)
        present = present or [True] * n
        body = table_id.to_bytes(6, "little") + b"\x01\x00"
        if code >= 30:
            body += (2).to_bytes(2, "little")
        body += packed(n) + bits(present)
        update = code in (24, 31)
        if update:
            present_after = present_after or [True] * n
            body += bits(present_after)
        for img in images:
            if update:
                body += self._image(cols, present, img[0]) + self._image(cols, present_after, img[1])
            else:
                body += self._image(cols, present, img)
        return self.add(code, body)

    def xid(self, n: int) -> int:
        return self.add(16, n.to_bytes(8, "little"))

    def rotate(self, next_name: str) -> int:
        return self.add(4, (4).to_bytes(8, "little") + next_name.encode())

    def bytes(self) -> bytes:
        return bytes(self.buf)


def payload_body(inner: bytes) -> bytes:
    """The body of a compressed transaction that holds the events ``inner``."""
    comp = zstandard.ZstdCompressor().compress(inner)
    fields = packed(1) + packed(len(packed(len(comp)))) + packed(len(comp))
    fields += packed(2) + packed(1) + packed(0)
    fields += packed(3) + packed(len(packed(len(inner)))) + packed(len(inner))
    return fields + packed(0) + comp
