"""Streams over binlog files arriving in a folder equal the batch results, across restarts."""

from __future__ import annotations

import io
import random

import pytest

import binlog_writer as bw
from logtide.operators import decode
from logtide.sources.framing import read_events

COLS = [bw.col_longlong(), bw.col_varchar(16)]
WIDE = COLS + [bw.col_long()]


def _server_files(n: int) -> dict[str, bytes]:
    out = {}
    for k in range(1, n + 1):
        w = bw.FileWriter(f"s-bin.{k:06d}")
        w.format_description()
        w.query("db", "BEGIN")
        layout = WIDE if k == 2 else COLS
        w.table_map(3, "db", "t", layout, [False] * len(layout))
        w.rows(30, 3, layout, [[k * 10 + i, f"r{i}"] + ([i] if k == 2 else []) for i in range(3)])
        w.xid(k)
        if k < n:
            w.rotate(f"s-bin.{k + 1:06d}")
        out[w.name] = w.bytes()
    return out


def _write(folder, files, names):
    for n in names:
        (folder / n).write_bytes(files[n])


def test_bodies_of_other_events_are_skipped():
    content = _server_files(1)["s-bin.000001"]
    stream, sizes = io.BytesIO(content), []
    read = stream.read
    stream.read = lambda n=-1: sizes.append(n) or read(n)
    every = list(read_events(io.BytesIO(content)))
    found = list(read_events(stream, end=len(content), wanted=lambda start, end, ts, code, *_: code == 16))
    assert found == [e for e in every if e.type_code == 16]
    assert sum(sizes) == 4 + 19 * (len(every) + 1) + sum(e.length - 19 for e in every if e.type_code in (15, 16))
