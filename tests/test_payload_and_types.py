"""Compressed transaction expansion, typed rows, and the hand-derived cell vectors."""

from __future__ import annotations

import datetime as dt
import decimal
import tracemalloc

import pytest

import binlog_writer as bw
from logtide.operators import decode, schemas
from logtide.operators.typed import typed_rows
from logtide.sources.binlog import read_binlog


def test_typed_rows(spark):
    cols = [bw.col_longlong(unsigned=True), bw.col_enum(), bw.col_decimal(12, 2), bw.col_datetime2()]
    w = bw.FileWriter("t-bin.000001")
    w.format_description()
    w.table_map(1, "shop", "orders", cols, [False, False, False, True])
    w.rows(30, 1, cols, [[2**64 - 1, 2, "-10.50", (2026, 2, 28, 23, 53, 29)], [5, 1, "0.00", None]])
    log = read_binlog(spark.createDataFrame([("file:/t/t-bin.000001", w.bytes())], "path string, content binary"))
    catalog = spark.createDataFrame(
        [
            ("shop", "orders", "id", "bigint unsigned", "NO", "PRI", None, "", 1),
            ("shop", "orders", "status", "enum('new','paid','it''s')", "NO", "", "new", "", 2),
            ("shop", "orders", "total", "decimal(12,2)", "NO", "", "0.00", "", 3),
            ("shop", "orders", "created_at", "datetime", "YES", "", None, "", 4),
        ],
        "event_schema_name string, event_table_name string, column_name string, column_type string, is_nullable string, "
        "column_key string, column_default string, column_extra string, ordinal_position int",
    )
    versions = schemas.detect_schema_changes(decode.table_maps(log))
    out = typed_rows(log, catalog, "shop", "orders", versions).orderBy("row_ix").collect()
    assert [(r.id, r.status, r.total, r.created_at) for r in out] == [
        (decimal.Decimal(2**64 - 1), "paid", decimal.Decimal("-10.50"), dt.datetime(2026, 2, 28, 23, 53, 29)),
        (decimal.Decimal(5), "new", decimal.Decimal("0.00"), None),
    ]


def test_typed_rows_have_the_columns_of_their_version(spark):
    old, new = [bw.col_long(), bw.col_varchar()], [bw.col_long(), bw.col_longlong(), bw.col_decimal(12, 2)]
    w = bw.FileWriter("v-bin.000001")
    w.format_description()
    w.table_map(1, "db", "t", old, [False] * 2)
    first = f"v-bin.000001.{len(w.bytes())}"
    w.rows(30, 1, old, [[1, "text"]])
    w.table_map(2, "db", "t", new, [False] * 3)
    w.rows(30, 2, new, [[2, 2**40, "1.50"]])
    log = read_binlog(spark.createDataFrame([("file:/v/v-bin.000001", w.bytes())], "path string, content binary"))
    catalog = spark.createDataFrame(
        [("db", "t", "id", "int", "NO", "PRI", None, "", 1), ("db", "t", "n", "bigint", "NO", "", None, "", 2)],
        "event_schema_name string, event_table_name string, column_name string, column_type string, is_nullable string, "
        "column_key string, column_default string, column_extra string, ordinal_position int",
    )
    versions = schemas.detect_schema_changes(decode.table_maps(log))
    rows = lambda version: [tuple(r)[4:] for r in typed_rows(log, catalog, "db", "t", versions, version).collect()]
    assert rows(first) == [(1, "text")]
    assert rows(None) == [(2, 2**40, decimal.Decimal("1.50"))]
    assert typed_rows(log, catalog, "db", "t", versions).columns[4:] == ["id", "n", "COLUMN_3"]


def _time2(hours, minutes, seconds, micros=0, negative=False):
    """A TIME(6) cell, written from the format: hours, minutes, seconds and microseconds, offset so that it sorts."""
    packed = ((hours << 12 | minutes << 6 | seconds) << 24) + micros
    return ((0x800000 << 24) + (-packed if negative else packed)).to_bytes(6, "big")


_RAW = lambda code, meta: (code, meta, lambda v: v)
#: Type code and metadata with an encoder, value, catalog type, and the value in Spark.
TYPES = {
    "tiny": (_RAW(1, 0), b"\xff", "tinyint unsigned", 255),
    "short": (_RAW(2, 0), b"\xfe\xff", "smallint", -2),
    "medium": (_RAW(9, 0), b"\xff\xff\xff", "mediumint unsigned", 2**24 - 1),
    "int": (bw.col_long(), -7, "int", -7),
    "big": (bw.col_longlong(unsigned=True), 2**64 - 1, "bigint unsigned", decimal.Decimal(2**64 - 1)),
    "double": (bw.col_double(), 1.5, "double", 1.5),
    "exact": (bw.col_decimal(40, 2), "-1.50", "decimal(40,2)", "-1.50"),
    "year": (_RAW(13, 0), b"\x7c", "year", 2024),
    "day": (_RAW(10, 0), (2024 << 9 | 2 << 5 | 29).to_bytes(3, "little"), "date", dt.date(2024, 2, 29)),
    "no_day": (_RAW(10, 0), b"\0\0\0", "date", None),
    "moment": (bw.col_datetime2(), (2026, 2, 28, 23, 53, 29), "datetime", dt.datetime(2026, 2, 28, 23, 53, 29)),
    "span": (_RAW(19, 6), _time2(100, 59, 1, 500), "time(6)", dt.timedelta(hours=100, minutes=59, seconds=1, microseconds=500)),
    "back": (_RAW(19, 6), _time2(0, 0, 1, 250_000, True), "time(6)", -dt.timedelta(seconds=1, microseconds=250_000)),
    "flag": (_RAW(16, 1), b"\x01", "bit(1)", True),
    "bits": (_RAW(16, 1 << 8 | 2), b"\x02\x01", "bit(10)", 513),
    "kind": (bw.col_enum(), 2, "enum('a','it''s')", "it's"),
    "tags": (_RAW(254, 0xF8 << 8 | 1), b"\x05", "set('x','y','z')", ["x", "z"]),
    "note": (bw.col_varchar(), 'say "é"', "varchar(32)", 'say "é"'),
    "bytes": (_RAW(254, 0xFE << 8 | 4), b"\x02\xff\x00", "binary(4)", bytearray(b"\xff\x00")),
    "blob": (bw.col_blob(), b"\xabAB", "blob", bytearray(b"\xabAB")),
    "text": (bw.col_blob(), b"AB", "text", "AB"),
    "nothing": (bw.col_blob(), None, "blob", None),
}


def test_every_type_has_its_spark_type(spark):
    layout = [*(x[0] for x in TYPES.values()), bw.col_json()]
    w = bw.FileWriter("a-bin.000001")
    w.format_description()
    w.table_map(1, "d", "t", layout, [True] * len(layout))
    w.rows(30, 1, layout, [[*(x[1] for x in TYPES.values()), bw.json_object({"b": 1, "a": "x"})]])
    log = read_binlog(spark.createDataFrame([("file:/a/a-bin.000001", w.bytes())], "path string, content binary"))
    described = [(name, x[2]) for name, x in TYPES.items()] + [("doc", "json")]
    catalog = spark.createDataFrame(
        [("d", "t", name, kind, "YES", "", None, "", k) for k, (name, kind) in enumerate(described, 1)],
        "event_schema_name string, event_table_name string, column_name string, column_type string, is_nullable string, "
        "column_key string, column_default string, column_extra string, ordinal_position int",
    )
    found = typed_rows(log, catalog, "d", "t", schemas.detect_schema_changes(decode.table_maps(log)))
    row = found.selectExpr("*", "variant_get(doc, '$.a', 'string') as a").first()
    assert {name: row[name] for name in TYPES} == {name: x[3] for name, x in TYPES.items()}
    assert row.a == "x" and dict(found.dtypes)["doc"] == "variant"
