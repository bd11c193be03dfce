"""Helpers comparing a Spark result with plain SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime
import decimal
import json
import os

import duckdb

TABLES = [
    "binlog_events",
    "schema_changes",
    "column_catalog",
    "binlog_files",
    "gtid_sets",
    "gtid_additions",
    "capture_runs",
    "fleet_events",
]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalize(rows, json_cols=()):
    out = []
    for r in rows:
        vals = []
        for i, v in enumerate(r):
            if i in json_cols and isinstance(v, str):
                vals.append(json.dumps(json.loads(v), sort_keys=False))
            else:
                vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same(df, base_dir: str, sql: str, json_cols=()) -> None:
    cols, expected = duckdb_rows(base_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    a, b = normalize(got, json_cols), normalize(expected, json_cols)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
