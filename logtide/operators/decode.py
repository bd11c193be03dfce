"""Decoding jobs over a ``log`` DataFrame (one row per binlog event).

Table maps and row images are variable-length, so their bodies are decoded
in ``mapInArrow`` tasks; everything else (catalog lookups, JSON rendering,
version lookups) is DataFrame work. Row events arrive bound to their table
map: the framing task, which reads each file in order anyway, pairs every
row event with the latest earlier map of its table id (a table id is only
meaningful within one file). Decoding is therefore a narrow stage over the
framed log — no row body is shuffled to find its layout.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from struct import error as struct_error

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from logtide.functions import rowcodec
from logtide.functions.arrow import arrow_schema, batch as arrow_batch, parts
from logtide.functions.bytes import le_uint, text, u8
from logtide.functions.json_cells import json_array, positional_image, update_pair
from logtide.operators.schemas import catalog_by_table, with_description
from logtide.sources.framing import ROW_EVENTS, TABLE_MAP

ROW_EVENT_CODES = sorted(ROW_EVENTS)
TABLE_MAP_CODE = TABLE_MAP

MAPS_SCHEMA = (
    "binlog_filename string, start_position bigint, binlog_position bigint, binlog_timestamp bigint, "
    "table_id bigint, event_schema_name string, event_table_name string, column_types array<int>, "
    "column_meta array<int>, null_bits array<boolean>"
)
DML_SCHEMA = (
    "binlog_filename string, start_position bigint, binlog_position bigint, binlog_timestamp bigint, type_code int, "
    "table_id bigint, event_schema_name string, event_table_name string, event_type string, "
    "included_before array<boolean>, included_after array<boolean>, "
    "rows array<struct<before:array<string>,after:array<string>>>, column_types array<int>"
)
JSON_CELLS_SCHEMA = (
    "binlog_filename string, start_position bigint, row_ix int, image string, ordinal int, json_text string"
)


def event_type_of(code: Column) -> Column:
    return (
        F.when(code.isin(23, 30), "INSERT").when(code.isin(24, 31), "UPDATE").when(code.isin(25, 32), "DELETE")
    )


def _inner(log: DataFrame) -> list[str]:
    """The column that tells apart the events of a compressed transaction, once they are expanded."""
    return [c for c in log.columns if c == "inner_ix"]


def _with_inner(ddl: str, inner: list[str]) -> str:
    return ddl + "".join(f", {c} int" for c in inner)


def _where(name: str, pos: int) -> str:
    return f"{name} at {pos}"


# ---------------------------------------------------------------- table maps


def _decode_maps(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        d = batch.to_pydict()
        out: dict[str, list] = {k: [] for k in schema.names}
        carried = [k for k in schema.names if k in d]
        for i in range(batch.num_rows):
            try:
                tid, db, table, types, metas, nulls = rowcodec.parse_table_map(d["body"][i])
            except (IndexError, ValueError) as e:
                raise rowcodec.DecodeError(
                    f"bad table map in {_where(d['binlog_filename'][i], d['start_position'][i])}: {e}"
                ) from e
            for k in carried:
                out[k].append(d[k][i])
            out["table_id"].append(tid)
            out["event_schema_name"].append(db)
            out["event_table_name"].append(table)
            out["column_types"].append(types)
            out["column_meta"].append(metas)
            out["null_bits"].append(nulls)
        yield arrow_batch(out, schema)


def table_maps(log: DataFrame) -> DataFrame:
    """Every table-map event's table identity and column layout, with ``inner_ix`` if the log has it."""
    inner = _inner(log)
    src = log.filter(F.col("type_code") == TABLE_MAP_CODE).select(
        "binlog_filename", "start_position", "binlog_position", "binlog_timestamp", "body", *inner
    )
    ddl = _with_inner(MAPS_SCHEMA, inner)
    return src.mapInArrow(functools.partial(_decode_maps, schema=arrow_schema(ddl)), ddl)


# ---------------------------------------------------------------- binding


def _checked_map_body() -> Column:
    missing = F.raise_error(
        F.concat(
            F.lit("row event without a table map in "),
            F.col("binlog_filename"),
            F.lit(" at "),
            F.col("start_position").cast("string"),
        )
    )
    return F.when(F.col("map_body").isNull(), missing).otherwise(F.col("map_body"))


def bound_row_events(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Row events with the table map bound to them while their file was framed.

    Columns: ``binlog_filename, start_position, type_code, table_id,
    map_start_position, event_schema_name, event_table_name, map_body`` and
    the ``keep`` columns. Names are read from the map body in the JVM, so this
    is a narrow projection of the log (no shuffle). A row event with no
    earlier map fails the job, naming its file and position.
    """
    keep = keep or []
    rows = log.filter(F.col("type_code").isin(ROW_EVENT_CODES)).select(
        "binlog_filename",
        "start_position",
        "type_code",
        le_uint(F.col("body"), 0, 6).alias("table_id"),
        F.col("map_position").alias("map_start_position"),
        _checked_map_body().alias("map_body"),
        *keep,
    )
    db_len = u8(F.col("map_body"), 8)
    table_len = u8(F.col("map_body"), db_len + 10)
    return rows.select(
        "binlog_filename",
        "start_position",
        "type_code",
        "table_id",
        "map_start_position",
        text(F.col("map_body"), 9, db_len).alias("event_schema_name"),
        text(F.col("map_body"), db_len + 11, table_len).alias("event_table_name"),
        "map_body",
        *keep,
    )


class _Layouts:
    """Per-task cache of parsed table-map bodies (a table's map repeats every transaction)."""

    LIMIT = 4096

    def __init__(self) -> None:
        self._seen: dict[bytes, tuple] = {}

    def __call__(self, body: bytes, name: str, pos: int) -> tuple:
        got = self._seen.get(body)
        if got is None:
            try:
                got = rowcodec.parse_table_map(body)
            except (IndexError, ValueError) as e:
                raise rowcodec.DecodeError(f"bad table map bound in {_where(name, pos)}: {e}") from e
            if len(self._seen) >= self.LIMIT:
                self._seen.clear()
            self._seen[body] = got
        return got


def _attach_layouts(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    layouts = _Layouts()
    carried = [n for n in schema.names if n not in ("column_types", "column_meta", "null_bits")]
    for batch in batches:
        names = batch.column("binlog_filename").to_pylist()
        positions = batch.column("start_position").to_pylist()
        types, metas, nulls = [], [], []
        for body, name, pos in zip(batch.column("map_body").to_pylist(), names, positions):
            _, _, _, t, m, n = layouts(body, name, pos)
            types.append(t)
            metas.append(m)
            nulls.append(n)
        arrays = [batch.column(c) for c in carried] + [
            pa.array(types, type=schema.field("column_types").type),
            pa.array(metas, type=schema.field("column_meta").type),
            pa.array(nulls, type=schema.field("null_bits").type),
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def attach_table_map(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each row event with the layout of the latest earlier map with its table id in its file.

    A later map with the same id replaces an earlier binding, even for a
    different table. The binding itself was made while framing; this adds
    the parsed layout (``column_types``, ``column_meta``, ``null_bits``) in
    a narrow ``mapInArrow`` that passes the other columns through as Arrow
    arrays. ``keep`` lists extra log columns to carry.
    """
    bound = bound_row_events(log, keep)
    out = StructType(
        [f for f in bound.schema.fields if f.name != "map_body"]
        + [
            StructField("column_types", ArrayType(IntegerType())),
            StructField("column_meta", ArrayType(IntegerType())),
            StructField("null_bits", ArrayType(BooleanType())),
        ]
    )
    return bound.mapInArrow(functools.partial(_attach_layouts, schema=to_arrow_schema(out)), out)


def unsigned_flags(catalog: DataFrame) -> DataFrame:
    """Per table: ``array<boolean>`` by ordinal, true where the catalog type is unsigned."""
    per_table = catalog_by_table(catalog)
    return per_table.select(
        *[c for c in per_table.columns if c != "table_info"],
        F.transform("table_info", lambda c: F.lower(c["column_type"]).contains("unsigned")).alias("unsigned"),
    )


# ---------------------------------------------------------------- row images

_EVENT_TYPE = {23: "INSERT", 30: "INSERT", 24: "UPDATE", 31: "UPDATE", 25: "DELETE", 32: "DELETE"}


def _decode_rows(batches: Iterator[pa.RecordBatch], schema: pa.Schema, time_micros: bool) -> Iterator[pa.RecordBatch]:
    layouts = _Layouts()
    for batch in parts(batches):
        d = batch.to_pydict()
        out: dict[str, list] = {k: [] for k in schema.names}
        carried = [k for k in schema.names if k in d]
        for i in range(batch.num_rows):
            code = d["type_code"][i]
            name, pos = d["binlog_filename"][i], d["start_position"][i]
            _, _, _, types, metas, _ = layouts(d["map_body"][i], name, pos)
            try:
                inc_b, inc_a, rows = rowcodec.parse_rows(d["body"][i], code, types, metas, d["unsigned"][i], time_micros=time_micros)
            except (IndexError, ValueError, KeyError, struct_error) as e:
                raise rowcodec.DecodeError(f"cannot decode rows in {_where(name, pos)}: {e}") from e
            for k in carried:
                out[k].append(d[k][i])
            out["column_types"].append(types)
            out["event_type"].append(_EVENT_TYPE[code])
            out["included_before"].append(inc_b)
            out["included_after"].append(inc_a)
            out["rows"].append([{"before": b, "after": a} for b, a in rows])
        yield arrow_batch(out, schema)


def decode_row_events(bound: DataFrame, catalog: DataFrame | None = None, time_micros: bool = False) -> DataFrame:
    """Decode bound row events into images of JSON literal cells.

    ``bound`` is :func:`bound_row_events` output carrying ``body``,
    ``binlog_position`` and ``binlog_timestamp``. The catalog, when given,
    supplies signedness; it has one row per column of the database, so the
    planner broadcasts it from its measured size instead of shuffling the
    events (and falls back to a shuffle join if it ever outgrows the limit).
    A catalog with ``valid_from`` gives each event the description in force.
    """
    if catalog is not None:
        src = with_description(bound, unsigned_flags(catalog))
    else:
        src = bound.withColumn("unsigned", F.lit(None).cast("array<boolean>"))
    inner = _inner(bound)
    cols = src.select(
        "binlog_filename", "start_position", "binlog_position", "binlog_timestamp", "type_code", "table_id",
        "event_schema_name", "event_table_name", "map_body", "unsigned", "body", *inner,
    )
    ddl = _with_inner(DML_SCHEMA, inner)
    return cols.mapInArrow(functools.partial(_decode_rows, schema=arrow_schema(ddl), time_micros=time_micros), ddl)


def dml_events(log: DataFrame, catalog: DataFrame | None = None, time_micros: bool = False) -> DataFrame:
    """Row events of a whole framed log, decoded (one narrow stage over the log).

    TIME cells get six digits of a fraction with ``time_micros``, else only where it isn't zero.
    """
    bound = bound_row_events(log, keep=["binlog_position", "binlog_timestamp", "body", *_inner(log)])
    return decode_row_events(bound, catalog, time_micros)


def rows_as_json(dml: DataFrame) -> Column:
    """``event_rows`` text: images keyed ``COLUMN_1..n``; UPDATE rows as before/after pairs."""
    et = F.col("event_type")

    def element(r: Column) -> Column:
        return (
            F.when(et == "UPDATE", update_pair(positional_image(r["before"]), positional_image(r["after"])))
            .when(et == "INSERT", positional_image(r["after"]))
            .otherwise(positional_image(r["before"]))
        )

    return json_array(F.transform(F.col("rows"), element))


# ---------------------------------------------------------------- JSON cells


def _decode_json_cells(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    sql_null = object()
    for batch in parts(batches):
        d = batch.to_pydict()
        out: dict[str, list] = {k: [] for k in ("binlog_filename", "start_position", "row_ix", "image", "ordinal", "json_text")}
        for i in range(batch.num_rows):
            types = d["column_types"][i]
            if rowcodec.JSON_T not in types:
                continue
            _, _, rows = rowcodec.parse_rows(
                d["body"][i], d["type_code"][i], types, d["column_meta"][i], None, null_cell=sql_null
            )
            for ix, (before, after) in enumerate(rows, start=1):
                for image, cells in (("before", before), ("after", after)):
                    if cells is None:
                        continue
                    for k, (t, c) in enumerate(zip(types, cells), start=1):
                        if t == rowcodec.JSON_T and c is not None and c is not sql_null:
                            out["binlog_filename"].append(d["binlog_filename"][i])
                            out["start_position"].append(d["start_position"][i])
                            out["row_ix"].append(ix)
                            out["image"].append(image)
                            out["ordinal"].append(k)
                            out["json_text"].append(c)
        yield arrow_batch(out, schema)


def decode_json_column(bound: DataFrame) -> DataFrame:
    """One row per non-null JSON cell of the bound row events, as JSON text.

    Only events whose layout has a JSON column are decoded.
    """
    src = bound.filter(F.array_contains("column_types", rowcodec.JSON_T)).select(
        "binlog_filename", "start_position", "type_code", "column_types", "column_meta", "body"
    )
    return src.mapInArrow(
        functools.partial(_decode_json_cells, schema=arrow_schema(JSON_CELLS_SCHEMA)), JSON_CELLS_SCHEMA
    )
