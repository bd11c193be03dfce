"""The changed rows of one version of a table as typed Spark columns.

The version's layout says which columns there are and of which type; the
catalog, which may describe a later layout, adds names, labels, signedness and
whether bytes are text. Both are schema metadata of a single table, so they are
read on the driver to build the projection; the rows themselves stay
distributed. Decoding fills one Arrow column for each column of the table,
without JSON in between. ``try_cast`` makes the values typed, so that zero dates
and others that Spark cannot hold become null instead of failing the job.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions import rowcodec as rc
from logtide.functions.names import file_suffix
from logtide.operators.decode import bound_row_events, event_type_of
from logtide.operators.schemas import TABLE_KEYS, attach_schema_version, version_place

_LOGGED = {
    rc.TINY: "tinyint", rc.SHORT: "smallint", rc.INT24: "mediumint", rc.LONG: "int", rc.LONGLONG: "bigint",
    rc.FLOAT: "float", rc.DOUBLE: "double", rc.DATE: "date", rc.YEAR: "year", rc.DATETIME: "datetime",
    rc.DATETIME2: "datetime", rc.TIMESTAMP: "timestamp", rc.TIMESTAMP2: "timestamp", rc.TIME: "time", rc.TIME2: "time",
    rc.JSON_T: "json", rc.GEOMETRY: "geometry",
}
_BLOBS = {rc.TINY_BLOB, rc.MEDIUM_BLOB, rc.LONG_BLOB, rc.BLOB}


def spark_type(mysql_type: str) -> str:
    """Spark SQL type for a MySQL column type text."""
    t = mysql_type.lower().strip()
    unsigned = "unsigned" in t
    base = re.sub(r"\(.*", "", t).split()[0]
    if base == "tinyint":
        return "smallint" if unsigned else "tinyint"
    if base == "smallint":
        return "int" if unsigned else "smallint"
    if base in ("mediumint", "int", "integer"):
        return "bigint" if unsigned else "int"
    if base == "bigint":
        return "decimal(20,0)" if unsigned else "bigint"
    if base in ("decimal", "numeric"):
        m = re.search(r"\((\d+)\s*,\s*(\d+)\)", t)
        p, s = (int(m.group(1)), int(m.group(2))) if m else (10, 0)
        return f"decimal({p},{s})" if p <= 38 else "string"
    if base == "float":
        return "float"
    if base in ("double", "real"):
        return "double"
    if base == "date":
        return "date"
    if base in ("datetime", "timestamp"):
        return "timestamp_ntz"
    if base == "year":
        return "smallint"
    if base == "bit":
        m = re.search(r"\((\d+)\)", t)
        return "boolean" if (m is None or m.group(1) == "1") else "bigint"
    if "blob" in base or base in ("binary", "varbinary", "geometry"):
        return "binary"
    return {"json": "variant", "time": "interval day to second"}.get(base, "string")


def labels_of(mysql_type: str) -> list[str] | None:
    """The labels of an ENUM or SET type."""
    if not mysql_type.lower().startswith(("enum(", "set(")):
        return None
    return [m.replace("''", "'") for m in re.findall(r"'((?:[^']|'')*)'", mysql_type[mysql_type.index("(") :])]


def _interval(text: Column) -> Column:
    """``[-]hh:mm:ss[.ffffff]`` as a day-time interval; hours can exceed a day."""
    part = lambda k: F.abs(F.split_part(text, F.lit(":"), F.lit(k)).cast("decimal(18,6)"))
    sign = F.when(text.startswith("-"), -1).otherwise(1)
    return F.make_dt_interval(F.lit(0), (part(1) * sign).cast("int"), (part(2) * sign).cast("int"), (part(3) * sign).cast("decimal(18,6)"))


def typed_column(cell: Column, mysql_type: str) -> Column:
    """A cell's bytes (``rowcodec.plain_cell``) as the Spark type of its MySQL type."""
    kind = spark_type(mysql_type)
    if kind == "binary":
        return cell
    value = F.make_valid_utf8(cell.cast("string"))
    labels = labels_of(mysql_type)
    if labels is not None:
        named = F.array(*[F.lit(x) for x in labels])
        n = value.try_cast("decimal(20,0)").try_cast("bigint")
        if mysql_type.lower().startswith("enum("):
            return F.when(n > 0, F.try_element_at(named, n.cast("int")))
        return F.when(n.isNotNull(), F.filter(named, lambda _, k: F.call_function("getbit", n, k) == 1))
    if kind == "variant":
        return F.try_parse_json(value)
    if kind.startswith("interval"):
        return _interval(value)
    return value.try_cast(kind) if kind != "string" else value


def logged_type(code: int, meta: int, catalog_type: str | None) -> str:
    """MySQL type text of a logged column; the catalog's type adds enum labels and signedness."""
    known = (catalog_type or "").lower()
    if code == rc.STRING:
        code = {0xF7: rc.ENUM, 0xF8: rc.SET}.get(meta >> 8, code)
    if code == rc.NEWDECIMAL:
        return f"decimal({meta & 0xFF},{meta >> 8})"
    if code == rc.BIT:
        return f"bit({(meta >> 8) * 8 + (meta & 0xFF)})"
    if code in (rc.ENUM, rc.SET):
        labelled = known.startswith("enum(" if code == rc.ENUM else "set(")
        return catalog_type if labelled else "smallint unsigned" if code == rc.ENUM else "bigint unsigned"
    if code in _BLOBS:
        return "text" if "text" in known else "blob"
    if code in (rc.VARCHAR, rc.VAR_STRING, rc.STRING):
        return "binary" if known.startswith(("binary", "varbinary")) else "text"
    return _LOGGED[code] + (" unsigned" if "unsigned" in known else "")


def _row_columns(rows: DataFrame, types: list[int], metas: list[int], unsigned: list[bool]) -> DataFrame:
    """One row for each changed row image, with a binary column ``c1``, ``c2``... for each column of the layout."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places: list[tuple] = []
            images: list[list] = []
            for file, start, inner, code, body in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                try:
                    _, _, found = rc.parse_rows(body, code, types, metas, unsigned, null_cell=None, read_cell=rc.plain_cell)
                except (IndexError, ValueError) as e:
                    raise rc.DecodeError(f"cannot decode rows in {file} at {start}: {e}") from e
                for k, (before, after) in enumerate(found, start=1):
                    places.append((file, start, inner, k, code))
                    images.append(before if after is None else after)
            head = zip(*places, strict=True) if places else [()] * 5
            kinds = (pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
            cells = zip(*images, strict=True) if images else [()] * len(types)
            yield pa.record_batch([*map(pa.array, head, kinds), *(pa.array(x, pa.binary()) for x in cells)], names)

    names = ["binlog_filename", "start_position", "inner_ix", "row_ix", "type_code", *(f"c{k}" for k in range(1, len(types) + 1))]
    cells = "".join(f", {x} binary" for x in names[5:])
    return rows.select("binlog_filename", "start_position", "inner_ix", "type_code", "body").mapInArrow(
        split, f"binlog_filename string, start_position bigint, inner_ix int, row_ix int, type_code int{cells}"
    )


def typed_rows(log: DataFrame, catalog: DataFrame, schema: str, table: str, versions: DataFrame, version: str | None = None) -> DataFrame:
    """Rows of one version of a table as typed columns, one per changed row image.

    ``log`` is a framed log. ``versions`` are its schema versions, and
    ``version`` is the ``schema_version`` of one of them, by default the table's
    newest. Columns that the catalog does not have are named
    ``COLUMN_<position>``. INSERT and UPDATE give their after-image, DELETE its
    before-image. Only events of the wanted version are decoded.

    TIME becomes an interval, SET an array of labels, JSON a variant, and BLOB
    and BINARY stay bytes; without a catalog, SET and ENUM are numbers.
    """
    of_table = (F.col("event_schema_name") == schema) & (F.col("event_table_name") == table)
    described = {c.ordinal_position: c for c in catalog.filter(of_table).select("ordinal_position", "column_name", "column_type").collect()}
    versions = versions.filter(of_table)
    file, position = version_place(versions)
    wanted = versions if version is None else versions.filter(F.col("schema_version") == version)
    layout = wanted.orderBy(F.desc("binlog_timestamp"), file_suffix(file).desc(), position.desc()).first()
    if layout is None and version is not None:
        raise ValueError(f"{schema}.{table} has no version {version}")
    if layout is None:  # the log does not have the table
        columns = [(c.column_name, c.column_type) for _, c in sorted(described.items())]
        types, metas = [rc.VARCHAR] * len(columns), [0] * len(columns)
    else:
        types, metas, columns = layout.column_types, layout.column_meta, []
        for k, (code, meta) in enumerate(zip(types, metas, strict=True), 1):
            c = described.get(k)
            columns.append((c.column_name if c else f"COLUMN_{k}", logged_type(code, meta, c.column_type if c else None)))
    log = log if "inner_ix" in log.columns else log.withColumn("inner_ix", F.lit(0))
    events = bound_row_events(log, keep=["binlog_position", "binlog_timestamp", "body", "inner_ix"]).filter(of_table)
    events = attach_schema_version(events, versions).filter(F.col("schema_version") == (layout.schema_version if layout else ""))
    rows = _row_columns(events, types, metas, ["unsigned" in mysql_type for _, mysql_type in columns])
    typed = [typed_column(F.col(f"c{k}"), mysql_type).alias(name) for k, (name, mysql_type) in enumerate(columns, 1)]
    return rows.select("binlog_filename", "start_position", "row_ix", event_type_of(F.col("type_code")).alias("event_type"), *typed)
