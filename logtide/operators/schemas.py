"""Schema versions: detection from table maps, as-of attachment, catalog history.

A schema version is named ``<file>.<end position>`` of the table map that
first showed a layout. Detection compares each table's map with its previous
one in log order. To keep a busy table from landing in one task, it runs in
two phases: within each file (a file is bounded in size), keeping the first
map and every change; then per server and table over those few survivors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.names import file_suffix, log_base, order_key
from logtide.operators.ranges import range_lookup
from logtide.operators.rows import TABLE_INFO_TYPE, VERSION_KEYS

TABLE_KEYS = ["event_schema_name", "event_table_name"]
VERSION_COLUMNS = [
    "event_schema_name",
    "event_table_name",
    "schema_version",
    "binlog_timestamp",
    "column_types",
    "column_meta",
    "null_bits",
]
CATALOG_FIELDS = [
    "column_name",
    "column_type",
    "is_nullable",
    "column_key",
    "column_default",
    "column_extra",
    "ordinal_position",
]


def _inner(df: DataFrame) -> list[str]:
    """``inner_ix``, the place within a compressed transaction, where the rows have one."""
    return [c for c in df.columns if c == "inner_ix"]


def _layout():
    return F.struct("column_types", "column_meta", "null_bits")


def _keep_changes(df: DataFrame, partition: list, order: list) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    flagged = df.withColumn("_prev", F.lag(_layout()).over(w))
    return flagged.filter(F.col("_prev").isNull() | ~_layout().eqNullSafe(F.col("_prev"))).drop("_prev")


def detect_schema_changes(maps: DataFrame) -> DataFrame:
    """A version for each table's first map and each map whose layout differs from the previous.

    ``maps`` is the output of table-map decoding. Each server's log (file
    base) is one run. A new table id or a rename that keeps the layout gives
    no version; A→B→A gives three. A map out of a compressed transaction
    (``inner_ix`` above 0) adds its place in it to the version's name, and the
    versions keep ``inner_ix``.
    """
    inner = _inner(maps)
    m = maps.withColumn("_base", log_base("binlog_filename")).withColumn("_seq", file_suffix("binlog_filename"))
    in_file = _keep_changes(m, ["binlog_filename", *TABLE_KEYS], ["start_position", *inner])
    across = _keep_changes(in_file, ["_base", *TABLE_KEYS], ["_seq", "start_position", *inner])
    place = [F.col("binlog_filename"), F.col("binlog_position").cast("string")]
    place += [F.when(F.col(c) > 0, F.col(c).cast("string")) for c in inner]
    return across.select(
        "event_schema_name",
        "event_table_name",
        F.concat_ws(".", *place).alias("schema_version"),
        "binlog_timestamp",
        "column_types",
        "column_meta",
        "null_bits",
        *inner,
    )


def _version_file(version) -> tuple:
    file = F.regexp_extract(version, r"^(.*)\.([0-9]+)$", 1)
    pos = F.regexp_extract(version, r"^(.*)\.([0-9]+)$", 2).try_cast("bigint")
    return file, pos


def version_place(versions: DataFrame) -> tuple:
    """The file and position that a version's name gives; ``inner_ix``, if any, tells whether a third part follows."""
    name = F.col("schema_version")
    for c in _inner(versions):
        name = F.when(F.col(c) > 0, F.regexp_replace(name, r"\.[0-9]+$", "")).otherwise(name)
    return _version_file(name)


def attach_schema_version(row_events: DataFrame, versions: DataFrame, how: str = "inner") -> DataFrame:
    """As-of join: each row event takes its table's version in force at its start.

    The version in force is the latest of the same server and table whose map
    ends at or before the event's start. Versions become validity ranges
    (``lead``), and events find theirs with a bucketed range join on file
    suffix, so an event meets one or two candidate ranges, never a whole table.
    With ``how="left"`` events before their table's first version keep a
    null ``schema_version``. Events out of a compressed transaction also see
    the versions that it brought: a table's layout cannot change within one.
    """
    vfile, vpos = version_place(versions)
    v = versions.select(
        *TABLE_KEYS,
        "schema_version",
        log_base(vfile).alias("_base"),
        order_key(file_suffix(vfile), vpos).alias("_lo"),
    )
    w = Window.partitionBy("_base", *TABLE_KEYS).orderBy("_lo")
    ranges = v.withColumn("_hi", F.lead("_lo").over(w))
    at = F.col("start_position")
    for c in _inner(row_events):
        at = F.when(F.col(c) > 0, F.col("binlog_position")).otherwise(at)
    points = row_events.withColumn("_base", log_base("binlog_filename")).withColumn("_at", order_key(file_suffix("binlog_filename"), at))
    found = range_lookup(points, ranges, ["_base", *TABLE_KEYS], "_at", "_lo", "_hi", bucket_bits=32)
    if how == "inner":
        return found.drop("_base", "_at", "_lo", "_hi")
    event = ["binlog_filename", "start_position", *_inner(row_events)]
    return row_events.join(found.select(*event, "schema_version"), event, "left")


def read_catalog(column_catalog: DataFrame) -> DataFrame:
    """The catalog with event-style table keys, and with ``valid_from`` if it is a history."""
    return column_catalog.select(
        F.col("table_schema").alias("event_schema_name"),
        F.col("table_name").alias("event_table_name"),
        *CATALOG_FIELDS[:-1],
        F.col("ordinal_position").cast("int").alias("ordinal_position"),
        *[c for c in column_catalog.columns if c == "valid_from"],
    )


def catalog_by_table(catalog: DataFrame) -> DataFrame:
    """One row per table: its catalog entries as structs sorted by ordinal.

    A history gives one row for each of a table's descriptions, in force from
    ``valid_from`` until before ``valid_to`` (null for the newest).
    """
    entry = F.struct(*[F.col(c) for c in CATALOG_FIELDS])
    since = [c for c in catalog.columns if c == "valid_from"]
    tables = catalog.groupBy(*TABLE_KEYS, *since).agg(
        F.array_sort(
            F.collect_list(entry),
            lambda a, b: (a["ordinal_position"] - b["ordinal_position"]).cast("int"),
        ).alias("table_info")
    )
    if not since:
        return tables
    return tables.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*TABLE_KEYS).orderBy("valid_from")))


def with_description(rows: DataFrame, tables: DataFrame) -> DataFrame:
    """``rows`` with their table's row of ``tables``, the one in force at ``binlog_timestamp`` if those are dated.

    ``tables`` comes from :func:`catalog_by_table`. Rows without one get nulls.
    """
    if "valid_from" not in tables.columns:
        return rows.join(tables, TABLE_KEYS, "left")
    dated = tables.withColumnsRenamed({k: f"_{k}" for k in TABLE_KEYS})
    same = [rows[k] == dated[f"_{k}"] for k in TABLE_KEYS]
    in_force = (rows["binlog_timestamp"] >= dated["valid_from"]) & (dated["valid_to"].isNull() | (rows["binlog_timestamp"] < dated["valid_to"]))
    return rows.join(dated, [*same, in_force], "left").drop("valid_from", "valid_to", *(f"_{k}" for k in TABLE_KEYS))


def schema_history(versions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the catalog to each version, a history as of the version's time; tables without one keep a null."""
    return with_description(versions, catalog_by_table(catalog)).select(*VERSION_COLUMNS, *_inner(versions), "table_info")


def catalog_drift(schema_changes: DataFrame) -> DataFrame:
    """Versions whose logged layout is narrower or wider than their catalog description."""
    with_info = schema_changes.filter(F.col("table_info").isNotNull())
    per_version = with_info.groupBy(*VERSION_KEYS).agg(
        F.min(F.struct("column_types", "table_info")).alias("_v")
    )
    layout = F.size(F.from_json(F.col("_v.column_types"), "array<int>"))
    catalog = F.size(F.from_json(F.col("_v.table_info"), TABLE_INFO_TYPE))
    return per_version.select(
        *VERSION_KEYS,
        layout.cast("int").alias("layout_columns"),
        catalog.cast("int").alias("catalog_columns"),
    ).withColumn(
        "drift",
        F.when(F.col("layout_columns") < F.col("catalog_columns"), "narrower")
        .when(F.col("layout_columns") > F.col("catalog_columns"), "wider")
        .otherwise("same"),
    )


def schema_version_ranges(schema_changes: DataFrame) -> DataFrame:
    """Each staged version with the version of the same table that replaced it on its server."""
    versions = schema_changes.select(*VERSION_KEYS).dropDuplicates()
    vfile, vpos = _version_file(F.col("schema_version"))
    keyed = versions.withColumn("_base", log_base(vfile)).withColumn("_seq", file_suffix(vfile)).withColumn("_pos", vpos)
    w = Window.partitionBy("_base", *TABLE_KEYS).orderBy("_seq", "_pos", "schema_version")
    return keyed.select(*VERSION_KEYS, F.lead("schema_version").over(w).alias("next_schema_version"))
