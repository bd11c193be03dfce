"""Staged changes against a table's past: its names, the rows it held and is left with, and the way back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.json_cells import cell_json, image_cells, json_array, let, parse_json, rename_image, update_pair
from logtide.functions.names import file_suffix, log_base
from logtide.operators.ordering import assign_sequence
from logtide.operators.rows import renamed_event_rows
from logtide.operators.schemas import TABLE_KEYS, catalog_by_table, with_description
from logtide.session import cut_lineage


def name_rows_as_logged(events: DataFrame, catalog_history: DataFrame) -> DataFrame:
    """Events with their rows keyed by the column names that were valid when each was logged.

    ``catalog_history`` describes tables from ``valid_from`` on. Events older
    than their table's first description keep their positional rows.
    ``event_rows`` becomes the last column.
    """
    tables = catalog_by_table(catalog_history.dropDuplicates())
    column = lambda c: F.struct(c["ordinal_position"].alias("ordinal"), c["column_name"].alias("name"))
    tables = tables.withColumn("_columns", F.transform("table_info", column)).drop("table_info")
    named = renamed_event_rows(F.col("event_rows"), F.col("event_type"), F.col("_columns"))
    others = [c for c in events.columns if c != "event_rows"]
    return with_description(events, tables).select(*others, F.coalesce(named, F.col("event_rows")).alias("event_rows"))


def _row_steps(row: Column, event_type: Column) -> Column:
    """What a changed row does, in order: images taken out (``stored`` 0) and images put in (1)."""
    step = lambda stored, image: F.struct(F.lit(stored).alias("stored"), image.alias("image"))
    pair = parse_json(F.when(event_type == "UPDATE", row), "struct<before:string,after:string>")
    return (
        F.when(event_type == "UPDATE", F.array(step(0, pair["before"]), step(1, pair["after"])))
        .when(event_type == "INSERT", F.array(step(1, row)))
        .when(event_type == "DELETE", F.array(step(0, row)))
    )


def _key_text(image: Column, ordinals: Column) -> Column:
    """The JSON array of an image's cells at ``ordinals``."""
    raw, typed = image_cells(image)
    cell = lambda cells: lambda n: cell_json(cells["raw"], cells["typed"], F.concat(F.lit("COLUMN_"), n.cast("string")))
    return let(F.struct(raw.alias("raw"), typed.alias("typed")), lambda cells: json_array(F.transform(ordinals, cell(cells))))


_ROW_KEYS = ["log_base", *TABLE_KEYS, "primary_key"]
_STEP_ORDER = ["seq", "binlog_position", "id", "ix", "stored"]


def _keyed_tables(catalog: DataFrame) -> DataFrame:
    """Tables with a primary key: its ordinals, and the names and ordinals of all columns."""
    key = F.filter("table_info", lambda c: c["column_key"] == "PRI")
    return catalog_by_table(catalog.dropDuplicates()).select(
        *TABLE_KEYS,
        F.transform(key, lambda c: c["ordinal_position"]).alias("_key"),
        F.transform("table_info", lambda c: c["column_name"]).alias("_names"),
        F.transform("table_info", lambda c: c["ordinal_position"]).alias("_ordinals"),
    ).where(F.size("_key") > 0)


def _replay_steps(events: DataFrame, tables: DataFrame, *columns: str) -> DataFrame:
    """What happens to each primary key, sortable by ``_STEP_ORDER``: its ``image`` is ``stored`` (1) or taken out (0)."""
    rows = events.join(tables.select(*TABLE_KEYS, "_key"), TABLE_KEYS).select(
        "id", "binlog_filename", "binlog_position", "event_type", *TABLE_KEYS, "_key", *columns,
        F.posexplode(parse_json(F.col("event_rows"), "array<string>")).alias("_ix", "_row"),
    )
    steps = rows.withColumn("_step", F.explode(_row_steps(F.col("_row"), F.col("event_type"))))
    return steps.select(
        log_base("binlog_filename").alias("log_base"), *TABLE_KEYS, _key_text(F.col("_step.image"), F.col("_key")).alias("primary_key"),
        file_suffix("binlog_filename").alias("seq"), "binlog_position", "id", (F.col("_ix") + 1).alias("ix"), "_step.stored",
        "event_type", *columns, F.when(F.col("_step.stored") == 1, F.col("_step.image")).alias("image"),
    )


def _named_image(image: str) -> Column:
    return rename_image(F.col(image), F.col("_names"), F.col("_ordinals")).alias("row_data")


def rebuild_tables(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rows that each server's tables hold once all changes are applied in log order.

    Whether a primary key has a row is settled by the last step on that key
    alone, so replaying is one aggregation, partly done before the shuffle, and
    a busy table spreads over its keys. Tables without a primary key in
    ``catalog`` are left out. ``last_id`` and ``last_row_ix`` name the change that
    stored a row.
    """
    tables = _keyed_tables(catalog)
    last = _replay_steps(events, tables).groupBy(*_ROW_KEYS).agg(F.max(F.struct(*_STEP_ORDER, "image")).alias("last"))
    return last.where("last.stored = 1").join(tables, TABLE_KEYS).select(
        *_ROW_KEYS, _named_image("last.image"), F.col("last.id").alias("last_id"), F.col("last.ix").cast("int").alias("last_row_ix")
    )


def row_history(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every version of each table row, and from when to when it was the one in its table.

    A version lasts until the next step on its primary key, which
    :func:`rebuild_tables` explains. ``ended_by`` is the kind of change that made
    that step; it is null, as is ``valid_to``, for versions that still stand.
    ``version_no`` counts a key's versions, also past deletions. A row that changes
    all the time has most of the log's steps, so steps are followed in each file
    first, and then from file to file on one row for each key and file.
    """
    tables = _keyed_tables(catalog)
    steps = cut_lineage(_replay_steps(events, tables, "binlog_timestamp_fmt"))
    change = F.struct(F.col("binlog_timestamp_fmt").alias("at"), F.col("event_type").alias("by"))
    in_file = Window.partitionBy(*_ROW_KEYS, "seq").orderBy(*_STEP_ORDER[1:])
    by_file = steps.groupBy(*_ROW_KEYS, "seq").agg(F.min_by(change, F.struct(*_STEP_ORDER[1:])).alias("first"), F.sum("stored").alias("n"))
    files = Window.partitionBy(*_ROW_KEYS).orderBy("seq")
    earlier = F.coalesce(F.sum("n").over(files.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_file = by_file.select(*_ROW_KEYS, "seq", F.lead("first").over(files).alias("next_file"), earlier.alias("earlier"))
    followed = steps.withColumns({"next": F.lead(change).over(in_file), "n": F.sum("stored").over(in_file)}).where("stored = 1")
    end = F.coalesce("next", "next_file")
    return followed.join(by_file, [*_ROW_KEYS, "seq"]).join(tables, TABLE_KEYS).select(
        *_ROW_KEYS, (F.col("earlier") + F.col("n")).alias("version_no"), _named_image("image"),
        F.col("binlog_timestamp_fmt").alias("valid_from"), end["at"].alias("valid_to"), end["by"].alias("ended_by"),
        "id", F.col("ix").cast("int").alias("event_row_ix"),
    )


def undo_changes(events: DataFrame) -> DataFrame:
    """The changes that undo ``events``, to be applied by ``undo_seq``, which counts each server's events from the last one back.

    An INSERT becomes a DELETE of the same images and the other way round; an
    UPDATE swaps its images. An event's rows are undone from the last to the first.
    """
    kind = F.col("event_type")
    swapped = F.when(kind == "INSERT", "DELETE").when(kind == "DELETE", "INSERT").otherwise(kind)
    back = lambda row: let(parse_json(row, "struct<before:string,after:string>"), lambda p: update_pair(p["after"], p["before"]))
    elements = F.reverse(parse_json(F.col("event_rows"), "array<string>"))
    undone = json_array(F.transform(elements, lambda row: F.when(kind == "UPDATE", back(row)).otherwise(row)))
    numbered = assign_sequence(events, "_seq").withColumn("log_base", log_base("binlog_filename"))
    sizes = events.groupBy(log_base("binlog_filename").alias("log_base")).agg(F.count("*").alias("_n"))
    others = [c for c in events.columns if c not in ("id", "event_type", "event_rows")]
    return numbered.join(sizes, "log_base").select(
        "id", "log_base", (F.col("_n") - F.col("_seq") + 1).alias("undo_seq"), *others, swapped.alias("event_type"),
        F.when(F.size(elements) > 0, undone).otherwise(F.col("event_rows")).alias("event_rows"),
    )
