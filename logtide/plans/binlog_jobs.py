"""Jobs over archived binlog files (``binlog_files``) and the column catalog.

Jobs that need the log once frame the files as they read them; the others
frame them into a staged Parquet log (see
:func:`logtide.plans.capture.stage_log`) and run their operators on that.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.arrow import arrow_schema
from logtide.functions.arrow import batch as arrow_batch
from logtide.functions.names import FILE_NAME_PATTERN, file_suffix, last_path_segment, log_base
from logtide.operators import decode, events, reports, schemas
from logtide.operators.payload import expand_transactions
from logtide.plans import capture
from logtide.plans.staged import standard_exclusions
from logtide.session import cut_lineage, new_work_dir
from logtide.sources.binlog import LOG_COLUMNS, read_binlog
from logtide.sources.framing import check_file
from logtide.sources.tables import read_table

DML_COLUMNS = [
    "binlog_filename", "start_position", "binlog_position", "table_id", "event_schema_name", "event_table_name",
    "event_type", "included_before", "included_after", "rows",
]


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return capture.log_of_tables(spark, base_dir)


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log for a single pass: framed while it is read, and written nowhere."""
    return read_binlog(read_table(spark, base_dir, "binlog_files"))


def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return schemas.read_catalog(read_table(spark, base_dir, "column_catalog"))


def read_binlog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _events(spark, base_dir).select(*LOG_COLUMNS)


def label_event_types_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.label_event_types(_events(spark, base_dir))


def classify_dml_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.classify_dml(_events(spark, base_dir))


def table_maps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode.table_maps(_events(spark, base_dir))


def attach_table_map_job(spark: SparkSession, base_dir: str) -> DataFrame:
    bound = decode.attach_table_map(_events(spark, base_dir))
    return bound.select(
        "binlog_filename", "start_position", "table_id", "map_start_position", "event_schema_name",
        "event_table_name", "column_types",
    )


def detect_schema_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return schemas.detect_schema_changes(decode.table_maps(_events(spark, base_dir)))


def attach_schema_version_job(spark: SparkSession, base_dir: str) -> DataFrame:
    log = _log(spark, base_dir)
    bound = decode.bound_row_events(log)  # names and positions only: no layout parsing
    versions = schemas.detect_schema_changes(decode.table_maps(log))
    found = schemas.attach_schema_version(bound, versions)
    return found.select("binlog_filename", "start_position", "event_schema_name", "event_table_name", "schema_version")


def schema_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    versions = schemas.detect_schema_changes(decode.table_maps(_events(spark, base_dir)))
    return schemas.schema_history(versions, _catalog(spark, base_dir))


def _dml(spark: SparkSession, base_dir: str, *codes: int) -> DataFrame:
    """Decoded row events; with ``codes``, those of other types are dropped before they are decoded."""
    log = _events(spark, base_dir)
    return decode.dml_events(log.filter(F.col("type_code").isin(*codes)) if codes else log, _catalog(spark, base_dir))


def insert_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dml(spark, base_dir, 23, 30).select(*DML_COLUMNS)


def update_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dml(spark, base_dir, 24, 31).select(*DML_COLUMNS)


def delete_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dml(spark, base_dir, 25, 32).select(*DML_COLUMNS)


def rows_as_json_job(spark: SparkSession, base_dir: str) -> DataFrame:
    dml = _dml(spark, base_dir)
    return dml.select("binlog_filename", "start_position", "event_type", decode.rows_as_json(dml).alias("event_rows"))


def decode_json_column_job(spark: SparkSession, base_dir: str) -> DataFrame:
    bound = decode.attach_table_map(_events(spark, base_dir), keep=["body"])
    return decode.decode_json_column(bound)


def statement_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.statement_events(_events(spark, base_dir))


def ddl_statements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.ddl_statements(_events(spark, base_dir))


def transaction_markers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.transaction_markers(_events(spark, base_dir))


def transaction_sizes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per GTID transaction sizes; row counts need no catalog, so only they are decoded and kept."""
    log = _log(spark, base_dir)
    dml = decode.dml_events(log)
    counts = cut_lineage(
        dml.select(
            "binlog_filename", "start_position", "event_schema_name", "event_table_name",
            F.size("rows").cast("int").alias("event_row_count"),
        )
    )
    return events.transaction_sizes(log, counts)


def log_file_info_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.log_file_info(_log(spark, base_dir))


def log_head_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.log_head(_log(spark, base_dir))


def gtid_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.gtid_coverage(_events(spark, base_dir)).select("log_base", "uuid", "first", "last")


def gtid_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.gtid_gaps(events.gtid_coverage(_events(spark, base_dir)))


# ---------------------------------------------------------------- capture


def change_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged envelope rows for every row event, stamped with a fixed ingest time."""
    changes, _ = capture.capture_changes(_log(spark, base_dir), _catalog(spark, base_dir))
    return changes.drop("inner_ix").withColumn("inserted_at", F.lit("2026-03-20 00:00:00").cast("timestamp_ntz"))


def stage_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage every server's changes into a fresh staged folder (a rerun adds nothing)."""
    staged = new_work_dir(spark, "staged")
    out = capture.stage_changes(_log(spark, base_dir), _catalog(spark, base_dir), staged)
    return out.select(*capture.CHANGE_COLUMNS)


def events_manifest_from_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which tables changed in each file, over what range and by how many rows, from the files.

    The changes are the captured row events after the standard exclusions,
    renumbered per server. Every decoded row event is a captured change (its
    bound map precedes it, so a schema version is always in force), and a
    row count does not depend on signedness, so only the narrow columns of
    the decoded events are materialized: no JSON rendering, version lookup
    or catalog read.
    """
    from logtide.operators.ordering import assign_sequence

    # Excluded tables go before their rows are decoded.
    bound = decode.bound_row_events(expand_transactions(_log(spark, base_dir)), keep=["binlog_position", "binlog_timestamp", "body", "inner_ix"])
    dml = decode.decode_row_events(standard_exclusions(bound))
    changes = cut_lineage(
        dml.select(
            "binlog_filename", "binlog_position", "inner_ix", "binlog_timestamp", "event_schema_name", "event_table_name",
            F.size("rows").cast("int").alias("event_row_count"),
        )
    )
    renumbered = assign_sequence(changes, out="id", order_cols=("binlog_position", "inner_ix"))
    return renumbered.groupBy(*reports.MANIFEST_KEYS).agg(
        F.min("id").alias("first_seq_id"),
        F.max("id").alias("last_seq_id"),
        F.min("binlog_position").alias("min_binlog_position"),
        F.max("binlog_position").alias("max_binlog_position"),
        F.min("binlog_timestamp").alias("min_binlog_timestamp"),
        F.max("binlog_timestamp").alias("max_binlog_timestamp"),
        F.sum(F.col("event_row_count").cast("bigint")).alias("total_event_row_count"),
    )


def typed_rows_job(
    spark: SparkSession, base_dir: str, schema: str = "shop", table: str = "orders", version: str | None = None
) -> DataFrame:
    """The changed rows of one version of a table, by default its newest, as typed columns."""
    from logtide.operators.typed import typed_rows

    log = _log(spark, base_dir)
    catalog = _catalog(spark, base_dir)
    versions = cut_lineage(schemas.detect_schema_changes(decode.table_maps(log)))
    return typed_rows(log, catalog, schema, table, versions, version)


def expand_transactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return expand_transactions(_log(spark, base_dir)).select(*LOG_COLUMNS, "inner_ix")


# ---------------------------------------------------------------- file checks

_CHECK_SCHEMA = (
    "path string, name string, status string, event_count bigint, last_good_position bigint, "
    "crc32 boolean, rotate_target string, ends_with_rotate boolean"
)


def _check_files(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for b in batches:
        out: dict[str, list] = {k: [] for k in schema.names}
        paths = b.column("path").to_pylist()
        contents = b.column("content")
        for i, path in enumerate(paths):
            name = path.rsplit("/", 1)[-1]
            buf = contents[i].as_buffer()
            chk = check_file(pa.BufferReader(buf), buf.size, name)
            for k, v in zip(schema.names, (path, name, chk.status, chk.event_count, chk.last_good_position, chk.crc32, chk.rotate_target, chk.ends_with_rotate)):
                out[k].append(v)
        yield arrow_batch(out, schema)


def validate_binlog_files(files: DataFrame) -> DataFrame:
    """Per file: magic, whole events, checksums and rotate chain; first failing check wins."""
    checked = files.select("path", "content").mapInArrow(
        functools.partial(_check_files, schema=arrow_schema(_CHECK_SCHEMA)), _CHECK_SCHEMA
    )
    named = checked.withColumn("_base", F.when(F.col("name").rlike(FILE_NAME_PATTERN), log_base("name"))).withColumn(
        "_seq", file_suffix("name")
    )
    w = Window.partitionBy("_base")
    top = F.max("_seq").over(w)
    target_ok = (log_base(F.col("rotate_target")) == F.col("_base")) & (file_suffix(F.col("rotate_target")) == F.col("_seq") + 1)
    broken = F.col("_base").isNotNull() & (
        (F.col("rotate_target").isNotNull() & ~F.coalesce(target_ok, F.lit(False)))
        | (~F.coalesce("ends_with_rotate", F.lit(False)) & (F.col("_seq") < top))
    )
    status = F.when(F.col("status") != "ok", F.col("status")).when(broken, "broken_chain").otherwise("ok")
    return named.select("path", "name", status.alias("status"), "event_count", "last_good_position")


def validate_binlog_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every archived file and write the quarantine list of failures."""
    out = new_work_dir(spark, "quarantine")
    result = validate_binlog_files(read_table(spark, base_dir, "binlog_files"))
    result.write.mode("overwrite").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.filter(F.col("status") != "ok").write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked


def write_schema_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the schema history (from the files and catalog) as CSV and return it as read back."""
    from logtide.plans import sinks

    versions = schemas.detect_schema_changes(decode.table_maps(_events(spark, base_dir)))
    history = schemas.schema_history(versions, _catalog(spark, base_dir))
    out = new_work_dir(spark, "export")
    sinks.write_schema_changes(sinks.schema_history_as_text(history), out)
    return sinks.read_schema_changes(spark, out)


def resume_capture_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capture each server's first file, stop, resume from the stored position; return both runs."""
    staged = new_work_dir(spark, "resume")
    out = capture.resume_capture(_log(spark, base_dir), _catalog(spark, base_dir), staged)
    return out.select(*capture.CHANGE_COLUMNS)
