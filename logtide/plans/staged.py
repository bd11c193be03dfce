"""Jobs over the staged change tables (``binlog_events``, ``schema_changes``).

Each job takes ``(spark, base_dir)`` where ``base_dir`` holds the tables as
``<name>.parquet``. The SQL constants state the same results in plain SQL
over views named like the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import filters, history, ordering, reports, rows, schemas
from logtide.plans import sinks
from logtide.session import cut_lineage, new_work_dir
from logtide.sources.tables import (
    STAGED_EVENT_COLUMNS,
    dedupe_staged_events,
    distinct_schema_changes,
    read_table,
    schema_history_table,
    staged_envelopes,
    staged_events,
)

# Exclusions used by the export reports: system databases and scheduler lock tables.
STANDARD_EXCLUDED_DATABASES = "mysql,tmp"
STANDARD_EXCLUDED_TABLES = "*.QRTZ_LOCKS,shop.audit"

STAGED_SQL = """
staged AS (
  SELECT * FROM binlog_events
  QUALIFY row_number() OVER (PARTITION BY binlog_filename, id ORDER BY inserted_at) = 1
)"""


def dedupe_staged_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicate the staged table, write it, and return the written table."""
    out = new_work_dir(spark, "staged-dedupe")
    deduped = dedupe_staged_events(read_table(spark, base_dir, "binlog_events"))
    deduped.write.mode("overwrite").parquet(f"{out}/binlog_events")
    return spark.read.parquet(f"{out}/binlog_events").select(*STAGED_EVENT_COLUMNS)


DEDUPE_STAGED_EVENTS_SQL = f"WITH {STAGED_SQL} SELECT * FROM staged"


def exclude_databases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.exclude_databases(read_table(spark, base_dir, "binlog_events"), " mysql, tmp ,sys")


EXCLUDE_DATABASES_SQL = "SELECT * FROM binlog_events WHERE event_schema_name NOT IN ('mysql', 'tmp', 'sys')"


def exclude_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.exclude_tables(
        read_table(spark, base_dir, "binlog_events"), "*.QRTZ_LOCKS, shop.audit ,crm.*,app.user.prefs"
    )


EXCLUDE_TABLES_SQL = """
SELECT * FROM binlog_events
WHERE event_schema_name || '.' || event_table_name NOT IN ('*.QRTZ_LOCKS', 'shop.audit', 'crm.*', 'app.user.prefs')
  AND '*.' || event_table_name NOT IN ('*.QRTZ_LOCKS', 'shop.audit', 'crm.*', 'app.user.prefs')
"""


def standard_exclusions(changes: DataFrame) -> DataFrame:
    return filters.exclude_tables(
        filters.exclude_databases(changes, STANDARD_EXCLUDED_DATABASES), STANDARD_EXCLUDED_TABLES
    )


def assign_sequence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = standard_exclusions(staged_envelopes(spark, base_dir))
    seq = ordering.assign_sequence(kept.select("id", "binlog_filename", "binlog_position"))
    return seq.select("id", "binlog_filename", "binlog_position", "seq")


ASSIGN_SEQUENCE_SQL = f"""
WITH {STAGED_SQL},
kept AS (
  SELECT * FROM staged
  WHERE event_schema_name NOT IN ('mysql', 'tmp')
    AND event_table_name <> 'QRTZ_LOCKS'
    AND event_schema_name || '.' || event_table_name <> 'shop.audit'
)
SELECT id, binlog_filename, binlog_position,
  row_number() OVER (
    PARTITION BY regexp_extract(binlog_filename, '^(.+)\\.([0-9]+)$', 1)
    ORDER BY CAST(regexp_extract(binlog_filename, '^(.+)\\.([0-9]+)$', 2) AS BIGINT), binlog_position, id
  ) AS seq
FROM kept
"""


def events_manifest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.events_manifest(staged_envelopes(spark, base_dir))


EVENTS_MANIFEST_SQL = f"""
WITH {STAGED_SQL}
SELECT binlog_filename, event_schema_name, event_table_name,
  min(id) AS first_seq_id, max(id) AS last_seq_id,
  min(binlog_position) AS min_binlog_position, max(binlog_position) AS max_binlog_position,
  min(binlog_timestamp) AS min_binlog_timestamp, max(binlog_timestamp) AS max_binlog_timestamp,
  min(binlog_timestamp_fmt) AS min_binlog_timestamp_fmt, max(binlog_timestamp_fmt) AS max_binlog_timestamp_fmt,
  min(inserted_at) AS min_inserted_at, max(inserted_at) AS max_inserted_at,
  min(event_row_count) AS min_event_row_count, max(event_row_count) AS max_event_row_count,
  CAST(sum(event_row_count) AS BIGINT) AS total_event_row_count
FROM staged GROUP BY binlog_filename, event_schema_name, event_table_name
"""


def lag_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.lag_stats(staged_envelopes(spark, base_dir))


_LAG_VALUES_SQL = """
  min(binlog_timestamp_fmt) AS min_binlog_timestamp,
  max(binlog_timestamp_fmt) AS max_binlog_timestamp,
  date_diff('microsecond', min(binlog_timestamp_fmt), max(binlog_timestamp_fmt)) AS total_binlog_lag,
  date_diff('microsecond', min(inserted_at), max(inserted_at)) AS total_insert_lag,
  date_diff('microsecond', max(binlog_timestamp_fmt), max(inserted_at)) AS final_lag,
  date_diff('microsecond', min(binlog_timestamp_fmt), min(inserted_at)) AS initial_lag,
  count(DISTINCT binlog_filename) AS binlog_file_count"""

LAG_STATS_SQL = f"""
WITH {STAGED_SQL}
SELECT {_LAG_VALUES_SQL},
  count(DISTINCT event_schema_name || '.' || event_table_name) AS table_count,
  CAST(coalesce(sum(event_row_count), 0) AS BIGINT) AS total_row_count
FROM staged
"""


def lag_by_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.lag_by_table(staged_envelopes(spark, base_dir))


LAG_BY_TABLE_SQL = f"""
WITH {STAGED_SQL}
SELECT event_schema_name, event_table_name, {_LAG_VALUES_SQL},
  CAST(coalesce(sum(event_row_count), 0) AS BIGINT) AS total_row_count
FROM staged GROUP BY event_schema_name, event_table_name
"""


def lag_by_server_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag statistics of each server in an archive of several."""
    return reports.lag_by_server(staged_envelopes(spark, base_dir, "fleet_events"))


LAG_BY_SERVER_SQL = f"""
WITH staged AS (
  SELECT * FROM fleet_events
  QUALIFY row_number() OVER (PARTITION BY binlog_filename, id ORDER BY inserted_at) = 1
)
SELECT regexp_extract(binlog_filename, '^(.+)\\.([0-9]+)$', 1) AS log_base, {_LAG_VALUES_SQL},
  count(DISTINCT event_schema_name || '.' || event_table_name) AS table_count,
  CAST(coalesce(sum(event_row_count), 0) AS BIGINT) AS total_row_count
FROM staged GROUP BY 1
"""


def column_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which columns each update changed, from which value to which."""
    catalog = schemas.read_catalog(read_table(spark, base_dir, "column_catalog"))
    return rows.column_changes(staged_events(spark, base_dir), catalog)


def table_activity_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.table_activity_daily(staged_envelopes(spark, base_dir))


TABLE_ACTIVITY_DAILY_SQL = f"""
WITH {STAGED_SQL}
SELECT CAST(binlog_timestamp_fmt AS DATE) AS day, event_schema_name, event_table_name, event_type,
  count(*) AS events, CAST(sum(event_row_count) AS BIGINT) AS changed_rows
FROM staged GROUP BY 1, 2, 3, 4
"""


def order_for_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ordering.order_for_export(reports.events_manifest(staged_envelopes(spark, base_dir)))


ORDER_FOR_EXPORT_SQL = f"""
WITH {STAGED_SQL},
m AS (
  SELECT binlog_filename, event_schema_name, event_table_name, min(binlog_timestamp) AS min_binlog_timestamp
  FROM staged GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (
  ORDER BY min_binlog_timestamp, binlog_filename, event_schema_name, event_table_name
) AS export_rank
FROM m
"""


def read_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return schemas.read_catalog(read_table(spark, base_dir, "column_catalog"))


READ_CATALOG_SQL = """
SELECT table_schema AS event_schema_name, table_name AS event_table_name, column_name, column_type,
  is_nullable, column_key, column_default, column_extra, ordinal_position
FROM column_catalog
"""


def explode_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rows.explode_rows(read_table(spark, base_dir, "binlog_events"))


def split_images_job(spark: SparkSession, base_dir: str) -> DataFrame:
    exploded = rows.explode_rows(read_table(spark, base_dir, "binlog_events"))
    return rows.split_images(exploded).select(
        "id", "inserted_at", "event_type", "event_row_ix", "has_before_values", "event_row_before", "event_row"
    )


def column_name_map_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rows.column_name_map(schema_history_table(spark, base_dir))


def catalog_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return schemas.catalog_drift(schema_history_table(spark, base_dir))


CATALOG_DRIFT_SQL = """
WITH v AS (SELECT DISTINCT event_schema_name, event_table_name, schema_version, column_types, table_info
           FROM schema_changes WHERE table_info IS NOT NULL)
SELECT event_schema_name, event_table_name, schema_version,
  CAST(json_array_length(column_types) AS INTEGER) AS layout_columns,
  CAST(json_array_length(table_info) AS INTEGER) AS catalog_columns,
  CASE WHEN json_array_length(column_types) < json_array_length(table_info) THEN 'narrower'
       WHEN json_array_length(column_types) > json_array_length(table_info) THEN 'wider'
       ELSE 'same' END AS drift
FROM v
"""


def schema_version_ranges_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return schemas.schema_version_ranges(schema_history_table(spark, base_dir))


SCHEMA_VERSION_RANGES_SQL = """
WITH v AS (
  SELECT DISTINCT event_schema_name, event_table_name, schema_version,
    regexp_extract(schema_version, '^(.*)\\.([0-9]+)$', 1) AS f,
    CAST(regexp_extract(schema_version, '^(.*)\\.([0-9]+)$', 2) AS BIGINT) AS p
  FROM schema_changes
)
SELECT event_schema_name, event_table_name, schema_version,
  lead(schema_version) OVER (
    PARTITION BY regexp_extract(f, '^(.+)\\.([0-9]+)$', 1), event_schema_name, event_table_name
    ORDER BY CAST(regexp_extract(f, '^(.+)\\.([0-9]+)$', 2) AS BIGINT), p
  ) AS next_schema_version
FROM v
"""


def _staged_split_images(spark: SparkSession, base_dir: str) -> DataFrame:
    return rows.split_images(rows.explode_rows(staged_events(spark, base_dir)))


def rename_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    renamed = rows.rename_columns(_staged_split_images(spark, base_dir), schema_history_table(spark, base_dir))
    return renamed.select("id", "event_row_ix", "event_type", "renamed_event_row_before", "renamed_event_row")


def attach_column_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    exploded = rows.explode_rows(staged_events(spark, base_dir))
    named = rows.attach_column_names(exploded, schema_history_table(spark, base_dir))
    return named.select(
        "id", "event_row_ix", "event_schema_name", "event_table_name", "schema_version", "column_names"
    )


def nest_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    renamed = rows.rename_columns(_staged_split_images(spark, base_dir), schema_history_table(spark, base_dir))
    return rows.nest_rows(renamed)


def named_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rows.named_events(staged_events(spark, base_dir), schema_history_table(spark, base_dir))


def names_as_logged_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export all staged changes under the column names that were valid when each was logged."""
    catalog = schemas.read_catalog(read_table(spark, base_dir, "catalog_history"))
    out = new_work_dir(spark, "export")
    sinks.write_events(history.name_rows_as_logged(staged_events(spark, base_dir), catalog), out)
    return sinks.read_events(spark, out)


def rebuild_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rows that each table holds at the end of the log, in a folder for each table."""
    catalog = schemas.read_catalog(read_table(spark, base_dir, "column_catalog"))
    rebuilt = history.rebuild_tables(staged_events(spark, base_dir), catalog)
    out = new_work_dir(spark, "tables")
    rebuilt.write.partitionBy(*schemas.TABLE_KEYS).parquet(out)
    return spark.read.schema(rebuilt.schema).parquet(out).select(*rebuilt.columns)


def row_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All versions of all table rows, to read tables as of any moment of the log."""
    catalog = schemas.read_catalog(read_table(spark, base_dir, "column_catalog"))
    return history.row_history(staged_events(spark, base_dir), catalog)


def undo_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The changes that take all tables back to before the log, the last one first."""
    undone = history.undo_changes(staged_events(spark, base_dir))
    return undone.select(
        "id", "log_base", "undo_seq", "binlog_filename", "binlog_position", "binlog_timestamp", *schemas.TABLE_KEYS,
        "event_type", "schema_version", "event_row_count", "event_rows",
    )


def write_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "export")
    sinks.write_events(named_events_job(spark, base_dir), out)
    return sinks.read_events(spark, out)


def write_manifest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "export")
    manifest = events_manifest_job(spark, base_dir)
    sinks.write_manifest(manifest, out)
    return sinks.read_manifest(spark, out, manifest.schema)


def write_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "export")
    stats = lag_stats_job(spark, base_dir)
    sinks.write_stats(stats, out)
    return sinks.read_stats(spark, out, stats.schema)


def export_staged(events: DataFrame, schema_changes: DataFrame, export_dir: str) -> DataFrame:
    """Write the four export outputs for an already staged change table.

    ``events`` may hold replayed copies; they are exported once. The staged
    events are materialized once in the shared checkpoint folder and every
    output is computed from that copy. Returns the written events.
    """
    spark = events.sparkSession
    staged = cut_lineage(dedupe_staged_events(events))
    versions = distinct_schema_changes(schema_changes)
    sinks.write_events(rows.named_events(staged, versions), export_dir)
    sinks.write_manifest(reports.events_manifest(staged), export_dir)
    text_history = versions.select(
        "event_schema_name", "event_table_name", "schema_version", "binlog_timestamp",
        "column_types", "column_meta", "null_bits", "table_info",
    )
    sinks.write_schema_changes(text_history, export_dir)
    sinks.write_stats(reports.lag_stats(staged), export_dir)
    sinks.write_done_marker(spark, export_dir)
    return sinks.read_events(spark, export_dir)


def export_staged_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from logtide.session import checkpoint_root

    checkpoint_root(spark)
    out = new_work_dir(spark, "export")
    written = export_staged(
        read_table(spark, base_dir, "binlog_events"), read_table(spark, base_dir, "schema_changes"), out
    )
    return written.select(*STAGED_EVENT_COLUMNS)
