"""Parquet table access and the two staged tables' cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAGED_EVENT_COLUMNS = [
    "id",
    "binlog_filename",
    "binlog_position",
    "binlog_timestamp",
    "binlog_timestamp_fmt",
    "event_schema_name",
    "event_table_name",
    "event_type",
    "schema_version",
    "event_row_count",
    "event_rows",
    "inserted_at",
]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def dedupe_staged_events(events: DataFrame) -> DataFrame:
    """One row per capture id of a binlog file: the copy with the earliest ``inserted_at``.

    Ids count each server's own events, so they repeat between servers.

    Capture replays re-deliver an id with a later ``inserted_at``; exact copies
    share both. An aggregate picks the minimum of a struct that
    leads with ``inserted_at``, so map-side partial aggregation already drops
    most copies before the shuffle and no id group is ever materialized.
    """
    others = [c for c in events.columns if c not in ("binlog_filename", "id", "inserted_at")]
    best = F.min(F.struct("inserted_at", *others)).alias("best")
    kept = events.groupBy("binlog_filename", "id").agg(best)
    return kept.select("binlog_filename", "id", *[F.col(f"best.{c}").alias(c) for c in others], "best.inserted_at").select(
        *events.columns
    )


def distinct_schema_changes(schema_changes: DataFrame) -> DataFrame:
    """Schema history with exact copies counted once."""
    return schema_changes.dropDuplicates()


def staged_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged change table, deduplicated by capture id."""
    return dedupe_staged_events(read_table(spark, base_dir, "binlog_events"))


def staged_envelopes(spark: SparkSession, base_dir: str, table: str = "binlog_events") -> DataFrame:
    """Staged changes without their rows, for reports; the rows are neither read nor sorted."""
    return dedupe_staged_events(read_table(spark, base_dir, table).drop("event_rows", "schema_version"))


def schema_history_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged schema history without exact copies."""
    return distinct_schema_changes(read_table(spark, base_dir, "schema_changes"))
