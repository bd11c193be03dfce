"""Staged change-table operators: SQL statements of the results, renaming cases, invariants."""

from __future__ import annotations

import json

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from logtide.plans import staged as jobs
from logtide.sources.tables import STAGED_EVENT_COLUMNS, dedupe_staged_events

PAIRS = [
    (jobs.dedupe_staged_events_job, jobs.DEDUPE_STAGED_EVENTS_SQL),
    (jobs.exclude_databases_job, jobs.EXCLUDE_DATABASES_SQL),
    (jobs.exclude_tables_job, jobs.EXCLUDE_TABLES_SQL),
    (jobs.assign_sequence_job, jobs.ASSIGN_SEQUENCE_SQL),
    (jobs.events_manifest_job, jobs.EVENTS_MANIFEST_SQL),
    (jobs.lag_stats_job, jobs.LAG_STATS_SQL),
    (jobs.lag_by_table_job, jobs.LAG_BY_TABLE_SQL),
    (jobs.lag_by_server_job, jobs.LAG_BY_SERVER_SQL),
    (jobs.table_activity_daily_job, jobs.TABLE_ACTIVITY_DAILY_SQL),
    (jobs.order_for_export_job, jobs.ORDER_FOR_EXPORT_SQL),
    (jobs.read_catalog_job, jobs.READ_CATALOG_SQL),
    (jobs.catalog_drift_job, jobs.CATALOG_DRIFT_SQL),
    (jobs.schema_version_ranges_job, jobs.SCHEMA_VERSION_RANGES_SQL),
    (jobs.write_manifest_job, jobs.EVENTS_MANIFEST_SQL),
    (jobs.write_stats_job, jobs.LAG_STATS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


EVENT_DDL = (
    "id bigint, binlog_filename string, binlog_position bigint, binlog_timestamp bigint, "
    "binlog_timestamp_fmt timestamp_ntz, event_schema_name string, event_table_name string, event_type string, "
    "schema_version string, event_row_count int, event_rows string, inserted_at timestamp_ntz"
)
HISTORY_DDL = "event_schema_name string, event_table_name string, schema_version string, table_info string"


def _event(spark, i, table, etype, version, rows_text, at="2026-03-01 00:00:00"):
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    return (i, "a-bin.000001", 100 + i, 1772323200, t, "db", table, etype, version, len(json.loads(rows_text)), rows_text,
            dt.datetime.fromisoformat(at))


def test_dedupe_keeps_earliest_copy(spark):
    evs = spark.createDataFrame(
        [
            _event(spark, 1, "t", "INSERT", "v1", "[]", "2026-03-01 00:00:05"),
            _event(spark, 1, "t", "INSERT", "v1", "[]", "2026-03-01 00:00:01"),
            _event(spark, 1, "t", "INSERT", "v1", "[]", "2026-03-01 00:00:01"),
            _event(spark, 2, "t", "INSERT", "v1", "[]", "2026-03-01 00:00:09"),
        ],
        EVENT_DDL,
    )
    out = dedupe_staged_events(evs)
    assert out.columns == STAGED_EVENT_COLUMNS
    got = sorted((r.id, r.inserted_at.second) for r in out.collect())
    assert got == [(1, 1), (2, 9)]


def test_manifest_totals_match_lag_stats(spark, data_root):
    base = f"{data_root}/odd"
    m = jobs.events_manifest_job(spark, base).agg(F.sum("total_event_row_count")).first()[0]
    s = jobs.lag_stats_job(spark, base).first()
    assert m == s.total_row_count
