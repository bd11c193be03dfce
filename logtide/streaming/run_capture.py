"""Capture runs over arriving log files: each run takes its own part of the same stream.

A run names where it starts and stops, the GTID set it already has, the event
types it wants, and the databases and tables it leaves out. All runs share
one stream: files are read and decoded once, and only events that some run wants.

Batches are staged like those of :mod:`logtide.plans.capture`: progress comes
last, so a batch that is repeated after a crash replaces what it left. Each
run's own state (whether its start file came, how many rows it has, whether it
is past its stop) is carried from batch to batch in one small row.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtide.functions.names import log_base
from logtide.operators import decode
from logtide.operators.payload import expand_transactions
from logtide.plans import capture
from logtide.plans import runs as run_ops
from logtide.session import cut_lineage
from logtide.sources.binlog import read_binlog_parts
from logtide.streaming.source import GROWTH, register

CHANGES_SCHEMA = (
    "run_id bigint, seq bigint, binlog_filename string, binlog_position bigint, inner_ix int, binlog_timestamp bigint, "
    "event_schema_name string, event_table_name string, event_type string, event_row_count int"
)
#: ``known``: the run's start file has arrived. ``ended``: it gets no more rows.
STATE_SCHEMA = "run_id bigint, known boolean, rows bigint, ended boolean"
_EVENT = run_ops.EVENT_KEYS


def _numbered(rows: DataFrame, before: DataFrame) -> DataFrame:
    """Give each run's rows their ``seq``, which goes on from the ``rows`` that it had ``before``.

    A file's rows are numbered on their own, so no window spans a run's whole log.
    """
    in_file = Window.partitionBy("run_id", "binlog_filename").orderBy("binlog_position", "inner_ix")
    earlier = Window.partitionBy("run_id").orderBy("file_seq").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("run_id", "binlog_filename", "file_seq").agg(F.count("*").alias("n"))
    sizes = sizes.join(before.select("run_id", "rows"), "run_id", "left")
    offset = F.coalesce(F.sum("n").over(earlier), F.lit(0)) + F.coalesce("rows", F.lit(0))
    sizes = sizes.select("run_id", "binlog_filename", offset.alias("_offset"))
    numbered = rows.withColumn("_n", F.row_number().over(in_file)).join(sizes, ["run_id", "binlog_filename"])
    return numbered.withColumn("seq", F.col("_offset") + F.col("_n"))


def run_rows(log: DataFrame, events: DataFrame) -> DataFrame:
    """The changes in ``log`` that each run takes, of those ``events`` that it may take by their place.

    Keys of events are small as stored, but there are as many as events.
    Broadcast, each task would hold them all, so the joins merge sorted keys.
    """
    events = events.hint("merge")
    needed = log.join(events.select(*_EVENT).distinct().hint("merge"), _EVENT, "left_semi")
    changes = decode.dml_events(expand_transactions(needed)).select(
        *_EVENT, "binlog_position", "inner_ix", "binlog_timestamp", "event_schema_name", "event_table_name", "event_type", "type_code",
        F.size("rows").cast("int").alias("event_row_count"),
    )
    return changes.join(events, _EVENT).where(run_ops.include_types_pred() & run_ops.exclusion_pred())


def stage_runs_batch(files: DataFrame, runs: DataFrame, staged: str, batch_id: int) -> None:
    """Stage what each run takes from newly arrived ``files`` (``path``, ``name``, ``seq``, ``end``)."""
    spark = files.sparkSession
    progress = capture.read_progress(spark, staged, batch_id)
    last = capture.last_batch(spark, staged, batch_id)
    before = capture.read_batches(spark, f"{staged}/runs", STATE_SCHEMA, last).where(F.col("batch_id") == last).drop("batch_id")
    parts = cut_lineage(capture.new_parts(files, progress))
    grown = parts.where("start > 4").select("path").first()
    if grown:
        # The transaction in which it had ended would lack its GTID.
        raise RuntimeError(f"{grown.path} grew after it was read; capture runs need files that arrive whole")
    log = cut_lineage(read_binlog_parts(parts))

    known = before.select(F.col("run_id").alias("_run"), F.col("known").alias("_known"))
    of_files = run_ops.run_files(runs, parts).join(known, F.col("run_id") == F.col("_run"), "left")
    of_files = of_files.withColumn("run_start_known", F.col("run_start_known") | F.coalesce("_known", F.lit(False))).drop("_run", "_known")
    of_files = cut_lineage(of_files)
    events = cut_lineage(run_ops.run_events(log, runs, of_files).select("run_id", *_EVENT, "file_seq", "run_types_ok", "run_types", "run_excluded_dbs", "run_excluded_objects"))

    rows = cut_lineage(run_rows(log, events))
    columns = [x.split()[0] for x in CHANGES_SCHEMA.split(", ")]
    capture.write_batch(_numbered(rows, before).select(*columns), f"{staged}/changes", batch_id)

    progress = capture.log_progress(log, progress).withColumn("last_id", F.lit(0).cast("bigint"))
    progress = cut_lineage(progress)
    capture.write_batch(_run_states(runs, of_files, rows, before, progress), f"{staged}/runs", batch_id)
    capture.write_batch(progress, f"{staged}/progress", batch_id)


def _run_states(runs: DataFrame, of_files: DataFrame, rows: DataFrame, before: DataFrame, progress: DataFrame) -> DataFrame:
    """Each run's state after a batch."""
    options = run_ops.run_options(runs)
    ends = progress.select("log_base", "last.file_seq", "last.start_position", F.col("last.binlog_position").alias("end"))
    past = ~run_ops.until_position_pred() | ((F.col("run_stop_kind") == "pos") & (F.col("file_seq") == run_ops.file_suffix("run_stop_file")) & (F.col("end") >= F.col("run_stop_pos")))
    ended = of_files.withColumn("log_base", log_base("binlog_filename")).join(ends, "log_base")
    ended = ended.groupBy("run_id").agg(F.bool_or("run_start_known").alias("now_known"), F.bool_or(past).alias("now_ended"))
    new = rows.groupBy("run_id").agg(F.count("*").alias("new"))
    old = before.withColumnsRenamed({"known": "was_known", "ended": "was_ended", "rows": "had"})
    either = lambda a, b: F.coalesce(a, F.lit(False)) | F.coalesce(b, F.lit(False))
    return options.join(old, "run_id", "left").join(ended, "run_id", "left").join(new, "run_id", "left").select(
        "run_id", either("was_known", "now_known").alias("known"),
        (F.coalesce("had", F.lit(0)) + F.coalesce("new", F.lit(0))).alias("rows"),
        (either("was_ended", "now_ended") | ~run_ops.accepted()).alias("ended"),
    )


def stream_capture_runs(spark: SparkSession, folder: str, runs: DataFrame, staged: str, checkpoint: str) -> StreamingQuery:
    """Start a stream staging what each of ``runs`` takes from the log files arriving below ``folder``.

    Files arrive whole, by numeric suffix for each server; a gap fails the
    stream. ``runs`` has the columns of capture runs; files belong to a run if
    they lie below its ``log_dir``.
    """
    register(spark)
    arrived = spark.readStream.format(GROWTH).option("path", folder).load()
    stage = lambda files, batch_id: stage_runs_batch(files, runs, staged, batch_id)
    return arrived.writeStream.foreachBatch(stage).option("checkpointLocation", checkpoint).start()


def run_changes(spark: SparkSession, staged: str) -> DataFrame:
    """The rows that all runs have so far."""
    return capture.read_batches(spark, f"{staged}/changes", CHANGES_SCHEMA, capture.last_batch(spark, staged)).drop("batch_id")


def runs_ended(spark: SparkSession, staged: str) -> bool:
    """Whether every run is past its stop position or was rejected."""
    last = capture.last_batch(spark, staged)
    states = capture.read_batches(spark, f"{staged}/runs", STATE_SCHEMA, last).where(F.col("batch_id") == last)
    return last >= 0 and states.where("not ended").isEmpty()


def follow_runs(query: StreamingQuery, staged: str, max_seconds: float = 0, poll_seconds: float = 5) -> None:
    """Wait until all runs of a stream have ended, or for ``max_seconds`` (0: no limit), and stop it.

    Stopping between batches loses nothing: the stream can be started again from its checkpoint.
    """
    begun = time.monotonic()
    while query.isActive and not runs_ended(SparkSession.active(), staged):
        left = max_seconds - (time.monotonic() - begun) if max_seconds else poll_seconds
        if left <= 0:
            break
        query.awaitTermination(min(left, poll_seconds))
    query.stop()
