"""Capture: binlog files → staged change events and schema versions.

The framed log is written once as a Parquet table (events are length-chained,
so framing is sequential Python per file; every later step reads the table
with column pruning instead of re-framing). From it:

* table maps are decoded and versions detected per server and table;
* row events (bound to their table map while framing) are decoded in one
  narrow stage, rendered as JSON, and given the version in force;
* ids are dense per server in log order.

Compressed transactions are expanded first: their changes carry the position
of the event that holds them, and ``inner_ix``, their place in it.

An increment can start from a stored state (last position, last layout per
table, last id per server), so a resumed or streaming capture equals one
uninterrupted run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.names import file_suffix, log_base, order_key
from logtide.operators import decode, ordering, schemas
from logtide.operators.payload import expand_transactions
from logtide.session import cut_lineage, new_work_dir
from logtide.sources.binlog import list_binlog_dir, read_binlog, read_binlog_parts
from logtide.sources.framing import ROTATE, TABLE_MAP
from logtide.sources.tables import read_table

CHANGE_COLUMNS = [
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
]


STAGED_SCHEMA = (
    "id bigint, binlog_filename string, binlog_position bigint, binlog_timestamp bigint, binlog_timestamp_fmt timestamp_ntz, "
    "event_schema_name string, event_table_name string, event_type string, schema_version string, event_row_count int, "
    "event_rows string, inner_ix int, inserted_at timestamp_ntz"
)

HISTORY_SCHEMA = (
    "event_schema_name string, event_table_name string, schema_version string, binlog_timestamp bigint, "
    "column_types array<int>, column_meta array<int>, null_bits array<boolean>, table_info array<struct<column_name:string,"
    "column_type:string,is_nullable:string,column_key:string,column_default:string,column_extra:string,ordinal_position:int>>, "
    "inner_ix int"
)


def stage_log(files: DataFrame, out_dir: str) -> DataFrame:
    """Frame binlog files once into a Parquet log table and return it."""
    spark = files.sparkSession
    read_binlog(files).write.mode("overwrite").parquet(f"{out_dir}/log")
    return spark.read.parquet(f"{out_dir}/log")


def capture_archive(spark: SparkSession, folder: str, catalog: DataFrame | None, staged_dir: str) -> DataFrame:
    """Capture the log files in a folder, of any number of servers, into the staged tables of ``staged_dir``.

    Another call captures what was added since: files that arrived, and events
    appended to a file that its server is still writing. Only that part is
    read. Ids and schema versions continue. Returns all staged changes.
    """
    log = read_binlog_parts(new_parts(list_binlog_dir(spark, folder), read_progress(spark, staged_dir)))
    return stage_changes(cut_lineage(log), catalog, staged_dir)


def log_of_tables(spark: SparkSession, base_dir: str, purpose: str = "log") -> DataFrame:
    """The framed log of a folder's ``binlog_files`` table, staged in a fresh work folder."""
    return stage_log(read_table(spark, base_dir, "binlog_files"), new_work_dir(spark, purpose))


def seconds_to_ntz(seconds) -> F.Column:
    """Epoch seconds as a UTC wall-clock ``timestamp_ntz`` (independent of session zone)."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


@dataclass
class CaptureState:
    """What an increment carries over from earlier staged runs.

    ``versions``: staged schema versions (``event_schema_name,
    event_table_name, schema_version, column_types, column_meta,
    null_bits``, ``inner_ix``). ``last_ids``: ``log_base, last_id``.
    """

    versions: DataFrame | None = None
    last_ids: DataFrame | None = None


def _seeded_versions(maps: DataFrame, state: CaptureState) -> DataFrame:
    """Detect versions in ``maps``, comparing each table's first map with its stored layout."""
    if state.versions is None:
        return schemas.detect_schema_changes(maps)
    vfile, vpos = schemas.version_place(state.versions)
    ranked = state.versions.select(
        "event_schema_name", "event_table_name", "column_types", "column_meta", "null_bits",
        log_base(vfile).alias("_base"), order_key(file_suffix(vfile), vpos).alias("_k"),
        F.coalesce("inner_ix", F.lit(0)).alias("_i"),
    )
    last = ranked.groupBy("_base", "event_schema_name", "event_table_name").agg(F.max(F.struct("_k", "_i", "column_types", "column_meta", "null_bits")).alias("_v"))
    seed = last.select(
        F.concat(F.col("_base"), F.lit(".0")).alias("binlog_filename"),
        F.lit(0).cast("bigint").alias("start_position"),
        F.lit(0).cast("bigint").alias("binlog_position"),
        F.lit(0).cast("bigint").alias("binlog_timestamp"),
        F.lit(None).cast("bigint").alias("table_id"),
        "event_schema_name",
        "event_table_name",
        "_v.column_types",
        "_v.column_meta",
        "_v.null_bits",
        F.lit(0).alias("inner_ix"),
    )
    found = schemas.detect_schema_changes(maps.unionByName(seed))
    return found.filter(~F.col("schema_version").endswith(".0.0"))


def capture_changes(
    log: DataFrame,
    catalog: DataFrame | None,
    state: CaptureState | None = None,
    maps: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(changes, versions) of a log, continuing from ``state`` when given.

    ``changes`` has the staged columns (without ``inserted_at``); ``versions``
    the newly detected schema versions.
    """
    state = state or CaptureState()
    log = expand_transactions(log)
    maps = maps if maps is not None else cut_lineage(decode.table_maps(log))
    versions = _seeded_versions(maps, state)
    dml = decode.dml_events(log, catalog, time_micros=True)
    # Decoding is the costly step; materialize the rendered rows once so the
    # version lookup (which also reads each table's last position) and the
    # numbering (which reads its input twice) scan Parquet instead of decoding again.
    rendered = cut_lineage(
        dml.select(
            "binlog_filename",
            "start_position",
            "binlog_position",
            "binlog_timestamp",
            seconds_to_ntz(F.col("binlog_timestamp")).alias("binlog_timestamp_fmt"),
            "event_schema_name",
            "event_table_name",
            "event_type",
            F.size("rows").cast("int").alias("event_row_count"),
            decode.rows_as_json(dml).alias("event_rows"),
            "inner_ix",
        )
    )
    known = versions.select("event_schema_name", "event_table_name", "schema_version", "inner_ix")
    if state.versions is not None:
        known = known.unionByName(state.versions.select("event_schema_name", "event_table_name", "schema_version", "inner_ix"))
    with_version = schemas.attach_schema_version(rendered, known)
    numbered = ordering.assign_sequence(with_version, out="id", order_cols=("start_position", "inner_ix"))
    if state.last_ids is not None:
        offsets = state.last_ids.select("log_base", F.col("last_id").alias("_off"))
        numbered = (
            numbered.withColumn("log_base", log_base("binlog_filename"))
            .join(offsets, "log_base", "left")
            .withColumn("id", F.col("id") + F.coalesce(F.col("_off"), F.lit(0)))
            .drop("log_base", "_off")
        )
    return numbered.select(*CHANGE_COLUMNS, "inner_ix"), versions


def with_catalog(versions: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Schema history rows: versions with their catalog description (null without a catalog)."""
    if catalog is not None:
        return schemas.schema_history(versions, catalog)
    info = "array<struct<column_name:string,column_type:string,is_nullable:string,column_key:string,column_default:string,column_extra:string,ordinal_position:int>>"
    return versions.select(*versions.columns, F.lit(None).cast(info).alias("table_info"))


# ---------------------------------------------------------------- staged tables

#: How far each server's log is captured: its last event, where the table maps in force there are by table id, and its last id.
PROGRESS_SCHEMA = (
    "log_base string, last struct<file_seq:bigint,start_position:bigint,binlog_filename:string,binlog_position:bigint,"
    "type_code:int,body:binary>, maps map<string,bigint>, last_id bigint"
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    """Write ``df`` replacing only the partitions it holds (idempotent per batch id)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows to a table staged batch by batch; a repeated batch replaces its rows, also if it has none now."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str, last_batch: int) -> DataFrame:
    """The rows of a staged table up to a batch, with their ``batch_id``."""
    if last_batch < 0 or not _exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id int")
    return spark.read.schema(f"{schema}, batch_id int").parquet(path).where(F.col("batch_id") <= last_batch)


def last_batch(spark: SparkSession, staged: str, before: int | None = None) -> int:
    """The last complete batch, or -1. A batch is complete once its progress is written, which comes last."""
    if not _exists(spark, f"{staged}/progress"):
        return -1
    batches = spark.read.schema("log_base string, batch_id int").parquet(f"{staged}/progress")
    found = batches.where(F.lit(True) if before is None else F.col("batch_id") < before).agg(F.max("batch_id")).first()[0]
    return -1 if found is None else found


def read_progress(spark: SparkSession, staged: str, before: int | None = None) -> DataFrame:
    """How far each server was captured by the last complete batch (``PROGRESS_SCHEMA``)."""
    last = last_batch(spark, staged, before)
    return read_batches(spark, f"{staged}/progress", PROGRESS_SCHEMA, last).where(F.col("batch_id") == last).drop("batch_id")


def new_parts(files: DataFrame, progress: DataFrame) -> DataFrame:
    """What to read of ``files`` (``path``, ``name``, ``seq``, ``end``) after ``progress``: whole files, or what was appended to one."""
    done = progress.select(F.col("log_base").alias("_base"), F.col("last.file_seq").alias("_seq"), F.col("last.binlog_position").alias("_at"), F.col("maps").alias("_maps"))
    parts = files.join(done, log_base("name") == F.col("_base"), "left").where("_seq is null or seq >= _seq")
    same = F.coalesce(F.col("seq") == F.col("_seq"), F.lit(False))
    start = F.when(same, F.col("_at")).otherwise(4)
    maps = F.when(same, F.map_values("_maps")).otherwise(F.array().cast("array<bigint>"))
    return parts.select("path", "name", "seq", start.cast("bigint").alias("start"), "end", maps.alias("maps")).where(F.col("end") > F.col("start"))


def log_progress(log: DataFrame, before: DataFrame) -> DataFrame:
    """``log_base``, ``last`` and ``maps`` after a batch's ``log``, which continues from ``before``."""
    base = log_base("binlog_filename").alias("log_base")
    # Of all events, only a Rotate's body is needed later.
    body = F.when(F.col("type_code") == ROTATE, F.col("body")).alias("body")
    last = log.groupBy(base).agg(F.max(F.struct("file_seq", "start_position", "binlog_filename", "binlog_position", "type_code", body)).alias("last"))
    table = F.hex(F.substring("body", 1, 6)).alias("table")
    bound = log.where(F.col("type_code") == TABLE_MAP).groupBy(base, "file_seq", table).agg(F.max("start_position").alias("at"))
    bound = bound.groupBy("log_base", "file_seq").agg(F.map_from_entries(F.collect_list(F.struct("table", "at"))).alias("new"))
    old = before.select("log_base", F.col("last").alias("old"), F.col("maps").alias("old_maps"))
    both = old.join(last, "log_base", "full").withColumn("last", F.coalesce("last", "old")).withColumn("file_seq", F.col("last.file_seq"))
    both = both.join(bound, ["log_base", "file_seq"], "left")
    none = F.create_map().cast("map<string,bigint>")
    new = F.coalesce("new", none)
    kept = F.coalesce(F.when(F.col("old.file_seq") == F.col("file_seq"), F.col("old_maps")), none)
    kept = F.map_filter(kept, lambda table, _: ~F.map_contains_key(new, table))
    return both.select("log_base", "last", F.map_concat(kept, new).alias("maps"))


def stage_batch(log: DataFrame, catalog: DataFrame | None, staged: str, batch_id: int) -> None:
    """Stage the changes and schema versions of a stored ``log``, which continues from the batches before.

    Progress is written last. A batch that failed before that does not count,
    and staging it again replaces what it left.
    """
    spark = log.sparkSession
    last = last_batch(spark, staged, batch_id)
    before = read_progress(spark, staged, batch_id)
    state = CaptureState()
    if last >= 0:
        versions = read_batches(spark, f"{staged}/versions", HISTORY_SCHEMA, last)
        state = CaptureState(versions=versions, last_ids=before.select("log_base", "last_id"))
    changes, versions = capture_changes(log, catalog, state)
    stamp = F.current_timestamp().cast("timestamp_ntz")
    write_batch(changes.withColumn("inserted_at", stamp), f"{staged}/changes", batch_id)
    write_batch(with_catalog(versions, catalog), f"{staged}/versions", batch_id)
    written = read_batches(spark, f"{staged}/changes", STAGED_SCHEMA, batch_id).where(F.col("batch_id") == batch_id)
    ids = written.groupBy(log_base("binlog_filename").alias("log_base")).agg(F.max("id").alias("new_id"))
    progress = log_progress(log, before).join(before.select("log_base", "last_id"), "log_base", "left").join(ids, "log_base", "left")
    write_batch(progress.select("log_base", "last", "maps", F.coalesce("new_id", "last_id", F.lit(0)).alias("last_id")), f"{staged}/progress", batch_id)


def staged_changes(spark: SparkSession, staged: str) -> DataFrame:
    """All staged changes of complete batches."""
    return read_batches(spark, f"{staged}/changes", STAGED_SCHEMA, last_batch(spark, staged)).drop("batch_id")


def staged_history(spark: SparkSession, staged: str) -> DataFrame:
    """All staged schema versions of complete batches, with their catalog description."""
    return read_batches(spark, f"{staged}/versions", HISTORY_SCHEMA, last_batch(spark, staged)).drop("batch_id")


def stage_changes(log: DataFrame, catalog: DataFrame | None, staged: str) -> DataFrame:
    """Stage a stored log's change events and schema versions as a new batch; rerunning adds nothing.

    Of each server, only events after the last one staged are captured; ids
    and schema versions continue from the staged ones. Changes are stamped
    with ``inserted_at`` at staging time, and schema versions are staged with
    their catalog description. A call that fails leaves nothing behind that
    counts. Returns all staged changes.
    """
    spark = log.sparkSession
    done = read_progress(spark, staged).select(F.col("log_base").alias("_base"), order_key(F.col("last.file_seq"), F.col("last.start_position")).alias("_done"))
    left = log.join(done, log_base("binlog_filename") == F.col("_base"), "left")
    left = left.where(F.col("_done").isNull() | (order_key("file_seq", "start_position") > F.col("_done"))).select(log.columns)
    stage_batch(left, catalog, staged, last_batch(spark, staged) + 1)
    return staged_changes(spark, staged)


def last_position(spark: SparkSession, staged: str) -> tuple[str, int]:
    """The position after the last event staged (a final Rotate gives its target)."""
    last = read_progress(spark, staged).select(F.max("last")).first()[0]
    if last["type_code"] == ROTATE:
        body = bytes(last["body"])
        return body[8:].decode("utf-8", "replace"), int.from_bytes(body[:8], "little")
    return last["binlog_filename"], int(last["binlog_position"])


def resume_capture(log: DataFrame, catalog: DataFrame | None, staged: str) -> DataFrame:
    """Capture each server's lowest-suffix file, stop, then resume from the stored position.

    The second batch starts after the position stored with the first and
    carries its schema versions and id sequence, so the union of both equals
    one uninterrupted capture.
    """
    base = log_base("binlog_filename")
    first = log.groupBy(base.alias("_b")).agg(F.min("file_seq").alias("_first"))
    stage_changes(log.join(first, (base == F.col("_b")) & (F.col("file_seq") == F.col("_first")), "left_semi"), catalog, staged)
    return stage_changes(log, catalog, staged)
