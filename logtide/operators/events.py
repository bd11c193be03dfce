"""Operators over the event log that need no table layout.

Fixed-layout bodies (Query, GTID, XID, XA prepare, Rotate, format
description) are read with JVM byte expressions. Only the variable-length
previous-GTIDs set is decoded in Python, and it occurs once per file.
Windows that follow state through a log (current transaction, current file)
are partitioned per file, which bounds every partition by the file size.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions import rowcodec
from logtide.functions.arrow import arrow_schema
from logtide.functions.arrow import batch as arrow_batch
from logtide.functions.bytes import byte_slice, le_uint, text, u8, uuid_text
from logtide.functions.names import file_suffix, log_base
from logtide.operators import gtid as gtid_ops
from logtide.operators.decode import ROW_EVENT_CODES, event_type_of
from logtide.operators.ranges import merge_intervals, range_lookup

# Binlog event type names by type code; any code not listed is UNKNOWN.
EVENT_TYPE_NAMES = {
    0: "UNKNOWN", 1: "STARTV3", 2: "QUERY", 3: "STOP", 4: "ROTATE", 5: "INTVAR", 6: "LOAD", 7: "SLAVE",
    8: "CREATEFILE", 9: "APPENDBLOCK", 10: "EXECLOAD", 11: "DELETEFILE", 12: "NEWLOAD", 13: "RAND",
    14: "USERVAR", 15: "FORMATDESCRIPTION", 16: "XID", 17: "BEGINLOADQUERY", 18: "EXECUTELOADQUERY",
    19: "TABLEMAP", 20: "PREGAWRITEROWS", 21: "PREGAUPDATEROWS", 22: "PREGADELETEROWS", 23: "WRITEROWS",
    24: "UPDATEROWS", 25: "DELETEROWS", 26: "INCIDENT", 27: "HEARTBEAT", 28: "IGNORABLE", 29: "ROWSQUERY",
    30: "EXTWRITEROWS", 31: "EXTUPDATEROWS", 32: "EXTDELETEROWS", 33: "GTID", 34: "ANONYMOUSGTID",
    35: "PREVIOUSGTIDS", 36: "TRANSACTIONCONTEXT", 37: "VIEWCHANGE", 38: "XAPREPARE",
    39: "PARTIALUPDATEROWSEVENT", 40: "TRANSACTIONPAYLOAD", 160: "ANNOTATEROWS", 161: "BINLOGCHECKPOINT",
    162: "MARIADBGTID", 163: "MARIADBGTIDLIST",
}

QUERY, ROTATE, FORMAT_DESCRIPTION, XID, ROWS_QUERY, GTID, ANONYMOUS_GTID, PREVIOUS_GTIDS, XA_PREPARE = (
    2, 4, 15, 16, 29, 33, 34, 35, 38,
)


def _name_map() -> Column:
    pairs = []
    for code, name in EVENT_TYPE_NAMES.items():
        pairs += [F.lit(code), F.lit(name)]
    return F.create_map(*pairs)


def type_name(code: Column) -> Column:
    return F.coalesce(F.try_element_at(_name_map(), code), F.lit("UNKNOWN"))


def label_event_types(log: DataFrame) -> DataFrame:
    return log.select("binlog_filename", "start_position", "type_code", type_name(F.col("type_code")).alias("event_type_name"))


def classify_dml(log: DataFrame) -> DataFrame:
    """Keep the six row-event codes and name their operation."""
    return log.filter(F.col("type_code").isin(ROW_EVENT_CODES)).select(
        "binlog_filename", "start_position", "type_code", event_type_of(F.col("type_code")).alias("event_type")
    )


# ---------------------------------------------------------------- statements


def statement_events(log: DataFrame) -> DataFrame:
    """Logged SQL: Query events with their header fields, and RowsQuery originals."""
    b = F.col("body")
    status_len = le_uint(b, 11, 2)
    schema_len = u8(b, 8)
    schema_at = F.lit(13) + status_len
    stmt_at = schema_at + schema_len + 1
    is_query = F.col("type_code") == QUERY
    return log.filter(F.col("type_code").isin(QUERY, ROWS_QUERY)).select(
        "binlog_filename",
        "start_position",
        "type_code",
        F.when(is_query, le_uint(b, 0, 4)).alias("thread_id"),
        F.when(is_query, le_uint(b, 4, 4)).alias("exec_time"),
        F.when(is_query, le_uint(b, 9, 2).cast("int")).alias("error_code"),
        F.when(is_query, text(b, schema_at, schema_len)).alias("default_schema"),
        F.when(is_query, text(b, stmt_at)).otherwise(text(b, 1)).alias("statement"),
    )


_DDL_PATTERN = r"(?i)^\s*(ALTER|CREATE|DROP|RENAME|TRUNCATE)"


def gtid_text(body: Column) -> Column:
    """``uuid:number`` of a GTID event body."""
    return F.concat(uuid_text(body, 1), F.lit(":"), le_uint(body, 17, 8).cast("string"))


def _current_gtid(gtid: Column) -> Column:
    """Per event, the GTID of the latest earlier GTID event of its file (null after an anonymous one).

    ``gtid`` is the event's own GTID text (null on other events), read before
    the window so that no event body travels through it.
    """
    marker = F.when(F.col("type_code") == GTID, F.struct(gtid.alias("g"))).when(
        F.col("type_code") == ANONYMOUS_GTID, F.struct(F.lit(None).cast("string").alias("g"))
    )
    w = Window.partitionBy("binlog_filename").orderBy("start_position").rowsBetween(Window.unboundedPreceding, 0)
    return F.last(marker, ignorenulls=True).over(w)["g"]


def ddl_statements(log: DataFrame) -> DataFrame:
    """Schema-changing statements with the GTID of their transaction.

    Statements are parsed where they are read; only positions, codes and
    GTID text go through the per-file window that finds each one's GTID.
    """
    own = F.when(F.col("type_code") == GTID, gtid_text(F.col("body")))
    markers = log.filter(F.col("type_code").isin(QUERY, GTID, ANONYMOUS_GTID)).select(
        "binlog_filename", "start_position", "type_code", own.alias("_g")
    )
    gtids = markers.withColumn("gtid", _current_gtid(F.col("_g"))).filter(F.col("type_code") == QUERY)
    queries = log.filter(F.col("type_code") == QUERY).select("binlog_filename", "start_position", "type_code", "body")
    stmts = statement_events(queries).filter(F.col("statement").rlike(_DDL_PATTERN))
    keyed = gtids.select("binlog_filename", "start_position", "gtid")
    return stmts.join(keyed, ["binlog_filename", "start_position"], "inner").select(
        "binlog_filename", "start_position", "default_schema", "statement", "gtid"
    )


# ---------------------------------------------------------------- transactions


def transaction_markers(log: DataFrame) -> DataFrame:
    """GTIDs with flags, commit ids, and XA prepares."""
    b, code = F.col("body"), F.col("type_code")
    gtrid_len = le_uint(b, 5, 4)
    bqual_len = le_uint(b, 9, 4)
    is_g, is_x, is_xa = code == GTID, code == XID, code == XA_PREPARE
    return log.filter(code.isin(GTID, XID, XA_PREPARE)).select(
        "binlog_filename",
        "start_position",
        F.when(is_g, "GTID").when(is_x, "XID").otherwise("XA_PREPARE").alias("marker"),
        F.when(is_g, u8(b, 0).cast("int")).alias("gtid_flags"),
        F.when(is_g, gtid_text(b)).alias("gtid"),
        F.when(is_x, le_uint(b, 0, 8)).alias("xid"),
        F.when(is_xa, u8(b, 0) != 0).alias("one_phase"),
        F.when(is_xa, le_uint(b, 1, 4).cast("int")).alias("format_id"),
        F.when(is_xa, F.hex(byte_slice(b, 13, gtrid_len))).alias("gtrid"),
        F.when(is_xa, F.hex(byte_slice(b, F.lit(13) + gtrid_len, bqual_len))).alias("bqual"),
    )


def transaction_spans(log: DataFrame) -> DataFrame:
    """Each event with the start of its transaction span in its file.

    A span starts at a GTID, anonymous GTID or Rotate event and runs to the
    next one or the file's end. ``span_code`` is the starting event's code.
    """
    starts = F.col("type_code").isin(GTID, ANONYMOUS_GTID, ROTATE)
    mark = F.when(starts, F.struct(F.col("start_position").alias("s"), F.col("type_code").alias("c")))
    w = Window.partitionBy("binlog_filename").orderBy("start_position").rowsBetween(Window.unboundedPreceding, 0)
    cur = F.last(mark, ignorenulls=True).over(w)
    return log.withColumn("_span", cur).select(
        "*", F.col("_span.s").alias("span_start"), F.col("_span.c").alias("span_code")
    ).drop("_span")


def transaction_sizes(log: DataFrame, dml: DataFrame) -> DataFrame:
    """Per GTID transaction: events, row events, changed rows, tables and commit.

    ``dml`` is decoded row events with ``rows``, or just their
    ``event_row_count`` (enough here, and much narrower to materialize).
    The GTID text is read before the per-file span window, so event bodies
    are not shuffled; a span holds exactly one GTID event, its first.
    """
    gtid = F.when(F.col("type_code") == GTID, gtid_text(F.col("body")))
    narrow = log.select("binlog_filename", "start_position", "type_code", gtid.alias("_gtid"))
    spans = transaction_spans(narrow).filter(F.col("span_code") == GTID)
    row_count = F.col("event_row_count") if "event_row_count" in dml.columns else F.size("rows")
    per_row = dml.select(
        "binlog_filename",
        "start_position",
        row_count.cast("long").alias("_rows"),
        F.concat(F.col("event_schema_name"), F.lit("."), F.col("event_table_name")).alias("_table"),
    )
    joined = spans.join(per_row, ["binlog_filename", "start_position"], "left")
    is_row = F.col("type_code").isin(ROW_EVENT_CODES)
    sizes = joined.groupBy("binlog_filename", "span_start").agg(
        F.max(F.when(F.col("start_position") == F.col("span_start"), F.col("_gtid"))).alias("gtid"),
        F.count(F.lit(1)).cast("int").alias("event_count"),
        F.sum(is_row.cast("int")).cast("int").alias("row_events"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("changed_rows"),
        F.count_distinct(F.when(is_row, F.col("_table"))).cast("int").alias("table_count"),
        F.max((F.col("type_code") == XID).cast("int")).alias("_xid"),
    )
    return sizes.select(
        "binlog_filename",
        F.col("span_start").alias("start_position"),
        "gtid",
        "event_count",
        "row_events",
        "changed_rows",
        "table_count",
        (F.col("_xid") == 1).alias("committed"),
    )


# ---------------------------------------------------------------- GTID sets in the log

_PREV_SCHEMA = "binlog_filename string, uuid string, first bigint, last bigint"


def _decode_previous(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for b in batches:
        d = b.to_pydict()
        out: dict[str, list] = {"binlog_filename": [], "uuid": [], "first": [], "last": []}
        for name, body in zip(d["binlog_filename"], d["body"]):
            for uuid, first, last in rowcodec.parse_previous_gtids(body):
                if last < first:
                    continue
                out["binlog_filename"].append(name)
                out["uuid"].append(uuid)
                out["first"].append(first)
                out["last"].append(last)
        yield arrow_batch(out, schema)


def previous_gtids(log: DataFrame) -> DataFrame:
    """Closed intervals of each file's previous-GTIDs event (stored half-open on disk)."""
    src = log.filter(F.col("type_code") == PREVIOUS_GTIDS).select("binlog_filename", "body")
    return src.mapInArrow(functools.partial(_decode_previous, schema=arrow_schema(_PREV_SCHEMA)), _PREV_SCHEMA)


def gtid_events(log: DataFrame) -> DataFrame:
    """(binlog_filename, uuid, number) of every GTID event."""
    b = F.col("body")
    return log.filter(F.col("type_code") == GTID).select(
        "binlog_filename", uuid_text(b, 1).alias("uuid"), le_uint(b, 17, 8).alias("n")
    )


def gtid_coverage(log: DataFrame) -> DataFrame:
    """Per server and UUID, the merged intervals of transaction numbers its files contain."""
    g = gtid_events(log).select(log_base("binlog_filename").alias("log_base"), "uuid", F.col("n").alias("first"), F.col("n").alias("last"))
    return merge_intervals(g, ["log_base", "uuid"])


def gtid_gaps(coverage: DataFrame) -> DataFrame:
    """Holes between consecutive covered intervals per server and UUID."""
    w = Window.partitionBy("log_base", "uuid").orderBy("first")
    prev = F.lag("last").over(w)
    return coverage.select(
        "log_base", "uuid", (prev + 1).alias("gap_first"), (F.col("first") - 1).alias("gap_last")
    ).filter(F.col("gap_first").isNotNull())


# ---------------------------------------------------------------- files


def log_file_info(log: DataFrame) -> DataFrame:
    """Per file: format description fields, previous GTID set text, and rotate target."""
    b = F.col("body")
    files = log.select("binlog_filename").distinct()
    fde = log.filter(F.col("type_code") == FORMAT_DESCRIPTION).groupBy("binlog_filename").agg(
        F.min(F.struct("start_position", "body")).alias("_e")
    ).select(
        "binlog_filename",
        le_uint(F.col("_e.body"), 0, 2).cast("int").alias("binlog_version"),
        F.rtrim(text(F.col("_e.body"), 2, 50), F.lit("\u0000")).alias("server_version"),
        le_uint(F.col("_e.body"), 52, 4).alias("create_timestamp"),
        u8(F.col("_e.body"), 56).cast("int").alias("header_length"),
        F.when(u8(F.col("_e.body"), F.length(F.col("_e.body")) - 1) == 1, "CRC32").otherwise("NONE").alias("checksum"),
    )
    prev = previous_gtids(log)
    prev_text = gtid_ops.gtid_format(merge_intervals(prev, ["binlog_filename", "uuid"]), files, id_col="binlog_filename")
    rot = log.filter(F.col("type_code") == ROTATE).groupBy("binlog_filename").agg(
        F.max(F.struct("start_position", "body")).alias("_r")
    ).select(
        "binlog_filename",
        text(F.col("_r.body"), 8).alias("next_file"),
        le_uint(F.col("_r.body"), 0, 8).alias("next_position"),
    )
    return (
        files.join(fde, "binlog_filename", "left")
        .join(prev_text.withColumnRenamed("gtid_text", "previous_gtids"), "binlog_filename", "left")
        .join(rot, "binlog_filename", "left")
        .select(
            "binlog_filename", "binlog_version", "server_version", "create_timestamp", "header_length",
            "checksum", F.coalesce(F.col("previous_gtids"), F.lit("")).alias("previous_gtids"), "next_file", "next_position",
        )
    )


def log_head(log: DataFrame) -> DataFrame:
    """Per server: last file, end of its last whole event, and executed GTID set text."""
    ends = log.groupBy("binlog_filename").agg(F.max("binlog_position").alias("last_position")).withColumn(
        "log_base", log_base("binlog_filename")
    ).withColumn("_seq", file_suffix("binlog_filename"))
    w = Window.partitionBy("log_base").orderBy(F.col("_seq").desc())
    last = ends.withColumn("_rk", F.row_number().over(w)).filter("_rk = 1").select(
        "log_base", F.col("binlog_filename").alias("last_file"), "last_position"
    )
    last_files = last.select(F.col("last_file").alias("binlog_filename"), "log_base")
    prev = previous_gtids(log).join(last_files, "binlog_filename", "inner").select("log_base", "uuid", "first", "last")
    seen = gtid_events(log).join(last_files, "binlog_filename", "inner").select(
        "log_base", "uuid", F.col("n").alias("first"), F.col("n").alias("last")
    )
    merged = merge_intervals(prev.unionByName(seen), ["log_base", "uuid"])
    text_per = gtid_ops.gtid_format(merged, last.select("log_base"), id_col="log_base")
    return last.join(text_per, "log_base", "left").select(
        "log_base", "last_file", "last_position", F.coalesce(F.col("gtid_text"), F.lit("")).alias("executed_gtid_set")
    )


def track_rotation(events: DataFrame, first_files: DataFrame) -> DataFrame:
    """Label events that carry no file name with their current binlog file.

    ``events`` has ``log_base, event_ix, type_code, body`` in log order;
    ``first_files`` has ``log_base, first_file``. The first file holds until a
    Rotate event, whose target becomes current starting with the Rotate
    itself. Rotates (one per file) become ranges of ``event_ix``, found by a
    bucketed range join rather than a window over the whole server log.
    """
    rot = events.filter(F.col("type_code") == ROTATE).select(
        "log_base", F.col("event_ix").alias("_lo"), text(F.col("body"), 8).alias("binlog_filename")
    )
    first = first_files.select("log_base", F.lit(1).cast("bigint").alias("_lo"), F.col("first_file").alias("binlog_filename"))
    starts = first.unionByName(rot)
    w = Window.partitionBy("log_base").orderBy("_lo")
    ranges = starts.withColumn("_hi", F.lead("_lo").over(w))
    points = events.select("log_base", "event_ix")
    found = range_lookup(points, ranges, ["log_base"], "event_ix", "_lo", "_hi", bucket_bits=16)
    return found.select("log_base", "event_ix", "binlog_filename")
