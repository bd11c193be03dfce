"""Captures that continue, and inputs at the limits of what a job must not lose."""

from __future__ import annotations

import io
import json

import binlog_writer as bw
import pyarrow as pa
import pytest

from logtide.functions import arrow
from logtide.operators import decode
from logtide.plans import capture
from logtide.sources.binlog import FRAMED_COLUMNS, framed_rows
from logtide.sources.framing import BadLength, check_file, read_events
from logtide.sources.tables import dedupe_staged_events
from logtide.streaming import run_capture

UUID = "3e11fa47-71ca-11e1-9e33-c80aa9429562"
COLUMNS = [bw.col_long()]


def log_file(name, values, next_name=None, extra=()):
    """A made-up log file with one INSERT of one row for each value."""
    w = bw.FileWriter(name)
    w.format_description()
    w.previous_gtids([])
    for value in values:
        w.table_map(7, "shop", "orders", COLUMNS, [True])
        w.rows(30, 7, COLUMNS, [[value]])
    for code, body in extra:
        w.add(code, body)
    if next_name:
        w.rotate(next_name)
    return (f"file:/logs/{name}", w.bytes())


def framed(spark, tmp_path, *files):
    listing = spark.createDataFrame(list(files), "path string, content binary")
    return capture.stage_log(listing, str(tmp_path / f"log-{len(list(tmp_path.iterdir()))}"))


def test_files_staged_later_continue_ids_and_versions(spark, tmp_path):
    first, second = log_file("a-bin.000001", [1, 2, 3], "a-bin.000002"), log_file("a-bin.000002", [4, 5])
    other = log_file("b-bin.000001", [9])
    staged = str(tmp_path / "staged")
    capture.stage_changes(framed(spark, tmp_path, first), None, staged)
    found = capture.stage_changes(framed(spark, tmp_path, first, second, other), None, staged)
    ids = sorted((x.binlog_filename, x.id) for x in found.collect())
    assert ids == [("a-bin.000001", 1), ("a-bin.000001", 2), ("a-bin.000001", 3), ("a-bin.000002", 4), ("a-bin.000002", 5), ("b-bin.000001", 1)]
    assert found.filter("binlog_filename like 'a%'").select("schema_version").distinct().count() == 1
    assert dedupe_staged_events(found).count() == len(ids)


@pytest.mark.parametrize("table", ["versions", "progress"])
def test_a_failed_batch_does_not_count(spark, tmp_path, monkeypatch, table):
    first, second = log_file("a-bin.000001", [1, 2], "a-bin.000002"), log_file("a-bin.000002", [3])
    staged, write = str(tmp_path / "staged"), capture.write_batch

    def fail(df, path, batch_id):
        if path.endswith(table) and batch_id == 1:
            raise OSError("no space left")
        write(df, path, batch_id)

    capture.stage_changes(framed(spark, tmp_path, first), None, staged)
    monkeypatch.setattr(capture, "write_batch", fail)
    with pytest.raises(OSError, match="no space"):
        capture.stage_changes(framed(spark, tmp_path, first, second), None, staged)
    assert capture.staged_changes(spark, staged).count() == 2
    monkeypatch.setattr(capture, "write_batch", write)
    found = capture.stage_changes(framed(spark, tmp_path, first, second), None, staged)
    assert sorted(x.id for x in found.collect()) == [1, 2, 3]
    assert capture.staged_history(spark, staged).count() == 1


def test_only_new_files_are_opened(spark, tmp_path):
    folder, staged = tmp_path / "logs", str(tmp_path / "staged")
    folder.mkdir()
    for (path, content), rows in ((log_file("a-bin.000001", [1], "a-bin.000002"), 1), (log_file("a-bin.000002", [2]), 2), (log_file("a-bin.000003", [3]), 3)):
        (folder / path.rsplit("/", 1)[-1]).write_bytes(content)
        assert capture.capture_archive(spark, str(folder), None, staged).count() == rows
        (folder / path.rsplit("/", 1)[-1]).write_bytes(b"x" * (len(content) if rows < 3 else 0))  # cannot be read again


def test_resume_after_a_file_without_row_events(spark, tmp_path):
    log = framed(spark, tmp_path, log_file("a-bin.000001", [], "a-bin.000002"), log_file("a-bin.000002", [4, 5]))
    assert sorted(x.id for x in capture.resume_capture(log, None, str(tmp_path / "staged")).collect()) == [1, 2]


def packed_transaction(*tables):
    """A made-up compressed transaction with one INSERT of one row into each table."""
    inner = bw.FileWriter("inner", crc=False)
    for k, (table, value) in enumerate(tables):
        inner.table_map(k, "shop", table, COLUMNS, [True])
        inner.rows(30, k, COLUMNS, [[value]])
    return 40, bw.payload_body(inner.bytes()[4:])


def test_compressed_transactions_are_captured(spark, tmp_path):
    packed = packed_transaction(("orders", 2), ("items", 3), ("orders", 4))
    log = framed(spark, tmp_path, log_file("a-bin.000001", [1], extra=[packed]))
    changes, versions = (x.collect() for x in capture.capture_changes(log, None))
    at = max(x.binlog_position for x in changes)
    found = [(x.id, x.inner_ix, x.event_table_name, json.loads(x.event_rows)[0]["COLUMN_1"]) for x in sorted(changes, key=lambda x: x.id)]
    assert found == [(1, 0, "orders", 1), (2, 2, "orders", 2), (3, 4, "items", 3), (4, 6, "orders", 4)]
    assert {x.schema_version for x in versions if x.event_table_name == "items"} == {f"a-bin.000001.{at}.3"}
    assert {x.schema_version for x in changes} == {x.schema_version for x in versions}


def test_no_task_holds_the_keys_of_all_events_of_capture_runs(spark, tmp_path):
    log = framed(spark, tmp_path, log_file("a-bin.000001", [1, 2], extra=[packed_transaction(("items", 3))]))
    options = ["true run_types_ok", "cast(array() as array<int>) run_types", "array('') run_excluded_dbs", "array('shop.items') run_excluded_objects"]
    found = run_capture.run_rows(log, log.selectExpr("1L run_id", "binlog_filename", "start_position", "file_seq", *options))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [x.event_table_name for x in found.collect()] == ["orders", "orders"]


def test_archive_folder_is_captured_as_it_fills(spark, tmp_path):
    folder, staged = tmp_path / "logs", str(tmp_path / "staged")
    folder.mkdir()
    column = lambda kind, since: ("shop", "items", "n", kind, "YES", "", None, "", 1, since)
    catalog = spark.createDataFrame(
        [column("int", 0), column("int unsigned", 9_999_999_999)],
        "event_schema_name string, event_table_name string, column_name string, column_type string, is_nullable string, "
        "column_key string, column_default string, column_extra string, ordinal_position int, valid_from long",
    )
    files = [
        log_file("a-bin.999999", [1], "a-bin.1000000", extra=[packed_transaction(("items", -2))]),
        log_file("a-bin.1000000", [3], extra=[packed_transaction(("items", -4), ("orders", 5))]),
    ]
    for path, content in [*files, ("notes.txt", b"not a log"), files[-1]]:
        (folder / path.rsplit("/", 1)[-1]).write_bytes(content)
        found = capture.capture_archive(spark, str(folder), catalog, staged)
    values = [json.loads(x.event_rows)[0]["COLUMN_1"] for x in found.orderBy("id").collect()]
    assert values == [1, -2, 3, -4, 5]
    assert [x.id for x in found.orderBy("id").collect()] == [1, 2, 3, 4, 5]
    assert found.where("event_table_name = 'items'").select("schema_version").distinct().count() == 1


def test_bad_event_length_fails_with_its_place():
    path, content = log_file("a-bin.000001", [1, 2])
    events = list(read_events(io.BytesIO(content)))
    at = events[3].start
    broken = content[: at + 9] + (5).to_bytes(4, "little") + content[at + 13 :]
    with pytest.raises(BadLength, match=f"a-bin.000001: event of 5 bytes at {at}"):
        list(read_events(io.BytesIO(broken), "a-bin.000001"))
    assert check_file(io.BytesIO(broken), len(broken)).status == "truncated"


def test_a_length_beyond_the_file_fails_unless_the_event_is_cut_off():
    path, content = log_file("a-bin.000001", [1, 2])
    at = list(read_events(io.BytesIO(content)))[3].start
    broken = content[: at + 9] + (1 << 20).to_bytes(4, "little") + content[at + 13 :]
    with pytest.raises(BadLength, match=f"at {at}, but the next one at"):
        list(read_events(io.BytesIO(broken), "a-bin.000001"))
    assert len(list(read_events(io.BytesIO(content[: at + 25])))) == 3


def test_rows_are_decoded_in_parts_of_bounded_size(spark, monkeypatch):
    events = framed_rows("a-bin.000001", 1, read_events(io.BytesIO(log_file("a-bin.000001", range(100))[1])))
    rows = [dict(zip(FRAMED_COLUMNS, x)) | {"table_id": 7, "event_schema_name": "shop", "event_table_name": "orders", "unsigned": None} for x in events if x[5] == 30]
    whole = pa.RecordBatch.from_pylist(rows)
    monkeypatch.setattr(arrow, "PART_BYTES", whole.nbytes // 10)
    found = list(decode._decode_rows(iter([whole]), arrow.arrow_schema(decode.DML_SCHEMA), False))
    assert max(x.num_rows for x in found) <= 10
    assert [x["rows"][0]["after"] for part in found for x in part.to_pylist()] == [[str(k)] for k in range(100)]
