"""Binlog decoding by exact round trip on files the test writes itself."""

from __future__ import annotations

import json
import struct

import pytest
from pyspark.sql import functions as F

import binlog_writer as bw
from logtide.operators import decode, events, schemas
from logtide.plans import binlog_jobs, capture
from logtide.sources.binlog import SLICE_BYTES, file_slices, read_binlog
from logtide.sources.framing import TableMapBinder

U = bytes.fromhex("3e11fa4771ca11e19e33c80aa9429562")
U_TEXT = "3e11fa47-71ca-11e1-9e33-c80aa9429562"

LAYOUT_A = [bw.col_longlong(unsigned=True), bw.col_varchar(32), bw.col_decimal(10, 2), bw.col_datetime2(), bw.col_enum()]
LAYOUT_B = LAYOUT_A + [bw.col_json()]
NOTES = [bw.col_varchar(300)]
NULL_A = [False, True, True, True, False]


def _build():
    a = bw.FileWriter("srv-bin.999999")
    pos = {}
    a.format_description()
    a.previous_gtids([(U, [(1, 3)])])
    a.gtid(U, 4)
    a.query("shop", "BEGIN")
    pos["map1"] = a.table_map(5, "shop", "items", LAYOUT_A, NULL_A)
    pos["ins1"] = a.rows(
        30,
        5,
        LAYOUT_A,
        [
            [18446744073709551615, "héllo \"q\"", "-1234.50", (2024, 1, 2, 3, 4, 5), 2],
            [1, None, None, None, 1],
        ],
    )
    a.xid(100)
    a.gtid(U, 5)
    a.query("shop", "BEGIN")
    a.table_map(5, "shop", "items", LAYOUT_A, NULL_A)
    pos["upd1"] = a.rows(
        31,
        5,
        LAYOUT_A,
        [([1, None, None, None, 1], [1, "x", "0.07", None, None])],
        present_after=[True, True, True, True, False],
    )
    a.xid(101)
    pos["ddl"] = a.query("shop", "  alter table items add doc json")
    a.gtid(U, 7)
    a.query("shop", "BEGIN")
    pos["rebind"] = a.table_map(5, "crm", "notes", NOTES, [True])
    pos["ins_notes"] = a.rows(30, 5, NOTES, [["n" * 300]])
    a.table_map(6, "shop", "items", LAYOUT_B, NULL_A + [True])
    pos["ins_json"] = a.rows(30, 6, LAYOUT_B, [[2, "j", "1.00", (2024, 2, 29, 23, 59, 59), 3, bw.json_object({"a": 1, "b": "two"})]])
    a.xid(102)
    pos["rotate"] = a.rotate("srv-bin.1000000")

    b = bw.FileWriter("srv-bin.1000000")
    b.format_description()
    b.previous_gtids([(U, [(1, 5), (7, 7)])])
    b.gtid(U, 8)
    b.query("shop", "BEGIN")
    pos["map_back"] = b.table_map(9, "shop", "items", LAYOUT_A, NULL_A)
    pos["del1"] = b.rows(25, 9, LAYOUT_A, [[1, "x", "0.07", None, 0]])
    b.xid(103)
    b.anonymous_gtid()
    b.query("shop", "BEGIN")
    b.table_map(9, "shop", "items", LAYOUT_A, NULL_A)
    pos["anon_ins"] = b.rows(30, 9, LAYOUT_A, [[3, "z", "2.50", (2024, 3, 1, 0, 0, 0), 1]])
    b.xid(104)
    whole_b = len(b.buf)
    b.buf += struct.pack("<IBIIIH", 1, 16, 7, 31, 0, 0)[:10]

    c = bw.FileWriter("other.000001", crc=False)
    c.format_description()
    c.query("crm", "BEGIN")
    c.table_map(1, "crm", "notes", NOTES, [True])
    pos["nocrc_ins"] = c.rows(23, 1, NOTES, [[None], ["plain"]])
    c.xid(1)

    files = {
        "file:/archive/s1/srv-bin.999999": a.bytes(),
        "file:/archive/s1/srv-bin.1000000": b.bytes(),
        "file:/archive/s1/srv-bin.index": b"./srv-bin.999999\n./srv-bin.1000000\n",
        "file:/archive/s2/other.000001": c.bytes(),
    }
    return files, pos, whole_b


@pytest.fixture(scope="module")
def written():
    return _build()


@pytest.fixture(scope="module")
def files_df(spark, written):
    files, _, _ = written
    return spark.createDataFrame(list(files.items()), "path string, content binary")


@pytest.fixture(scope="module")
def log(spark, files_df, tmp_path_factory):
    return capture.stage_log(files_df, str(tmp_path_factory.mktemp("log")))


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [
        ("shop", "items", "id", "bigint unsigned", "NO", "PRI", None, "", 1),
        ("shop", "items", "name", "varchar(32)", "YES", "", None, "", 2),
        ("shop", "items", "price", "decimal(10,2)", "YES", "", None, "", 3),
        ("shop", "items", "made", "datetime", "YES", "", None, "", 4),
        ("shop", "items", "flag", "enum('a','b','c')", "NO", "", "a", "", 5),
    ]
    return spark.createDataFrame(
        rows,
        "event_schema_name string, event_table_name string, column_name string, column_type string, is_nullable string, "
        "column_key string, column_default string, column_extra string, ordinal_position int",
    )


def test_framing(log, written):
    files, pos, whole_b = written
    got = {(r.binlog_filename, r.start_position): r for r in log.collect()}
    assert {n for n, _ in got} == {"srv-bin.999999", "srv-bin.1000000", "other.000001"}
    assert got[("srv-bin.999999", pos["ins1"])].type_code == 30
    ends = {}
    for (name, _), r in got.items():
        ends[name] = max(ends.get(name, 0), r.binlog_position)
        assert r.binlog_position == r.start_position + r.event_length
    assert ends["srv-bin.999999"] == len(files["file:/archive/s1/srv-bin.999999"])
    assert ends["srv-bin.1000000"] == whole_b
    fde = [r for r in got.values() if r.type_code == 15 and r.binlog_filename == "srv-bin.999999"][0]
    assert fde.body[-1] == 1 and len(fde.body) == 2 + 50 + 4 + 1 + 41 + 1
    assert {r.file_seq for r in got.values()} == {999999, 1000000, 1}


def test_table_map_binder():
    bind = TableMapBinder()

    def tid(n: int) -> bytes:
        return n.to_bytes(6, "little")

    assert bind(4, 30, tid(7) + b"row") == (None, None)  # no map yet
    assert bind(10, 19, tid(7) + b"map-a") == (None, None)
    assert bind(20, 19, tid(8) + b"map-b") == (None, None)
    assert bind(30, 30, tid(7) + b"row") == (10, tid(7) + b"map-a")
    assert bind(40, 25, tid(8) + b"row") == (20, tid(8) + b"map-b")
    assert bind(50, 2, tid(7) + b"query") == (None, None)  # only row events are bound
    assert bind(60, 19, tid(7) + b"map-c") == (None, None)  # id 7 rebound
    assert bind(70, 24, tid(7) + b"row") == (60, tid(7) + b"map-c")


def test_read_binlog_binds_row_events(log, written):
    _, pos, _ = written
    got = {(r.binlog_filename, r.start_position): r for r in log.filter("type_code in (23, 24, 25, 30, 31, 32)").collect()}
    ins = got[("srv-bin.999999", pos["ins_notes"])]
    assert ins.map_position == pos["rebind"] and ins.map_body is not None
    assert all(r.map_position is None for r in log.filter("type_code not in (23, 24, 25, 30, 31, 32)").collect())


def test_an_arrow_batch_of_file_slices_is_small(spark):
    files = spark.createDataFrame([("file:/logs/a.1", b"x" * 100_000)], "path string, content binary")
    largest = max(len(x["_slice"]) for x in file_slices(files).collect())
    assert largest * int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 16_000_000


def test_stored_files_reach_python_in_small_slices(spark):
    contents = {"a.1": bytes(range(256)) * 100, "a.2": b"", "a.3": b"x" * SLICE_BYTES, "a.index": b"no log"}
    files = spark.createDataFrame([(f"file:/x/{k}", v) for k, v in contents.items()], "path string, content binary")
    slices = file_slices(files).orderBy("_name", "_part").collect()
    assert max(len(x["_slice"]) for x in slices) <= SLICE_BYTES
    joined = {x["_name"]: b"" for x in slices}
    for x in slices:
        joined[x["_name"]] += x["_slice"]
    assert joined == {k: v for k, v in contents.items() if k != "a.index"}


def test_bad_magic_fails(spark):
    df = spark.createDataFrame([("file:/x/bad.000001", b"not a binlog")], "path string, content binary")
    with pytest.raises(Exception, match="bad magic"):
        read_binlog(df).collect()


def test_row_images(log, catalog, written):
    _, pos, _ = written
    dml = {(r.binlog_filename, r.start_position): r for r in decode.dml_events(log, catalog).collect()}
    ins = dml[("srv-bin.999999", pos["ins1"])]
    assert ins.event_type == "INSERT" and ins.included_before is None
    assert [list(r.after) for r in ins.rows] == [
        ["18446744073709551615", json.dumps("héllo \"q\"", ensure_ascii=False), '"-1234.50"', '"2024-01-02 03:04:05.000000"', "2"],
        ["1", "null", "null", "null", "1"],
    ]
    upd = dml[("srv-bin.999999", pos["upd1"])]
    assert upd.included_after == [True, True, True, True, False]
    assert list(upd.rows[0].before) == ["1", "null", "null", "null", "1"]
    assert list(upd.rows[0].after) == ["1", '"x"', '"0.07"', "null", None]
    notes = dml[("srv-bin.999999", pos["ins_notes"])]
    assert (notes.event_schema_name, notes.event_table_name) == ("crm", "notes")
    assert notes.rows[0].after == [json.dumps("n" * 300)]
    js = dml[("srv-bin.999999", pos["ins_json"])]
    assert json.loads(js.rows[0].after[5]) == {"a": 1, "b": "two"}
    dele = dml[("srv-bin.1000000", pos["del1"])]
    assert dele.event_type == "DELETE" and dele.rows[0].after is None
    plain = dml[("other.000001", pos["nocrc_ins"])]
    assert [list(r.after) for r in plain.rows] == [["null"], ['"plain"']]


def test_rows_as_json_and_json_cells(spark, log, catalog, written):
    _, pos, _ = written
    dml = decode.dml_events(log, catalog)
    out = {r.start_position: r.event_rows for r in dml.select("start_position", decode.rows_as_json(dml).alias("event_rows")).collect()}
    upd = json.loads(out[pos["upd1"]])
    assert upd == [{"before": {"COLUMN_1": 1, "COLUMN_2": None, "COLUMN_3": None, "COLUMN_4": None, "COLUMN_5": 1},
                    "after": {"COLUMN_1": 1, "COLUMN_2": "x", "COLUMN_3": "0.07", "COLUMN_4": None, "COLUMN_5": None}}]
    bound = decode.attach_table_map(log, keep=["body"])
    cells = decode.decode_json_column(bound).collect()
    assert [(c.start_position, c.row_ix, c.image, c.ordinal, json.loads(c.json_text)) for c in cells] == [
        (pos["ins_json"], 1, "after", 6, {"a": 1, "b": "two"})
    ]


def test_rebound_table_id_and_versions(log, written):
    _, pos, _ = written
    maps = decode.table_maps(log)
    bound = {r.start_position: r for r in decode.attach_table_map(log).collect()}
    assert bound[pos["ins_notes"]].map_start_position == pos["rebind"]
    versions = schemas.detect_schema_changes(maps).orderBy("schema_version").collect()
    items = [v for v in versions if v.event_table_name == "items"]
    # A, then B (added JSON column), then A again in the next file: three versions
    assert len(items) == 3
    assert {v.schema_version for v in items} >= {f"srv-bin.1000000.{pos['del1']}"}
    attached = schemas.attach_schema_version(decode.attach_table_map(log), schemas.detect_schema_changes(maps))
    got = {r.start_position: r.schema_version for r in attached.collect()}
    assert got[pos["del1"]] == f"srv-bin.1000000.{pos['del1']}"
    assert got[pos["upd1"]] == f"srv-bin.999999.{pos['ins1']}"


def test_missing_table_map_fails(spark):
    w = bw.FileWriter("lone.000001")
    w.format_description()
    w.rows(30, 42, NOTES, [["x"]])
    df = spark.createDataFrame([("file:/a/lone.000001", w.bytes())], "path string, content binary")
    log = read_binlog(df)
    with pytest.raises(Exception, match="without a table map in lone.000001 at"):
        decode.attach_table_map(log).collect()
    with pytest.raises(Exception, match="without a table map in lone.000001 at"):
        decode.dml_events(log).collect()


def test_log_level_operators(log, catalog, written):
    _, pos, _ = written
    info = {r.binlog_filename: r for r in events.log_file_info(log).collect()}
    assert info["srv-bin.999999"].checksum == "CRC32" and info["other.000001"].checksum == "NONE"
    assert info["srv-bin.999999"].server_version == "8.0.36-test"
    assert info["srv-bin.999999"].previous_gtids == f"{U_TEXT}:1-3"
    assert (info["srv-bin.999999"].next_file, info["srv-bin.999999"].next_position) == ("srv-bin.1000000", 4)
    assert info["srv-bin.1000000"].next_file is None
    head = {r.log_base: r for r in events.log_head(log).collect()}
    assert head["srv-bin"].last_file == "srv-bin.1000000"
    assert head["srv-bin"].executed_gtid_set == f"{U_TEXT}:1-5:7-8"
    cov = sorted((r.first, r.last) for r in events.gtid_coverage(log).collect())
    assert cov == [(4, 5), (7, 8)]
    assert [(r.gap_first, r.gap_last) for r in events.gtid_gaps(events.gtid_coverage(log)).collect()] == [(6, 6)]
    ddl = events.ddl_statements(log).collect()
    assert [(d.start_position, d.statement, d.gtid) for d in ddl] == [(pos["ddl"], "  alter table items add doc json", f"{U_TEXT}:5")]
    sizes = {r.gtid: r for r in events.transaction_sizes(log, decode.dml_events(log, catalog)).collect()}
    assert (sizes[f"{U_TEXT}:4"].row_events, sizes[f"{U_TEXT}:4"].changed_rows, sizes[f"{U_TEXT}:4"].committed) == (1, 2, True)
    assert sizes[f"{U_TEXT}:7"].table_count == 2
    marks = events.transaction_markers(log).filter(F.col("marker") == "XID").select("xid").collect()
    assert sorted(m.xid for m in marks) == [1, 100, 101, 102, 103, 104]


def test_validation(spark, written):
    files, _, _ = written
    bad_crc = bytearray(files["file:/archive/s1/srv-bin.999999"])
    bad_crc[300] ^= 0xFF
    rows = list(files.items()) + [("file:/archive/s3/x-bin.000001", bytes(bad_crc)), ("file:/archive/s4/y.000001", b"nope")]
    df = spark.createDataFrame(rows, "path string, content binary")
    got = {r.name: r for r in binlog_jobs.validate_binlog_files(df).collect()}
    assert got["srv-bin.999999"].status == "ok"
    assert got["srv-bin.1000000"].status == "truncated"
    assert got["srv-bin.index"].status == "bad_magic" and got["srv-bin.index"].event_count is None
    assert got["x-bin.000001"].status in ("bad_checksum", "truncated")
    assert got["y.000001"].status == "bad_magic"
    assert got["other.000001"].status == "ok"


def test_capture_is_dense_and_resumable(spark, log, catalog, tmp_path):
    changes, _ = capture.capture_changes(log, catalog)
    full = {(r.binlog_filename, r.binlog_position): r for r in changes.collect()}
    per_server = {}
    for r in full.values():
        per_server.setdefault(r.binlog_filename.rsplit(".", 1)[0], []).append(r.id)
    for ids in per_server.values():
        assert sorted(ids) == list(range(1, len(ids) + 1))
    resumed = capture.resume_capture(log, catalog, str(tmp_path / "staged"))
    again = {(r.binlog_filename, r.binlog_position): r for r in resumed.collect()}
    assert again.keys() == full.keys()
    for k, r in full.items():
        assert (again[k].id, again[k].schema_version, again[k].event_rows) == (r.id, r.schema_version, r.event_rows)
    staged = str(tmp_path / "twice")
    first = capture.stage_changes(log, catalog, staged).count()
    assert capture.stage_changes(log, catalog, staged).count() == first == len(full)
