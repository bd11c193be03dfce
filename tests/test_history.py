"""Names as they were logged, and tables rebuilt from their changes."""

from __future__ import annotations

import json

from logtide.operators import history
from logtide.operators.schemas import read_catalog
from logtide.sources.tables import read_table, staged_events

EVENT = "id long, binlog_filename string, binlog_position long, binlog_timestamp long, event_schema_name string, event_table_name string, event_type string, event_rows string"
CATALOG = (
    "event_schema_name string, event_table_name string, column_name string, column_type string, is_nullable string, "
    "column_key string, column_default string, column_extra string, ordinal_position int"
)


def event(spark, *rows):
    return spark.createDataFrame(list(rows), EVENT)


def test_rows_keep_the_names_of_their_time(spark):
    column = lambda name, ix, since: ("d", "t", name, "int", "YES", "", None, "", ix, since)
    catalog = [column("old", 1, 10), column("old", 1, 10), column("b", 2, 10), column("new", 1, 20)]
    rows = '[{"COLUMN_1":1,"COLUMN_3":"x"}]'
    events = event(spark, *((k, "a.1", k, at, "d", "t", "INSERT", text) for k, (at, text) in enumerate([(9, rows), (10, rows), (20, rows), (15, "[]")])))
    found = history.name_rows_as_logged(events, spark.createDataFrame(catalog, CATALOG + ", valid_from long"))
    assert [x.event_rows for x in found.orderBy("id").collect()] == [rows, '[{"old":1,"b":null}]', '[{"new":1}]', "[]"]


def _replay(events, catalog):
    """The versions of all rows in plain Python, one change after the other: by key, the change that stored each and the one that ended it."""
    keys, versions = {}, {}
    for c in catalog:
        if c.column_key == "PRI":
            keys.setdefault((c.event_schema_name, c.event_table_name), set()).add(c.ordinal_position)
    place = lambda e: (int(e.binlog_filename.rsplit(".", 1)[1]), e.binlog_position, e.id)
    for e in sorted(events, key=place):
        table = e.event_schema_name, e.event_table_name
        if table not in keys:
            continue
        for ix, row in enumerate(json.loads(e.event_rows), start=1):
            images = row if e.event_type == "UPDATE" else {"before": row} if e.event_type == "DELETE" else {"after": row}
            for side in ("before", "after"):
                if side in images:
                    key = json.dumps([images[side].get(f"COLUMN_{k}") for k in sorted(keys[table])])
                    own = versions.setdefault((e.binlog_filename.rsplit(".", 1)[0], *table, key), [])
                    if own and own[-1][1] is None:
                        own[-1][1] = e
                    if side == "after":
                        own.append([(e.id, ix), None])
    return versions


def test_rebuilt_tables_and_row_versions_equal_a_replay(spark, small_dir):
    events, catalog = staged_events(spark, small_dir), read_catalog(read_table(spark, small_dir, "column_catalog"))
    versions = _replay(events.collect(), catalog.collect())
    key = lambda x: (x.log_base, x.event_schema_name, x.event_table_name, json.dumps(json.loads(x.primary_key)))
    found = history.rebuild_tables(events, catalog).collect()
    got = {key(x): (x.last_id, x.last_row_ix) for x in found}
    assert len(got) == len(found) > 0
    assert got == {k: own[-1][0] for k, own in versions.items() if own and own[-1][1] is None}
    found = history.row_history(events, catalog).collect()
    got = {(x.id, x.event_row_ix): (key(x), x.version_no, x.valid_to, x.ended_by) for x in found}
    assert len(got) == len(found)
    end = lambda e: (e.binlog_timestamp_fmt, e.event_type) if e else (None, None)
    assert got == {change: (k, n, *end(e)) for k, own in versions.items() for n, (change, e) in enumerate(own, start=1)}


def test_undone_changes_lead_back(spark, small_dir):
    events = staged_events(spark, small_dir)
    undone = history.undo_changes(events)
    place = lambda e: (int(e.binlog_filename.rsplit(".", 1)[1]), e.binlog_position, e.id)
    servers, opposite = {}, {"INSERT": "DELETE", "DELETE": "INSERT", "UPDATE": "UPDATE"}
    for e in sorted(events.collect(), key=place, reverse=True):
        servers.setdefault(e.binlog_filename.rsplit(".", 1)[0], []).append(e)
    expected = {}
    for base, own in servers.items():
        for n, e in enumerate(own, start=1):
            rows = json.loads(e.event_rows)[::-1]
            rows = [{"before": x["after"], "after": x["before"]} for x in rows] if e.event_type == "UPDATE" else rows
            expected[e.id, base] = (n, opposite[e.event_type], rows)
    assert {(x.id, x.log_base): (x.undo_seq, x.event_type, json.loads(x.event_rows)) for x in undone.collect()} == expected
    again = history.undo_changes(undone.select(events.columns)).select("id", "event_type", "event_rows").collect()
    same = {x.id: (x.event_type, json.loads(x.event_rows)) for x in events.collect()}
    assert {x.id: (x.event_type, json.loads(x.event_rows)) for x in again} == same


def test_a_row_that_changes_its_key_moves(spark):
    catalog = spark.createDataFrame([("d", "t", "k", "int", "NO", "PRI", None, "", 1), ("d", "t", "v", "int", "NO", "", None, "", 2)], CATALOG)
    image = lambda k, v: {"COLUMN_1": k, "COLUMN_2": v}
    events = event(
        spark,
        (1, "a.9", 5, 0, "d", "t", "INSERT", json.dumps([image(1, "a"), image("1", "b"), image(2, "c")])),
        (2, "a.10", 1, 0, "d", "t", "UPDATE", json.dumps([{"before": image(1, "a"), "after": image(3, "a")}])),
        (3, "a.10", 2, 0, "d", "t", "DELETE", json.dumps([image(2, "c"), image(7, "never there")])),
        (4, "a.10", 3, 0, "d", "unknown", "INSERT", json.dumps([image(1, "a")])),
    )
    found = history.rebuild_tables(events, catalog).collect()
    assert sorted((x.primary_key, x.row_data, x.last_id, x.last_row_ix) for x in found) == [('["1"]', '{"k":"1","v":"b"}', 1, 2), ("[3]", '{"k":3,"v":"a"}', 2, 1)]
