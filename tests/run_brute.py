"""What capture runs take from log files, in plain Python over single events."""

from __future__ import annotations

import io
from dataclasses import dataclass

import gtid_brute
from logtide.operators.events import EVENT_TYPE_NAMES
from logtide.sources.framing import read_events

CODES = {name: code for code, name in EVENT_TYPE_NAMES.items()}
STRUCTURAL = {4, 15, 19, 27}


@dataclass
class Placed:
    """An event of a file; ``gtid`` is that of its transaction."""

    name: str
    start: int
    end: int
    code: int
    gtid: tuple[str, int] | None


def suffix(name: str) -> int:
    return int(name.rsplit(".", 1)[1])


def entries(text: str) -> list[str]:
    return [x.strip() for x in text.split(",") if x.strip()]


def file_events(files) -> list[tuple[str, Placed]]:
    """All events of ``(path, content)`` pairs whose names end in digits, with their file's path."""
    found = []
    for path, content in files:
        name, gtid = path.rsplit("/", 1)[-1], None
        if not name.rsplit(".", 1)[-1].isdigit():
            continue
        for ev in read_events(io.BytesIO(content), name):
            if ev.type_code == 33:
                host = ev.body[1:17].hex()
                gtid = ("-".join([host[:8], host[8:12], host[12:16], host[16:20], host[20:]]), int.from_bytes(ev.body[17:25], "little"))
            elif ev.type_code == 34:
                gtid = None
            found.append((path, Placed(name, ev.start, ev.end, ev.type_code, gtid)))
    return found


def of_run(run, events) -> list[Placed]:
    return [e for path, e in events if path.removeprefix("file:").startswith(run.log_dir.rstrip("/") + "/")]


def after_start(run, events) -> list[Placed]:
    if run.start_file not in {e.name for e in events}:
        return []
    return [e for e in events if (suffix(e.name), e.start) >= (suffix(run.start_file), max(run.start_position, 4))]


def before_stop(run, events) -> list[Placed]:
    file, colon, position = run.stop_at.partition(":")
    if not file:
        return events
    if not colon:
        return [e for e in events if suffix(e.name) < suffix(file)]
    return [e for e in events if (suffix(e.name), e.start) < (suffix(file), int(position))] if position.isdigit() else []


def of_types(run, events, code=lambda e: e.code) -> list:
    names = [x.upper() for x in entries(run.include_event_types)]
    if any(x not in CODES for x in names):
        return []
    wanted = {CODES[x] for x in names} | STRUCTURAL
    return [e for e in events if not names or code(e) in wanted]


def without_known_transactions(run, events) -> list[Placed]:
    known = gtid_brute.parse(run.gtid_set)
    if not known:
        return []
    inside = lambda gtid: gtid and any(a <= gtid[1] <= b for a, b in known.get(gtid[0], []))
    return [e for e in events if not inside(e.gtid)]


def excluded(run, schema: str, table: str) -> bool:
    return schema in entries(run.excluded_dbs) or bool({f"{schema}.{table}", f"*.{table}"} & set(entries(run.excluded_objects)))


def is_valid(run, events) -> bool:
    """Whether a run's options name a start file, known types, a stop and a GTID set that can be read."""
    file, colon, position = run.stop_at.partition(":")
    named = all(x.upper() in CODES for x in entries(run.include_event_types))
    gtid = not run.gtid_enabled or gtid_brute.parse(run.gtid_set) is not None
    return run.start_file in {e.name for e in of_run(run, events)} and named and gtid and (not colon or position.isdigit())


def changes_of_run(run, events, changes: list[dict]) -> list[dict]:
    """Those of all captured ``changes`` that a run takes, in log order."""
    own = before_stop(run, after_start(run, of_run(run, events)))
    own = without_known_transactions(run, own) if run.gtid_enabled else own
    codes = {(e.name, e.end): e.code for e in own}
    rows = [c for c in changes if (c["binlog_filename"], c["binlog_position"]) in codes]
    rows = [c for c in rows if not excluded(run, c["event_schema_name"], c["event_table_name"])]
    # Inner events are of the second version.
    plain = {"INSERT": 30, "UPDATE": 31, "DELETE": 32}
    code = lambda c: plain[c["event_type"]] if c["inner_ix"] else codes[c["binlog_filename"], c["binlog_position"]]
    return sorted(of_types(run, rows, code), key=lambda c: (suffix(c["binlog_filename"]), c["binlog_position"], c["inner_ix"]))
