"""Binlog files as a DataFrame of events.

Input is a binary-file listing: ``path`` plus ``content`` (the shape of
``spark.read.format("binaryFile")`` and of archived file tables). Only files
named ``<base>.<digits>`` are read; index files and other names are skipped
before their content is touched. Each file is framed by one task (events are
length-chained), streaming out Arrow batches of bounded size. A folder of
files is read by path, so that no task holds a whole file.
"""

from __future__ import annotations

import io
import itertools
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.json_cells import let
from logtide.functions.names import FILE_NAME_PATTERN, file_suffix, last_path_segment
from logtide.sources.framing import Event, TableMapBinder, read_events

LOG_SCHEMA = (
    "binlog_filename string, start_position bigint, file_seq bigint, binlog_position bigint, "
    "binlog_timestamp bigint, type_code int, server_id bigint, event_length bigint, event_flags int, body binary"
)
LOG_COLUMNS = [
    "binlog_filename",
    "start_position",
    "file_seq",
    "binlog_position",
    "binlog_timestamp",
    "type_code",
    "server_id",
    "event_length",
    "event_flags",
    "body",
]
# Row events also carry the start and body of the table map bound to them while
# framing (null on other events); decoding then needs no as-of shuffle.
BINDING_SCHEMA = "map_position bigint, map_body binary"
BINDING_COLUMNS = ["map_position", "map_body"]
FRAMED_SCHEMA = f"{LOG_SCHEMA}, {BINDING_SCHEMA}"
FRAMED_COLUMNS = LOG_COLUMNS + BINDING_COLUMNS
_ARROW_FRAMED = pa.schema(
    [
        ("binlog_filename", pa.string()),
        ("start_position", pa.int64()),
        ("file_seq", pa.int64()),
        ("binlog_position", pa.int64()),
        ("binlog_timestamp", pa.int64()),
        ("type_code", pa.int32()),
        ("server_id", pa.int64()),
        ("event_length", pa.int64()),
        ("event_flags", pa.int32()),
        ("body", pa.binary()),
        ("map_position", pa.int64()),
        ("map_body", pa.binary()),
    ]
)
PART_COLUMNS = ["path", "name", "seq", "start", "end", "maps"]
BATCH_EVENTS = 8192
BATCH_BYTES = 1 << 26
#: Files stored in a table are handed to Python in slices of this size. Spark limits an Arrow batch by
#: its rows, 10,000 by default: as many whole files would not fit a task, as many slices are 10 MB.
SLICE_BYTES = 1 << 10


def file_system(path: str):
    """The Arrow file system of a path or URI, and the path in it."""
    import pyarrow.fs as pafs

    path = re.sub(r"^file:/+", "/", path)
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def framed_rows(name: str, seq: int, events: Iterable[Event], earlier: Iterable[Event] = ()) -> Iterator[tuple]:
    """One framed-log row per event of one file, row events bound to their table map.

    ``earlier`` are table maps from before the first event that are still in force.
    """
    bind = TableMapBinder()
    for ev in earlier:
        bind(ev.start, ev.type_code, ev.body)
    for ev in events:
        map_position, map_body = bind(ev.start, ev.type_code, ev.body)
        yield (
            name, ev.start, seq, ev.end, ev.timestamp, ev.type_code, ev.server_id, ev.length, ev.flags, ev.body,
            map_position, map_body,
        )


def _to_batch(cols: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(cols, _ARROW_FRAMED)], schema=_ARROW_FRAMED
    )


def frame_file(
    name: str, seq: int, stream: BinaryIO, start: int = 4, end: int | None = None, maps: Iterable[int] = (), wanted=None
) -> Iterator[pa.RecordBatch]:
    """Arrow batches of one file's whole events, read from ``stream``.

    A file read in parts goes on at ``start``; ``maps`` are the places of the
    table maps before it that are still in force. ``end`` is its size so far,
    and ``wanted`` chooses events as :func:`read_events` tells.
    """
    cols: list[list] = [[] for _ in FRAMED_COLUMNS]
    size = 0
    earlier = []
    for at in sorted(maps):
        earlier.append(next(read_events(stream, name, start=at)))
        stream.seek(0)
    for row in framed_rows(name, seq, read_events(stream, name, start=start, end=end, wanted=wanted), earlier):
        for c, v in zip(cols, row):
            c.append(v)
        size += len(row[9]) + len(row[11] or b"")
        if len(cols[0]) >= BATCH_EVENTS or size >= BATCH_BYTES:
            yield _to_batch(cols)
            cols, size = [[] for _ in FRAMED_COLUMNS], 0
    if cols[0]:
        yield _to_batch(cols)


class _SliceReader(io.RawIOBase):
    """The bytes of consecutive slices."""

    def __init__(self, slices: Iterator[bytes]) -> None:
        self._slices, self._left = slices, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, into) -> int:
        while not self._left:
            following = next(self._slices, None)
            if following is None:
                return 0
            self._left = memoryview(following)
        n = min(len(into), len(self._left))
        into[:n], self._left = self._left[:n], self._left[n:]
        return n


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, int, bytes]]:
    """Each slice with the number, name and suffix of its file."""
    number = 0
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("_name", "_seq", "_part"))
        for name, seq, part, content in zip(*columns, batch.column("_slice"), strict=True):
            number += part == 0
            yield number, name, seq, content.as_py()


def _frame_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (_, name, seq), own in itertools.groupby(_slices(batches), key=lambda x: x[:3]):
        yield from frame_file(name, seq, io.BufferedReader(_SliceReader(x[3] for x in own), 1 << 16))


def _frame_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, name, seq, start, end, maps in zip(*(batch.column(c).to_pylist() for c in PART_COLUMNS), strict=True):
            fs, place = file_system(path)
            with fs.open_input_file(place) as file:
                yield from frame_file(name, seq, io.BufferedReader(file, 1 << 20), start, end, maps)


def binlog_file_rows(files: DataFrame) -> DataFrame:
    """Keep rows of a file listing whose last path segment is ``<base>.<digits>``."""
    name = last_path_segment("path")
    return files.withColumn("_name", name).filter(F.col("_name").rlike(FILE_NAME_PATTERN))


def file_slices(files: DataFrame) -> DataFrame:
    """The content of binlog files in slices: ``_name``, ``_seq`` (the file's suffix), ``_part`` (from 0) and ``_slice``.

    A file's slices follow each other in one partition; an empty file has one.
    """
    def cut(content: Column) -> Column:
        last = F.greatest(F.ceil(F.octet_length(content) / SLICE_BYTES).cast("int"), F.lit(1)) - 1
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.substring(content, k * SLICE_BYTES + 1, F.lit(SLICE_BYTES)))

    # Bound by `let`, a file's content is read from its row once, not for every slice.
    slices = let(F.coalesce("content", F.lit(b"")), cut)
    return binlog_file_rows(files).select("_name", file_suffix("_name").alias("_seq"), F.posexplode(slices).alias("_part", "_slice"))


def read_binlog(files: DataFrame) -> DataFrame:
    """One row per whole event of every binlog file in a binary-file listing.

    Fails the job on a binlog-named file without the magic; drops a partial
    last event; strips checksums; keeps unknown event types. Columns are
    ``LOG_COLUMNS`` plus the table-map binding of row events
    (``map_position``, ``map_body``).
    """
    return file_slices(files).mapInArrow(_frame_slices, FRAMED_SCHEMA)


def list_binlog_dir(spark: SparkSession, path: str) -> DataFrame:
    """The binlog files in a folder, as ``path``, ``name``, ``seq`` (numeric suffix) and ``end`` (size in bytes)."""
    files = binlog_file_rows(spark.read.format("binaryFile").load(path).select("path", "length"))
    return files.select("path", F.col("_name").alias("name"), file_suffix("_name").alias("seq"), F.col("length").alias("end"))


def read_binlog_parts(parts: DataFrame) -> DataFrame:
    """Events of parts of binlog files (``PART_COLUMNS``), as :func:`read_binlog` gives them.

    A part begins at ``start`` and has the events that are whole at size
    ``end``; ``maps`` are the places of the table maps in force at its start.
    A task opens each of its files through Arrow and frames it as it streams in.
    """
    return parts.select(*PART_COLUMNS).mapInArrow(_frame_paths, FRAMED_SCHEMA)
