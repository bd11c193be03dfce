"""A Spark data source for web archives (WARC files).

Reading plans one partition for each file. Conditions on the record type and
on other header columns are pushed down to the reader, which parses a record's
headers first and skips the body of a record that is not wanted. Bodies are
also skipped with option ``payload=false``. Files ending in .gz are
decompressed on the way.

Writing appends compressed files to a folder. Tasks write under names that readers
ignore, and a finished job renames them, so repeated tasks leave no copies.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)

from logtide.llm.token_files import file_system
from logtide.session import new_work_dir

#: Columns that come from the header of the same record, so that conditions on them need no body.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "warc_date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_SCHEMA = ", ".join(f"{x} string" for x in _HEADER_COLUMNS) + ", payload_bytes long, payload binary"
_BATCH_BYTES = 8 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _headers(stream) -> dict[str, str]:
    """The header lines up to the next empty line, by lower-case name; ``{}`` at once if there are none."""
    found: dict[str, str] = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _skip(stream, n: int) -> None:
    stream.seek(n, io.SEEK_CUR)  # of a compressed file, this reads on without keeping anything


def read_records(stream, wanted=lambda headers: True, payload: bool = True) -> Iterator[tuple[dict[str, str], int | None, bytes | None]]:
    """The records of a WARC file: headers, size of the full payload, and payload.

    The payload of an HTTP record is what follows its HTTP headers. A revisit
    record has none; the size is then that of the record it stands for, if its
    HTTP headers tell. ``wanted`` sees the headers before the body is read.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        headers = _headers(stream)
        length = int(headers.get("content-length", 0))
        if not wanted(headers):
            _skip(stream, length)
            continue
        body = None
        is_http, revisit = headers.get("content-type", "").startswith("application/http"), headers.get("warc-type") == "revisit"
        head: list[bytes] = []
        while is_http and length > 0 and (not head or head[-1] != b"\r\n") and (line := stream.readline(length)):
            head.append(line)
            length -= len(line)
        size = length
        if revisit and is_http:
            told = [x.partition(b":")[2] for x in map(bytes.lower, head) if x.startswith(b"content-length:")]
            size = int(told[0]) if told else None
        if payload:
            body = stream.read(length)
            if len(body) < length:
                raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
            body = None if revisit else body
        else:
            _skip(stream, length)
        yield headers, size, body if payload else None


@dataclass
class _File(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path, self.payload, self.tests = options["path"], options.get("payload", "true").lower() != "false", []

    def pushFilters(self, filters: list) -> Iterator:
        for x in filters:
            known = isinstance(x, EqualTo | In | IsNotNull) and len(x.attribute) == 1 and x.attribute[0] in _HEADER_COLUMNS
            if known:
                values = [x.value] if isinstance(x, EqualTo) else list(x.value) if isinstance(x, In) else None
                self.tests.append((_HEADER_COLUMNS[x.attribute[0]], values))
            else:
                yield x

    def partitions(self) -> list[_File]:
        """One for each file; Spark reads a source without partitions as if it had a single one, which is None."""
        fs, at = file_system(self.path)
        found = [fs.get_file_info(at)]
        if found[0].type == pa.fs.FileType.Directory:
            found = fs.get_file_info(pa.fs.FileSelector(at, recursive=True))
        root = self.path[: -len(at)] if self.path.endswith(at) else ""
        hidden = lambda x: any(part[:1] in "._" for part in x.path[len(at) :].split("/") if part)
        return [_File(root + x.path) for x in sorted(found, key=lambda x: x.path) if x.type == pa.fs.FileType.File and not hidden(x)]

    def read(self, partition: _File | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        fs, at = file_system(partition.path)
        wanted = lambda headers: all(k in headers and (values is None or headers[k] in values) for k, values in self.tests)
        schema = pa.schema([*((x, pa.string()) for x in _HEADER_COLUMNS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        rows, size = [], 0
        with fs.open_input_file(at) as file:
            stream = io.BufferedReader(gzip.GzipFile(fileobj=file) if at.endswith(".gz") else file, 1 << 20)
            for headers, n, body in read_records(stream, wanted, self.payload):
                rows.append((*map(headers.get, _HEADER_COLUMNS.values()), n, body))
                size += len(body or b"") + 500
                if size >= _BATCH_BYTES:
                    yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


@dataclass
class _Written(WriterCommitMessage):
    name: str | None


def _record(row: dict, date: str) -> bytes:
    """An HTTP response record, or a revisit record if the row refers to another."""
    body, revisit = row["payload"] or b"", row["refers_to"] is not None
    size = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    block = size if revisit else size + body
    lines = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": row["record_id"], "WARC-Date": date, "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": row["payload_digest"]}
    if revisit:
        lines |= {"WARC-Refers-To": row["refers_to"], "WARC-Profile": _SAME_PAYLOAD}
    lines |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    clean = lambda x: x.replace("\r", "%0D").replace("\n", "%0A")
    head = "".join(f"{k}: {clean(v)}\r\n" for k, v in lines.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in iterator:
            for k in range(batch.num_rows):
                if out is None:
                    fs, at = file_system(self.path)
                    fs.create_dir(at)
                    out = fs.open_output_stream(posixpath.join(at, f"_{name}"), compression=None)
                record = _record({c: batch.column(c)[k].as_py() for c in ("record_id", "target_uri", "payload_digest", "refers_to", "payload")}, date)
                out.write(gzip.compress(record, 4))  # each on its own, as is usual
        if out is not None:
            out.close()
        return _Written(name if out is not None else None)

    def commit(self, messages: list) -> None:
        fs, at = file_system(self.path)
        fs.create_dir(at)
        for x in messages:
            if x is not None and x.name:
                fs.move(posixpath.join(at, f"_{x.name}"), posixpath.join(at, x.name))


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)`` and ``df.write.format("warc").mode("append").save(path)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("web archives are only appended to")
        return WarcWriter(dict(self.options))


def register_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, with conditions pushed down to its reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a record under ``path``.

    The payload is the html in UTF-8; a null is an empty payload. Of records
    with equal payloads of ``least_bytes`` or more, that with the largest
    ``page_id`` holds the payload and the others refer to it. Rows without an
    id, and rows that share the largest id, hold their own.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = F.octet_length("payload") >= least_bytes
    holders = rows.where(large).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    refers = F.when(large & (F.col("holder") != F.col("page_id")), urn("holder"))
    records = rows.join(holders.select("digest", "holder"), "digest", "left").select(
        F.coalesce(urn("page_id"), F.lit("<urn:page:>")).alias("record_id"),
        "target_uri",
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        refers.alias("refers_to"),
        "payload",
    )
    register_warc(pages.sparkSession)
    records.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages of an archive made by ``archive_pages``: id, payload size and digest, record type, and the page referred to."""
    register_warc(spark)
    page = lambda c: F.expr(f"try_cast(regexp_extract({c}, '<urn:page:(-?[0-9]+)>', 1) as bigint)")
    return spark.read.format("warc").load(path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def web_archive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages into a new work folder and list the records read back."""
    path = new_work_dir(spark, "warc")
    archive_pages(spark.read.parquet(f"{base_dir}/pages.parquet"), path)
    return archived_pages(spark, path)
