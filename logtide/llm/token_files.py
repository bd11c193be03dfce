"""Token ids of a corpus in Arrow files that open without copying.

Texts are encoded with a public tokenizer, joined in ``doc_id`` order with an
end id after each, and cut into sequences of one length. A token file holds
record batches with two columns of fixed-size lists: ``tokens``, and ``mask``,
which is false only on the padding after a file's last token. Any sequence is
found at a fixed offset, so a trainer maps the file and reads it in place.
Beside each token file lies an index of its documents.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.session import cut_lineage, new_work_dir

#: Texts are cut before each run of these, and only texts without other white space.
_PIECE = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = "\t\r\v\f\x1c\x1d\x1e\x1f\x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))
#: Encoded pieces that a Python worker keeps.
_CACHE_PIECES = 1_000_000
_SEQUENCES_PER_BATCH = 256


class _Pieces(dict):
    """The ids of text pieces, encoded when first asked for."""

    def __init__(self, tokenizer, code: str):
        self.split, self.merge, self.code = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize, code

    def __missing__(self, piece: str) -> bytes:
        ids = array(self.code, [token.id for word, _ in self.split(piece) for token in self.merge(word)]).tobytes()
        self[piece] = ids
        return ids


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    The tokenizer's own splitting never joins a character with white space
    after it, so the ids of a text are those of its pieces, cut before white
    space. Most pieces repeat, and encoding is far slower than a look-up.
    Texts with tabs, rarer white space or special tokens are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        small = self.tokenizer.get_vocab_size() <= 1 << 16
        self.dtype = np.dtype("u2" if small else "u4")
        self.known = _Pieces(self.tokenizer, "H" if small else "I")
        self.whole = [*_OTHER_SPACE, *(x.content for x in self.tokenizer.get_added_tokens_decoder().values())]

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, one after another as ``dtype``."""
        if any(x in text for x in self.whole):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        if len(self.known) > _CACHE_PIECES:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, _PIECE.findall(text)))


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The Arrow file system of a path or URI, and the path in it; local files are memory-mapped."""
    path = re.sub(r"^file:/+", "/", path)
    return (pa.fs.LocalFileSystem(use_mmap=True), path) if path.startswith("/") else pa.fs.FileSystem.from_uri(path)


class TokenWriter:
    """Packs token ids into sequences of one length and writes them batch by batch."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.length, self.room, self.dtype = length, length * _SEQUENCES_PER_BATCH, dtype
        item = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("tokens", pa.list_(item, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting, self.size, self.written = [], 0, 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= self.room:
            ids = np.concatenate(self.waiting)
            full = len(ids) - len(ids) % self.room
            for first in range(0, full, self.room):
                self._write(ids[first : first + self.room])
            self.waiting, self.size = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // self.length) * self.length, self.dtype)
        padded[: len(ids)] = ids
        columns = [pa.array(padded), pa.array(np.arange(len(padded)) < len(ids))]
        self.file.write_batch(
            pa.record_batch([pa.FixedSizeListArray.from_arrays(x, self.length) for x in columns], schema=self.schema)
        )
        self.written += len(ids)

    def close(self) -> None:
        if self.size:
            self._write(np.concatenate(self.waiting))
        self.file.close()


class TokenFile:
    """Random access to the tokens of one file, read in place."""

    def __init__(self, path: str):
        fs, at = file_system(path)
        self.file = pa.ipc.open_file(fs.open_input_file(at))
        self.batch_size = self.file.schema.field("tokens").type.list_size * _SEQUENCES_PER_BATCH
        self._at, self._tokens = -1, np.empty(0)

    def parts(self, start: int, n: int) -> Iterator[np.ndarray]:
        """The ``n`` tokens from ``start`` on, as views into the file's batches."""
        while n > 0:
            k, skip = divmod(start, self.batch_size)
            if k != self._at:
                self._at, self._tokens = k, self.file.get_batch(k).column("tokens").flatten().to_numpy()
            part = self._tokens[skip : skip + n]
            yield part
            start, n = start + len(part), n - len(part)


_MANIFEST = "part int, path string, n_docs long, n_tokens long"
_INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, sequence_length: int = 2048
) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into token files under ``folder``.

    Returns the manifest: ``path``, ``n_docs``, ``n_tokens`` and ``start``,
    the number of tokens in all files before it. Files follow each other in
    ``doc_id`` order, nulls first; rows that share an id are all kept. A null
    or empty text is just its end id. Other columns are ignored. An empty
    table gives no files. Each attempt of a task writes files of its own and
    only those of finished tasks are in the manifest, so readers go by it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = index = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                words = encoder(tokenizer_file)
                path = f"{folder}/tokens-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.arrow"
                fs, at = file_system(path)
                fs.create_dir(os.path.dirname(at))
                sink, index_sink = fs.open_output_stream(at), fs.open_output_stream(f"{at}.index")
                out, index = TokenWriter(sink, words.dtype, sequence_length), pa.ipc.new_file(index_sink, _INDEX)
                end, start, n_docs = np.array([end_id], words.dtype).tobytes(), 0, 0
            sizes = []
            for text in batch.column("text"):
                ids = np.frombuffer(words.encode(text.as_py() or "") + end, words.dtype)
                out.add(ids)
                sizes.append(len(ids))
            sizes = np.array(sizes, np.int64)
            starts = start + np.cumsum(sizes) - sizes
            index.write_batch(pa.record_batch([batch.column("doc_id"), starts, sizes], schema=_INDEX))
            start, n_docs = start + int(sizes.sum()), n_docs + len(sizes)
        if out is not None:
            for x in (out, sink, index, index_sink):
                x.close()
            row = [[TaskContext.get().partitionId()], [path], [n_docs], [start]]
            types = (pa.int32(), pa.string(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(x, t) for x, t in zip(row, types, strict=True)], ["part", "path", "n_docs", "n_tokens"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = cut_lineage(ordered.mapInArrow(write, _MANIFEST))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_documents(manifest: DataFrame) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the tokens of all documents before it in all files; the
    checksum is that of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            tokens = TokenFile(file["path"])
            fs, at = file_system(file["path"] + ".index")
            index = pa.ipc.open_file(fs.open_input_file(at))
            for k in range(index.num_record_batches):
                batch, checks = index.get_batch(k), []
                starts, sizes = (batch.column(x).to_numpy() for x in ("start", "n_tokens"))
                for start, n in zip(starts.tolist(), sizes.tolist(), strict=True):
                    check = 0
                    for part in tokens.parts(start, n):
                        check = zlib.crc32(part.astype("<u4"), check)
                    checks.append(check)
                columns = [batch.column("doc_id"), starts + file["start"], sizes, pa.array(checks, pa.int64())]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = manifest.select("path", "start").repartition(F.col("path"))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` into a new work folder and list their documents as read back."""
    folder = new_work_dir(docs.sparkSession, "tokens")
    return read_token_documents(write_token_files(docs, folder, tokenizer_file or default_tokenizer()))


def token_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token files of all documents, and what they hold for each."""
    return tokenize_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
