"""Removes long byte strings that occur more than once in a corpus.

A suffix array would tell all repeats, but one suffix for each byte is too
much to move. Here only suffixes at anchors are sorted. Every window of the
wanted length picks one anchor in it, the place where the hash of a few bytes
is lowest, so equal windows pick the same one and no repeat is missed. An
anchor stands for all windows that pick it; their union is its context.

1. Contexts are counted by hash. All windows of a repeated one are repeats.
2. A context that occurs once can still share some windows with others that
   begin with the same bytes at the anchor. Those contexts are sorted: tasks
   exchange sorted runs of suffixes, front-coded so that a suffix holds only
   what differs from the one before, and merge them with loser trees that
   remember common prefixes and never compare them again. The merge yields the
   common prefix lengths, from which all shared windows follow. Where very
   many contexts begin alike, as around a passage that much of the corpus
   has, no task could hold them all; there each window is counted by hash.
3. Texts are read again without the bytes that repeated windows cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.buffers import text_chunks
from logtide.session import cut_lineage

_GRAM = 12
_PIECE_BYTES = 1 << 20
#: Contexts that are merged together, on average, and bytes of suffixes that a task sorts at a time.
_MERGE_ROWS = 20_000
#: Contexts with the same core that are merged at most; of more, the windows are counted.
_CROWD = 2_000
#: Contexts whose windows are hashed at a time.
_HASH_ROWS = 1_000
_RUN_BYTES = 16 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_ANCHORS = "doc_id long, text_hash long, core long, context long, before int, after int, anchors array<int>"
_RUNS = "part int, core array<long>, context array<long>, shared array<int>, rest array<binary>, left array<binary>"
_SHARED = "core long, context long, before int, after int"
_WINDOWS = "core long, context long, offset int, window long"


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class _Hashes:
    """Hashes of any stretch of a buffer, from sums over its beginnings."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, int(len(data) + 1).bit_length())
        up, self.down = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.down[start])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    n = -(-len(values) // width) * width
    blocks = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def find_anchors(data: np.ndarray, at: np.ndarray, length: int, core: int) -> list[np.ndarray]:
    """Row, anchor, first and last window start, core hash and context hash, for texts that follow each other in ``data``."""
    if len(data) < length:
        return [np.empty(0, np.int64)] * 4 + [np.empty(0, np.uint64)] * 2
    hashes = _Hashes(data)
    places = np.arange(len(data) - _GRAM + 1)
    keys = hashes.of(places, places + _GRAM) & np.uint64(~((1 << 31) - 1) & (1 << 64) - 1) | places.astype(np.uint64)
    chosen = (_lowest(keys, length - core + 1)[: len(data) - length + 1] & np.uint64((1 << 31) - 1)).astype(np.int64)
    ends = np.repeat(at[1:], np.diff(at))
    starts = np.flatnonzero(np.arange(length, len(data) + 1) <= ends[: len(chosen)])
    chosen = chosen[starts]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(starts) != 1)])) if len(starts) else starts
    anchor, first = chosen[new], starts[new]
    last = starts[np.append(new[1:], len(starts)) - 1] if len(new) else new
    row = np.searchsorted(at, anchor, "right") - 1
    shape = _mix(((anchor - first) * 65536 + (last - first)).astype(np.uint64))
    return [row, anchor - at[row], first - at[row], last - at[row], hashes.of(anchor, anchor + core), hashes.of(first, last + length) ^ shape]


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the common prefix of two strings that share ``known`` bytes."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For each of some sorted strings: how much it shares with the one before, and the rest."""
    shared = [0, *map(common_prefix, strings, strings[1:])][: len(strings)]
    return shared, [x[n:] for x, n in zip(strings, shared, strict=True)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded sorted runs: run, place in it, and common prefix with the string before, in order.

    A loser tree holds, for each run, its next string and how much of it
    agrees with the last string given out. Of two strings, the one that agrees
    more comes first; only if they agree equally are they compared, from there on.
    """
    size = 1 << max(1, (len(runs) - 1).bit_length())
    place, agree = [0] * size, [0] * size
    text = [rest[0] if rest else None for _, rest in runs] + [None] * (size - len(runs))
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        x, y = text[a], text[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if agree[a] != agree[b]:
            return (a, b) if agree[a] > agree[b] else (b, a)
        n = common_prefix(x, y, agree[a])
        a, b = (a, b) if n == len(x) or n < len(y) and x[n] < y[n] else (b, a)
        agree[b] = n
        return a, b

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while text[best] is not None:
        yield best, place[best], agree[best]
        shared, rest = runs[best]
        place[best] += 1
        k = place[best]
        if k < len(rest):
            text[best], agree[best] = text[best][: shared[k]] + rest[k], shared[k]
        else:
            text[best] = None
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def shared_windows(after: np.ndarray, after_shared: np.ndarray, left: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of some contexts, sorted by what follows the anchor: which windows another one has too.

    ``after`` is the length of what follows and ``after_shared`` what it shares
    with the context before; ``left`` is what precedes the anchor. Returns the
    largest reach of shared windows before the anchor and after it, or -1.
    """
    n = len(left)
    back = [x[::-1] for x in left]
    order = sorted(range(n), key=back.__getitem__)
    back_shared = np.array([0, *(common_prefix(back[a], back[b]) for a, b in zip(order, order[1:], strict=False))])
    order, before = np.array(order), np.array([len(x) for x in left])
    most_before, most_after = np.full(n, -1), np.full(n, -1)
    for offset in range(int(before.max()) + 1):  # of the anchor in the window
        able = np.flatnonzero((before >= offset) & (after >= length - offset))
        if len(able) < 2:
            continue
        left_class = np.empty(n, np.int64)
        left_class[order] = np.cumsum(back_shared < offset)
        both = (np.cumsum(after_shared < length - offset) * (n + 1) + left_class)[able]
        _, of, counts = np.unique(both, return_inverse=True, return_counts=True)
        found = able[counts[of] > 1]
        most_before[found] = offset
        most_after[found] = np.maximum(most_after[found], length - offset)
    return most_before, most_after


def context_windows(left: list[bytes], right: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of some contexts: the context's place in the list, the anchor's offset in the window, and a hash."""
    before, after = (np.array([len(x) for x in side], np.int64) for side in (left, right))
    data = np.frombuffer(b"".join(x for both in zip(left, right, strict=True) for x in both), np.uint8)
    n = before + after - length + 1
    row = np.repeat(np.arange(len(n)), n)
    step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    start = (np.cumsum(before + after) - before - after)[row] + step
    return row, before[row] - step, _Hashes(data).of(start, start + length)


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """The bytes of each text covered by a string of ``length`` bytes that also starts elsewhere.

    ``docs`` has ``doc_id``, ``text_hash`` and ``text``. Returns the first two
    and ``spans`` for texts that have any: ``anchors``, and how many bytes to
    remove ``before`` and ``after`` each of them. What they cover can overlap.
    """
    core = max(length // 3, _GRAM)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, at in text_chunks(batch.column("text"), _PIECE_BYTES):
                # A text longer than a piece is cut into pieces that share all but one byte of a window.
                for begin in range(0, max(1, len(data) - length + 1), _PIECE_BYTES):
                    own = data[begin : begin + _PIECE_BYTES + length - 1]
                    row, *places, a, b = find_anchors(own, at if len(at) > 2 else np.array([0, len(own)]), length, core)
                    if len(row):
                        # A text that repeats itself has the same context again and again; it takes one row.
                        order = np.lexsort((b, a, row))
                        row, a, b, anchor, first, last = (x[order] for x in (row, a, b, *places))
                        new = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
                        positions = pa.ListArray.from_arrays(np.append(new, len(row)).astype(np.int32), pa.array((anchor + begin).astype(np.int32)))
                        ids = [batch.column(x).take(pa.array(row[new] + done)) for x in ("doc_id", "text_hash")]
                        hashes = [pa.array(x[new].view(np.int64)) for x in (a, b)]
                        sides = [pa.array(x[new].astype(np.int32)) for x in (anchor - first, last + length - anchor)]
                        yield pa.record_batch([*ids, *hashes, *sides, positions], ["doc_id", "text_hash", "core", "context", "before", "after", "anchors"])
                    if len(at) > 2:
                        break
                done += len(at) - 1

    found = cut_lineage(docs.where(F.octet_length("text") >= length).select("doc_id", "text_hash", "text").mapInArrow(anchors, _ANCHORS))
    own = ("doc_id", "text_hash", "anchor", "before", "after")
    places = found.select("*", F.size("anchors").alias("n"), F.col("anchors")[0].alias("anchor"))
    contexts = cut_lineage(places.groupBy("core", "context").agg(F.sum("n").alias("n"), *(F.first(x).alias(x) for x in own)))
    mixed = contexts.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
    mixed = cut_lineage(contexts.join(mixed, "core").select("core", "context", *own, (F.col("kinds") > _CROWD).alias("crowded")))
    n_mixed, n_crowded = mixed.agg(F.count("*"), F.count_if("crowded")).first()
    parts = max(1, -(-(n_mixed - n_crowded) // _MERGE_ROWS))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[bytes, bytes, int, int]]] = {}
        size = 0

        def sorted_runs():
            for part, rows in waiting.items():
                rows.sort()
                shared, rest = front_code([x[0] for x in rows])
                columns = [[part], [[x[2] for x in rows]], [[x[3] for x in rows]], [shared], [rest], [[x[1] for x in rows]]]
                types = [pa.int32(), *map(pa.list_, (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))]
                yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["part", "core", "context", "shared", "rest", "left"])

        for batch in batches:
            for text, of in zip(batch.column("text"), batch.column("contexts"), strict=True):
                data = text.as_buffer()
                for x in of.as_py():
                    suffix = data[x["anchor"] : x["anchor"] + x["after"]].to_pybytes()
                    left = data[x["anchor"] - x["before"] : x["anchor"]].to_pybytes()
                    waiting.setdefault(-1 if x["crowded"] else x["core"] % parts, []).append((suffix, left, x["core"], x["context"]))
                    size += len(suffix) + len(left) + 200
                if size > _RUN_BYTES:
                    yield from sorted_runs()
                    waiting, size = {}, 0
        yield from sorted_runs()

    def merge(table: pa.Table) -> pa.Table:
        table = {name: table.column(name).to_pylist() for name in ("core", "context", "shared", "rest", "left")}
        order = list(merge_runs(list(zip(table["shared"], table["rest"], strict=True))))
        # What follows an anchor is as long as the shared part and the rest of its own run say.
        after = np.array([table["shared"][r][k] + len(table["rest"][r][k]) for r, k, _ in order])
        before, reach = shared_windows(after, np.array([n for *_, n in order]), [table["left"][r][k] for r, k, _ in order], length)
        some = np.flatnonzero(before >= 0)
        key = lambda name: pa.array([table[name][order[i][0]][order[i][1]] for i in some], pa.int64())
        return pa.table([key("core"), key("context"), pa.array(before[some], pa.int32()), pa.array(reach[some], pa.int32())], ["core", "context", "before", "after"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                right, last = [], b""
                for n, rest in zip(run["shared"], run["rest"], strict=True):
                    last = last[:n] + rest
                    right.append(last)
                for k in range(0, len(right), _HASH_ROWS):
                    some = slice(k, k + _HASH_ROWS)
                    row, offset, window = context_windows(run["left"][some], right[some], length)
                    of = [pa.array(np.array(run[x][some], np.int64)[row]) for x in ("core", "context")]
                    yield pa.record_batch([*of, pa.array(offset.astype(np.int32)), pa.array(window.view(np.int64))], ["core", "context", "offset", "window"])

    def counted(runs: DataFrame) -> DataFrame:
        """What ``merge`` tells, for crowded cores: all windows of a context but those that no other one has."""
        alone = runs.mapInArrow(windows, _WINDOWS).groupBy("core", "offset", "window").agg(F.count("*").alias("n"), F.min("context").alias("context"))
        alone = alone.where("n = 1").groupBy("core", "context").agg(F.collect_list("offset").alias("alone"))
        every = F.sequence(F.lit(length) - F.col("after"), F.col("before"))
        found = mixed.where("crowded").join(alone, ["core", "context"], "left")
        found = found.select("core", "context", F.array_except(every, F.coalesce("alone", F.array().cast("array<int>"))).alias("shared")).where(F.size("shared") > 0)
        return found.select("core", "context", F.array_max("shared").alias("before"), (F.lit(length) - F.array_min("shared")).alias("after"))

    texts = docs.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "text")
    wanted = mixed.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("core", "context", "anchor", "before", "after", "crowded")).alias("contexts"))
    same = wanted["doc_id"].eqNullSafe(texts["id"]) & (wanted["text_hash"] == texts["hash"])
    partly = wanted.join(texts, same).select("text", "contexts").mapInArrow(runs, _RUNS)
    if n_crowded:
        partly = cut_lineage(partly)
        merged = partly.where("part >= 0").groupBy("part").applyInArrow(merge, _SHARED)
        partly = cut_lineage(merged.union(counted(partly.where("part < 0"))))
    else:
        partly = cut_lineage(partly.groupBy("part").applyInArrow(merge, _SHARED))
    whole = contexts.where("n > 1").select("core", "context", "before", "after")
    repeats = whole.union(partly).groupBy("core", "context").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    spans = found.select("doc_id", "text_hash", "anchors", "core", "context").join(repeats, ["core", "context"])
    return spans.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("anchors", "before", "after")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without bytes that a repeated string of ``length`` bytes covers.

    Texts are UTF-8; matches never cross texts, overlaps count, and strings are
    judged on the input. Returns for every row ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the other
    bytes. A null is an empty text. Other columns are ignored, and equal rows
    are copies of each other.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    spans = repeated_spans(rows, length).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "spans")

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = []
        for text, own in zip(texts, spans, strict=True):
            text, kept, at, n = text.as_buffer().to_pybytes(), [], 0, 0
            for start, end in sorted({(k - x["before"], k + x["after"]) for x in own.as_py() or () for k in x["anchors"]}):
                n += start > at or not n
                kept.append(text[at:start])
                at = max(at, end)
            kept = b"".join([*kept, text[at:]])
            found.append((len(text), len(text) - len(kept), n, kept))
        columns = list(zip(*found, strict=True)) or [()] * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["n_bytes", "n_removed", "n_spans", "kept"])

    same = rows["doc_id"].eqNullSafe(spans["id"]) & (rows["text_hash"] == spans["hash"])
    result = F.arrow_udf(cut, "n_bytes long, n_removed long, n_spans long, kept binary")("text", "spans")
    return rows.join(spans, same, "left").select("doc_id", result.alias("r")).select("doc_id", "r.*")


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of all documents without passages of 400 bytes or more that repeat."""
    found = remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
