"""Groups the words of a corpus with their misspellings.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. A rare word whose near word is much more frequent is taken for a
misspelling of it.

Words are never compared in pairs. An index has one bit for each word in a
bitset for each position and letter. A query reads its own letters and keeps
two kinds of sets of words: those that agree with it so far, and those that
differ by one edit so far, for which it looks one position ahead or behind
after an insertion or deletion. Each step is a few operations on whole bitsets,
so 64 words advance at a time.

An index of all words would make the work grow with the square of their number.
But one edit leaves the first or the last half of a word as it was, so words
meet only with those that share a half, in tasks of bounded size.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.words import utf8_texts
from logtide.session import cut_lineage

MIN_LETTERS = 7
#: One in so many words, by a hash of text id and word, loses a letter before words are counted.
DAMAGED = 31
#: How many times as frequent as a word its correct form is at least.
MIN_RATIO = 10

_PIECE_CHARS = 1 << 20
_COUNTED_WORDS = 200_000
#: Letters of the words that one task compares, on average, and bytes of a set for all queries of a step.
_TASK_LETTERS = 1 << 17
_STEP_BYTES = 1 << 20
_LETTER = "a-zÀ-ÿ"
_FOUND = "word string, n_near long, best_n long, best string"


def damaged_words(doc_id: int | None, text: str, min_letters: int = MIN_LETTERS) -> Iterator[tuple[str, int]]:
    """The long words of a text in lower case and how often it has them, after one in ``DAMAGED`` of them lost a letter."""
    runs, end = re.compile(f"[{_LETTER}]{{{min_letters},}}"), re.compile(f"[^{_LETTER}]")
    counts: Counter[str] = Counter()
    at = 0
    while at < len(text):
        stop = end.search(text, at + _PIECE_CHARS)
        stop = stop.start() if stop else len(text)
        counts.update(runs.findall(text, at, stop))
        at = stop
    for word, n in counts.items():
        drawn = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
        if drawn % DAMAGED == 0:
            k = drawn % len(word)
            word = word[:k] + word[k + 1 :]
        if len(word) >= min_letters:
            yield word, n


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """How often (``n``) each ``word`` occurs in all texts of ``docs`` (``doc_id``, ``text``); only A-Z become lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        rows = lambda: pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8_texts(batch.column("text")), strict=True):
                for word, n in damaged_words(doc_id, text.lower().decode(), min_letters):
                    counts[word] += n
                if len(counts) > _COUNTED_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """Bitsets over some words for each position and letter."""

    def __init__(self, letters: np.ndarray):
        """``letters`` has a row of code points for each word; 0 follows shorter words."""
        self.n, self.letters, self.bits = len(letters), [], []
        for column in letters.T:
            found, of = np.unique(column, return_inverse=True)
            member = np.zeros((len(found) + 1, -(-self.n // 64) * 64), bool)
            member[of, np.arange(self.n)] = True
            self.letters.append(found)
            self.bits.append(np.packbits(member, axis=1, bitorder="little").view(np.uint64))

    def at(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each of some letters, the set of words that have it at a position; the last bitset of a position is empty."""
        known = self.letters[position]
        k = np.minimum(np.searchsorted(known, letters), len(known) - 1)
        return self.bits[position][np.where(known[k] == letters, k, len(known))]

    def all(self) -> np.ndarray:
        return np.packbits(np.arange(-(-self.n // 64) * 64) < self.n, bitorder="little").view(np.uint64)


def near_sets(index: PositionIndex, queries: np.ndarray, length: int, first_half: bool) -> np.ndarray:
    """For each query, the set of words one edit away, where the shorter word of a pair has ``length`` letters.

    ``queries`` has a row of ``length`` or ``length + 1`` letters for each, and
    the index has words of both lengths. Pairs count that share their first
    half if ``first_half``, or else only those that don't.
    """
    every = index.all()
    agree = np.tile(every, (len(queries), 1))
    replaced, ahead, behind = (np.zeros_like(agree) for _ in range(3))
    half = agree if first_half else ~agree
    shorter = queries.shape[1] == length
    for k, letters in enumerate(queries.T):
        here = index.at(k, letters)
        if shorter:
            replaced = (replaced & here) | (agree & ~here)
            ahead = (ahead | agree) & index.at(k + 1, letters)
        else:
            behind = (behind & index.at(k - 1, letters) if k else behind) | agree
        agree = agree & here
        if k + 1 == length // 2:
            half = agree if first_half else ~agree
    short_words = index.at(length, np.zeros(1, queries.dtype))
    found = (replaced & short_words) | ((ahead | agree) & ~short_words) if shorter else behind & short_words
    return found & half & every


def _letters(words: np.ndarray, width: int) -> np.ndarray:
    return words.astype(f"U{width}").view(np.uint32).reshape(len(words), width)


def _compare(rows: pa.Table) -> pa.Table:
    """The near words of the words of one task, by the half that they share: how many there are, and the most frequent one."""
    found = []
    rows = rows.to_pandas()
    for (length, first_half), group in rows.groupby(["length", "first_half"]):
        indexed = group[group.indexed].sort_values(["n", "word"], ascending=[False, True])
        if not len(indexed):
            continue
        names, often = indexed.word.to_numpy(object), indexed.n.to_numpy()
        index = PositionIndex(_letters(names, length + 1))
        for size, queries in group.groupby(group.word.str.len()):
            step = max(1, _STEP_BYTES // (8 * len(index.all())))
            for k in range(0, len(queries), step):
                words = queries.word.to_numpy(object)[k : k + step]
                near = near_sets(index, _letters(words, size), length, first_half)
                counts = np.bitwise_count(near).sum(axis=1)
                some = np.flatnonzero(counts)
                # The words of an index are sorted, so that the first one found is the most frequent.
                bits = np.unpackbits(near[some].view(np.uint8), axis=1, bitorder="little")
                best = bits.argmax(axis=1)
                found.append((words[some], counts[some], often[best], names[best]))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [()] * 4
    types = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.table([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["word", "n_near", "best_n", "best"])


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (``word``, ``n``) that has near words: ``n_near``, the ``best`` of them, and its ``best_n``.

    The best is the most frequent one; of several, the first in code-point order.
    """
    # A pair shares the first or the last half; of which size, depends on the length of its shorter word.
    halves = F.expr(
        "flatten(transform(array(size - 1, size), x -> array("
        "struct(x as length, true as first_half, left(word, cast(x div 2 as int)) as half),"
        "struct(x as length, false as first_half, right(word, cast(x - x div 2 as int)) as half))))"
    )
    rows = words.withColumn("size", F.char_length("word")).select("word", "n", "size", F.explode(halves).alias("h"))
    rows = rows.select("word", "n", "size", "h.length", "h.first_half", F.xxhash64("h").alias("half"))
    sizes = rows.groupBy("half").agg(F.count("*").alias("words"), F.count_if(F.col("size") == F.col("length")).alias("shorter"), F.sum("size").alias("letters"))
    sizes = cut_lineage(sizes.where("words > 1 and shorter > 0").select("half", "letters"))
    parts = -(-(sizes.agg(F.sum("letters")).first()[0] or 1) // _TASK_LETTERS)
    # Words that share a common half are dealt to several indexes, and each of them is looked up in all.
    rows = rows.join(sizes, "half").withColumn("blocks", F.ceil(F.col("letters") / _TASK_LETTERS))
    rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    part = F.when(F.col("blocks") > 1, F.xxhash64("half", "block")).otherwise(F.pmod("half", F.lit(parts)))
    indexed = F.pmod(F.xxhash64("word"), F.col("blocks")) == F.col("block")
    rows = rows.select(part.alias("part"), "word", "n", "length", "first_half", indexed.alias("indexed"))
    found = rows.groupBy("part").applyInArrow(_compare, _FOUND)
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b"))
    return found.select("word", "n_near", F.col("b.word").alias("best"), (-F.col("b.n")).alias("best_n"))


def group_spellings(words: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """Name the correct form of each of the distinct ``words`` (``word``, ``n``).

    A word's ``form`` is the best of its near words if that is ``min_ratio``
    times as frequent, else null. ``root`` is where the forms of forms end, the
    word itself if it has none. Also returns ``n``, ``n_near`` (how many near
    words it has) and ``form_n`` (the form's ``n``).
    """
    own = near_words(words).withColumnRenamed("word", "of")
    forms = words.select("word", "n").join(own, F.col("word") == F.col("of"), "left")
    known = F.col("best_n") >= min_ratio * F.col("n")
    forms = forms.select("word", F.when(known, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("best_n")).alias("form_n"))
    forms = cut_lineage(forms)
    # Each round looks up the root so far of the root so far, so chains shrink to half their length.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = found.select("word", "root")
        if found.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents that occur twice or more."""
    words = count_words(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return group_spellings(cut_lineage(words.where("n >= 2")))
