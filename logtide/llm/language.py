"""The language of texts, by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.buffers import row_sums
from logtide.llm.sampling import held_out, training_ids

#: Labelled texts that a model learns from at most.
MAX_TRAINING_ROWS = 20_000
#: Buckets that n-grams are hashed to, as a power of 2.
BUCKET_BITS = 15
UNKNOWN = "und"
_PIECE_CHARS = 1 << 19
_NGRAMS = (2, 3)


@cache
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


def _pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The letters of texts in pieces of bounded size: row numbers, code points, and where each row begins."""
    rows, parts, size = [], [], 0

    def piece():
        # Two gaps after each part keep its n-grams apart from the next one's.
        points = np.frombuffer("".join(f"{x}\0\0" for x in parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        return np.array(rows), _letters()[points], np.cumsum([0, *(len(x) + 2 for x in parts)])

    for row, text in enumerate(texts):
        text = (text.as_py() or "").lower()
        for first in range(0, len(text), _PIECE_CHARS):
            rows.append(row)
            parts.append(text[max(0, first - 2) : first + _PIECE_CHARS])
            size += len(parts[-1])
            if size >= _PIECE_CHARS:
                yield piece()
                rows, parts, size = [], [], 0
    if rows:
        yield piece()


def _buckets(points: np.ndarray, n: int) -> np.ndarray:
    """The hash bucket of the n-gram that ends at each code point; the first ones lack their beginning."""
    code = np.full(len(points), n, np.uint32)
    for k in range(n):
        code[k:] = (code[k:] ^ points[: len(points) - k]) * np.uint32(2654435761)
        code ^= code >> np.uint32(15)
    return code >> np.uint32(32 - BUCKET_BITS)


@dataclass
class LanguageModel:
    """Log probabilities of the n-gram buckets (a row for each language) and of the languages."""

    languages: list[str]
    ngrams: np.ndarray
    prior: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        scores = np.tile(self.prior, (len(texts), 1))
        letters = np.zeros(len(texts))
        for rows, points, at in _pieces(texts):
            np.add.at(letters, rows, row_sums(points > 0, at))
            for n in _NGRAMS:
                buckets = _buckets(points, n)
                for k, table in enumerate(self.ngrams):
                    np.add.at(scores[:, k], rows, row_sums(table[buckets], at))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = scores.argmax(axis=1)
        share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        found = [self.languages[k] if some else UNKNOWN for k, some in zip(best, letters > 0, strict=True)]
        return found, np.where(letters > 0, share, 0.0)


def learn_languages(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``max_rows`` documents outside the held-out fold.

    Rows without a language are skipped. Counts are summed by task, and the
    bounded sample is dealt over few tasks, so little reaches the driver.
    """
    chosen = training_ids(docs, "lang", max_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").repartition(8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[int, np.ndarray]] = {}
        for batch in batches:
            labels = np.array(batch.column("label").to_pylist(), object)
            for label in set(labels):
                n, counts = found.get(label, (0, np.zeros(1 << BUCKET_BITS, np.int64)))
                own = batch.column("text").filter(pa.array(labels == label))
                for _, points, _ in _pieces(own):
                    for size in _NGRAMS:
                        counts += np.bincount(_buckets(points, size), minlength=len(counts))
                found[label] = n + len(own), counts
        for label, (n, counts) in found.items():
            yield pa.record_batch([pa.array([label]), pa.array([n]), pa.array([counts])], ["label", "n", "counts"])

    found = sample.mapInArrow(count, "label string, n long, counts array<long>").toArrow().to_pylist()
    languages = sorted({x["label"] for x in found})
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    docs_of = np.zeros(len(languages))
    for x in found:
        k = languages.index(x["label"])
        counts[k] += x["counts"]
        docs_of[k] += x["n"]
    ngrams = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, ngrams, np.log((docs_of + 1) / max(docs_of.sum(), 1)))


def language(text: Column, model: LanguageModel) -> Column:
    """The language of a text column and its probability, as a struct of ``lang_pred`` and ``score``."""
    shared = SparkSession.active().sparkContext.broadcast(model)  # bounded: buckets x languages

    def predict(texts: pa.Array) -> pa.Array:
        found, score = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(score)], ["lang_pred", "score"])

    return F.arrow_udf(predict, "lang_pred string, score double")(text)


def predict_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for every row of ``docs``, learnt from its own labels.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if no row has a language to learn from.
    """
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), learn_languages(docs)).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of all documents."""
    return predict_languages(spark.read.parquet(f"{base_dir}/documents.parquet"))
