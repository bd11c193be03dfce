"""Draws the documents of a corpus that look most like a target collection.

Importance resampling weighs a document by how much likelier its features, the
runs of one to three words, are in the target than in the corpus. Features are
hashed into buckets, so the weights of all features are one array, and a
document's weight is a sum over that array. Noise that depends on the id alone
turns the highest scores into a random draw without replacement.

No task sorts the scores to find where the draw ends. A quickselect over the
cluster does: each round takes random rows as pivots, counts exactly how many
rows lie before and after each of them, and goes on between the two pivots
around the wanted place. Only the rows drawn are sorted and ranked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.words import split_words, utf8_texts
from logtide.operators.ordering import rank_rows
from logtide.session import cut_lineage

BUCKETS = 10_000
#: Longest run of words that is a feature.
RUN_WORDS = 3
#: Pivots of a round; each round leaves about one part in this many.
_PIVOTS = 32


def feature_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The features of a UTF-8 text, piece by piece: the number of words, and the buckets of the runs that end in them."""
    before: list[bytes] = []
    for piece in split_words(text):
        own = before + piece
        runs = [piece]
        for n in range(2, RUN_WORDS + 1):
            tail = own[max(0, len(before) - n + 1) :]
            runs.append(map(b" ".join, zip(*(tail[k:] for k in range(n)), strict=False)))
        yield len(piece), np.fromiter(map(zlib.crc32, chain(*runs)), np.uint32) % BUCKETS
        before = own[1 - RUN_WORDS :]


def count_features(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in utf8_texts(batch.column("text")):
                for _, found in feature_buckets(text):
                    counts += np.bincount(found, minlength=BUCKETS)
        some = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(some.astype(np.int32)), pa.array(counts[some])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def feature_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the log of how much likelier it is in the target, rounded down."""
    in_corpus, in_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratio = lambda s, t: float((t + 1) * in_corpus) / float((s + 1) * in_target)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """A thousandfold Gumbel variable made from the id, rounded down; a null id counts as an empty text."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` (weight and noise) for every row of ``docs``."""

    def weigh(texts: pa.Array) -> pa.Array:
        found = []
        for text in utf8_texts(texts):
            words = features = weight = 0
            for n, buckets in feature_buckets(text):
                words, features, weight = words + n, features + len(buckets), weight + int(gains[buckets].sum())
            found.append((words, features, weight))
        columns = zip(*found, strict=True) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], ["n_words", "n_features", "weight"])

    weighed = docs.select("doc_id", F.arrow_udf(weigh, "n_words long, n_features long, weight long")("text").alias("w"))
    return weighed.select("doc_id", "w.*").withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))


def find_place(keys: DataFrame, place: int) -> Column | None:
    """The key in a given place, from 1, when the structs of longs in column ``key`` are sorted; None if there is none.

    Each round counts the keys before, at and after each of some random keys.
    If none of those has the wanted place, the keys between two of them go on.
    """
    turn = 0
    while chosen := sorted({x.key for x in keys.orderBy(F.xxhash64("key", F.lit(turn))).limit(_PIVOTS).collect()}):
        pivots = [F.struct(*(F.lit(v).cast("long").alias(c) for c, v in x.asDict().items())) for x in chosen]
        passed = F.size(F.filter(F.array(*pivots), lambda x: x < F.col("key")))
        parts = keys.groupBy(passed, F.array_contains(F.array(*pivots), F.col("key"))).count().collect()
        for k, is_pivot, n in sorted(map(tuple, parts)):
            if place <= n:
                break
            place -= n
        else:
            return None
        if is_pivot:
            return pivots[k]
        if k:
            keys = keys.where(F.col("key") > pivots[k - 1])
        if k < len(pivots):
            keys = keys.where(F.col("key") < pivots[k])
        turn += 1
    return None


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the texts that have ``min_words`` words, those likeliest in ``target`` first.

    Both tables have ``text``, and ``docs`` has ``doc_id``; other columns are
    ignored. Returns for every row of ``docs``: ``doc_id``, ``n_words``,
    ``n_features``, ``weight``, ``score``, and ``rank`` (1 for the highest
    score; null if not drawn). Of equal scores, smaller ids come first and
    null ids last. Null and empty texts have no features and weight 0. Rows
    that share an id are judged each by its own text.
    """
    gains = feature_gains(count_features(docs), count_features(target))
    scored = cut_lineage(score_documents(docs, gains, seed).withColumn("row", F.monotonically_increasing_id()))
    order = {"lower": -F.col("score"), "no_id": F.col("doc_id").isNull(), "id": F.coalesce("doc_id", F.lit(0)), "row": F.col("row")}
    able = scored.withColumn("key", F.struct(*(x.cast("long").alias(c) for c, x in order.items())))
    long_enough = F.col("n_words") >= min_words
    wanted = able.where(long_enough).count() * percent // 100
    last = find_place(able.where(long_enough).select("key"), wanted) if wanted else None
    columns = ("doc_id", "n_words", "n_features", "weight", "score")
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = long_enough & (F.col("key") <= last)
    ranked = rank_rows(able.where(drawn), ["key"])
    return ranked.select(*columns, "rank").union(able.where(~drawn).select(*columns, F.lit(None).cast("long")))


def resampling_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twentieth of all documents that is most like the benchmark."""
    read = lambda name: spark.read.parquet(f"{base_dir}/{name}.parquet")
    found = resample(read("documents"), read("benchmark"), percent=5, min_words=20, seed=42)
    return found.select("doc_id", "n_features", "weight", "score", "rank")
