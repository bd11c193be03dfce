"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint is 64 bits voted on by the hashes of its word shingles.
Texts link if their fingerprints differ in few bits. To find such pairs
without comparing all of them, each fingerprint becomes a point on a grid:
the number of bits set in each of its 16 segments of 4 bits. Flipping one bit
moves the point by one step along one axis, so the Manhattan distance of two
points is never more than the bit distance of their fingerprints. Points
within the wanted distance meet in a cell halfway between them; pairs that
meet are then verified on all 64 bits.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.graph import connected_components
from logtide.session import cut_lineage

#: Shingles of a long text that are hashed at a time.
_STEP = 1 << 16


def text_fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of UTF-8 ``text``; 0 if it has no words.

    Words are runs of non-space bytes with A-Z lower-cased. Every shingle
    votes, repeats included; a text of fewer words is one shingle. A bit is 1
    if over half of the shingle hashes have it set.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for first in range(0, n, _STEP):
        part = words[first : min(first + _STEP, n) + shingle_words - 1]
        if len(part) > shingle_words > 1:
            part = list(map(b" ".join, zip(*(part[i:] for i in range(shingle_words)), strict=False)))
        elif shingle_words > 1:
            part = [b" ".join(part)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(seed)), np.uint64, len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a long (its 64 bits); null counts as an empty text."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        found = (text_fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle_words) for x in texts)
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return F.arrow_udf(fingerprints, "long")(text)


def _segment_counts(bits: Column) -> Column:
    """16 numbers of 4 bits, each the number of bits set in that segment."""
    part = lambda shift: F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(0x1111111111111111))
    return part(0) + part(1) + part(2) + part(3)


def _within_one_step(cell: Column) -> Column:
    """The cell itself and those that lie one step along one axis from it."""
    around = [cell]
    for axis in range(0, 64, 4):
        step = 1 << axis
        count = F.shiftrightunsigned(cell, axis).bitwiseAND(F.lit(15))
        around += [F.when(count < 4, cell + F.lit(step)), F.when(count > 0, cell - F.lit(step))]
    return F.explode(F.array(*around))


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a < b`` of the distinct longs in column ``fingerprint`` that differ in at most ``max_bits`` bits."""
    cells = fingerprints.select(F.col("fingerprint"), _segment_counts(F.col("fingerprint")).alias("cell"))
    for _ in range((max_bits + 1) // 2):
        cells = cells.select("fingerprint", _within_one_step(F.col("cell")).alias("cell")).where("cell is not null")
    if max_bits > 2:
        cells = cells.distinct()
    a = cells.select(F.col("fingerprint").alias("a"), "cell")
    b = cells.select(F.col("fingerprint").alias("b"), "cell")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # Cells are many times the fingerprints from which their size is estimated: never broadcast them.
    return a.join(b.hint("merge"), "cell").where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, keep: tuple[str, ...] = ()) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest ``doc_id`` reachable, for every row of ``docs``, and the columns
    named by ``keep``; others are ignored. Equal texts have equal fingerprints and always link, texts
    without words among them. Only distinct fingerprints are compared, so a
    group of copies costs no more than one text. A row without a ``doc_id``
    gets the component of its fingerprint, or null if no other row has that
    fingerprint, and links nothing.
    """
    marked = cut_lineage(docs.select("doc_id", *keep, fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    groups = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    # The number of groups grows with the documents, so joins with them never pass through the driver.
    first = lambda side: groups.select(F.col("fingerprint").alias(side), F.col("first").alias(f"first_{side}")).hint("merge")
    links = near_fingerprints(groups, max_bits).join(first("a"), "a").join(first("b"), "b")
    linked = connected_components(links.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    groups = groups.join(linked.hint("merge"), groups["first"] == linked["node"], "left")
    groups = groups.select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return marked.join(groups.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id", *keep)


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    found = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
