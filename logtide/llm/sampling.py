"""Held-out folds and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of ids that no model learns from: crc32 of the id as text, modulo 5, is 0.

    A null id counts as held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def training_ids(rows: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled rows (``doc_id``, ``label``) outside the held-out fold.

    The choice depends on a hash of the ids alone, so it is the same in every
    run and even over the table. The bound makes the result safe to broadcast.
    """
    rows = rows.select("doc_id", F.col(label).alias("label")).where(F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
