"""Interval building blocks: merging integer intervals and range lookups.

Both avoid putting a whole key into one task. Merging runs in two phases:
first within fixed-width buckets of the number line, then across buckets on
the much smaller set of partial islands, so one hot key (a server UUID that
owns every transaction) still spreads over many tasks. Range lookups explode
each range into the buckets it covers and equi-join on ``(keys, bucket)``,
so a point meets only the one or two ranges that share its bucket instead
of every range of its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_BITS = 20


def _merge_pass(df: DataFrame, keys: Sequence[str], first: str, last: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(first, last)
    prev_max = F.max(last).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(prev_max.isNull() | (F.col(first) - 1 > prev_max), 1).otherwise(0)
    islands = df.withColumn("_island", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy(*keys, "_island").agg(F.min(first).alias(first), F.max(last).alias(last)).drop("_island")


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    first: str = "first",
    last: str = "last",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Union closed integer intervals per key, merging overlapping and adjacent ones.

    Returns ``keys + [first, last]`` with disjoint, non-adjacent intervals.
    """
    base = df.select(*keys, first, last).dropDuplicates()
    bucketed = base.withColumn("_bucket", F.shiftright(F.col(first), bucket_bits))
    partial = _merge_pass(bucketed, [*keys, "_bucket"], first, last).drop("_bucket")
    return _merge_pass(partial, keys, first, last)


def range_lookup(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    point: str,
    lo: str,
    hi: str,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    hi_inclusive: bool = False,
) -> DataFrame:
    """Inner-join each point to the range of the same key that contains it.

    Ranges must be disjoint per key; ``hi`` may be null for an open end, in
    which case the range reaches the key's largest point. The test is
    ``lo <= point < hi`` (``<= hi`` when inclusive). Points in no range are
    dropped; range columns other than the keys are appended.
    """
    pmax = points.groupBy(*keys).agg(F.max(point).alias("_pmax"))
    # No bucket beyond the last point is of use, however far a range reaches.
    top = F.least(F.col(hi) - (0 if hi_inclusive else 1), F.col("_pmax"))
    lo_bucket = F.shiftright(F.col(lo), bucket_bits)
    spread = (
        ranges.join(pmax, list(keys), "inner")
        .withColumn("_bucket", F.explode(F.sequence(lo_bucket, F.greatest(F.shiftright(top, bucket_bits), lo_bucket))))
        .drop("_pmax")
    )
    probe = points.withColumn("_bucket", F.shiftright(F.col(point), bucket_bits))
    joined = probe.join(spread, [*keys, "_bucket"], "inner").drop("_bucket")
    upper = F.col(point) <= F.col(hi) if hi_inclusive else F.col(point) < F.col(hi)
    return joined.filter((F.col(point) >= F.col(lo)) & (F.col(hi).isNull() | upper))
