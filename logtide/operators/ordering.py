"""Log-order numbering and export ordering.

Sequence numbers are dense per server in log order. Rather than one window
over a whole server (which would put a server's entire log in one task), each
file is numbered by its own window and offset by the running total of the
row counts of the server's earlier files. The per-file count table has one
row per file, so it is tiny compared with the events it numbers. Ranks over a
whole table are counted in the same way, over sorted ranges instead of files.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.names import file_suffix, log_base
from logtide.operators.reports import MANIFEST_KEYS
from logtide.session import cut_lineage


def assign_sequence(
    df: DataFrame,
    out: str = "seq",
    file_col: str = "binlog_filename",
    order_cols: tuple[str, ...] = ("binlog_position", "id"),
    start: int = 1,
) -> DataFrame:
    """Number rows densely per server (file base) by (numeric suffix, order_cols)."""
    in_file = Window.partitionBy(file_col).orderBy(*order_cols)
    numbered = df.withColumn("_rn", F.row_number().over(in_file))
    counts = (
        df.groupBy(file_col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_base", log_base(file_col))
        .withColumn("_suffix", file_suffix(file_col))
    )
    earlier = Window.partitionBy("_base").orderBy("_suffix").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(file_col, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        numbered.join(offsets, file_col, "inner")
        .withColumn(out, (F.col("_offset") + F.col("_rn") + (start - 1)).cast("bigint"))
        .drop("_rn", "_offset")
    )


def rank_rows(df: DataFrame, order: list[str | Column], out: str = "rank") -> DataFrame:
    """Number all rows from 1 in the given order, which should leave few ties.

    Rows are sorted in ranges, each in its own task. A row's rank is its place
    in its range plus the sizes of the ranges before; only those sizes, one
    for each task, reach the driver.
    """
    # The id holds the number of the range in its upper bits and the place in the range in the lower 33.
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = cut_lineage(placed.withColumns({"_range": F.shiftright("_at", 33), "_at": F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))}))
    sizes = sorted(placed.groupBy("_range").count().collect())
    before = accumulate((n for _, n in sizes), initial=0)
    offsets = df.sparkSession.createDataFrame([(k, n) for (k, _), n in zip(sizes, before)], "_range long, _before long")
    return placed.join(offsets, "_range").withColumn(out, F.col("_before") + F.col("_at") + 1).drop("_range", "_at", "_before")


def order_for_export(manifest: DataFrame) -> DataFrame:
    """Rank manifest rows by earliest binlog time, ties by file, schema, table."""
    rows = manifest.select(*MANIFEST_KEYS, "min_binlog_timestamp")
    return rank_rows(rows, ["min_binlog_timestamp", *MANIFEST_KEYS], "export_rank")
