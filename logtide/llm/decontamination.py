"""Finds passages of benchmark items in documents.

A document is contaminated if it holds a window of an item: a number of
consecutive words, or the whole item if that is shorter. A set join with
prefix filtering finds them. Windows and documents are sets of word shingles;
as a window counts only if all its shingles occur, its rarest shingle alone is
a necessary prefix. Documents are joined on that one, and only where it occurs
is the rest of the window looked up, at its exact place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.words import words
from logtide.session import cut_lineage

SHINGLE_WORDS = 3
_ROW = ("doc_id", "text_hash")


def _shingles(text_words: Column, width: int) -> Column:
    """One struct for each word: its position ``pos`` and the shingle ``w0``, ``w1``... that begins with it."""
    from_word = lambda k: F.slice(text_words, k + 1, F.greatest(F.size(text_words), F.lit(1)))
    return F.posexplode(F.arrays_zip(*(from_word(k).alias(f"w{k}") for k in range(width))))


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """The distinct windows of each item: ``item_id`` (text), ``window`` (its words) and their number ``n``."""
    own = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window_words + 1, F.lit(1)))
    cut = own.where("item_id is not null and size(w) > 0").select("item_id", "w", F.explode(starts).alias("start"))
    cut = cut.select("item_id", F.slice("w", F.col("start"), window_words).alias("window")).distinct()
    return cut.withColumn("n", F.size("window"))


def _occurrences(docs: DataFrame, windows: DataFrame, width: int) -> DataFrame:
    """Where windows occur whole in documents: the row's key, ``start`` and ``window``; shingles have ``width`` words."""
    columns = [f"w{k}" for k in range(width)]
    last = F.col("n") - width
    parts = windows.select("window", "n", _shingles(F.col("window"), width)).where(F.col("pos") <= last)
    parts = cut_lineage(parts.select("window", "n", F.col("pos").alias("offset"), F.concat_ws(" ", *(f"col.{c}" for c in columns)).alias("shingle"), F.xxhash64(*(f"col.{c}" for c in columns)).alias("key")))
    # The keys are longs and few, so that the planner can send them to the documents.
    keys = cut_lineage(parts.select("key").distinct())
    found = docs.select(*_ROW, _shingles(F.col("w"), width)).select(*_ROW, "pos", F.col("col.*"))
    found = found.withColumn("key", F.xxhash64(*columns)).join(keys, "key", "left_semi")
    found = cut_lineage(found.select(*_ROW, "pos", F.concat_ws(" ", *columns).alias("shingle")))

    counts = found.groupBy("shingle").agg(F.count("*").alias("often"))
    rarest = (
        parts.join(counts, "shingle", "left")
        .groupBy("window", "n")
        .agg(F.min(F.struct(F.coalesce("often", F.lit(0)).alias("often"), "offset", "shingle")).alias("first"))
        .where("first.often > 0")
        .select("window", "n", F.col("first.offset").alias("offset"), F.col("first.shingle").alias("shingle"))
    )
    starts = found.join(rarest, "shingle").where("pos >= offset").select(*_ROW, (F.col("pos") - F.col("offset")).alias("start"), "window", "n").distinct()
    wanted = starts.join(parts.select("window", "offset", "shingle"), "window").withColumn("pos", F.col("start") + F.col("offset"))
    same_row = wanted["doc_id"].eqNullSafe(found["doc_id"]) & (wanted["text_hash"] == found["text_hash"])
    there = wanted.join(found.distinct(), same_row & (wanted["pos"] == found["pos"]) & (wanted["shingle"] == found["shingle"]), "left_semi")
    whole = there.groupBy(*_ROW, "start", "window", "n").agg(F.count("*").alias("present"))
    return whole.where(F.col("present") == F.col("n") - width + 1).select(*_ROW, "start", "window", "n")


def find_contamination(docs: DataFrame, items: DataFrame, window_words: int = 10, keep_hash: bool = False) -> DataFrame:
    """Per row of ``docs``: which benchmark items share a window with it, and how many of its words they cover.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Returns ``doc_id``, ``n_words``,
    ``n_hit`` (words inside any occurring window), ``item_ids`` (sorted as
    text) and ``contaminated``. Null and empty texts have no words; items
    without words or without an id match nothing. Rows that share an id are
    judged each by its own text.
    """
    unwanted = [] if keep_hash else ["text_hash"]
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w"))
    windows = cut_lineage(item_windows(items, window_words))
    # Windows of one or two words have no longer shingle; most benchmarks have none.
    widths = [x[0] for x in windows.select(F.least("n", F.lit(SHINGLE_WORDS))).distinct().collect()]
    hits = None
    for width in sorted(widths):
        of_width = windows.where(F.least("n", F.lit(SHINGLE_WORDS)) == width).select("window", "n").distinct()
        own = _occurrences(rows, of_width, width)
        hits = own if hits is None else hits.union(own)
    result = rows.select("doc_id", "text_hash", F.size("w").cast("long").alias("n_words"))
    if hits is None:
        none = {"n_hit": F.lit(0).cast("long"), "item_ids": F.array().cast("array<string>"), "contaminated": F.lit(False)}
        return result.withColumns(none).drop(*unwanted)
    hits = cut_lineage(hits)
    spans = hits.groupBy(*_ROW).agg(F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("n")).alias("end")))).alias("spans"))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    grow = lambda a, x: F.struct(F.greatest(a["end"], x["end"]).alias("end"), (a["n"] + F.greatest(x["end"] - F.greatest(a["end"], x["start"]), F.lit(0))).alias("n"))
    spans = spans.select(*_ROW, F.aggregate("spans", start, grow)["n"].cast("long").alias("n_hit"))
    of_items = hits.select(*_ROW, "window").distinct().join(windows.select("window", "item_id"), "window")
    of_items = of_items.groupBy(*_ROW).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    for more in (spans, of_items):
        more = more.withColumnRenamed("doc_id", "id").withColumnRenamed("text_hash", "hash")
        result = result.join(more, result["doc_id"].eqNullSafe(more["id"]) & (result["text_hash"] == more["hash"]), "left").drop("id", "hash")
    found = {"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "item_ids": F.coalesce("item_ids", F.array().cast("array<string>"))}
    return result.withColumns(found).withColumn("contaminated", F.col("n_hit") > 0).drop(*unwanted)


def contamination_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages of at least 10 words in all documents."""
    read = lambda name: spark.read.parquet(f"{base_dir}/{name}.parquet")
    found = find_contamination(read("documents"), read("benchmark"), window_words=10)
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")
