"""Turns a table of documents into token files for training.

Each stage takes the documents that the one before it kept. Stages are written
as Parquet, so a lost executor or a later failure never repeats them.

    run(spark, "hdfs:///corpus")

reads ``documents``, ``labels`` and ``benchmark`` from that folder
(``<name>.parquet``) and returns what the token files hold for each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.decontamination import find_contamination
from logtide.llm.mixing import LANGUAGE_WEIGHTS, mix, mixing_rates
from logtide.llm.quality import THRESHOLD, learn_quality, quality_score
from logtide.llm.simhash import near_duplicates
from logtide.llm.token_files import tokenize_documents
from logtide.session import cut_lineage, new_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= THRESHOLD)


def _same_row(docs: DataFrame, found: DataFrame) -> Column:
    """Matches documents with what was found about them by id and text, since ids can repeat or be null."""
    return docs["doc_id"].eqNullSafe(found["doc_id"]) & F.xxhash64(docs["text"]).eqNullSafe(found["text_hash"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id."""
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rows = cut_lineage(near_duplicates(hashed, shingle_words=3, max_bits=2, keep=("text_hash",)))
    # Rows without an id have no component of their own if nothing else has their fingerprint.
    group = ["component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    kept = rows.groupBy(*group).agg(first.alias("first")).select("first.doc_id", "first.text_hash")
    copies = rows.groupBy("doc_id", "text_hash").agg(F.count("*").alias("n")).where("n > 1")
    copies = cut_lineage(copies.join(kept, copies["doc_id"].eqNullSafe(kept["doc_id"]) & copies["text_hash"].eqNullSafe(kept["text_hash"]), "left_semi"))
    kept = cut_lineage(kept)
    chosen = docs.join(kept, _same_row(docs, kept), "left_semi")
    if copies.isEmpty():
        return chosen
    again = _same_row(docs, copies)
    return chosen.join(copies, again, "left_anti").union(docs.join(copies, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window_words=10, keep_hash=True).where("contaminated")
    return docs.join(found, _same_row(docs, found), "left_anti")


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with those of scarce languages repeated until the languages have their target shares."""
    rates = mixing_rates(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS)
    return mix(docs, rates)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents, and what they hold for each."""
    return tokenize_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_languages),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
