"""Each stage of the corpus pipeline on small made-up documents, with repeated and missing ids."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def made_up_text(seed, n=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(n)) + "."


@pytest.fixture
def table(spark):
    return lambda rows: spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows], SCHEMA)


def test_one_document_of_each_group_stays(spark, table):
    a, b, c, d = map(made_up_text, range(4))
    docs = table([(1, a), (1, a), (1, a), (2, a), (3, b), (3, a), (4, c), (None, c), (None, d), (None, d), (5, None), (6, "")])
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((x.doc_id, x.text) for x in kept.collect()), key=str) == sorted([(1, a), (3, b), (4, c), (None, d), (5, None)], key=str)


def test_only_the_contaminated_text_of_an_id_goes(spark, table, tmp_path):
    a, b, passage = made_up_text(1), made_up_text(2), made_up_text(3, 15)
    spark.createDataFrame([(7, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table([(1, a), (1, f"{b} {passage}"), (2, b), (None, passage), (None, b), (3, None)])
    kept = pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(((x.doc_id, x.text) for x in kept.collect()), key=str) == sorted([(1, a), (2, b), (None, b), (3, None)], key=str)


def test_whole_pipeline(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = {x.doc_id: x.quality for x in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    good = pipeline.drop_low_quality(spark, docs, small_dir)
    assert good.columns == docs.columns
    stay = {x.doc_id for x in good.select("doc_id").collect()}
    right = [(i in stay) == (q == 1) for i, q in labels.items()]
    assert sum(right) > 0.95 * len(right)
    mixed = pipeline.mix_languages(spark, good, small_dir)
    assert mixed.columns == docs.columns and {x.doc_id for x in mixed.select("doc_id").collect()} == stay
    found = pipeline.run(spark, small_dir).collect()
    assert 0 < len({x.doc_id for x in found}) <= len(stay)
    start = 0
    for x in sorted(found, key=lambda x: x.start):
        assert x.start == start
        start += x.n_tokens
