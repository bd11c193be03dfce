"""Operators on documents against plain Python over small made-up rows, odd ones included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from logtide.llm import substrings
from logtide.llm.decontamination import find_contamination
from logtide.llm.language import predict_languages
from logtide.llm.mixing import mix, mixing_rates
from logtide.llm.quality import score_quality
from logtide.llm.simhash import near_duplicates, near_fingerprints
from logtide.llm.substrings import merge_runs, front_code, remove_repeats
from logtide.llm.token_files import PieceEncoder, default_tokenizer, read_token_documents, write_token_files
from logtide.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, text_hash string, w string"
#: Rows without an id or text, without words, and a repeated one; the last columns clash with names used inside.
ODD = [(901, None), (902, ""), (903, " \n\t"), (904, "!?"), (905, "Same old text of five words"), (905, "Same old text of five words"), (None, "no id here")]


def table(spark, rows):
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in rows], SCHEMA)


def made_up_docs(seed=1, n=60):
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdeÉñ") for _ in range(pick.randint(1, 4)))
    vocabulary = [word() for _ in range(40)]
    return [(i, " ".join(pick.choice(vocabulary) for _ in range(pick.randint(1, 60)))) for i in range(n)]


def lowered_words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


@pytest.mark.parametrize("window", [1, 2, 5])
def test_contamination_matches_plain_search(spark, window):
    docs = made_up_docs() + ODD
    items = [(1, docs[3][1][:80]), (2, docs[7][1]), (3, "Same old"), (4, None), (5, "..."), (None, docs[9][1]), (20, docs[3][1][:80])]
    found = find_contamination(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"), window).collect()
    windows = {}
    for item, text in items:
        own = lowered_words(text)
        for k in range(max(1, len(own) - window + 1)) if own and item is not None else ():
            windows.setdefault(tuple(own[k : k + window]), set()).add(str(item))
    expected = []
    for doc, text in docs:
        own, hit, ids = lowered_words(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    ids |= windows[tuple(own[k : k + n])]
        expected.append((doc, len(own), len(hit), sorted(ids), bool(hit)))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def plain_fingerprint(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(own[k : k + 3]) for k in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_have_plain_fingerprints_and_components(spark):
    docs = made_up_docs(2) + ODD
    found = near_duplicates(table(spark, docs), 3, 2).collect()
    assert len(found) == len(docs)
    marks = {i: plain_fingerprint(t) for i, t in docs if i is not None}
    assert {x.doc_id: x.fingerprint % (1 << 64) for x in found if x.doc_id is not None} == marks
    components = {x.doc_id: x.component_id for x in found if x.doc_id is not None}
    assert {components[i] for i in (901, 902, 903)} == {901}
    lowest = {i: i for i in marks}
    for _ in marks:
        lowest = {a: min(lowest[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2) for a in marks}
    assert components == lowest


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_near_fingerprints_finds_every_pair(spark, bits):
    pick = random.Random(bits)
    seeds = [pick.getrandbits(64) for _ in range(30)] + [0, (1 << 64) - 1]
    marks = {s ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 3))) for s in seeds for _ in range(6)}
    signed = [(m - (1 << 64) if m >> 63 else m,) for m in marks]
    found = {tuple(x) for x in near_fingerprints(spark.createDataFrame(signed, "fingerprint long"), bits).collect()}
    assert found == {(a, b) for a, in signed for b, in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}


def test_near_fingerprints_never_broadcasts_cells(spark, tmp_path):
    spark.range(100).selectExpr("xxhash64(id) AS fingerprint").write.parquet(f"{tmp_path}/marks")
    pairs = near_fingerprints(spark.read.parquet(f"{tmp_path}/marks"), 2)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_merge_runs_sorts_and_tells_common_prefixes():
    pick = random.Random(4)
    runs = [sorted(bytes(pick.choices(b"ab", k=pick.randint(0, 9))) for _ in range(pick.randint(1, 20))) for _ in range(7)]
    merged = [(runs[r][k], n) for r, k, n in merge_runs([front_code(run) for run in runs])]
    assert [x for x, _ in merged] == sorted(x for run in runs for x in run)
    for (a, _), (b, n) in zip(merged, merged[1:]):
        assert n == len(os.path.commonprefix([a, b]))


def check_repeats(spark, docs, length):
    counts = Counter(b[s : s + length] for _, t in docs for b in [(t or "").encode()] for s in range(len(b) - length + 1))
    expected = []
    for doc, text in docs:
        text = (text or "").encode()
        gone = {k for s in range(len(text) - length + 1) if counts[text[s : s + length]] > 1 for k in range(s, s + length)}
        kept = bytes(x for k, x in enumerate(text) if k not in gone)
        expected.append((doc, len(text), len(gone), sum(k - 1 not in gone for k in gone), kept))
    found = [(*x[:4], bytes(x[4])) for x in remove_repeats(table(spark, docs), length).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("length", [30, 47])
def test_remove_repeats_matches_plain_search(spark, length):
    pick = random.Random(length)
    passages = ["".join(pick.choices("abé", k=pick.randint(20, 90))) for _ in range(9)]
    part = lambda: pick.choice(passages)[pick.randint(0, 9) :] if pick.random() < 0.5 else "".join(pick.choices("abcd ", k=pick.randint(1, 60)))
    docs = [(i, "".join(part() for _ in range(pick.randint(0, 8)))) for i in range(80)] + ODD + [(950, "a" * 200)]
    check_repeats(spark, docs, length)


def test_no_task_merges_all_contexts_of_a_common_passage(spark, monkeypatch):
    pick = random.Random(5)
    passage = "".join(pick.choices("abcdefgh", k=90))
    some = lambda: "".join(pick.choices("ab", k=pick.randint(0, 25)))
    docs = [(i, some() + passage[pick.randint(0, 3) :] + some()) for i in range(300)]
    merge = substrings.shared_windows

    def small_merge(after, after_shared, left, length):
        assert len(left) < 200
        return merge(after, after_shared, left, length)

    monkeypatch.setattr(substrings, "shared_windows", small_merge)
    monkeypatch.setattr(substrings, "_CROWD", 20, raising=False)
    check_repeats(spark, docs, 30)


def test_pieces_encode_like_whole_texts():
    encoder = PieceEncoder(default_tokenizer())
    for text in ["", " ", "a  b", "a \n b\n\n  c ", "x\t y", "it's I'll\n\n\n x", "one<|endoftext|> two", "é ñ　u", "1234 ab12 ###!!"]:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == ids


def test_token_files_round_trip(spark):
    docs = made_up_docs(3) + ODD
    files = write_token_files(table(spark, docs), new_work_dir(spark, "tokens"), default_tokenizer(), sequence_length=16)
    found = sorted(map(tuple, read_token_documents(files).collect()), key=lambda x: x[1])
    tokenizer, start = PieceEncoder(default_tokenizer()).tokenizer, 0
    assert [x[0] for x in found] == sorted((i for i, _ in docs), key=lambda i: (i is not None, i))
    texts = {i: t for i, t in docs}
    for doc, at, n, check in found:
        ids = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (at, n, check) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += n


def test_models_are_right_on_held_out_documents(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{x}.parquet") for x in ("documents", "labels"))
    quality = score_quality(docs, labels).where("held_out").join(labels, "doc_id").where("quality = 1")
    assert quality.agg(F.avg("predicted")).first()[0] > 0.95
    languages = predict_languages(docs).where("held_out").join(docs, "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_models_without_labels(spark):
    odd = table(spark, ODD)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {x.score for x in score_quality(odd, labels).collect()} == {0.5}
    assert {(x.lang_pred, x.score) for x in predict_languages(odd).collect()} == {("und", 0.0)}


def test_mixing_reaches_targets_and_drops_nothing(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    weights = {"en": 0.4, "de": 0.3, "fr": 0.2, "es": 0.1}
    rates = mixing_rates(docs, docs.select("doc_id", F.col("lang").alias("domain")), weights)
    sums = dict(rates.select(F.explode("shares"), (F.col("n_words") * F.col("rate")).alias("n")).groupBy("key").agg(F.sum(F.col("value") * F.col("n"))).collect())
    for domain, weight in weights.items():
        assert sums[domain] / sum(sums.values()) == pytest.approx(weight, abs=0.001)
    mixed = mix(docs, rates)
    assert mixed.columns == docs.columns
    assert mixed.select("doc_id").distinct().count() == docs.count()


def test_mixing_keeps_documents_when_others_belong_to_several_domains(spark):
    texts = [("en", "the cat sat on the mat")] * 40 + [("de", "die Katze lag auf der Matte")] * 10 + [(None, "zzz yyy xxx www vvv uuu")] * 30
    docs = spark.createDataFrame([(k, text, lang) for k, (lang, text) in enumerate(texts)], "doc_id long, text string, domain string")
    rates = mixing_rates(docs, docs.select("doc_id", "domain"), {"en": 0.5, "de": 0.5}).collect()
    assert len(rates) == 80 and min(x.copies for x in rates) >= 1
    words = {d: sum(x.rate * x.n_words * x.shares[d] for x in rates) for d in ("en", "de")}
    assert words["en"] == pytest.approx(words["de"], rel=0.05)


def test_operators_on_empty_tables(spark):
    none = table(spark, [])
    assert score_quality(none, spark.createDataFrame([], "doc_id long, quality int")).collect() == []
    assert predict_languages(none).collect() == []
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(none, items).collect() == []
    assert near_duplicates(none).collect() == []
    assert remove_repeats(none).collect() == []
    assert mix(none, mixing_rates(none, none.select("doc_id", F.col("lang").alias("domain")), {"en": 1.0})).collect() == []
    assert read_token_documents(write_token_files(none, new_work_dir(spark, "tokens"), default_tokenizer())).collect() == []
