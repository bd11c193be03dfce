"""GTID set operators against plain-Python sets of whole numbers."""

from __future__ import annotations

import random

import pandas as pd
import pytest

import gtid_brute as ref
from logtide.plans import gtid_sets as jobs

HOSTS = [f"{k:08x}-0000-4000-8000-00000000beef" for k in (7, 0xA1, 0xFFFF)]


def _sets_df(spark, rows):
    return spark.createDataFrame(rows, "set_id bigint, source_host string, gtid_set string")


def _members(text):
    """The (server, number) pairs of a set text."""
    found = set()
    for entry in filter(None, text.replace("\n", "").split(",")):
        host, *parts = entry.split(":")
        for part in parts:
            first, _, last = part.partition("-")
            found |= {(host, k) for k in range(int(first), int(last or first) + 1)}
    return found


def _random_text(pick):
    """A set as a server might print it: unsorted, overlapping, with repeated servers and line ends."""
    interval = lambda: "-".join(map(str, sorted({pick.randint(0, 40), pick.randint(0, 40)})))
    entries = [":".join([pick.choice(HOSTS), *(interval() for _ in range(pick.randint(1, 4)))]) for _ in range(pick.randint(0, 4))]
    return pick.choice([",", ",\n"]).join(entries)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    sets = pd.read_parquet(f"{base}/gtid_sets.parquet")
    adds = pd.read_parquet(f"{base}/gtid_additions.parquet")
    parsed = {int(r.set_id): ref.parse(r.gtid_set) for r in sets.itertuples()}
    good = {k: v for k, v in parsed.items() if v is not None}

    expect_iv = sorted(x for k, s in good.items() for x in ref.rows(k, s))
    got_iv = sorted(tuple(r) for r in jobs.gtid_intervals_job(spark, base).collect())
    assert got_iv == expect_iv

    expect_fmt = {k: ref.fmt(s) for k, s in good.items()}
    assert {r.set_id: r.gtid_text for r in jobs.gtid_format_job(spark, base).collect()} == expect_fmt

    added = {k: {u: list(v) for u, v in s.items()} for k, s in good.items()}
    repl: dict = {}
    for r in adds.itertuples():
        m = ref.member(r.gtid)
        if m is None or int(r.set_id) not in good:
            continue
        added[int(r.set_id)].setdefault(m[0], []).append((m[1], m[1]))
        repl.setdefault(int(r.set_id), {}).setdefault(m[0], []).append((m[1], m[1]))
    expect_add = sorted(x for k, s in added.items() for x in ref.rows(k, {u: ref.merge(v) for u, v in s.items()}))
    assert sorted(tuple(r) for r in jobs.gtid_add_job(spark, base).collect()) == expect_add

    replaced = {k: dict(s) for k, s in good.items()}
    for k, per in repl.items():
        for u, v in per.items():
            replaced[k][u] = ref.merge(v)
    expect_repl = sorted(x for k, s in replaced.items() for x in ref.rows(k, s))
    assert sorted(tuple(r) for r in jobs.gtid_replace_job(spark, base).collect()) == expect_repl

    by_host: dict = {}
    for r in sets.sort_values("set_id").itertuples():
        if int(r.set_id) in good:
            by_host.setdefault(r.source_host, []).append(int(r.set_id))
    expect_c, expect_e = {}, {}
    for ids in by_host.values():
        for a, b in zip(ids, ids[1:]):
            expect_c[a] = (b, ref.contained(good[a], good[b]))
            expect_e[a] = (b, good[a] == good[b])
    assert {r.a_set_id: (r.b_set_id, r.contained) for r in jobs.gtid_contained_job(spark, base).collect()} == expect_c
    assert {r.a_set_id: (r.b_set_id, r.equal) for r in jobs.gtid_equal_job(spark, base).collect()} == expect_e
