"""Chunked running aggregates against a plain Python walk over the same rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from streamlens.operators import scan


def make_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One key holds about a third of the rows; order values repeat sometimes.
        key = "hot" if rng.random() < 0.35 else f"k{rng.randrange(12)}"
        order = rng.randrange(0, 3 * n)
        rows.append((key, order, rng.choice([None, rng.randrange(-50, 50)])))
    return rows


def brute(rows):
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    out = {}
    for key, items in by_key.items():
        for key_, order, value in items:
            before = [v for _, o, v in items if o < order and v is not None]
            upto = [v for _, o, v in items if o <= order and v is not None]
            out.setdefault((key_, order, value), (max(before) if before else None, sum(upto)))
    return out


@pytest.mark.parametrize("seed,rows_per_chunk", [(1, 7), (2, 50), (3, 1000)])
def test_running_max_and_sum_match_a_walk(spark, seed, rows_per_chunk):
    rows = make_rows(seed)
    df = spark.createDataFrame(rows, "key string, o long, v long")
    chunked = scan.seq_chunks(df, "o", rows_per_chunk)
    got = scan.running(chunked, ["key"], "o", "v", "max", "max_before", strictly_before=True)
    got = scan.running(got, ["key"], "o", "v", "sum", "sum_upto", strictly_before=False)
    expected = brute(rows)
    for r in got.collect():
        assert (r.max_before, r.sum_upto) == expected[(r.key, r.o, r.v)]


@pytest.mark.parametrize("seed,rows_per_chunk", [(4, 5), (5, 1000)])
def test_rank_and_previous_row_match_a_walk(spark, seed, rows_per_chunk):
    rows = make_rows(seed)
    df = spark.createDataFrame(rows, "key string, o long, v long")
    ranked = scan.rank_rows(scan.seq_chunks(df, "o", rows_per_chunk), ["key"], "o", "rank")
    got = scan.with_previous(ranked, ["key"], "rank", ["o"], prefix="prev_").collect()
    by_key = defaultdict(list)
    for r in got:
        by_key[r.key].append(r)
    for key, items in by_key.items():
        items.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in items] == list(range(1, len(items) + 1))
        assert [r.o for r in items] == sorted(r.o for r in items)
        assert [r.prev_o for r in items] == [None] + [r.o for r in items[:-1]]
