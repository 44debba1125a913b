"""Collocations, secrets and hard negatives against plain versions, on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlens.llm import collocations, hard_negatives, secret_scan


def plain_collocations(rows, min_count, top, covered):
    """Count every phrase by itself, in Python's whole numbers."""
    out = set()
    for lang in {lang or "und" for lang, _ in rows}:
        f = Counter()
        for of, text in rows:
            if (of or "und") != lang:
                continue
            for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
                words = re.findall(r"[^ \t]+", piece)
                f.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = []
        for p, a in f.items():
            longer = [c for q, c in f.items() if len(q) == 3 and c >= min_count and p in (q[:2], q[1:])]
            if len(p) > 1 and a >= min_count and not any(100 * c >= covered * a for c in longer):
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return out


def test_collocations_equal_plain_counts(spark):
    pick = random.Random(3)
    words = ["New", "york", "CITY", "ünï", "hot", "dog", "a", "b", "🙂"]
    texts = [" ".join(pick.choice(words) + pick.choice(["", "", "", ",", "\t", ". "]) for _ in range(60)) for _ in range(60)]
    rows = [(pick.choice(["en", "fr", None]), t) for t in texts] + [("en", None), ("en", ""), ("fr", " .. "), ("xx", "alone")]
    rows += [("en", "new york city " * 2_000)] * 2
    docs = spark.createDataFrame([(lang, text, 0) for lang, text in rows], "lang string, text string, n long").repartition(5)
    got = collocations.collocations(docs, min_count=4, top=20)
    assert {tuple(r) for r in got.collect()} == plain_collocations(rows, 4, 20, 50)


def test_collocations_of_nothing(spark, empty):
    assert collocations.collocations(empty).count() == 0


# Made-up credentials: no service ever issued these.
def random_secrets(n, seed):
    pick = random.Random(seed)
    alphabets = ["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"]
    return ["".join(pick.choice(pick.choice(alphabets[i % 2 :][:1])) for _ in range(32)) for i in range(n)]


IDENTIFIERS = ["get", "user", "account", "last", "update", "time", "index", "of", "value", "http2", "utf8", "file", "name", "id64"]


def identifiers(n, seed):
    pick = random.Random(seed)
    return ["_".join(pick.choice(IDENTIFIERS) for _ in range(5)) for _ in range(n)]


def test_models_tell_secrets_from_identifiers(spark):
    lines = [f'token = "{s}" then {i}' for s, i in zip(random_secrets(200, 1), identifiers(200, 2))]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate([*lines, None, ""])], "doc_id long, text string, secrets string")
    ratios = secret_scan.train(docs)
    assert np.array_equal(ratios, secret_scan.train(docs.repartition(7)))
    caught = [s for s in random_secrets(300, 3) if secret_scan.ratio(s, ratios) >= secret_scan.MIN_RATIO]
    wrong = [i for i in identifiers(300, 4) if secret_scan.ratio(i, ratios) >= secret_scan.MIN_RATIO]
    assert len(caught) >= 290 and len(wrong) <= 3
    bare = random_secrets(2, 5)[1]
    found = {r.doc_id: r.secrets for r in secret_scan.secrets(docs, ratios).collect()}
    assert len(found) == 202 and found[200] == [] and found[201] == []
    assert [s[:3] for s in secret_scan.find_secrets(f"é {bare} get_user_account_http2", ratios)] == [("random", 2, 34)]


def plain_shapes(text):
    """Each kind's leftmost matches one by one, checked afterwards."""
    found = []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, pattern, flags, least in (
        ("assign", assign, re.I | re.A, 0), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)
    ):
        for m in re.finditer(pattern, text, flags):
            if len(m[0]) >= least and (kind != "assign" or len(m[2]) >= 6):
                found.append((m.start(), ("assign", "access", "hex").index(kind), m.end()))
    return sorted(found)


def test_shapes_equal_plain_patterns():
    pick = random.Random(8)
    # Made-up text of broken and whole credentials.
    parts = ["token", "PASSWORD", "api_key", "apikey", "ſecret", "secret", " ", "  ", ":", "=", '"', "'", "abc12", "abcdef", "AKIA", "AKIA12", "Z9" * 8,
             "0a1b2c", "0a1b2c3d" * 3, "é", "🙂", "-", "\n"]
    uniform = secret_scan.log_ratios(*np.zeros((2, 69**2)))
    for _ in range(3_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 14)))
        got = [(s, secret_scan.KINDS.index(k), e) for k, s, e, _ in secret_scan.find_secrets(text, uniform) if k != "random"]
        assert got == plain_shapes(text)


def plain_negatives(rows, anchors, positives, negatives):
    """Score every row for every anchor."""
    usable = {}
    for i, label, v in rows:
        if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v):
            row = (label, [int(np.floor(256 * x)) for x in v])
            usable[i] = min(usable.get(i, row), row)
    out = set()
    for a in filter(anchors, usable):
        label, v = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (other, w) in usable.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            fit = [(n, i) for n, i, same in scored if not same and -30 * p <= -100 * n <= -90 * p]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize("block", [7, 4_096])
def test_hard_negatives_equal_scoring_all(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(3, 6))
    rows = [(i, i % 3 if i % 5 else (i + 1) % 3, (centres[i % 3] + pick.normal(size=6) * 0.3).tolist()) for i in range(60)]
    rows += [(100 + i, 1, rows[1][2]) for i in range(8)]  # copies: ties go to the smaller id
    rows += [(3, 0, [0.5] * 6), (200, None, [1.0] * 6), (201, 1, None), (202, 1, [float("nan")] * 6), (203, 1, [None] * 6),
             (204, 2, [0.0] * 6), (210, 2, [1.0, 2.0]), (None, 1, [1.0] * 6), (220, 0, []), (230, 1, [float("inf")] * 6)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, score long")
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert {tuple(r) for r in got.select(*columns).collect()} == plain_negatives(rows, lambda i: i % 10 == 0, 3, 4)
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_threshold_stops_before_all_rows_are_scored():
    pick = np.random.default_rng(1)
    vectors = np.floor(pick.exponential(50, (5_000, 3)))
    lists = hard_negatives.SortedLists(vectors)
    anchor, ids = np.array([3.0, 1.0, 2.0]), np.arange(5_000)
    (best,), scored = lists.best(anchor, np.ones(5_000, bool), [(-np.inf, np.inf)], 5, ids)
    assert best.tolist() == np.lexsort((ids, -(vectors @ anchor)))[:5].tolist()
    assert scored < 1_000
