"""Exact, near and substring duplicates against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import xxhash

from streamlens.llm import exact_dedup, simhash, suffix_dedup


def test_exact_duplicates_keep_the_largest_id(docs, texts):
    rows = exact_dedup.exact_duplicates(docs).collect()
    groups: dict[str, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault(text, []).append(i)
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_a_full_filter_changes_no_result(docs):
    """With a filter of 128 bytes most rows are shuffled."""
    columns = ["doc_id", "keep_id", "group_size", "kept"]
    small = exact_dedup.exact_duplicates(docs, max_filter_bytes=128).select(columns).collect()
    assert sorted(small) == sorted(exact_dedup.exact_duplicates(docs).select(columns).collect())


def test_one_of_repeated_rows_and_null_ids_stays(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in rows) == [(0, False), (0, True), (1, False), (1, True)]


def test_dropping_copies_keeps_all_columns(docs, texts):
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(texts.values()))


def _fingerprint(text: str, n: int = 4) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints: dict[int, int], bits: int) -> dict[int, int]:
    root = {i: i for i in prints}
    for _ in prints:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and root[b] < root[a]:
                    root[a], changed = root[b], True
        if not changed:
            break
    return root


def test_near_duplicates_equal_brute_force(docs, texts):
    rows = simhash.near_duplicates(docs).collect()
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    roots = _components(prints, 4)
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == roots


@pytest.mark.parametrize("shard_size", [1_000, 40, 1])
def test_small_shards_lose_no_link(spark, shard_size):
    """Made-up fingerprints, some a few bits apart; small shards make more slices agree and deal crowded ones again."""
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**63, 6)
    prints = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 62, (60, 2))}
    prints |= set(map(int, rng.integers(0, 2**63, 200)))
    table = spark.createDataFrame(list(enumerate(sorted(prints))), "node long, fingerprint long")
    from streamlens.llm.graph import connected_components

    found = {r.node: r.component for r in connected_components(simhash.near_links(table, 4, shard_size)).collect()}
    expected = _components(dict(enumerate(sorted(prints))), 4)
    assert {i: found.get(i, i) for i in expected} == expected


@pytest.mark.parametrize("bits", [12, 64])
def test_vantage_tree_equals_all_pairs_and_prunes(bits):
    """Random fingerprints, and close ones that differ in 12 bits only."""
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**bits, 1_500, dtype=np.uint64)
    prints = np.unique(np.concatenate([prints, prints[:200] ^ np.uint64(5)]))
    assert dict(enumerate(simhash.link(prints, 2).tolist())) == _components(dict(enumerate(prints.tolist())), 2)
    rows = np.arange(len(prints))
    tree = simhash.VantageTree(prints, rows)
    leaves = list(tree.leaves(prints, rows, 2))
    assert len(leaves) >= len(prints) / simhash.LEAF and max(len(held) for held, _ in leaves) <= simhash.LEAF
    assert sum(len(held) * len(asking) for held, asking in leaves) < 0.7 * len(prints) ** 2


def _without_repeats(texts: dict[int, str], length: int) -> dict[int, tuple[int, bytes]]:
    first: dict[bytes, int] = {}
    for i in sorted(texts):
        data = texts[i].encode()
        for at in range(len(data) - length + 1):
            first.setdefault(data[at : at + length], i)
    out = {}
    for i, text in texts.items():
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if first[data[at : at + length]] < i:
                gone[at : at + length] = b"\1" * length
        out[i] = (sum(gone), bytes(c for c, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("hot_chunks", [2, 1_000])
def test_repeated_strings_equal_brute_force(docs, texts, monkeypatch, hot_chunks):
    """Tiny chunks spread the documents; a low limit sends shared anchors string by string."""
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 40_000)
    monkeypatch.setattr(suffix_dedup, "SORTED", 500)
    monkeypatch.setattr(suffix_dedup, "HOT_CHUNKS", hot_chunks)
    rows = suffix_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in rows} == _without_repeats(texts, 50)


@pytest.mark.parametrize("hot_chunks", [1_000, 2])
def test_passages_repeated_within_a_document_are_sent_once(spark, monkeypatch, hot_chunks):
    """Made-up texts: runs of one sign and of short patterns, and a line between others many times."""
    line, other = "status of the first machine on the second floor is fine\n", "nothing to report from any of the other machines now\n"
    texts = {i: f"{i} start " + "=" * (3_000 + i) + f" {i} " + "ab " * 900 + "".join((line, other)[n * n * i % 7 % 2] for n in range(200)) for i in range(1, 7)}
    texts |= {7: "=" * 49 + line * 3, 8: line[:50] + "#" * 4_000, 9: "#" * 51 + other * 40}
    judged = suffix_dedup._repeated

    def few(fragments, text, length):
        assert len(fragments) < 1_500, f"{len(fragments)} fragments in one bucket"
        return judged(fragments, text, length)

    monkeypatch.setattr(suffix_dedup, "_repeated", few)
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(suffix_dedup, "HOT_CHUNKS", hot_chunks)
    rows = suffix_dedup.remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in rows} == _without_repeats(texts, 50)


def test_suffix_order_is_that_of_sorted_strings():
    rng = np.random.default_rng(1)
    text = np.tile(rng.choice(np.frombuffer(b"aaaaab", np.uint8), 300), 3)
    starts = rng.permutation(len(text) - 49)
    order, group = suffix_dedup.sort_suffixes(text, starts, 50)
    strings = [text[s : s + 50].tobytes() for s in starts[order]]
    assert strings == sorted(strings)
    assert (np.diff(group) == 0).tolist() == [a == b for a, b in zip(strings, strings[1:])]


@pytest.mark.parametrize(
    "operator", [exact_dedup.exact_duplicates, simhash.near_duplicates, suffix_dedup.remove_repeats]
)
def test_empty_table(empty, operator):
    assert operator(empty).collect() == []
