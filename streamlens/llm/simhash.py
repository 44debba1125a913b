"""Near duplicates by SimHash fingerprints and vantage-point trees.

Every text gets a 64-bit fingerprint; two texts are linked if their fingerprints differ in at most
``max_bits`` bits. Cut into ``max_bits + r`` slices, such fingerprints agree in ``r`` of them, so the
values of every ``r`` slices make a shard that can be searched alone. The more fingerprints there are, the
more slices have to agree, which keeps shards small without losing a link.

Inside a shard a vantage-point tree splits the fingerprints by their Hamming distance to a vantage point.
By the triangle inequality a fingerprint can have partners on the other side only if it lies within
``max_bits`` of the boundary, so the search leaves out the branches beyond that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.common import id_and_text, join_groups, sorted_runs, written
from streamlens.llm.graph import connected_components

SEED = 42
#: Fingerprints that a shard holds on average at most; one with many times more is dealt again by further slices.
SHARD_SIZE = 1_000
CROWDED = 20
#: Fingerprints in a leaf of a tree.
LEAF = 64

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words.

    Words are separated by ASCII white space and lower-cased in A-Z. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes. Fewer words than a shingle make one shingle.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    shingles = map(joined.__getitem__, map(slice, starts, ends[shingle_words - 1 :] or ends[-1:]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].astype("<u8")
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) for each row; a null text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, fingerprint long")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int8)


class VantageTree:
    """A vantage-point tree over distinct fingerprints; ``rows`` are their places in ``prints``.

    An inner node has a vantage point and a radius: ``inner`` holds the rows up to it, ``outer`` those beyond.
    """

    def __init__(self, prints: np.ndarray, rows: np.ndarray):
        self.rows, self.inner, self.outer = rows, None, None
        if len(rows) > LEAF:
            self.vantage = prints[rows[len(rows) // 2]]
            away = _distance(prints[rows], self.vantage)
            # Below the largest distance, so that both sides hold rows.
            self.radius = min(int(np.median(away)), int(away.max()) - 1)
            self.inner = VantageTree(prints, rows[away <= self.radius])
            self.outer = VantageTree(prints, rows[away > self.radius])

    def leaves(self, prints: np.ndarray, asking: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each leaf's rows with the ``asking`` rows that may have a partner there."""
        if not len(asking):
            return
        if self.inner is None:
            yield self.rows, asking
            return
        away = _distance(prints[asking], self.vantage)
        yield from self.inner.leaves(prints, asking[away <= self.radius + max_bits], max_bits)
        yield from self.outer.leaves(prints, asking[away > self.radius - max_bits], max_bits)


def link(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each distinct fingerprint the first row that it reaches over links within ``max_bits``."""
    roots = np.arange(len(prints))
    for rows, asking in VantageTree(prints, roots.copy()).leaves(prints, roots.copy(), max_bits):
        for at in range(0, len(asking), 1 << 16):
            some = asking[at : at + (1 << 16)]
            i, j = np.nonzero(_distance(prints[some][:, None], prints[rows][None]) <= max_bits)
            i, j = some[i], rows[j]
            i, j = i[i != j], j[i != j]
            while len(i):
                a, b = roots[i], roots[j]
                apart = a != b
                i, j, a, b = i[apart], j[apart], a[apart], b[apart]
                np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
                while (roots != roots[roots]).any():
                    roots[:] = roots[roots]
    return roots


def _masks(max_bits: int, agreeing: int) -> list[int]:
    """The bits of every choice of ``agreeing`` slices out of ``max_bits + agreeing``, as signed numbers."""
    edges = [64 * i // (max_bits + agreeing) for i in range(max_bits + agreeing + 1)]
    slices = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = map(sum, combinations(slices, agreeing))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _shards(max_bits: int, agreeing: int, within: Column) -> Column:
    """The fingerprint's shards, as hashes of the agreeing bits, which slices they are, and ``within``."""
    return F.array(*[
        F.xxhash64(within, F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")))
        for i, mask in enumerate(_masks(max_bits, agreeing))
    ])


def near_links(prints: DataFrame, max_bits: int = 4, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links ``a``-``b`` that join all rows of ``node``, ``fingerprint`` within ``max_bits`` of each other.

    Fingerprints must be distinct. The links connect what all close pairs would connect, without
    listing every pair of a dense group.
    """
    total = prints.count()
    # With r of max_bits + r slices agreeing, a shard shares about 64 r / (max_bits + r) bits.
    agreeing = next((r for r in range(1, 4) if total >> (64 // (max_bits + r) * r) <= shard_size), 4)
    routed = prints.select(F.explode(_shards(max_bits, agreeing, F.lit(0))).alias("shard"), "fingerprint", "node")
    crowded = routed.groupBy("shard").count().where(F.col("count") > CROWDED * shard_size).select("shard", F.lit(True).alias("crowded"))
    # Similar fingerprints crowd some shards; these are dealt again by one slice more than before.
    again = F.when(F.col("crowded"), _shards(max_bits, agreeing + 1, F.col("shard"))).otherwise(F.array("shard"))
    dealt = routed.join(crowded, "shard", "left").select(F.explode(again).alias("shard"), "fingerprint", "node")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, run in sorted_runs(batches):
            if len(run) > 1:
                roots = link(run.column(1).to_numpy().view(np.uint64), max_bits)
                joined = np.flatnonzero(roots != np.arange(len(roots)))
                nodes = run.column(2).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(nodes[joined]), pa.array(nodes[roots[joined]])], ["a", "b"])

    return dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id reachable over links between fingerprints that differ in at
    most ``max_bits`` bits. Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows share a component; a null id is not linked and gets a null component unless others
    share its fingerprint. An empty table gives an empty result.
    """
    prints = written(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count("*").alias("n")), "distinct-fingerprints")
    components = connected_components(near_links(distinct.where("node is not null"), max_bits))
    reached = distinct.join(components, "node", "left").select(
        "fingerprint", "n", F.coalesce("component", "node").alias("component_id")
    )
    return join_groups(prints, reached, "fingerprint", "n", prints.count()).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their component, with all their columns.

    A null text counts as empty. Rows with a null id all stay, and so do all rows that repeat the smallest id; drop
    exact duplicates first. An empty table gives an empty result.
    """
    found = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    dropped = found.where("doc_id <> component_id").select(F.col("doc_id").alias("__dropped_id")).distinct()
    return docs.join(dropped, F.col(id_col).cast("long") == F.col("__dropped_id"), "left_anti")
