"""Exact duplicates by two passes over a Bloom filter.

Pass one hashes every text into a bit filter and keeps the bits that were hit at least twice.
In pass two a text whose bits were not all hit twice is certainly unique and passes straight
through; only the others are shuffled, as digests, and grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.common import id_and_text, join_groups, written

#: Bits of the filter that one row of the merge holds.
SEGMENT_BITS = 1 << 20


def _positions(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each 64-bit hash."""
    h = hashes.astype(np.int64).view(np.uint64)
    mask = np.uint64(bits - 1)
    return h & mask, (h >> np.uint64(32)) & mask


def _hit_twice(hashes: DataFrame, bits: int) -> np.ndarray:
    """The filter's bits that at least two rows hit, packed; ``bits / 8`` bytes."""
    segment_bits = min(bits, SEGMENT_BITS)

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = np.concatenate(_positions(batch.column(0).to_numpy(zero_copy_only=False), bits))
            spots, counts = np.unique(hit, return_counts=True)
            spots = np.sort(np.concatenate([spots, spots[counts > 1]]))  # twice is as good as often
            segments, starts = np.unique(spots // np.uint64(segment_bits), return_index=True)
            parts = np.split((spots % np.uint64(segment_bits)).astype("<u4"), starts[1:]) if len(spots) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(segments.astype(np.int64)), pa.array([p.tobytes() for p in parts], pa.binary())],
                ["segment", "spots"],
            )

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, spots in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen = hits.setdefault(segment, np.zeros(segment_bits, np.uint8))
                more = np.bincount(np.frombuffer(spots, "<u4"), minlength=segment_bits)
                np.minimum(seen + more, 2, out=seen, casting="unsafe")
        for segment, seen in hits.items():
            packed = np.packbits(seen > 1, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int64()), pa.array([packed], pa.binary())], ["segment", "spots"]
            )

    schema = "segment long, spots binary"
    merged = hashes.mapInArrow(mark, schema).repartition("segment").mapInArrow(merge, schema)
    packed = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        at = row.segment * segment_bits // 8
        packed[at : at + segment_bits // 8] = np.frombuffer(row.spots, np.uint8)
    return packed


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_filter_bytes: int = 1 << 25, row_no: str | None = None
) -> DataFrame:
    """Group equal texts; the row with the largest id of each group stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (id of the row that stays),
    ``group_size``, ``kept``, ``text_sha256``, and ``row_no``, a number of the input row: the column that
    the argument ``row_no`` names, or a new one.
    A null text counts as empty, a null id as the smallest. Of rows that repeat id and text
    one stays. An empty table gives an empty result.

    The filter has 16 bits a row up to ``max_filter_bytes``, which bounds what is broadcast;
    a fuller filter lets more rows into the shuffle and changes no result.
    """
    number = F.monotonically_increasing_id() if row_no is None else F.col(row_no)
    texts = id_and_text(docs, id_col, text_col, number.alias("row_no"))
    total = docs.count()
    bits = 1 << max(10, min((max_filter_bytes * 8).bit_length() - 1, (16 * total).bit_length()))
    twice = docs.sparkSession.sparkContext.broadcast(_hit_twice(texts.select(F.xxhash64("text").alias("h")), bits))

    @F.pandas_udf("boolean")
    def maybe_repeated(hashes: pd.Series) -> pd.Series:
        hit = np.ones(len(hashes), bool)
        for spots in _positions(hashes.to_numpy(), bits):
            hit &= (twice.value[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return pd.Series(hit)

    rows = written(
        texts.select(
            "doc_id",
            "row_no",
            F.sha2("text", 256).alias("text_sha256"),
            maybe_repeated(F.xxhash64("text")).alias("maybe"),
        ),
        "exact-duplicates",
    )
    unique = rows.where(~F.col("maybe")).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
        "row_no",
    )
    shuffled = rows.where("maybe")
    groups = shuffled.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "row_no")).alias("stays"), F.count("*").alias("group_size")
    )
    repeated = join_groups(shuffled, groups, "text_sha256", "group_size", total).select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("stays.row_no")).alias("kept"),
        "text_sha256",
        "row_no",
    )
    return unique.unionByName(repeated)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one of each group of equal texts.

    It is the row with the largest id; a null text counts as empty, a null id as the smallest. Of rows that repeat
    id and text one stays, and rows that share only an id are judged each by its own text.
    """
    numbered = written(docs.withColumn("__row_no", F.monotonically_increasing_id()), "numbered")
    verdicts = exact_duplicates(numbered, id_col, text_col, row_no="__row_no")
    dropped = verdicts.where(~F.col("kept")).select(F.col("row_no").alias("__row_no"))
    return numbered.join(dropped, "__row_no", "left_anti").drop("__row_no")
