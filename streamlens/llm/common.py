"""Shared pieces of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.session import run_dir


def id_and_text(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """Only the id (as ``doc_id``), the text (as ``text``; null becomes empty) and what ``more`` names.

    Any other column of ``docs`` is left behind, so its name can't clash with a result's.
    """
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), *more
    )


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read of files, not a repeat of the work.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Join ``rows`` with the one row that ``groups`` has for their key and its number of rows, ``size``.

    Fewer than 1,000 groups can hold over a thousandth of the ``total`` rows each. These are broadcast, so
    the rows of a hot key stay where they are; all others are shuffled.
    """
    large = F.col(size) * 1_000 > total
    hot = F.broadcast(groups.where(large))
    rest = rows.join(hot.select(key), key, "left_anti").join(groups.where(~large), key)
    return rows.join(hot, key).unionByName(rest)


def sorted_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Yield each run of equal values of the first column, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        starts = [0, *cuts.tolist(), len(keys)]
        for a, b in zip(starts, starts[1:]):
            if held and keys[a] != key:
                yield key, pa.Table.from_batches(held)
                held = []
            key = keys[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield key, pa.Table.from_batches(held)


def runs(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate runs of neighbouring byte strings: the n-th run starts at part ``offsets[n]``."""
    ends = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset :][offsets]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), parts.buffers()[2]])


def split_at_spaces(strings: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces between spaces, coded by their distinct values, and where each string's pieces start."""
    split = pc.split_pattern(strings, " ")
    offsets = split.offsets.to_numpy()
    return split.flatten().dictionary_encode(), offsets - offsets[0]


def parts_of_size(strings: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Where to cut an array into parts of about ``size`` bytes, as starts and ends."""
    ends = pc.fill_null(pc.binary_length(strings), 0).to_numpy().cumsum(dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1))
    return zip(starts.tolist(), np.append(starts[1:], len(strings)).tolist())
