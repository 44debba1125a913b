"""Running aggregates in arrival or time order, spread over many tasks.

A running aggregate (a watermark, a rank, a run number) is naturally a window
ordered by the order column. Partitioned by a key, a hot key then lands in a
single task; unpartitioned, the whole table does. Here the order column is cut
into chunks of contiguous ranges. Each ``(key, chunk)`` group is sorted by its own
task, one summary row per group goes through a small prefix over the chunks of
its key, and the summary is joined back. The largest sort is one chunk of one key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"

# Upper bound on the number of chunks cut from one order column. It bounds the
# summary table of an unkeyed prefix, which is therefore safe to broadcast.
MAX_CHUNKS = 100_000

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def seq_chunks(df: DataFrame, order: str, rows_per_chunk: int = 1_000_000, name: str = CHUNK) -> DataFrame:
    """Add a chunk number cutting ``order`` (a bigint such as an arrival sequence) into ranges.

    One small aggregate (min, max and count) sizes the ranges so that a chunk holds
    about ``rows_per_chunk`` rows when the order values are spread evenly.
    """
    lo, hi, n = df.agg(F.min(order), F.max(order), F.count(order)).first()
    if not n:
        return df.withColumn(name, F.lit(0).cast("long"))
    n_chunks = min(MAX_CHUNKS, max(1, math.ceil(n / rows_per_chunk)))
    width = max(1, math.ceil((hi - lo + 1) / n_chunks))
    return df.withColumn(name, F.expr(f"(`{order}` - {lo}) div {width}"))


def time_chunks(df: DataFrame, ts: str, width_seconds: int = 60, name: str = CHUNK) -> DataFrame:
    """Add a chunk number cutting the timestamp ``ts`` into epoch-aligned ranges."""
    width_us = int(width_seconds * 1_000_000)
    return df.withColumn(name, F.floor(F.unix_micros(F.col(ts)) / F.lit(width_us)).cast("long"))


def _prefix_over_chunks(summary: DataFrame, keys: Sequence[str], chunk: str) -> Window:
    return Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)


def _join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str], chunk: str) -> DataFrame:
    if not keys:
        # One row per chunk, at most MAX_CHUNKS rows: a proven bound.
        summary = F.broadcast(summary)
    return df.join(summary, on=[*keys, chunk], how="left")


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str | Column,
    how: str,
    out: str,
    strictly_before: bool,
    chunk: str = CHUNK,
) -> DataFrame:
    """Running ``max``, ``min`` or ``sum`` of ``value`` per ``keys`` in ``order``.

    With ``strictly_before`` a row sees only rows whose order value is smaller;
    otherwise it also sees rows with an equal order value (itself included).
    ``order`` must be numeric and ``chunk`` must grow with it. A row with nothing
    before it gets null for ``max``/``min`` and 0 for ``sum``.
    """
    agg = _AGGS[how]
    value = F.col(value) if isinstance(value, str) else value
    part = [*keys, chunk]
    end = -1 if strictly_before else Window.currentRow
    in_chunk = Window.partitionBy(*part).orderBy(order).rangeBetween(Window.unboundedPreceding, end)
    summary = (
        df.groupBy(*part)
        .agg(agg(value).alias("_chunk_total"))
        .withColumn("_before_chunk", agg("_chunk_total").over(_prefix_over_chunks(df, keys, chunk)))
        .drop("_chunk_total")
    )
    joined = _join_summary(df.withColumn("_in_chunk", agg(value).over(in_chunk)), summary, keys, chunk)
    if how == "max":
        combined = F.greatest("_in_chunk", "_before_chunk")
    elif how == "min":
        combined = F.least("_in_chunk", "_before_chunk")
    else:
        combined = F.coalesce("_in_chunk", F.lit(0)) + F.coalesce("_before_chunk", F.lit(0))
    return joined.withColumn(out, combined).drop("_in_chunk", "_before_chunk")


def maxima_before(df: DataFrame, order: str, values: dict[str, Column], chunk: str = CHUNK) -> DataFrame:
    """Add, for each named value, its maximum over the rows with a smaller order value, in one pass.

    ``chunk`` must grow with ``order``. A row with nothing before it gets null.
    """
    in_chunk = Window.partitionBy(chunk).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    # One row per chunk, at most MAX_CHUNKS rows: this window and the broadcast are bounded.
    earlier = Window.orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    summary = df.groupBy(chunk).agg(*[F.max(v).alias(name) for name, v in values.items()])
    summary = summary.select(chunk, F.struct(*[F.max(name).over(earlier).alias(name) for name in values]).alias("_earlier"))
    seen = df.withColumn("_seen", F.struct(*[F.max(v).over(in_chunk).alias(name) for name, v in values.items()]))
    joined = seen.join(F.broadcast(summary), chunk, "left")
    both = {name: F.greatest(F.col("_seen")[name], F.col("_earlier")[name]) for name in values}
    return joined.withColumns(both).drop("_seen", "_earlier")


def rank_rows(df: DataFrame, keys: Sequence[str], order: str, out: str, chunk: str = CHUNK) -> DataFrame:
    """1-based position of each row per ``keys`` in ``order``; equal order values get distinct ranks."""
    part = [*keys, chunk]
    counts = (
        df.groupBy(*part)
        .agg(F.count(F.lit(1)).alias("_chunk_rows"))
        .withColumn("_rows_before", F.sum("_chunk_rows").over(_prefix_over_chunks(df, keys, chunk)))
        .drop("_chunk_rows")
    )
    numbered = df.withColumn("_rn", F.row_number().over(Window.partitionBy(*part).orderBy(order)))
    return (
        _join_summary(numbered, counts, keys, chunk)
        .withColumn(out, (F.col("_rn") + F.coalesce("_rows_before", F.lit(0))).cast("long"))
        .drop("_rn", "_rows_before")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    rank: str,
    cols: Sequence[str],
    prefix: str = "prev_",
    chunk: str = CHUNK,
) -> DataFrame:
    """Attach the columns of the previous row per ``keys`` by the unique ``rank``.

    The first row of a key gets nulls. For the first row of a chunk the previous row
    is the last row of the key's previous non-empty chunk.
    """
    part = [*keys, chunk]
    w = Window.partitionBy(*part).orderBy(rank)
    lagged = df.withColumn("_first_in_chunk", F.lag(rank).over(w).isNull())
    for c in cols:
        lagged = lagged.withColumn(prefix + c, F.lag(c).over(w))
    last = (
        df.groupBy(*part)
        .agg(F.max_by(F.struct(*cols), F.col(rank)).alias("_last"))
        .withColumn("_prev_chunk_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy(chunk)))
        .drop("_last")
    )
    joined = _join_summary(lagged, last, keys, chunk)
    for c in cols:
        joined = joined.withColumn(
            prefix + c,
            F.when(F.col("_first_in_chunk"), F.col("_prev_chunk_last")[c]).otherwise(F.col(prefix + c)),
        )
    return joined.drop("_first_in_chunk", "_prev_chunk_last")
