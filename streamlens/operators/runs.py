"""Per-key runs in order: idle-gap sessions and count windows of two.

These are the table forms of keyed state machines. Each is expressed with
running aggregates over chunks of the order column (``operators.scan``), so the
rows of one very hot key are still split over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators import scan


def _seconds_to_micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def merge_gap_runs(
    runs: DataFrame,
    keys: Sequence[str],
    start: str,
    last: str,
    gap_seconds: float,
    sums: Sequence[str] = (),
    chunk_seconds: int = 60,
) -> DataFrame:
    """Merge per-key runs ``[start, last]`` whose idle gap is shorter than ``gap_seconds``.

    A run joins the one before it (by ``start``) when it starts less than the gap
    after the latest ``last`` seen so far; a gap of exactly ``gap_seconds`` keeps
    them apart. ``count`` and the ``sums`` columns are added up over merged runs.
    Returns ``keys``, ``run_start``, ``run_last``, ``count`` and the ``sums``.
    """
    gap_us = _seconds_to_micros(gap_seconds)
    rows = runs.withColumn("_t", F.unix_micros(F.col(start))).withColumn("_last_t", F.unix_micros(F.col(last)))
    rows = scan.time_chunks(rows, start, chunk_seconds)
    rows = scan.running(rows, keys, "_t", "_last_t", "max", "_prev_last", strictly_before=True)
    rows = rows.withColumn(
        "_starts_run", (F.col("_prev_last").isNull() | (F.col("_t") - F.col("_prev_last") >= gap_us)).cast("long")
    )
    rows = scan.running(rows, keys, "_t", "_starts_run", "sum", "_run", strictly_before=False)
    return rows.groupBy(*keys, "_run").agg(
        F.min(start).alias("run_start"),
        F.max(last).alias("run_last"),
        F.sum("count").alias("count"),
        *[F.sum(c).alias(c) for c in sums],
    ).drop("_run")


def gap_runs(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_seconds: float = 5.0,
    sums: Sequence[str] = (),
    chunk_seconds: int = 60,
) -> DataFrame:
    """Split each key's rows, ordered by ``ts``, into runs separated by idle gaps.

    A run starts at a key's first row and at every row ``gap_seconds`` or more after
    the row before it (exactly the gap starts a new run). Returns one row per key and
    run: ``run_start`` (first ts), ``run_end`` (last ts plus the gap), ``count`` and a
    64-bit sum of each ``sums`` column (null when all its values are null). Rows with
    a null ``ts`` are dropped.
    """
    rows = df.filter(F.col(ts).isNotNull()).select(
        *keys, F.col(ts).alias("_start"), F.col(ts).alias("_last"), F.lit(1).cast("long").alias("count"),
        *[F.col(c).cast("long").alias(c) for c in sums],
    )
    merged = merge_gap_runs(rows, keys, "_start", "_last", gap_seconds, sums, chunk_seconds)
    return with_run_end(merged, gap_seconds).select(*keys, "run_start", "run_end", "count", *sums)


def with_run_end(runs: DataFrame, gap_seconds: float) -> DataFrame:
    """``run_end``: the run's last time plus the gap, when its key was seen idle."""
    gap_us = _seconds_to_micros(gap_seconds)
    return runs.withColumn("run_end", F.col("run_last") + F.expr(f"INTERVAL {gap_us} MICROSECONDS"))


def pair_average(
    df: DataFrame, keys: Sequence[str], value: str, seq: str, rows_per_chunk: int = 1_000_000
) -> DataFrame:
    """Integer mean of each consecutive pair of a key's values in ``seq`` order.

    Rows pair up first and second, third and fourth, and so on; a last unpaired
    value emits nothing. The mean truncates towards zero. Rows with a null value are
    dropped. Returns ``keys``, ``pair_no`` (1-based per key) and ``average``.
    """
    rows = scan.seq_chunks(df.filter(F.col(value).isNotNull()), seq, rows_per_chunk)
    rows = scan.rank_rows(rows, keys, seq, "_rank")
    pairs = rows.groupBy(*keys, F.expr("(_rank + 1) div 2").alias("pair_no")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum")
    )
    return pairs.filter(F.col("_n") == 2).select(*keys, "pair_no", F.expr("_sum div 2").alias("average"))


def expiring_pair_average(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    seq: str,
    ts: str,
    ttl_seconds: float = 1.0,
    rows_per_chunk: int = 1_000_000,
) -> DataFrame:
    """Pair averages where a waiting value lapses ``ttl_seconds`` after it was stored.

    Walking a key's rows in ``seq`` order, a row pairs with the waiting value when
    its ``ts`` is less than ``ttl_seconds`` after the waiting value's ``ts``; otherwise
    the waiting value is discarded and the row waits. The waiting value is always
    the previous row, so pairs form inside segments of rows less than the TTL
    apart, first with second, third with fourth. ``pair_no`` counts emitted pairs.
    """
    ttl_us = _seconds_to_micros(ttl_seconds)
    rows = df.filter(F.col(value).isNotNull() & F.col(ts).isNotNull())
    rows = scan.seq_chunks(rows, seq, rows_per_chunk)
    rows = scan.rank_rows(rows, keys, seq, "_rank")
    rows = rows.withColumn("_t", F.unix_micros(F.col(ts)))
    rows = scan.with_previous(rows, keys, "_rank", ["_t", value], prefix="_prev")
    starts = F.col("_prev_t").isNull() | (F.col("_t") - F.col("_prev_t") >= ttl_us)
    rows = rows.withColumn("_start_rank", F.when(starts, F.col("_rank")))
    rows = scan.running(rows, keys, "_rank", "_start_rank", "max", "_segment_start", strictly_before=False)
    completes = ((F.col("_rank") - F.col("_segment_start")) % 2) == 1
    rows = rows.withColumn("_completes", completes.cast("long"))
    rows = scan.running(rows, keys, "_rank", "_completes", "sum", "pair_no", strictly_before=False)
    return rows.filter(F.col("_completes") == 1).select(
        *keys, F.col("pair_no").cast("long").alias("pair_no"), F.expr(f"(`{value}` + `_prev{value}`) div 2").alias("average")
    )
