"""Idle-gap runs (session counts) on a stream, kept by Spark's session windows.

A run is emitted once the watermark has passed its end: the stream's time says that its key has been idle
for the gap. Its state is dropped then.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows that a task sorts by key when it merges runs before the shuffle.
ROWS_PER_TASK = 100_000

MERGE_BEFORE_SHUFFLE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def session_runs(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: float = 5.0, sums: Sequence[str] = ()) -> DataFrame:
    """The stream form of ``operators.runs.gap_runs``, for a stream with a watermark on ``ts``.

    Returns ``keys``, ``run_start`` (first time), ``run_end`` (last time plus the gap), ``count`` and the 64-bit
    ``sums``. Spark joins rows that lie exactly the gap apart, so its gap is a microsecond shorter.
    """
    gap_us = int(round(gap_seconds * 1_000_000))
    run = F.session_window(ts, f"{gap_us - 1} microseconds").alias("_run")
    counted = df.groupBy(run, *keys).agg(
        F.count(F.lit(1)).alias("count"), *[F.sum(F.col(c).cast("long")).alias(c) for c in sums]
    )
    end = F.col("_run.end") + F.expr("INTERVAL 1 MICROSECOND")
    return counted.select(*keys, F.col("_run.start").alias("run_start"), end.alias("run_end"), "count", *sums)


def spread_over_time(stream: DataFrame, ts: str, rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal a stream of about ``rows`` rows to tasks of about ``rows_per_task``, whatever the size of its files.

    A task that merges runs sorts all of its rows, so its memory would grow with the files. Rows within ten
    seconds stay together, so that their runs can still be merged.
    """
    tasks = max(1, math.ceil(rows / rows_per_task))
    return stream.repartition(tasks, F.expr(f"unix_micros(`{ts}`) div 10000000"))


@contextmanager
def merged_before_shuffle(spark: SparkSession) -> Iterator[None]:
    """Queries started inside merge a key's runs in every task first, so a hot key sends runs instead of rows."""
    before = spark.conf.get(MERGE_BEFORE_SHUFFLE)
    spark.conf.set(MERGE_BEFORE_SHUFFLE, "true")
    try:
        yield
    finally:
        spark.conf.set(MERGE_BEFORE_SHUFFLE, before)
