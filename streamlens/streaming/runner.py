"""Starting, replaying and stopping streaming queries.

A query writes its source offsets, its state and its sink commits under its
checkpoint folder at every micro-batch, so the trigger interval is also the
checkpoint interval. A stopped query started again with the same checkpoint
resumes after the last committed batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Checkpoint (trigger) interval of the continuous jobs.
CHECKPOINT_INTERVAL = "3 seconds"


def writer(
    df: DataFrame,
    checkpoint: str,
    output_mode: str = "append",
    interval: str | None = CHECKPOINT_INTERVAL,
    available_now: bool = False,
    name: str | None = None,
) -> DataStreamWriter:
    """A stream writer with its checkpoint and trigger set.

    ``available_now`` processes what is in the source now, in as many batches as its
    rate limits ask for, then stops: a bounded replay. Otherwise a micro-batch runs
    every ``interval``.
    """
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        return w.trigger(availableNow=True)
    if interval:
        return w.trigger(processingTime=interval)
    return w


def await_done(query: StreamingQuery, timeout_seconds: float = 1800) -> None:
    """Wait for a bounded query to finish; stop it and fail if it does not, or if it failed."""
    finished = query.awaitTermination(timeout_seconds)
    if not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_seconds} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def drain(query: StreamingQuery, timeout_seconds: float = 1800) -> None:
    """Let a running query read what its source holds and time out all of its state, then stop it."""
    ends = time.monotonic() + timeout_seconds
    try:
        while time.monotonic() < ends:
            if query.awaitTermination(1):
                await_done(query, 1)
                return
            progress = query.lastProgress
            if progress and not progress["numInputRows"] and not any(s["numRowsTotal"] for s in progress["stateOperators"]):
                return
        raise TimeoutError(f"stream {query.name or query.id} still held state after {timeout_seconds} s")
    finally:
        query.stop()


def replay(
    df: DataFrame,
    checkpoint: str,
    output_mode: str = "append",
    path: str | None = None,
    fmt: str = "parquet",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    partition_by: Sequence[str] = (),
    timeout_seconds: float = 1800,
) -> None:
    """Run a stream over everything its source holds now, then stop."""
    w = writer(df, checkpoint, output_mode, available_now=True)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
        query = w.start()
    else:
        w = w.format(fmt)
        if partition_by:
            w = w.partitionBy(*partition_by)
        query = w.start(path)
    await_done(query, timeout_seconds)


def saved_state(spark: SparkSession, checkpoint: str, operator: int = 0) -> DataFrame:
    """The keys and values that a stopped query's stateful operator saved with its last micro-batch.

    Read from the checkpoint, without running the query: one row per key in state, with the columns of the key
    and of its value. Operators are numbered from the end of the query on.
    """
    rows = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
    return rows.select("key.*", "value.*")
