"""Sink for updated aggregate rows: one snapshot folder per micro-batch.

A streaming aggregate in update mode emits, per micro-batch, the rows whose
value changed. Each batch is written to its own ``_batch=<id>`` folder with an
overwrite, so a batch replayed after a failure replaces its own output instead
of adding to it. Reading keeps the newest row per key: the current result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def snapshot_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's rows under ``path/_batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key over all snapshots; partial aggregation keeps hot keys cheap."""
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in (*keys, BATCH)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def read_all(spark: SparkSession, path: str) -> DataFrame:
    """Every row of every snapshot, without the batch column."""
    return spark.read.parquet(path).drop(BATCH)
