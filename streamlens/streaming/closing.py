"""Bounded replays in append mode, in which every window is emitted.

In append mode Spark emits a window once the watermark has passed it, so the last windows of an input that
ends would wait for ever. ``replay_to_end`` reads the input first and then a closing row that lies far in
the future: it moves the watermark past every open window, and its own window stays open.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from streamlens.streaming import runner

CLOSING_TIME = "9999-01-01 00:00:00"


def _closing_row(spark: SparkSession, stream: DataFrame, ts: str) -> DataFrame:
    """One row at ``CLOSING_TIME``; its strings and numbers are not null, so that filters for null keep it."""
    fillers = []
    for field in stream.schema:
        text = CLOSING_TIME if field.name == ts else "end" if isinstance(field.dataType, StringType) else None
        text = "0" if isinstance(field.dataType, NumericType) else text
        fillers.append(F.lit(text).cast(field.dataType).alias(field.name))
    return spark.range(1).select(*fillers)


def replay_to_end(
    stream: DataFrame, result: Callable[[DataFrame], DataFrame], ts: str, delay: str, out: str, timeout_seconds: float = 1800
) -> DataFrame:
    """The rows that ``result(stream)`` emits in append mode until ``stream`` is read and all windows are closed.

    ``result`` gets the stream with a watermark ``delay`` behind its column ``ts``. Rows without a time take no
    part. Output, checkpoint and the closing row lie under ``out``; a run that was stopped resumes there.
    """
    spark = stream.sparkSession
    ending = f"{out}/closing"
    last = _closing_row(spark, stream, ts)
    last.limit(0).write.mode("append").parquet(ending)
    rows = stream.where(F.col(ts).isNotNull()).unionByName(spark.readStream.schema(last.schema).parquet(ending))
    emitted = result(rows.withWatermark(ts, delay))
    replay = lambda: runner.replay(emitted, f"{out}/checkpoint", path=f"{out}/rows", timeout_seconds=timeout_seconds)
    replay()
    # Only now, as rows of later micro-batches would count as late.
    last.write.mode("append").parquet(ending)
    replay()
    return spark.read.schema(emitted.schema).parquet(f"{out}/rows")
