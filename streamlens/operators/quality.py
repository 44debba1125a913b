"""Row hygiene: replayed copies, records unfit for event-time work, and bad bytes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions import is_valid_utf8


def drop_replayed(
    df: DataFrame, keys: Sequence[str] = ("seq",), event_time: str | None = None, horizon: str | None = None
) -> DataFrame:
    """Keep one row per arrival id; a source may deliver the same arrival again.

    On a stream with ``event_time`` and ``horizon`` the state of seen ids is kept
    only within the watermark (``dropDuplicatesWithinWatermark``), so it stays
    bounded; without them every id seen is remembered. So are the ids of rows without an
    event time, which no watermark can pass.
    """
    if df.isStreaming and event_time and horizon:
        timed = df.where(F.col(event_time).isNotNull()).withWatermark(event_time, horizon)
        untimed = df.where(F.col(event_time).isNull())
        return timed.dropDuplicatesWithinWatermark(list(keys)).unionByName(untimed.dropDuplicates(list(keys)))
    return df.dropDuplicates(list(keys))


def quarantine_reason(required: dict[str, str]) -> Column:
    """Reason a row is unfit, or null.

    ``required`` maps each column that must be non-null to its reason name, in
    order; a row missing several gets their names joined with ``_``, so keys
    ``key`` and ``ts`` give ``null_key``, ``null_ts`` or ``null_key_ts``.
    """
    parts = [F.when(F.col(c).isNull(), F.lit(name)) for c, name in required.items()]
    joined = F.concat_ws("_", *parts)
    return F.when(joined == "", F.lit(None).cast("string")).otherwise(F.concat(F.lit("null_"), joined))


def split_valid(df: DataFrame, required: dict[str, str], reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Rows with every required column set, and the quarantined rest with a ``reason``."""
    tagged = df.withColumn(reason, quarantine_reason(required))
    return tagged.filter(F.col(reason).isNull()).drop(reason), tagged.filter(F.col(reason).isNotNull())


def invalid_utf8(df: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose non-null ``value`` bytes are not well-formed UTF-8."""
    return df.filter(F.col(value).isNotNull() & ~is_valid_utf8(value))
