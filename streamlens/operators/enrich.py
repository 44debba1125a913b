"""Enrichment from a lookup table by an exact key match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def fits_broadcast(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``table`` has at most ``max_rows`` rows; counts no further than that."""
    return table.limit(max_rows + 1).count() <= max_rows


def lookup_table(
    df: DataFrame,
    table: DataFrame,
    key: str,
    columns: Sequence[str],
    table_key: str | None = None,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left-join ``columns`` of ``table`` onto ``df`` where the keys are exactly equal.

    Every row of ``df`` is kept; rows with a null key or no match get nulls. The
    lookup table's key must be unique. It is broadcast when its row count is at
    most ``max_broadcast_rows``; otherwise the join shuffles both sides and adaptive
    execution splits a skewed key. On a stream, ``df`` may be the streaming side.
    """
    table_key = table_key or key
    side = table.select(F.col(table_key).alias("_lookup_key"), *columns)
    if fits_broadcast(table, max_broadcast_rows):
        side = F.broadcast(side)
    joined = df.join(side, F.col(key) == F.col("_lookup_key"), "left")
    return joined.drop("_lookup_key")
