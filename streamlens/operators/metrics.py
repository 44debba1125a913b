"""Metric rollups over a table or stream of metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.windows import event_rate

__all__ = ["event_rate", "latest_value"]


def latest_value(df: DataFrame, name: str = "name", value: str = "value", seq: str = "seq") -> DataFrame:
    """The value of the latest arrival (highest ``seq``) per name; null names and values are ignored.

    ``max_by`` is a partial aggregate, so a hot name is reduced before the shuffle.
    On a stream in update mode each name's row is replaced as later values arrive.
    """
    rows = df.filter(F.col(name).isNotNull() & F.col(value).isNotNull())
    return rows.groupBy(name).agg(F.max_by(value, seq).alias(value), F.max(seq).alias(seq))
