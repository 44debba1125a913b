"""Time expressions: UTC labels, minute buckets, epoch milliseconds and windows.

Labels are rendered in UTC whatever the session time zone is, by converting the
instant to a UTC wall-clock ``timestamp_ntz`` before formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of the record-time labels and of the minute bucket ids.
TIME_LABEL_FORMAT = "yyyyMMdd_HHmmss"
MINUTE_BUCKET_FORMAT = "yyyyMMdd_HHmm"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts: str | Column) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def utc_format(ts: str | Column, pattern: str) -> Column:
    """Format an instant in UTC; seconds and smaller units are truncated."""
    return F.date_format(utc_wall_clock(ts), pattern)


def time_label(ts: str | Column) -> Column:
    """``yyyyMMdd_HHmmss`` in UTC; 59.999 s gives ``..59``; null stays null."""
    return utc_format(ts, TIME_LABEL_FORMAT)


def minute_bucket(ts: str | Column, pattern: str = MINUTE_BUCKET_FORMAT) -> Column:
    """Bucket id of the record's own time, ``yyyyMMdd_HHmm`` in UTC by default."""
    return utc_format(ts, pattern)


def epoch_millis(ts: str | Column) -> Column:
    """Milliseconds since the epoch, sub-millisecond digits dropped."""
    return F.unix_millis(_col(ts))


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(_col(ts))


def tumbling(ts: str | Column, size: str, offset: str | None = None) -> Column:
    """Epoch-aligned tumbling window ``[start, end)``, optionally shifted by ``offset``.

    ``offset`` moves the window grid; it is not a slide, so every row falls into
    exactly one window.
    """
    if offset is None:
        return F.window(_col(ts), size)
    return F.window(_col(ts), size, size, offset)


def sliding(ts: str | Column, size: str, slide: str) -> Column:
    """Epoch-aligned sliding windows; a row falls into ``size / slide`` windows."""
    return F.window(_col(ts), size, slide)
