"""Rendering rows as report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.functions.time import epoch_millis

# Line written by the stamped-line sinks: arrival time in epoch milliseconds and the value.
STAMPED_LINE_TEMPLATE = "input time is %d, input is %s"


def render_lines(template: str, *cols: str | Column) -> Column:
    """``format_string`` with a printf-style template, e.g. ``'%s_%d'``."""
    return F.format_string(template, *[F.col(c) if isinstance(c, str) else c for c in cols])


def stamped_line(ts: str | Column, value: str | Column) -> Column:
    """``input time is <epoch ms>, input is <value>``."""
    return render_lines(STAMPED_LINE_TEMPLATE, epoch_millis(ts), value)
