"""Scalar column expressions shared by the operators."""

from streamlens.functions.render import render_lines, stamped_line
from streamlens.functions.text import (
    BLANK_PATTERN,
    decode_utf8,
    is_blank,
    is_valid_utf8,
    split_words,
    utf16_length,
)
from streamlens.functions.time import (
    MINUTE_BUCKET_FORMAT,
    TIME_LABEL_FORMAT,
    epoch_micros,
    epoch_millis,
    minute_bucket,
    sliding,
    time_label,
    tumbling,
    utc_format,
    utc_wall_clock,
)

__all__ = [
    "BLANK_PATTERN",
    "MINUTE_BUCKET_FORMAT",
    "TIME_LABEL_FORMAT",
    "decode_utf8",
    "epoch_micros",
    "epoch_millis",
    "is_blank",
    "is_valid_utf8",
    "minute_bucket",
    "render_lines",
    "sliding",
    "split_words",
    "stamped_line",
    "time_label",
    "tumbling",
    "utc_format",
    "utc_wall_clock",
    "utf16_length",
]
