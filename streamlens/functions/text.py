"""Column expressions for text lines.

All of these are built from Spark SQL functions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is blank when it is empty or made only of Java white space
# (Character.isWhitespace): U+0020, tab, line feed, U+000B, form feed, carriage
# return, U+001C-U+001F and the Unicode space, line and paragraph separators except
# the no-break spaces U+00A0, U+2007 and U+202F. Java's regex class says exactly that.
BLANK_PATTERN = r"\A\p{javaWhitespace}*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(line: str | Column) -> Column:
    """Split a line on the single space U+0020 the way a Java ``split(" ")`` does.

    Leading and inner empty tokens stay and trailing ones are dropped, so an empty
    line gives ``[""]`` and a line of only spaces gives ``[]``. Tabs, U+3000 and
    U+00A0 are ordinary characters. A null line gives null (no tokens).
    """
    line = _col(line)
    trimmed = F.rtrim(line)  # rtrim removes trailing U+0020 only
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def is_blank(value: str | Column) -> Column:
    """True when the value is empty or only Java white space; null for null."""
    return _col(value).rlike(BLANK_PATTERN)


def utf16_length(value: str | Column) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length()`` counts it.

    Spark's ``length`` counts code points, which differs for characters outside
    the Basic Multilingual Plane such as emoji.
    """
    return (F.octet_length(F.encode(_col(value), "UTF-16BE")) / 2).cast("int")


def decode_utf8(raw: str | Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return F.make_valid_utf8(_col(raw).cast("string"))


def is_valid_utf8(raw: str | Column) -> Column:
    """True when the bytes are a well-formed UTF-8 sequence."""
    return F.is_valid_utf8(_col(raw).cast("string"))
