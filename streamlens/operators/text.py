"""Word and line operators over text lines, for tables and streams alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions import is_blank, render_lines, split_words


def tokenize(
    df: DataFrame,
    line: str = "value",
    keep: Sequence[str] = ("seq",),
    position: str = "position",
    token: str = "token",
) -> DataFrame:
    """One row per token of each line, split on single spaces (see ``split_words``).

    ``position`` is the 0-based place of the token in its line. Null lines give no rows.
    """
    return df.select(*keep, F.posexplode(split_words(line)).alias(position, token))


def words(df: DataFrame, line: str = "value", drop_empty: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence, in column ``word``; optionally without empty words."""
    out = df.select(*keep, F.explode(split_words(line)).alias("word"))
    return out.filter(F.col("word") != "") if drop_empty else out


def word_count(df: DataFrame, line: str = "value", drop_empty: bool = False) -> DataFrame:
    """Occurrences of each word: ``word``, ``count``.

    Aggregated map-side before the shuffle, so a very frequent word costs one
    partial count per task rather than a hot partition.
    """
    return words(df, line, drop_empty).groupBy("word").count()


def word_report(counts: DataFrame) -> DataFrame:
    """Render word counts as ``<word>_<count>`` strings."""
    return counts.select(render_lines("%s_%d", "word", "count").alias("report"))


def drop_blank(df: DataFrame, col: str = "value") -> DataFrame:
    """Keep rows whose value is non-null and not blank (Java white space only)."""
    return df.filter(F.col(col).isNotNull() & ~is_blank(col))
