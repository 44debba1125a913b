"""Text files: a bounded scan of a folder tree and a watched folder."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import local_path

# Lines end at a line feed only, so a carriage return inside a line is kept.
LINE_SEPARATOR = "\n"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every text file under ``path``, at any depth: ``value``.

    Empty lines are kept as empty strings and line content is not changed.
    """
    return spark.read.option("recursiveFileLookup", "true").option("lineSep", LINE_SEPARATOR).text(path)


def read_lines_with_file(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, adding the ``file`` each line came from."""
    df = spark.read.option("recursiveFileLookup", "true").option("lineSep", LINE_SEPARATOR).text(path)
    return df.select(F.col("_metadata.file_path").alias("file"), "value")


def watch_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of each new text file under ``path`` (at any depth), each file once.

    The source remembers the files it has read in the query's checkpoint, so a
    restarted query does not read them again. How often the folder is listed is
    the trigger interval of the writer, e.g. ``trigger(processingTime='10 seconds')``.
    Adds ``file``, the path of the file each line came from.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", LINE_SEPARATOR)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(F.col("_metadata.file_path").alias("file"), "value")


def relative_name(file_col: str, root: str) -> Column:
    """The path of ``file_col`` relative to the folder ``root``, e.g. a source name."""
    root = local_path(root).rstrip("/").lstrip("/")
    decoded = F.url_decode(F.col(file_col))
    return F.regexp_extract(decoded, "^(?:file:)?/*" + re.escape(root) + "/(.*)$", 1)
