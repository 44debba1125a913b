"""Reading the input tables, as tables or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables (a file or a folder of parts)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and projections are pushed into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one Parquet table as a stream of its files.

    The table may be one file or a folder, on any file system. A file stream source reads
    folders and patterns but no plain file, so it gets a pattern that only this path matches.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    source = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_parquet_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder, in the order they were added, each once."""
    schema = spark.read.parquet(folder).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
