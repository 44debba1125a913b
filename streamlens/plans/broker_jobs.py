"""Jobs over a message broker's topic of text lines.

The input is the broker's log in the Kafka source's row shape (``topic``,
``partition``, ``offset``, ``timestamp``, ``key``, ``value``). Here it is read from
the ``broker_records`` table, replayed from the earliest offset; against a live
broker, ``sources.broker.read_kafka`` gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import quality, text, windows
from streamlens.plans.text_jobs import stream_word_counts
from streamlens.session import run_dir
from streamlens.sinks import text_buckets, totals, versioned
from streamlens.sources.broker import decode_lines, topic_records
from streamlens.sources.tables import read_table, read_table_stream
from streamlens.streaming import runner

RECORDS = "broker_records"
LINE_TOPIC = "lines.raw"
# Broker timestamps lag up to 30 s behind earlier offsets; windows stay open that long.
BROKER_DISORDER = "30 seconds"


def broker_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, RECORDS)


def decode_topic(spark: SparkSession, tables_dir: str, out: str, topic: str = LINE_TOPIC) -> None:
    """Stream the topic's decoded lines into Parquet under ``out``; resumable from its checkpoint."""
    lines = decode_lines(broker_log_stream(spark, tables_dir), topic)
    runner.replay(lines, f"{out}/checkpoint", "append", path=f"{out}/rows")


def broker_lines_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: each message of the line topic as ``partition``, ``offset`` and its UTF-8 ``line``."""
    out = run_dir(spark, "broker_lines_decode")
    decode_topic(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/rows").select("partition", "offset", "line")


def broker_invalid_utf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the line topic whose value is not valid UTF-8, also written to a quarantine table."""
    records = topic_records(read_table(spark, tables_dir, RECORDS), LINE_TOPIC)
    bad = quality.invalid_utf8(records, "value").select("partition", "offset", "value")
    path = f"{run_dir(spark, 'broker_quarantine')}/rows"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def broker_windowed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: non-empty words per 3-second window of broker time over the decoded lines."""
    lines = decode_lines(broker_log_stream(spark, tables_dir), LINE_TOPIC).withWatermark("timestamp", BROKER_DISORDER)
    counts = stream_word_counts(lines, "timestamp", "line", "3 seconds")
    out = run_dir(spark, "broker_windowed_word_count")
    runner.replay(counts, f"{out}/checkpoint", "update", foreach_batch=versioned.snapshot_writer(f"{out}/snapshots"))
    latest = versioned.read_latest(spark, f"{out}/snapshots", ["window_start", "word"])
    return latest.select("window_start", "window_end", "word", "count")


def broker_minute_line_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: per minute of broker time, the count map and the ranking of the non-blank decoded lines.

    The stream keeps one count per minute and line (update mode, into per-batch
    snapshots); both reports are built from those counts, so one read feeds both.
    """
    lines = decode_lines(broker_log_stream(spark, tables_dir), LINE_TOPIC).withWatermark("timestamp", BROKER_DISORDER)
    counts = windows.value_counts(lines, "line", "timestamp", "1 minute")
    out = run_dir(spark, "broker_minute_line_reports")
    runner.replay(counts, f"{out}/checkpoint", "update", foreach_batch=versioned.snapshot_writer(f"{out}/snapshots"))
    latest = versioned.read_latest(spark, f"{out}/snapshots", ["window", "line"])
    return windows.reports_from_counts(latest, "line")


def broker_lines_to_minute_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: each decoded line rendered with its broker time into minute-bucket text folders."""
    lines = decode_lines(broker_log_stream(spark, tables_dir), LINE_TOPIC)
    rendered = text_buckets.stamped_bucket_lines(lines, "timestamp", "line")
    out = run_dir(spark, "broker_lines_to_minute_buckets")
    query = text_buckets.start_bucketed_text(rendered, f"{out}/buckets", f"{out}/checkpoint", available_now=True)
    runner.await_done(query)
    return text_buckets.read_bucketed_text(spark, f"{out}/buckets")


def keep_word_totals(records: DataFrame, table: str, out: str) -> DataFrame:
    """Stream: count the line topic's non-empty words into the relational table ``table``; return the table.

    Consumes what the broker holds now. Called again with the same ``out``, it resumes from the checkpoint
    there and adds only the records that came since.
    """
    spark = records.sparkSession
    totals.create_totals(spark, table, f"{out}/changes", "word")
    words = text.words(decode_lines(records, LINE_TOPIC), "line", drop_empty=True)
    runner.replay(words, f"{out}/checkpoint", foreach_batch=totals.totals_writer(table, "word"))
    return spark.table(table)


def decoded_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded line topic as a table, for checks and ad-hoc queries."""
    return decode_lines(read_table(spark, tables_dir, RECORDS), LINE_TOPIC).select(
        "partition", "offset", F.col("line")
    )


# Reference SQL (DuckDB, tables registered as views under their names): the
# records of the line topic whose value DuckDB cannot decode as UTF-8.
INVALID_UTF8_SQL = """
SELECT "partition", "offset", value FROM broker_records
WHERE topic = 'lines.raw' AND value IS NOT NULL AND TRY(decode(value)) IS NULL
"""
