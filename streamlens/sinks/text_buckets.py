"""Text sink with one folder per time bucket of each record's own timestamp.

Folders are named ``bucket=<id>`` (Spark's partition layout, which readers can
prune on). Each task joins a bucket's lines into blocks of the target size, and every
block becomes one part file: none exceeds the target by more than a line. On a stream,
files are committed per micro-batch, so the trigger interval bounds how long one stays open.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions import MINUTE_BUCKET_FORMAT, minute_bucket, stamped_line
from streamlens.session import ship_package_by_value

TARGET_FILE_BYTES = 100 * 1024
# Text that a task may hold in blocks that are not full yet.
MAX_OPEN_BYTES = 64 << 20


def stamped_bucket_lines(df: DataFrame, ts: str = "ts", value: str = "value", pattern: str = MINUTE_BUCKET_FORMAT) -> DataFrame:
    """``bucket`` and ``line`` (``input time is <ms>, input is <value>``) per row with a time and a value."""
    rows = df.filter(F.col(ts).isNotNull() & F.col(value).isNotNull())
    return rows.select(minute_bucket(ts, pattern).alias("bucket"), stamped_line(ts, value).alias("line"))


def file_blocks(lines: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Join the lines of each bucket that a task holds into blocks that just reach ``target_bytes``.

    Blocks still open when a task holds ``MAX_OPEN_BYTES`` are closed early, which only makes smaller files.
    """
    ship_package_by_value()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_lines: dict[str, list[str]] = defaultdict(list)
        open_bytes: Counter[str] = Counter()
        for batch in batches:
            buckets, blocks = [], []
            sizes = pc.add(pc.binary_length(batch.column(1)), 1).to_pylist()
            for bucket, line, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), sizes):
                open_lines[bucket].append(line)
                open_bytes[bucket] += size
                if open_bytes[bucket] >= target_bytes:
                    buckets.append(bucket)
                    blocks.append("\n".join(open_lines.pop(bucket)))
                    del open_bytes[bucket]
            if open_bytes.total() > MAX_OPEN_BYTES:
                buckets += open_lines
                blocks += map("\n".join, open_lines.values())
                open_lines.clear()
                open_bytes.clear()
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(buckets, pa.string()), "line": pa.array(blocks, pa.string())})
        rest = list(map("\n".join, open_lines.values()))
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(list(open_lines), pa.string()), "line": pa.array(rest, pa.string())})

    return lines.select("bucket", "line").mapInArrow(run, "bucket string, line string")


def write_bucketed_text(
    lines: DataFrame, path: str, target_bytes: int = TARGET_FILE_BYTES, mode: str = "append"
) -> None:
    """Write ``bucket``/``line`` rows as UTF-8 text under ``path/bucket=<id>/``."""
    (
        file_blocks(lines, target_bytes)
        .write.mode(mode)
        .partitionBy("bucket")
        .option("maxRecordsPerFile", 1)
        .option("lineSep", "\n")
        .text(path)
    )


def start_bucketed_text(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = "10 seconds",
    target_bytes: int = TARGET_FILE_BYTES,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Start a stream of ``bucket``/``line`` rows into the bucketed text folders.

    The file sink records each micro-batch's files in its own log and the source
    offsets in ``checkpoint``, so after a restart every line is present once.
    """
    writer = (
        file_blocks(lines, target_bytes)
        .writeStream.format("text")
        .outputMode("append")
        .partitionBy("bucket")
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", 1)
        .option("lineSep", "\n")
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start(path)


def read_bucketed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the folders back as ``bucket`` (a string, never re-typed) and ``line``."""
    return spark.read.schema("value string, bucket string").option("lineSep", "\n").text(path).select(
        "bucket", F.col("value").alias("line")
    )
