"""Message-broker topics: subscribing with the Kafka source and decoding line values.

``decode_lines`` works on any DataFrame shaped like the Kafka source's rows
(``topic``, ``partition``, ``offset``, ``timestamp``, ``key``, ``value``), so the
same code serves a live topic and a table holding a topic's log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions import decode_utf8


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    group: str | None = None,
    start: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one topic with Spark's Kafka source (needs the Kafka connector package).

    ``start`` is ``latest`` (the default, as a job reading only new messages does)
    or ``earliest`` for a replay. Consumed offsets are stored in the query's
    checkpoint, so a restart resumes where it stopped, at least once.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", start)
    )
    if group:
        reader = reader.option("kafka.group.id", group)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def topic_records(df: DataFrame, topic: str) -> DataFrame:
    """Records of one topic with a non-null value."""
    return df.filter((F.col("topic") == topic) & F.col("value").isNotNull())


def decode_lines(df: DataFrame, topic: str) -> DataFrame:
    """``partition``, ``offset``, ``timestamp`` and ``line``: each value of ``topic`` decoded as UTF-8.

    Malformed byte sequences become U+FFFD; records with a null value are skipped.
    """
    return topic_records(df, topic).select("partition", "offset", "timestamp", decode_utf8("value").alias("line"))
