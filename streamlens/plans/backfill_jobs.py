"""Jobs that correct or reload what a stream wrote earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions import tumbling
from streamlens.plans import event_jobs
from streamlens.session import run_dir
from streamlens.sinks import text_buckets
from streamlens.sources.tables import read_table_stream

#: A line of the minute-bucket folders; the value may hold any sign, line breaks of other systems included.
STAMPED_LINE = r"(?s)^input time is (-?\d{1,18}), input is (.*)$"


def late_event_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct the streamed earliest event per key and window with the events that came too late.

    Writes three tables: ``streamed`` (each window's last emission), ``corrections`` (returned) and
    ``corrected``, the streamed results with the corrections applied. Only the too-late events are read
    again: a window changes when one of them comes before its streamed result, or when it has none.
    """
    out = run_dir(spark, "late_event_backfill")
    engine = event_jobs.run_event_stream(read_table_stream(spark, tables_dir, event_jobs.EVENTS), out)
    window = ["key", "window_start", "window_end"]
    last = engine.emissions(spark).groupBy(*window).agg(F.max_by(F.struct("seq", "ts"), "revision").alias("last"))
    last.select(*window, "last.seq", "last.ts").write.parquet(f"{out}/streamed")
    streamed = spark.read.parquet(f"{out}/streamed")

    earliest = F.min(F.struct("ts", (-F.col("seq")).alias("order")))  # of equal times the later arrival counts
    late = (
        engine.too_late(spark)
        .groupBy("key", tumbling("ts", event_jobs.SIZE).alias("window"))
        .agg(earliest.alias("late"), F.count("*").alias("too_late_rows"))
        .select(
            "key",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            (-F.col("late.order")).alias("seq"),
            F.col("late.ts").alias("ts"),
            "too_late_rows",
        )
    )
    before = streamed.withColumnsRenamed({"seq": "streamed_seq", "ts": "streamed_ts"})
    sooner = (F.col("ts") < F.col("streamed_ts")) | (
        (F.col("ts") == F.col("streamed_ts")) & (F.col("seq") > F.col("streamed_seq"))
    )
    changed = late.join(before, window, "left").where(F.col("streamed_seq").isNull() | sooner)
    changed.select(*window, "streamed_seq", "streamed_ts", "seq", "ts", "too_late_rows").write.parquet(f"{out}/corrections")
    corrections = spark.read.parquet(f"{out}/corrections")
    corrected = streamed.join(corrections, window, "left_anti").unionByName(corrections.select(*streamed.columns))
    corrected.write.parquet(f"{out}/corrected")
    return corrections


def load_minute_buckets(spark: SparkSession, buckets: str, out: str) -> DataFrame:
    """Load the small text files of all minute folders under ``buckets`` into one table by hour.

    The table lies in ``out/lines``, partitioned by ``hour`` (``yyyyMMdd_HH`` in UTC), with ``ts`` and
    ``value``. Small hours share a task and large ones are split over several, so files are few and of
    even size. Lines of any other form go to ``out/malformed`` as they are.
    """
    lines = text_buckets.read_bucketed_text(spark, buckets)
    stamped = F.col("line").rlike(STAMPED_LINE)
    ts = F.timestamp_millis(F.regexp_extract("line", STAMPED_LINE, 1).cast("long"))
    rows = lines.where(stamped).select(ts.alias("ts"), F.regexp_extract("line", STAMPED_LINE, 2).alias("value"))
    by_hour = rows.withColumn("hour", F.date_format(F.to_utc_timestamp("ts", F.current_timezone()), "yyyyMMdd_HH"))
    by_hour.hint("rebalance", F.col("hour")).write.partitionBy("hour").parquet(f"{out}/lines")
    lines.where(~stamped).write.parquet(f"{out}/malformed")
    return spark.read.schema("ts timestamp, value string, hour string").parquet(f"{out}/lines").select("hour", "ts", "value")


# Reference SQL (DuckDB, tables registered as views under their names).

LATE_EVENT_BACKFILL_SQL = f"""
WITH streamed AS (
  SELECT key, window_start, arg_max(seq, revision) AS seq, arg_max(ts, revision) AS ts
  FROM ({event_jobs.EVENT_TIME_EARLIEST_PER_WINDOW_SQL}) GROUP BY key, window_start),
late AS (
  SELECT key, make_timestamptz((epoch_us(ts) // 5000000) * 5000000) AS window_start, count(*) AS too_late_rows
  FROM ({event_jobs.TOO_LATE_EVENTS_SQL}) GROUP BY ALL)
SELECT w.key, w.window_start, w.window_end, s.seq AS streamed_seq, s.ts AS streamed_ts, w.seq, w.ts, l.too_late_rows
FROM ({event_jobs.WINDOW_EARLIEST_SQL}) w
LEFT JOIN streamed s ON s.key = w.key AND s.window_start = w.window_start
LEFT JOIN late l ON l.key = w.key AND l.window_start = w.window_start
WHERE s.seq IS DISTINCT FROM w.seq
"""

MINUTE_BUCKETS_TO_TABLE_SQL = """
SELECT strftime(ms, '%Y%m%d_%H') AS hour, ms AS ts, value
FROM (SELECT make_timestamptz(epoch_us(ts) // 1000 * 1000) AS ms, value FROM text_lines)
WHERE ms IS NOT NULL AND value IS NOT NULL
"""
