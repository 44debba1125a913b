"""Jobs over keyed events with event time (the ``timed_events`` table).

Watermark delay, window size and allowed lateness are 5 seconds each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions import time_label
from streamlens.operators import event_time, quality
from streamlens.session import run_dir
from streamlens.sources.tables import read_table, read_table_stream
from streamlens.streaming import runner
from streamlens.streaming.event_time import LatenessStream

EVENTS = "timed_events"
TASK_EVENTS = "task_events"
IDLE = "10 seconds"
SIZE = DELAY = LATENESS = "5 seconds"
REQUIRED = {"key": "key", "ts": "ts"}


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EVENTS)


def usable_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with both a key and an event time; the others have no effect on event-time work."""
    return _events(spark, tables_dir).filter(F.col("key").isNotNull() & F.col("ts").isNotNull())


def classified_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_time.classify_lateness(usable_events(spark, tables_dir), "ts", "seq", SIZE, DELAY, LATENESS)


def event_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable event with the watermark it meets."""
    marked = event_time.with_watermark_column(usable_events(spark, tables_dir), "ts", "seq", DELAY)
    return marked.select("seq", "key", "ts", "watermark")


def watermark_delay_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each watermark delay that some event needs: how many need exactly it, and how many it would lose."""
    needed = event_time.delay_needed(usable_events(spark, tables_dir), "ts", "seq", SIZE, LATENESS)
    counts = needed.groupBy("delay_s").agg(F.count(F.lit(1)).alias("needed_by"))
    # One row per delay in whole seconds, far fewer than events.
    longer = Window.orderBy(F.desc("delay_s")).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("lost", F.coalesce(F.sum("needed_by").over(longer), F.lit(0)))


def event_lateness_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable event with its window, watermark and lateness class."""
    return classified_events(spark, tables_dir).select(
        "seq", "key", "ts", F.col("window.start").alias("window_start"), "watermark", "class"
    )


def lateness_outputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The main output (on-time and allowed-late events) and the too-late side output."""
    return event_time.split_late(classified_events(spark, tables_dir))


def too_late_events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table form of the side output: events past their window's allowed lateness."""
    _, late = lateness_outputs(spark, tables_dir)
    return late.select("seq", "key", "ts", "arrival_ts")


def lateness_engine(out: str, revisions: bool = True) -> LatenessStream:
    """The event-time stream of these jobs, writing its results under ``out``."""
    return LatenessStream(out, ["key"], "ts", "seq", SIZE, DELAY, LATENESS, revisions=revisions)


def run_event_stream(events: DataFrame, out: str, finish: bool = True, revisions: bool = True) -> LatenessStream:
    """Replay a stream of timed events through the lateness engine; resumable from ``out``'s checkpoint."""
    engine = lateness_engine(f"{out}/results", revisions)
    usable = events.filter(F.col("key").isNotNull() & F.col("ts").isNotNull())
    runner.replay(usable, f"{out}/checkpoint", foreach_batch=engine)
    if finish:
        engine.finish(usable.sparkSession)
    return engine


def _event_stream(spark: SparkSession, tables_dir: str, job: str, revisions: bool = True) -> LatenessStream:
    return run_event_stream(read_table_stream(spark, tables_dir, EVENTS), run_dir(spark, job), revisions=revisions)


def too_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: the side output of events past their window's allowed lateness, columns unchanged."""
    return _event_stream(spark, tables_dir, "too_late_events", revisions=False).too_late(spark).select("seq", "key", "ts", "arrival_ts")


def window_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest event per key and 5-second window over the whole table, ignoring lateness."""
    return event_time.window_earliest(usable_events(spark, tables_dir), ["key"], "ts", "seq", SIZE, ["arrival_ts"])


def window_earliest_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's first result: the earliest of its on-time events."""
    on_time = classified_events(spark, tables_dir).filter(F.col("class") == event_time.ON_TIME)
    return event_time.window_earliest(on_time, ["key"], "ts", "seq", SIZE)


def event_time_earliest_per_window_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table form: every emission of the earliest event per key and window."""
    return event_time.window_revisions(classified_events(spark, tables_dir), ["key"], "ts", "seq")


def event_time_earliest_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: every emission of the earliest event per key and window, late revisions included.

    Too-late events go to the side output folder beside the emissions.
    """
    return _event_stream(spark, tables_dir, "event_time_earliest_per_window").emissions(spark)


def event_time_window_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table form: on-time and allowed-late events per key and 5-second window."""
    return event_time.window_class_counts(classified_events(spark, tables_dir), ["key"])


def event_time_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: on-time and allowed-late events per key and 5-second window; too-late ones set aside."""
    return _event_stream(spark, tables_dir, "event_time_window_counts", revisions=False).counts(spark)


def per_task_watermark_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every emission of the earliest event per key and window, for a source read by parallel tasks.

    The watermark is the minimum over the tasks that delivered an event in the last 10 seconds, so a slow task
    keeps windows open for its events and a silent one does not stop them.
    """
    events = read_table(spark, tables_dir, TASK_EVENTS).filter(F.col("key").isNotNull() & F.col("ts").isNotNull())
    marked = event_time.with_task_watermark(events, "ts", "seq", "task", "arrival_ts", DELAY, IDLE)
    classified = event_time.with_lateness_class(marked, "ts", SIZE, LATENESS)
    return event_time.window_revisions(classified, ["key"], "ts", "seq")


def event_time_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival and event times of each event as ``yyyyMMdd_HHmmss`` labels in UTC."""
    return _events(spark, tables_dir).select(
        "seq", "key", time_label("arrival_ts").alias("arrival_label"), time_label("ts").alias("event_label"), "ts"
    )


def validate_timed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reason each event is unfit for event-time work (null when fit).

    The quarantined rows, all columns, are also written to their own table under
    the checkpoint root.
    """
    tagged = _events(spark, tables_dir).withColumn("reason", quality.quarantine_reason(REQUIRED))
    tagged.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        f"{run_dir(spark, 'timed_events_quarantine')}/rows"
    )
    return tagged.select("seq", "reason")


# Reference SQL (DuckDB, tables registered as views under their names). Each
# constant states what the job of the same name returns; the tests compare them.

_USABLE_SQL = "SELECT * FROM timed_events WHERE key IS NOT NULL AND ts IS NOT NULL"

_CLASSIFIED_SQL = f"""
SELECT *, make_timestamptz(ws) AS window_start, make_timestamptz(ws + 5000000) AS window_end,
       CASE WHEN wm IS NULL OR epoch_us(wm) < ws + 5000000 - 1000 THEN 'on_time'
            WHEN epoch_us(wm) < ws + 5000000 - 1000 + 5000000 THEN 'allowed_late'
            ELSE 'too_late' END AS class
FROM (SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS wm,
             (epoch_us(ts) // 5000000) * 5000000 AS ws
      FROM ({_USABLE_SQL}))
"""

EVENT_WATERMARKS_SQL = f"SELECT seq, key, ts, wm AS watermark FROM ({_CLASSIFIED_SQL})"

EVENT_LATENESS_SPLIT_SQL = f"SELECT seq, key, ts, window_start, wm AS watermark, class FROM ({_CLASSIFIED_SQL})"

TOO_LATE_EVENTS_SQL = f"SELECT seq, key, ts, arrival_ts FROM ({_CLASSIFIED_SQL}) WHERE class = 'too_late'"

WINDOW_EARLIEST_SQL = f"""
SELECT key, window_start, window_end, seq, ts, arrival_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY key, ws ORDER BY ts, seq DESC) AS rn FROM ({_CLASSIFIED_SQL}))
WHERE rn = 1
"""

WINDOW_EARLIEST_ON_TIME_SQL = f"""
SELECT key, window_start, window_end, seq, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY key, ws ORDER BY ts, seq DESC) AS rn
  FROM ({_CLASSIFIED_SQL}) WHERE class = 'on_time')
WHERE rn = 1
"""

EVENT_TIME_WINDOW_COUNTS_SQL = f"""
SELECT key, window_start, window_end,
       count(*) FILTER (WHERE class = 'on_time') AS on_time,
       count(*) FILTER (WHERE class = 'allowed_late') AS allowed_late
FROM ({_CLASSIFIED_SQL}) WHERE class <> 'too_late' GROUP BY key, ws, window_start, window_end
"""

EVENT_TIME_EARLIEST_PER_WINDOW_SQL = f"""
WITH c AS (SELECT * FROM ({_CLASSIFIED_SQL}) WHERE class <> 'too_late'),
fired AS (
  SELECT key, ws, seq, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY key, ws ORDER BY ts, seq DESC) AS rn FROM c WHERE class = 'on_time')
  WHERE rn = 1),
late AS (
  SELECT key, ws, seq AS trigger_seq, row_number() OVER (PARTITION BY key, ws ORDER BY seq) AS late_no
  FROM c WHERE class = 'allowed_late'),
candidates AS (
  SELECT l.key, l.ws, l.late_no, l.trigger_seq, x.seq, x.ts,
         row_number() OVER (PARTITION BY l.key, l.ws, l.late_no ORDER BY x.ts, x.seq DESC) AS rn
  FROM late l JOIN c x ON x.key = l.key AND x.ws = l.ws AND (x.class = 'on_time' OR x.seq <= l.trigger_seq))
SELECT key, make_timestamptz(ws) AS window_start, make_timestamptz(ws + 5000000) AS window_end,
       0 AS revision, seq, ts, CAST(NULL AS BIGINT) AS trigger_seq
FROM fired
UNION ALL
SELECT b.key, make_timestamptz(b.ws), make_timestamptz(b.ws + 5000000),
       CAST(b.late_no - CASE WHEN f.key IS NULL THEN 1 ELSE 0 END AS INTEGER), b.seq, b.ts, b.trigger_seq
FROM candidates b LEFT JOIN fired f ON f.key = b.key AND f.ws = b.ws
WHERE b.rn = 1
"""

EVENT_TIME_LABELS_SQL = """
SELECT seq, key, strftime(arrival_ts, '%Y%m%d_%H%M%S') AS arrival_label, strftime(ts, '%Y%m%d_%H%M%S') AS event_label, ts
FROM timed_events
"""

VALIDATE_TIMED_EVENTS_SQL = """
SELECT seq, CASE WHEN key IS NULL AND ts IS NULL THEN 'null_key_ts' WHEN key IS NULL THEN 'null_key'
                 WHEN ts IS NULL THEN 'null_ts' END AS reason
FROM timed_events
"""

WATERMARK_DELAY_CURVE_SQL = """
WITH w AS (SELECT epoch_us(max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                  - ((epoch_us(ts) // 5000000) * 5000000 + 5000000 - 1000 + 5000000) AS over
           FROM timed_events WHERE key IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT CASE WHEN over >= 0 THEN over // 1000000 + 1 ELSE 0 END AS delay_s FROM w)
SELECT a.delay_s, count(*) AS needed_by, (SELECT count(*) FROM n b WHERE b.delay_s > a.delay_s) AS lost
FROM n a GROUP BY a.delay_s
"""
