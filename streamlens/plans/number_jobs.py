"""Jobs over keyed numbers and metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import metrics, runs
from streamlens.session import run_dir
from streamlens.sinks import versioned
from streamlens.sources.tables import read_table, read_table_stream
from streamlens.streaming import runner
from streamlens.streaming.stateful import PairAverageStream, pair_average_stream


def keyed_pair_average_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer mean of each consecutive pair of a key's values in arrival order (table form)."""
    return runs.pair_average(read_table(spark, tables_dir, "keyed_numbers"), ["key"], "value", "seq")


def keyed_pair_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: pair means per key, the waiting unpaired value kept as keyed state."""
    out = run_dir(spark, "keyed_pair_average")
    return run_pair_averages(read_table_stream(spark, tables_dir, "keyed_numbers"), out)


def run_pair_averages(numbers: DataFrame, out: str) -> DataFrame:
    """Average what the stream ``numbers`` holds now, resuming from ``out``; all pairs so far."""
    engine = PairAverageStream(out)
    runner.replay(numbers, f"{out}/checkpoint", foreach_batch=engine)
    return engine.pairs(numbers.sparkSession)


def keyed_pair_waiting_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with a value that still waits for its partner, read from what the stopped pair-average stream saved."""
    out = run_dir(spark, "keyed_pair_waiting_state")
    run_pair_averages(read_table_stream(spark, tables_dir, "keyed_numbers"), out)
    return PairAverageStream(out).waiting(spark)


def keyed_pair_average_expiring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair means where a waiting value lapses one second after it was stored."""
    return runs.expiring_pair_average(read_table(spark, tables_dir, "keyed_numbers"), ["key"], "value", "seq", "ts", 1.0)


def keyed_pair_average_expiring_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: pair means where a waiting value lapses one second after it was stored, and leaves the state."""
    numbers = read_table_stream(spark, tables_dir, "keyed_numbers")
    return run_expiring_pair_averages(numbers, run_dir(spark, "keyed_pair_average_expiring_stream"))


def run_expiring_pair_averages(numbers: DataFrame, out: str) -> DataFrame:
    """Average what the stream ``numbers`` holds now, resuming from ``out``; all pairs so far."""
    pairs = pair_average_stream(numbers, ts="ts", ttl_seconds=1.0)
    runner.replay(pairs, f"{out}/checkpoint", path=f"{out}/pairs")
    return numbers.sparkSession.read.parquet(f"{out}/pairs")


def metric_event_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per second per metric name over 60-second windows sliding by 5 seconds."""
    return metrics.event_rate(read_table(spark, tables_dir, "metric_events"), "name", "ts", "60 seconds", "5 seconds", 60.0)


def metric_latest_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: one updatable row per metric name holding its latest value.

    The stream runs in update mode; each batch's changed rows go to a snapshot and
    the newest row per name is the current value.
    """
    latest = metrics.latest_value(read_table_stream(spark, tables_dir, "metric_events"))
    out = run_dir(spark, "metric_latest_value")
    runner.replay(latest, f"{out}/checkpoint", "update", foreach_batch=versioned.snapshot_writer(f"{out}/snapshots"))
    return versioned.read_latest(spark, f"{out}/snapshots", ["name"]).select("name", "value", "seq")


# Reference SQL (DuckDB, tables registered as views under their names). Each
# constant states what the job of the same name returns; the tests compare them.

KEYED_PAIR_AVERAGE_SQL = """
WITH r AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn
           FROM keyed_numbers WHERE value IS NOT NULL)
SELECT key, CAST((rn + 1) // 2 AS BIGINT) AS pair_no,
       CAST(sign(sum(value)) * (abs(sum(value)) // 2) AS BIGINT) AS average
FROM r GROUP BY key, (rn + 1) // 2 HAVING count(*) = 2
"""

KEYED_PAIR_WAITING_STATE_SQL = """
SELECT key, arg_max(value, seq) AS value FROM keyed_numbers WHERE value IS NOT NULL GROUP BY key HAVING count(*) % 2 = 1
"""

KEYED_PAIR_AVERAGE_EXPIRING_SQL = """
WITH r AS (SELECT key, value, ts, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn
           FROM keyed_numbers WHERE value IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT *, lag(ts) OVER (PARTITION BY key ORDER BY rn) AS pts, lag(value) OVER (PARTITION BY key ORDER BY rn) AS pv
      FROM r),
s AS (SELECT *, max(CASE WHEN pts IS NULL OR epoch_us(ts) - epoch_us(pts) >= 1000000 THEN rn END)
                  OVER (PARTITION BY key ORDER BY rn ROWS UNBOUNDED PRECEDING) AS seg
      FROM p),
c AS (SELECT *, CASE WHEN (rn - seg) % 2 = 1 THEN 1 ELSE 0 END AS completes FROM s),
n AS (SELECT *, sum(completes) OVER (PARTITION BY key ORDER BY rn ROWS UNBOUNDED PRECEDING) AS pair_no FROM c)
SELECT key, CAST(pair_no AS BIGINT) AS pair_no, CAST(sign(value + pv) * (abs(value + pv) // 2) AS BIGINT) AS average
FROM n WHERE completes = 1
"""

METRIC_EVENT_RATE_SQL = """
WITH m AS (SELECT name, (epoch_us(ts) // 5000000) * 5000000 AS b FROM metric_events
           WHERE ts IS NOT NULL AND name IS NOT NULL),
w AS (SELECT name, b - k * 5000000 AS ws FROM m, range(0, 12) AS t(k))
SELECT name, make_timestamptz(ws) AS window_start, make_timestamptz(ws + 60000000) AS window_end,
       count(*) / 60.0 AS rate
FROM w GROUP BY name, ws
"""

METRIC_LATEST_VALUE_SQL = """
SELECT name, arg_max(value, seq) AS value, max(seq) AS seq
FROM metric_events WHERE name IS NOT NULL AND value IS NOT NULL GROUP BY name
"""
