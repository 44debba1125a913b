"""Jobs over user bills (the ``bill_events`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import event_time, runs, windows
from streamlens.session import run_dir
from streamlens.sinks import versioned
from streamlens.sources.tables import read_table, read_table_stream
from streamlens.streaming import runner
from streamlens.streaming.closing import replay_to_end
from streamlens.streaming.event_time import LatenessStream
from streamlens.streaming.sessions import merged_before_shuffle, session_runs, spread_over_time

BILLS = "bill_events"
# Bills arrive up to two minutes out of time order; window state is kept that long.
BILL_DISORDER = "2 minutes"
TOTAL_KEYS = ["window_start", "user"]
TOTAL_COLUMNS = ["window_start", "window_end", "user", "total"]


def _bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BILLS).filter(F.col("user").isNotNull())


def bill_totals(bills: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Each user's 64-bit bill total per tumbling window, for a table or a stream."""
    return windows.window_sum(bills.filter(F.col("user").isNotNull()), ["user"], "amount", "ts", size)


def user_bill_totals_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table form of the per-user 10-second totals."""
    return bill_totals(_bills(spark, tables_dir))


def run_bill_totals_stream(bills: DataFrame, out: str) -> None:
    """Replay a bill stream into update snapshots under ``out``; safe to call again to resume."""
    totals = bill_totals(bills.filter(F.col("ts").isNotNull()).withWatermark("ts", BILL_DISORDER))
    runner.replay(totals, f"{out}/checkpoint", "update", foreach_batch=versioned.snapshot_writer(f"{out}/snapshots"))


def read_bill_totals(spark: SparkSession, out: str) -> DataFrame:
    return versioned.read_latest(spark, f"{out}/snapshots", TOTAL_KEYS).select(*TOTAL_COLUMNS)


def user_bill_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: each user's total bill per 10-second window, 64-bit, never wrapping."""
    out = run_dir(spark, "user_bill_totals")
    run_bill_totals_stream(read_table_stream(spark, tables_dir, BILLS), out)
    return read_bill_totals(spark, out)


def distinct_users_per_offset_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct users billed per 10-second window shifted by 5 s."""
    counts = windows.window_distinct(_bills(spark, tables_dir), "user", "ts", "10 seconds", "5 seconds", out="users")
    return counts


def user_bill_sessions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table form: per user, bills and their total for each run ended by 5 s of idleness."""
    sessions = runs.gap_runs(_bills(spark, tables_dir).withColumnRenamed("amount", "total"), ["user"], "ts", 5.0, ["total"])
    return sessions.select("user", "run_start", "run_end", F.col("count").alias("bills"), "total")


def user_bill_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: per user, bills and their total for each run, emitted once the user is idle for 5 s.

    Bills arrive up to two minutes out of order, so a run is final once the
    highest bill time seen is more than that disorder past its end.
    """
    bills = read_table_stream(spark, tables_dir, BILLS).filter(F.col("user").isNotNull())
    bills = spread_over_time(bills, "ts", read_table(spark, tables_dir, BILLS).count())
    runs_of = lambda rows: session_runs(rows.withColumnRenamed("amount", "total"), ["user"], "ts", 5.0, ["total"])
    with merged_before_shuffle(spark):
        sessions = replay_to_end(bills, runs_of, "ts", BILL_DISORDER, run_dir(spark, "user_bill_sessions"))
    return sessions.select("user", "run_start", "run_end", F.col("count").alias("bills"), "total")


def late_tolerant_bill_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: per user and 10-second event-time window, totals of bills within 5 s of lateness.

    Bills past the window's end plus 5 s of lateness go to a side output folder and
    are counted per window.
    """
    out = run_dir(spark, "late_tolerant_bill_totals")
    engine = LatenessStream(f"{out}/results", ["user"], "ts", "seq", "10 seconds", "5 seconds", "5 seconds", amount="amount")
    bills = read_table_stream(spark, tables_dir, BILLS).filter(F.col("user").isNotNull() & F.col("ts").isNotNull())
    runner.replay(bills, f"{out}/checkpoint", foreach_batch=engine)
    return engine.sums(spark)


def late_tolerant_bill_totals_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table form: per user and 10-second event-time window, totals of bills within 5 s of lateness.

    The watermark is the highest bill time among earlier arrivals minus 5 s; bills
    past the window's end plus 5 s of lateness are counted apart as too late.
    """
    bills = _bills(spark, tables_dir).filter(F.col("ts").isNotNull())
    classified = event_time.classify_lateness(bills, "ts", "seq", "10 seconds", "5 seconds", "5 seconds")
    return event_time.late_tolerant_sum(classified, ["user"], "amount")


# Reference SQL (DuckDB, tables registered as views under their names). Each
# constant states what the job of the same name returns; the tests compare them.

_BILLS_SQL = 'SELECT * FROM bill_events WHERE ts IS NOT NULL AND "user" IS NOT NULL'

USER_BILL_TOTALS_SQL = f"""
SELECT make_timestamptz(ws) AS window_start, make_timestamptz(ws + 10000000) AS window_end, "user",
       CAST(sum(amount) AS BIGINT) AS total
FROM (SELECT (epoch_us(ts) // 10000000) * 10000000 AS ws, "user", amount FROM ({_BILLS_SQL})) GROUP BY ws, "user"
"""

DISTINCT_USERS_PER_OFFSET_WINDOW_SQL = f"""
SELECT make_timestamptz(ws) AS window_start, make_timestamptz(ws + 10000000) AS window_end,
       count(DISTINCT "user") AS users
FROM (SELECT ((epoch_us(ts) - 5000000) // 10000000) * 10000000 + 5000000 AS ws, "user" FROM ({_BILLS_SQL})) GROUP BY ws
"""

USER_BILL_SESSIONS_SQL = f"""
WITH n AS (SELECT "user", ts, amount, row_number() OVER (PARTITION BY "user" ORDER BY ts) AS rn FROM ({_BILLS_SQL})),
f AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY "user" ORDER BY rn) IS NULL
                  OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY "user" ORDER BY rn)) >= 5000000
                  THEN 1 ELSE 0 END AS b
      FROM n),
g AS (SELECT *, sum(b) OVER (PARTITION BY "user" ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT "user", min(ts) AS run_start, max(ts) + INTERVAL 5 SECOND AS run_end, count(*) AS bills,
       CAST(sum(amount) AS BIGINT) AS total
FROM g GROUP BY "user", run
"""

LATE_TOLERANT_BILL_TOTALS_SQL = f"""
WITH w AS (SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS wm,
                  (epoch_us(ts) // 10000000) * 10000000 AS ws
           FROM ({_BILLS_SQL})),
c AS (SELECT *, coalesce(epoch_us(wm) >= ws + 10000000 - 1000 + 5000000, false) AS too_late FROM w)
SELECT make_timestamptz(ws) AS window_start, make_timestamptz(ws + 10000000) AS window_end, "user",
       CAST(sum(amount) FILTER (WHERE NOT too_late) AS BIGINT) AS total,
       count(*) FILTER (WHERE too_late) AS too_late_rows
FROM c GROUP BY ws, "user" HAVING count(*) FILTER (WHERE NOT too_late) > 0
"""
