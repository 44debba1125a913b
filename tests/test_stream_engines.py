"""Streams give the table results whatever the batch boundaries."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from streamlens.operators import event_time, quality, runs
from streamlens.plans import bill_jobs, number_jobs
from streamlens.sources.tables import read_parquet_stream, read_table_stream
from streamlens.streaming import runner
from streamlens.streaming.closing import replay_to_end
from streamlens.streaming.event_time import LatenessStream
from streamlens.streaming.sessions import merged_before_shuffle, session_runs, spread_over_time

UTC = dt.timezone.utc


def ts(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=ms)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def write_parts(df, folder, bounds):
    for lo, hi in zip(bounds, bounds[1:]):
        # One file per part, so the parts are read in arrival order.
        df.filter((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("bounds", [[0, 100], [0, 5, 100], [0, 3, 6, 8, 100]])
def test_lateness_engine_equals_table(spark, tmp_path, bounds):
    # The out-of-order events of the late-data example, with a copy of seq 7.
    data = [(1, "a", 3000), (2, "a", 2000), (3, "b", 9998), (4, "a", 2000), (5, "b", 9999),
            (6, "a", 1000), (7, "a", 4000), (7, "a", 4000), (8, "c", 4500), (9, "b", 14999), (10, "a", 500)]
    df = spark.createDataFrame([(s, k, ts(t)) for s, k, t in data], "seq long, key string, ts timestamp")
    write_parts(df, str(tmp_path / "src"), bounds)
    engine = LatenessStream(str(tmp_path / "out"), ["key"], revisions=True)
    runner.replay(read_parquet_stream(spark, str(tmp_path / "src"), 1), str(tmp_path / "ck"), foreach_batch=engine)
    engine.finish(spark)
    classified = event_time.classify_lateness(df, "ts", "seq")
    cols = ["key", "window_start", "revision", "seq", "trigger_seq"]
    assert rows(engine.emissions(spark), *cols) == rows(event_time.window_revisions(classified, ["key"], "ts", "seq"), *cols)
    assert rows(engine.too_late(spark), "seq") == [(10,)]
    expected_counts = event_time.window_class_counts(classified, ["key"])
    assert rows(engine.counts(spark), "key", "window_start", "on_time", "allowed_late") == rows(
        expected_counts, "key", "window_start", "on_time", "allowed_late")


# Bills of two users; seq 6 and 8 arrive late and bridge or extend runs, seq 11 and 12 lie exactly the gap apart.
BILLS = [(1, "u", 0, 5), (2, "u", 4000, None), (3, "v", 4000, 1), (4, "u", 20000, 2), (5, "u", 30000, 3),
         (6, "u", 12000, 4), (7, "v", 60000, 7), (8, "u", 16000, 1), (9, "u", 90000, 2), (10, "v", 62000, None),
         (11, "w", 91000, 1), (12, "w", 96000, 1), (13, "w", 100999, 1), (14, "w", None, 1)]


@pytest.mark.parametrize("bounds", [[0, 100], [0, 4, 9, 100], [0, 2, 6, 8, 12, 13, 100]])
def test_session_stream_equals_table(spark, tmp_path, bounds):
    data = [(s, u, None if t is None else ts(t), a) for s, u, t, a in BILLS]
    df = spark.createDataFrame(data, "seq long, user string, ts timestamp, total long")
    write_parts(df, str(tmp_path / "src"), bounds)
    stream = read_parquet_stream(spark, str(tmp_path / "src"), 1)
    with merged_before_shuffle(spark):
        got = replay_to_end(stream, lambda r: session_runs(r, ["user"], "ts", 5.0, ["total"]), "ts", "80 seconds", str(tmp_path / "out"))
    cols = ["user", "run_start", "run_end", "count", "total"]
    expected = runs.gap_runs(df, ["user"], "ts", 5.0, ["total"])
    assert rows(got, *cols) == rows(expected, *cols)


def test_large_files_are_dealt_to_tasks_of_a_bounded_size(spark):
    """One partition of 20,000 rows in 2,000 seconds; tasks hold about 1,000 rows, whole spans of ten seconds."""
    df = spark.range(20_000).coalesce(1).select("id", F.timestamp_millis(F.col("id") * 100).alias("ts"))
    dealt = spread_over_time(df, "ts", 20_000, 1_000).select("id", F.spark_partition_id().alias("task"), F.expr("id div 100").alias("span"))
    sizes = [r["count"] for r in dealt.groupBy("task").count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) <= 3_000
    assert dealt.groupBy("span").agg(F.count_distinct("task").alias("n")).where("n > 1").count() == 0


# Times start after the epoch, where a stream's watermark stands at first.
LINES = [(i, ts(100_000 + i * 900), v) for i, v in enumerate("a b c d e f g h".split() + ["", " ", None, "a", "a", "🙂", "b", "é", "x", "x", "y"])]


@pytest.mark.parametrize("bounds", [[0, 100], [0, 2, 5, 100], list(range(0, 13))])
def test_expiring_pairs_on_a_stream_equal_the_table(spark, tmp_path, bounds):
    data = [(1, 1, 0, 3), (2, 1, 1000, 5), (3, 1, 1999, 9), (4, 2, 2000, -3), (5, 1, 2500, 4), (6, 2, 2999, -4), (7, 1, 9000, 1),
            (8, 2, 30000, 8), (9, 1, 30100, 7), (10, 1, 30200, 8), (10, 1, 30200, 8), (11, 2, 30999, None), (11, 2, 30999, 2)]
    df = spark.createDataFrame([(s, k, ts(10_000 + t), v) for s, k, t, v in data], "seq long, key long, ts timestamp, value long")
    write_parts(df, str(tmp_path / "src"), bounds)
    got = number_jobs.run_expiring_pair_averages(read_parquet_stream(spark, str(tmp_path / "src"), 1), str(tmp_path / "out"))
    expected = runs.expiring_pair_average(df, ["key"], "value", "seq", "ts", 1.0)
    assert rows(got, *got.columns) == rows(expected, *got.columns)


def test_saved_sums_are_read_from_a_stopped_stream(spark, tmp_path):
    """What the checkpoint holds equals the totals of the input so far."""
    bills = [(i, ts(100_000 + i * 1500), f"u{i % 3}", i) for i in range(40)]
    df = spark.createDataFrame(bills, "seq long, ts timestamp, user string, amount int")
    write_parts(df, str(tmp_path / "src"), [0, 15, 40])
    bill_jobs.run_bill_totals_stream(read_parquet_stream(spark, str(tmp_path / "src"), 1), str(tmp_path / "out"))
    saved = runner.saved_state(spark, str(tmp_path / "out" / "checkpoint"))
    got = saved.select(F.col("window.start").alias("window_start"), "user", F.col("sum").alias("total"))
    expected = bill_jobs.bill_totals(df)
    assert rows(got, "window_start", "user", "total") == rows(expected, "window_start", "user", "total")


def test_single_files_stream_from_any_file_system(spark, tmp_path):
    """The table is one plain file, and its path has a scheme that only Spark understands."""
    spark.range(5).coalesce(1).write.parquet(str(tmp_path / "parts"))
    next((tmp_path / "parts").glob("*.parquet")).rename(tmp_path / "numbers.parquet")
    (tmp_path / "numbers.parquet.old").write_text("not a table")
    stream = read_table_stream(spark, tmp_path.as_uri(), "numbers")
    runner.replay(stream, str(tmp_path / "ck"), path=str(tmp_path / "out"))
    assert rows(spark.read.parquet(str(tmp_path / "out")), "id") == [(i,) for i in range(5)]


def test_copies_in_later_batches_are_dropped(spark, tmp_path):
    """Also those of rows without a time."""
    df = spark.createDataFrame([(1, ts(100_000), "a"), (2, None, "b"), (3, None, "b")], "seq long, ts timestamp, value string")
    for _ in range(3):
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "src"))
    unique = quality.drop_replayed(read_parquet_stream(spark, str(tmp_path / "src"), 1), ["seq"], "ts", "1 minute")
    runner.replay(unique, str(tmp_path / "ck"), path=str(tmp_path / "out"))
    assert rows(spark.read.parquet(str(tmp_path / "out")), "seq") == [(1,), (2,), (3,)]
