"""Sinks: bucketed text folders with bounded part files and restarts, and JDBC inserts."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

import pytest

from streamlens.sinks import text_buckets
from streamlens.sources.tables import read_parquet_stream
from streamlens.streaming import runner

UTC = dt.timezone.utc


def ts(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=ms)


def test_stamped_lines_land_in_their_minute(spark, tmp_path):
    df = spark.createDataFrame([(ts(59999), "a"), (ts(60000), "b"), (None, "c"), (ts(1), None)], "ts timestamp, value string")
    lines = text_buckets.stamped_bucket_lines(df)
    text_buckets.write_bucketed_text(lines, str(tmp_path / "out"))
    buckets = sorted(d for d in os.listdir(tmp_path / "out") if d.startswith("bucket="))
    assert buckets == ["bucket=19700101_0000", "bucket=19700101_0001"]
    back = sorted(tuple(r) for r in text_buckets.read_bucketed_text(spark, str(tmp_path / "out")).collect())
    assert back == [("19700101_0000", "input time is 59999, input is a"), ("19700101_0001", "input time is 60000, input is b")]


@pytest.mark.parametrize("as_stream", [False, True])
def test_part_files_close_once_they_reach_their_size(spark, tmp_path, as_stream):
    """Lines of up to 20 KB in two minutes: no file holds a whole line beyond 100 KB, and only the last may be short."""
    texts = [str(i) + "é" * (i * 37 % 10_000) for i in range(300)]
    df = spark.createDataFrame([(ts(i % 2 * 60_000), t) for i, t in enumerate(texts)], "ts timestamp, value string").coalesce(1)
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    df.write.parquet(source)
    if as_stream:
        lines = text_buckets.stamped_bucket_lines(read_parquet_stream(spark, source))
        runner.await_done(text_buckets.start_bucketed_text(lines, out, str(tmp_path / "ck"), available_now=True))
    else:
        text_buckets.write_bucketed_text(text_buckets.stamped_bucket_lines(spark.read.parquet(source)), out)
    for minute in (0, 1):
        sizes = sorted(p.stat().st_size for p in (tmp_path / "out" / f"bucket=19700101_000{minute}").glob("*.txt"))
        assert len(sizes) > 3 and all(100 * 1024 <= size < 121 * 1024 for size in sizes[1:])
    back = Counter(r.line.split("input is ")[1] for r in text_buckets.read_bucketed_text(spark, out).collect())
    assert back == Counter(texts)


def test_restarted_stream_writes_each_line_once(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    rows = [(ts(59999), "a"), (ts(60000), "b"), (ts(60001), "b")]
    for part in (rows[:1], rows[1:]):
        spark.createDataFrame(part, "ts timestamp, value string").write.mode("append").parquet(source)
        stream = text_buckets.stamped_bucket_lines(read_parquet_stream(spark, source))
        query = text_buckets.start_bucketed_text(stream, f"{out}/buckets", f"{out}/ck", available_now=True)
        runner.await_done(query)
    back = sorted(r.line for r in text_buckets.read_bucketed_text(spark, f"{out}/buckets").collect())
    assert back == ["input time is 59999, input is a", "input time is 60000, input is b", "input time is 60001, input is b"]
