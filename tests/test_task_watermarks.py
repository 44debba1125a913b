"""The watermark of parallel source tasks against a row-by-row replay."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from streamlens.operators import event_time
from streamlens.plans import event_jobs
from streamlens.sources.tables import read_table

SECOND = dt.timedelta(seconds=1)


def replayed(rows) -> dict[int, dt.datetime | None]:
    """The watermark that each arrival meets."""
    highest, seen, reached, found = {}, {}, None, {}
    for seq, copies in groupby(sorted(rows, key=lambda r: r.seq), key=lambda r: r.seq):
        row = next(copies)
        active = [highest[t] for t in highest if seen[t] >= row.arrival_ts - 10 * SECOND]
        if active:
            reached = max(min(active), reached or min(active))
        found[seq] = reached and reached - 5 * SECOND
        highest[row.task] = max(row.ts, highest.get(row.task, row.ts))
        seen[row.task] = max(row.arrival_ts, seen.get(row.task, row.arrival_ts))
    return found


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_watermark_is_the_minimum_over_active_tasks(spark, request, which):
    events = read_table(spark, request.getfixturevalue(which), "task_events").filter("key is not null and ts is not null")
    marked = event_time.with_task_watermark(events, "ts", "seq", "task", "arrival_ts", rows_per_chunk=100)
    rows = marked.collect()
    expected = replayed(rows)
    assert len(rows) == events.count() > 0
    assert {r.seq: r.watermark for r in rows} == expected
    assert any(expected.values())


def test_every_window_with_an_event_in_time_fires_once(spark, small_dir):
    fired = event_jobs.per_task_watermark_windows(spark, small_dir)
    per_window = fired.groupBy("key", "window_start").agg(F.count("*").alias("n"), F.max("revision").alias("last"))
    assert per_window.count() > 0
    assert per_window.filter("n != last + 1").count() == 0


def test_no_events_give_no_watermark(spark):
    none = spark.createDataFrame([], "seq long, task int, ts timestamp, arrival_ts timestamp")
    assert event_time.with_task_watermark(none, "ts", "seq", "task", "arrival_ts").collect() == []
