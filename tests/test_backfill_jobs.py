"""Corrections after the fact, and loading text folders into a table."""

from __future__ import annotations

import os

import pytest

from streamlens.plans import backfill_jobs, event_jobs
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_late_events_correct_streamed_results(spark, request, which):
    tables = request.getfixturevalue(which)
    changed = backfill_jobs.late_event_backfill(spark, tables)
    columns = ["key", "window_start", "window_end", "streamed_seq", "streamed_ts", "seq", "ts", "too_late_rows"]
    assert_same(changed, backfill_jobs.LATE_EVENT_BACKFILL_SQL, tables, columns)
    corrected = spark.read.parquet(os.path.dirname(changed.inputFiles()[0]).replace("/corrections", "/corrected"))
    sql = f"SELECT key, window_start, window_end, seq, ts FROM ({event_jobs.WINDOW_EARLIEST_SQL})"
    assert assert_same(corrected, sql, tables) > 0


def test_lines_of_another_form_are_set_aside(spark, tmp_path):
    folder = tmp_path / "buckets" / "bucket=20260202_0800"
    folder.mkdir(parents=True)
    # Lines made up for the test: an empty value, one with the marker inside, and two broken ones.
    good = ["input time is 1770019200123, input is ", "input time is 1770019200124, input is a, input is b "]
    broken = ["input time is soon, input is x", ""]
    (folder / "part.txt").write_text("\n".join([*good, *broken]) + "\n")
    loaded = backfill_jobs.load_minute_buckets(spark, str(tmp_path / "buckets"), str(tmp_path / "table"))
    assert sorted((r.hour, r.value) for r in loaded.collect()) == [("20260202_08", ""), ("20260202_08", "a, input is b ")]
    malformed = spark.read.parquet(str(tmp_path / "table" / "malformed"))
    assert sorted(r.line for r in malformed.collect()) == sorted(broken)
