"""Text jobs against their reference SQL, on the mid-size tables and on odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamlens.plans import text_jobs as tj
from streamlens.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (tj.tokenize_lines, tj.TOKENIZE_LINES_SQL, ["seq", "position", "token"]),
    (tj.non_empty_word_count, tj.NON_EMPTY_WORD_COUNT_SQL, ["word", "count"]),
    (tj.non_blank_lines, tj.NON_BLANK_LINES_SQL, ["seq", "ts", "source", "line_no", "value"]),
    (tj.offset_window_line_count, tj.OFFSET_WINDOW_LINE_COUNT_SQL, ["window_start", "window_end", "count"]),
    (tj.offset_window_distinct_lines, tj.OFFSET_WINDOW_DISTINCT_LINES_SQL, ["window_start", "window_end", "distinct_count"]),
    (tj.offset_window_report_lines, tj.OFFSET_WINDOW_REPORT_LINES_SQL, ["window_start", "report"]),
    (tj.minute_line_counts, tj.MINUTE_LINE_COUNTS_SQL, ["window_start", "window_end", "value", "count"]),
    (tj.minute_line_histogram, tj.MINUTE_LINE_HISTOGRAM_SQL, ["window_start", "window_end", "histogram"]),
    (tj.minute_line_ranking, tj.MINUTE_LINE_RANKING_SQL, ["window_start", "window_end", "ranking"]),
    (tj.minute_line_reports, tj.MINUTE_LINE_REPORTS_SQL, ["window_start", "window_end", "counts", "ranking"]),
    (tj.count_triggered_concat, tj.COUNT_TRIGGERED_CONCAT_SQL, ["window_start", "window_end", "n", "text"]),
    (tj.word_count_until_idle, tj.WORD_COUNT_UNTIL_IDLE_SQL, ["word", "run_start", "run_end", "count"]),
    (tj.minute_bucket_ids, tj.MINUTE_BUCKET_IDS_SQL, ["seq", "bucket"]),
    (tj.windowed_word_count, tj.WINDOWED_WORD_COUNT_SQL, ["window_start", "window_end", "word", "count"]),
    (tj.drop_replayed_rows, tj.DROP_REPLAYED_ROWS_SQL, ["seq", "ts", "source", "line_no", "value"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference(spark, request, which, job, sql, columns):
    tables = request.getfixturevalue(which)
    assert assert_same(job(spark, tables), sql, tables, columns) > 0


def test_arrival_stamps_lie_between_start_and_end(spark, small_dir):
    """Of the job, whatever the lines' own times are."""
    started = dt.datetime.now(dt.timezone.utc)
    stamped = tj.arrival_stamp(spark, small_dir)
    first, last, n = stamped.agg(F.unix_micros(F.min("arrival_ts")), F.unix_micros(F.max("arrival_ts")), F.count("arrival_ts")).first()
    ended = dt.datetime.now(dt.timezone.utc)
    assert started.timestamp() * 1e6 - 1_000 <= first <= last <= ended.timestamp() * 1e6
    assert n == read_table(spark, small_dir, "text_lines").count()
