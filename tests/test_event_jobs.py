"""Bill, event-time, keyed-number and metric jobs against their reference SQL."""

from __future__ import annotations

import pytest

from streamlens.plans import bill_jobs as bj
from streamlens.plans import event_jobs as ej
from streamlens.plans import number_jobs as nj
from tests.oracle import assert_same

CASES = [
    (bj.user_bill_totals_table, bj.USER_BILL_TOTALS_SQL, ["window_start", "window_end", "user", "total"]),
    (bj.user_bill_totals, bj.USER_BILL_TOTALS_SQL, ["window_start", "window_end", "user", "total"]),
    (bj.distinct_users_per_offset_window, bj.DISTINCT_USERS_PER_OFFSET_WINDOW_SQL, ["window_start", "window_end", "users"]),
    (bj.user_bill_sessions, bj.USER_BILL_SESSIONS_SQL, ["user", "run_start", "run_end", "bills", "total"]),
    (bj.late_tolerant_bill_totals, bj.LATE_TOLERANT_BILL_TOTALS_SQL,
     ["window_start", "window_end", "user", "total", "too_late_rows"]),
    (ej.event_watermarks, ej.EVENT_WATERMARKS_SQL, ["seq", "key", "ts", "watermark"]),
    (ej.event_lateness_split, ej.EVENT_LATENESS_SPLIT_SQL, ["seq", "key", "ts", "window_start", "watermark", "class"]),
    (ej.too_late_events, ej.TOO_LATE_EVENTS_SQL, ["seq", "key", "ts", "arrival_ts"]),
    (ej.window_earliest, ej.WINDOW_EARLIEST_SQL, ["key", "window_start", "window_end", "seq", "ts", "arrival_ts"]),
    (ej.window_earliest_on_time, ej.WINDOW_EARLIEST_ON_TIME_SQL, ["key", "window_start", "window_end", "seq", "ts"]),
    (ej.event_time_window_counts, ej.EVENT_TIME_WINDOW_COUNTS_SQL,
     ["key", "window_start", "window_end", "on_time", "allowed_late"]),
    (ej.event_time_earliest_per_window, ej.EVENT_TIME_EARLIEST_PER_WINDOW_SQL,
     ["key", "window_start", "window_end", "revision", "seq", "ts", "trigger_seq"]),
    (ej.event_time_labels, ej.EVENT_TIME_LABELS_SQL, ["seq", "key", "arrival_label", "event_label", "ts"]),
    (ej.validate_timed_events, ej.VALIDATE_TIMED_EVENTS_SQL, ["seq", "reason"]),
    (nj.keyed_pair_average, nj.KEYED_PAIR_AVERAGE_SQL, ["key", "pair_no", "average"]),
    (nj.keyed_pair_average_expiring, nj.KEYED_PAIR_AVERAGE_EXPIRING_SQL, ["key", "pair_no", "average"]),
    (nj.metric_event_rate, nj.METRIC_EVENT_RATE_SQL, ["name", "window_start", "window_end", "rate"]),
    (nj.metric_latest_value, nj.METRIC_LATEST_VALUE_SQL, ["name", "value", "seq"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference(spark, request, which, job, sql, columns):
    tables = request.getfixturevalue(which)
    assert assert_same(job(spark, tables), sql, tables, columns) > 0
