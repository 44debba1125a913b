"""Small hand-built cases with known answers for the operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamlens.functions import is_blank, split_words, time_label, utf16_length
from streamlens.operators import event_time, runs, text, windows

UTC = dt.timezone.utc


def ts(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=ms)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_split_words_follows_java_split(spark):
    lines = ["a  b ", " a", "", "  ", "a\tb", "　", " ", None]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r[0] for r in df.select(split_words("value")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb"], ["　"], [" "], None]


def test_blank_is_java_white_space(spark):
    values = ["", " ", "\t\n", "　", " ", " ", " ", " ", " x ", "\u001c"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r[0] for r in df.select(is_blank("value")).collect()]
    assert got == [True, True, True, True, True, False, False, False, False, True]


def test_word_count_counts_the_empty_word(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",), (None,)], "value string")
    assert rows(text.word_count(df), "word", "count") == [("", 3), ("a", 2), ("b", 1)]
    assert rows(text.word_count(df, drop_empty=True), "word", "count") == [("a", 2), ("b", 1)]


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("ab",), ("abc",), ("",), ("\U0001F600",)], "v string")
    assert [r[0] for r in df.select(utf16_length("v")).collect()] == [2, 3, 0, 2]


def test_time_label_truncates_seconds(spark):
    df = spark.createDataFrame([(ts(59999),), (ts(60000),), (None,)], "ts timestamp")
    assert [r[0] for r in df.select(time_label("ts")).collect()] == ["19700101_000059", "19700101_000100", None]


def test_offset_window_is_not_a_slide(spark):
    df = spark.createDataFrame([(ts(t), v) for t, v in [(4999, "a"), (5000, "a"), (14999, "a"), (15000, "b")]],
                               "ts timestamp, value string")
    counts = windows.window_count(df, "ts", "10 seconds", "5 seconds")
    assert rows(counts, F.unix_millis("window_start"), "count") == [(-5000, 1), (5000, 2), (15000, 1)]
    distinct = windows.window_distinct(df, "value", "ts", "10 seconds", "5 seconds")
    assert rows(distinct, F.unix_millis("window_start"), "distinct_count") == [(-5000, 1), (5000, 1), (15000, 1)]


def test_window_sum_does_not_wrap(spark):
    data = [(ts(0), "u1", 10), (ts(5000), "u2", 7), (ts(9999), "u1", 100), (ts(10000), "u1", 1),
            (ts(20000), "u3", 2147483647), (ts(20001), "u3", 2147483647), (ts(30000), "u4", None)]
    df = spark.createDataFrame(data, "ts timestamp, user string, amount int")
    got = rows(windows.window_sum(df, ["user"], "amount", "ts"), F.unix_millis("window_start"), "user", "total")
    assert got == [(0, "u1", 110), (0, "u2", 7), (10000, "u1", 1), (20000, "u3", 4294967294), (30000, "u4", None)]


def test_minute_reports(spark):
    data = [(ts(t), v) for t, v in [(1, "b"), (2, "c"), (3, "b"), (4, " "), (5, "a"), (60001, " ")]]
    df = spark.createDataFrame(data, "ts timestamp, value string")
    got = {r[0]: (r[1], r[2]) for r in windows.window_reports(df, "value", "ts").select(
        F.unix_millis("window_start"), "counts", "ranking").collect()}
    assert got == {0: ({"a": 1, "b": 2, "c": 1}, ["b", "a", "c"]), 60000: ({}, [])}
    hist = {r[0]: r[1] for r in windows.window_histogram(df, "value", "ts").select(
        F.unix_millis("window_start"), "histogram").collect()}
    assert hist == {0: {" ": 1, "a": 1, "b": 2, "c": 1}, 60000: {" ": 1}}
    assert windows.window_value_counts(df, "value", "ts").count() == 3


def test_count_triggered_concat_never_flushes(spark):
    data = [(i, ts(i * 100), v) for i, v in enumerate("abcdefg")] + [(10, ts(10000), "h"), (11, ts(10001), "i")]
    df = spark.createDataFrame(data, "seq long, ts timestamp, value string")
    got = rows(windows.count_triggered_concat(df, "value", "ts", "seq"), "n", "text")
    assert got == [(3, "abc"), (6, "abcdef")]


def test_lateness_classes_and_revisions(spark):
    # The out-of-order events of the late-data example: (seq, key, event time in ms).
    data = [(1, "a", 3000), (2, "a", 2000), (3, "b", 9998), (4, "a", 2000), (5, "b", 9999),
            (6, "a", 1000), (7, "a", 4000), (8, "c", 4500), (9, "b", 14999), (10, "a", 500)]
    df = spark.createDataFrame([(s, k, ts(t)) for s, k, t in data], "seq long, key string, ts timestamp")
    classified = event_time.classify_lateness(df, "ts", "seq")
    classes = dict(rows(classified, "seq", "class"))
    assert classes == {1: "on_time", 2: "on_time", 3: "on_time", 4: "on_time", 5: "on_time",
                       6: "allowed_late", 7: "allowed_late", 8: "allowed_late", 9: "on_time", 10: "too_late"}
    revisions = event_time.window_revisions(classified, ["key"], "ts", "seq")
    got = rows(revisions, "key", F.unix_millis("window_start"), "revision", "seq", "trigger_seq")
    assert got == [("a", 0, 0, 4, None), ("a", 0, 1, 6, 6), ("a", 0, 2, 6, 7),
                   ("b", 5000, 0, 3, None), ("b", 10000, 0, 9, None), ("c", 0, 0, 8, 8)]


def test_watermark_uses_only_earlier_arrivals_across_chunks(spark):
    data = [(s, ts(t)) for s, t in [(1, 3000), (2, 2000), (2, 2000), (3, 9998), (40, 100), (41, 20000), (99, 0)]]
    df = spark.createDataFrame(data, "seq long, ts timestamp")
    marked = event_time.with_watermark_column(df, "ts", "seq", rows_per_chunk=2)
    got = rows(marked, "seq", F.unix_millis("watermark"))
    assert got == [(1, None), (2, -2000), (2, -2000), (3, -2000), (40, 4998), (41, 4998), (99, 15000)]


@pytest.mark.parametrize("chunk_seconds", [1, 60])
def test_idle_gap_runs(spark, chunk_seconds):
    data = [(ts(t), "a") for t in (0, 4000, 9000, 14001)] + [(ts(0), "b"), (ts(0), "b"), (None, "c")]
    df = spark.createDataFrame(data, "ts timestamp, word string")
    got = rows(runs.gap_runs(df, ["word"], "ts", 5.0, chunk_seconds=chunk_seconds), "word",
               F.unix_millis("run_start"), F.unix_millis("run_end"), "count")
    assert got == [("a", 0, 9000, 2), ("a", 9000, 14000, 1), ("a", 14001, 19001, 1), ("b", 0, 5000, 2)]


def test_pair_average_truncates_and_ignores_key_value(spark):
    data = [(1, 1, 3), (2, 1, 5), (3, 1, 8), (4, 1, 4), (5, 1, 2), (6, 2, 3), (7, 2, 5),
            (8, 0, 3), (9, 0, 5), (10, 0, 8), (11, 3, -3), (12, 3, -4), (13, 3, None)]
    df = spark.createDataFrame(data, "seq long, key long, value long")
    got = rows(runs.pair_average(df, ["key"], "value", "seq", rows_per_chunk=3), "key", "pair_no", "average")
    assert got == [(0, 1, 4), (1, 1, 4), (1, 2, 6), (2, 1, 4), (3, 1, -3)]


def test_expiring_pair_average(spark):
    data = [(1, 4, 3, 0), (2, 4, 5, 1000), (3, 4, 9, 1999), (4, 5, 1, 0), (5, 5, 2, 500), (6, 5, 7, 900),
            (7, 5, 9, 950), (8, 5, 4, 5000)]
    df = spark.createDataFrame([(s, k, v, ts(t)) for s, k, v, t in data], "seq long, key long, value long, ts timestamp")
    got = rows(runs.expiring_pair_average(df, ["key"], "value", "seq", "ts", 1.0, rows_per_chunk=2),
               "key", "pair_no", "average")
    assert got == [(4, 1, 7), (5, 1, 1), (5, 2, 8)]
