"""Broker decoding against Python's own UTF-8 decoder, on made-up bytes and on the whole topic."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pyarrow.parquet as pq

from streamlens.plans import broker_jobs
from streamlens.sources.broker import decode_lines
from streamlens.operators.quality import invalid_utf8
from streamlens.session import run_dir
from streamlens.sinks import totals
from streamlens.sources.tables import read_table_stream

# Made-up message values: valid text, stray continuation bytes, 0xC0/0xC1/0xF5-0xFF,
# truncated and overlong sequences and an encoded surrogate.
VALUES = [b"status ok", b"caf\xc3\xa9", b"a\x80b", b"\xc0\xaf", b"\xf5\x80\x80\x80", b"\xff", b"\xe2\x82",
          b"\xe0\x80\xaf", b"\xed\xa0\x80", b"ok \xf0\x9f\x98\x80", b"", None]


def test_decoding_matches_python_replacement(spark):
    rows = [("lines.raw", 0, i, None, None, v) for i, v in enumerate(VALUES)] + [("lines.audit", 0, 0, None, None, b"x")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    got = {r.offset: r.line for r in decode_lines(df, "lines.raw").collect()}
    assert got == {i: v.decode("utf-8", "replace") for i, v in enumerate(VALUES) if v is not None}
    bad = sorted(r.offset for r in invalid_utf8(df.filter("topic = 'lines.raw'"), "value").collect())
    expected = []
    for i, v in enumerate(VALUES):
        try:
            if v is not None:
                v.decode("utf-8")
        except UnicodeDecodeError:
            expected.append(i)
    assert bad == expected


def test_topic_decoding_over_the_whole_table(spark, mid_dir):
    table = pq.read_table(os.path.join(mid_dir, "broker_records.parquet")).to_pylist()
    expected = sorted(
        (r["partition"], r["offset"], r["value"].decode("utf-8", "replace"))
        for r in table if r["topic"] == "lines.raw" and r["value"] is not None
    )
    got = sorted(tuple(r) for r in broker_jobs.decoded_lines_table(spark, mid_dir).collect())
    assert got == expected
    streamed = sorted(tuple(r) for r in broker_jobs.broker_lines_decode(spark, mid_dir).collect())
    assert streamed == expected


def test_word_totals_are_exact_after_a_restart_and_a_replayed_batch(spark, mid_dir):
    lines = [r.line for r in broker_jobs.decoded_lines_table(spark, mid_dir).collect()]
    expected = Counter(word for line in lines for word in line.split(" ") if word)
    out, table = run_dir(spark, "word-totals"), f"word_totals_{uuid.uuid4().hex[:8]}"
    records = read_table_stream(spark, mid_dir, broker_jobs.RECORDS)
    for _ in range(2):  # the second run resumes where the first one stopped and finds nothing new
        found = broker_jobs.keep_word_totals(records, table, out)
        assert {r.word: r.total for r in found.collect()} == expected
    write = totals.totals_writer(table, "word")
    more = spark.createDataFrame([("status",), ("status",), ("a new word",)], "word string")
    for _ in range(2):  # a batch delivered again replaces itself
        write(more, 1_000)
    assert {r.word: r.total for r in spark.table(table).collect()} == expected + Counter({"status": 2, "a new word": 1})
