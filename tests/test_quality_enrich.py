"""Quarantine reasons, replayed copies and lookup-table enrichment on hand-built rows."""

from __future__ import annotations

from streamlens.operators import enrich, quality


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_quarantine_reasons_and_split(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, None, 1), (3, "b", None), (4, None, None)], "seq long, key string, ts long")
    tagged = df.withColumn("reason", quality.quarantine_reason({"key": "key", "ts": "ts"}))
    assert rows(tagged, "seq", "reason") == [(1, None), (2, "null_key"), (3, "null_ts"), (4, "null_key_ts")]
    valid, bad = quality.split_valid(df, {"key": "key", "ts": "ts"})
    assert rows(valid, "seq") == [(1,)] and rows(bad, "seq") == [(2,), (3,), (4,)]


def test_replayed_copies_dropped_once(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (3, None), (3, None)], "seq long, value string")
    assert rows(quality.drop_replayed(df, ["seq"]), "seq", "value") == [(1, "a"), (2, "a"), (3, None)]


def test_enrichment_is_the_same_with_and_without_broadcast(spark):
    # Made-up directory entries and requests, with odd keys: case, trailing space, empty, null.
    directory = spark.createDataFrame(
        [("acct-1", "gold:1"), ("Acct-1", "silver:2"), ("", ":3"), ("x ", None)], "content string, result string"
    )
    requests = spark.createDataFrame(
        [(1, "acct-1"), (2, "ACCT-1"), (3, ""), (4, "x "), (5, "x"), (6, None), (7, "acct-1")], "req_id long, content string"
    )
    expected = [(1, "gold:1"), (2, None), (3, ":3"), (4, None), (5, None), (6, None), (7, "gold:1")]
    small = enrich.lookup_table(requests, directory, "content", ["result"])
    large = enrich.lookup_table(requests, directory, "content", ["result"], max_broadcast_rows=1)
    assert rows(small, "req_id", "result") == expected
    assert rows(large, "req_id", "result") == expected
    assert enrich.fits_broadcast(directory, 4) and not enrich.fits_broadcast(directory, 3)
