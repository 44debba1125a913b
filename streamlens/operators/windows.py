"""Tumbling and sliding window aggregates.

Every operator takes the time column explicitly and returns ``window_start`` and
``window_end``. They are written with built-in aggregates only, so the same
function runs on a table and on a stream (with ``withWatermark`` applied by the
caller for append output).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions import is_blank, render_lines, sliding, tumbling
from streamlens.operators import scan

# Texts of one window that ``growing_texts`` leaves to one task at a time.
TEXTS_PER_PART = 256


def _bounds(window: str = "window") -> list[Column]:
    return [F.col(f"{window}.start").alias("window_start"), F.col(f"{window}.end").alias("window_end")]


def with_window(df: DataFrame, ts: str, size: str, offset: str | None = None) -> DataFrame:
    """Add the ``window`` struct of the tumbling window holding each row; null ``ts`` rows are dropped."""
    return df.filter(F.col(ts).isNotNull()).withColumn("window", tumbling(ts, size, offset))


def window_sum(
    df: DataFrame, keys: Sequence[str], amount: str, ts: str, size: str = "10 seconds", out: str = "total"
) -> DataFrame:
    """Sum of ``amount`` per key and tumbling window as a 64-bit integer (never wraps).

    Null amounts are skipped; the total is null when every amount is null.
    """
    return (
        with_window(df, ts, size)
        .groupBy("window", *keys)
        .agg(F.sum(F.col(amount).cast("long")).alias(out))
        .select(*_bounds(), *keys, out)
    )


def window_count(df: DataFrame, ts: str, size: str = "10 seconds", offset: str | None = "5 seconds") -> DataFrame:
    """Rows per tumbling window shifted by ``offset`` (an offset of the grid, not a slide)."""
    return with_window(df, ts, size, offset).groupBy("window").count().select(*_bounds(), "count")


def window_distinct(
    df: DataFrame, col: str, ts: str, size: str = "10 seconds", offset: str | None = "5 seconds", out: str = "distinct_count"
) -> DataFrame:
    """Exact number of distinct non-null values of ``col`` per tumbling window.

    Written as two aggregations, first per ``(window, value)`` and then per window,
    so a window with many distinct values is spread over the first shuffle. This
    form is also accepted on streams, where ``count_distinct`` is not.
    """
    per_value = with_window(df.filter(F.col(col).isNotNull()), ts, size, offset).groupBy("window", col).count()
    return per_value.groupBy("window").agg(F.count(F.lit(1)).alias(out)).select(*_bounds(), out)


def window_report_lines(counts: DataFrame) -> DataFrame:
    """``current second:<s>, 10s count: <n>``, with ``s`` the second of the window end in UTC."""
    second = F.second(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("window_end").cast("timestamp_ntz")))
    return counts.select(
        "window_start", render_lines("current second:%d, 10s count: %d", second, "count").alias("report")
    )


def value_counts(df: DataFrame, col: str, ts: str, size: str = "1 minute") -> DataFrame:
    """Rows per tumbling window and distinct whole value, blanks included; null values dropped."""
    return with_window(df.filter(F.col(col).isNotNull()), ts, size).groupBy("window", col).count()


def window_value_counts(df: DataFrame, col: str, ts: str, size: str = "1 minute") -> DataFrame:
    """Long form: one row per window and non-blank value with its count."""
    counts = value_counts(df.filter(~is_blank(col)), col, ts, size)
    return counts.select(*_bounds(), col, "count")


def _entries(counts: DataFrame, col: str, blank_included: bool) -> DataFrame:
    blank = is_blank(col)
    entry = F.struct(F.col(col).alias("key"), F.col("count").alias("value"))
    rank_key = F.struct((-F.col("count")).alias("neg_count"), F.col(col).alias("value"))
    return counts.groupBy("window").agg(
        F.collect_list(entry if blank_included else F.when(~blank, entry)).alias("_entries"),
        F.collect_list(F.when(~blank, rank_key)).alias("_ranked"),
    )


def _map_of(entries: str) -> Column:
    return F.map_from_entries(F.array_sort(F.col(entries)))


def _ranking_of(ranked: str) -> Column:
    # Sorted by count descending, then value ascending in code-point order
    # (Spark compares strings by their UTF-8 bytes, which is code-point order).
    return F.transform(F.array_sort(F.col(ranked)), lambda e: e["value"])


def window_histogram(df: DataFrame, col: str, ts: str, size: str = "1 minute") -> DataFrame:
    """One map per window from every value, blank ones included, to its count."""
    per_window = _entries(value_counts(df, col, ts, size), col, blank_included=True)
    return per_window.select(*_bounds(), _map_of("_entries").alias("histogram"))


def window_ranking(df: DataFrame, col: str, ts: str, size: str = "1 minute") -> DataFrame:
    """All distinct non-blank values of each window, most frequent first, ties by value.

    A window holding only blank values gives an empty list.
    """
    per_window = _entries(value_counts(df, col, ts, size), col, blank_included=False)
    return per_window.select(*_bounds(), _ranking_of("_ranked").alias("ranking"))


def window_reports(df: DataFrame, col: str, ts: str, size: str = "1 minute") -> DataFrame:
    """Counts map and ranking of the non-blank values per window, from one read and one count."""
    return reports_from_counts(value_counts(df, col, ts, size), col)


def reports_from_counts(counts: DataFrame, col: str) -> DataFrame:
    """Counts map and ranking per window from per-``(window, value)`` counts (``value_counts``)."""
    per_window = _entries(counts, col, blank_included=False)
    return per_window.select(*_bounds(), _map_of("_entries").alias("counts"), _ranking_of("_ranked").alias("ranking"))


def event_rate(
    df: DataFrame, name: str, ts: str, span: str = "60 seconds", step: str = "5 seconds", span_seconds: float = 60.0
) -> DataFrame:
    """Events per second per name over sliding windows of ``span`` advancing by ``step``.

    Rows are counted once per pane of one ``step``; only the panes' counts are copied into the
    windows they belong to. ``span`` must be a multiple of ``step``.
    """
    rows = df.filter(F.col(ts).isNotNull() & F.col(name).isNotNull())
    panes = rows.groupBy(F.col(name), F.window(ts, step).alias("pane")).count()
    return (
        panes.groupBy(F.col(name), sliding(F.window_time("pane"), span, step).alias("window"))
        .agg((F.sum("count") / F.lit(span_seconds)).alias("rate"))
        .select(name, *_bounds(), "rate")
    )


def count_triggered_concat(
    df: DataFrame, col: str, ts: str, seq: str, size: str = "10 seconds", every: int = 3
) -> DataFrame:
    """At every ``every``-th row of a window (in ``seq`` order), all its values so far, concatenated.

    The count trigger keeps accumulating and never flushes: rows after the last
    multiple of ``every`` are never emitted. Rows are grouped into blocks of
    ``every`` first, and a window's text is built once; ``growing_texts`` cuts its beginnings.
    Its output grows with the square of a window's row count, which is inherent.
    """
    rows = scan.seq_chunks(with_window(df.filter(F.col(col).isNotNull()), ts, size), seq)
    # Numbered chunk by chunk, so a crowded window is not sorted by a single task.
    numbered = scan.rank_rows(rows, ["window"], seq, "_n").drop(scan.CHUNK)
    blocks = (
        numbered.groupBy("window", ((F.col("_n") - 1) / every).cast("long").alias("_block"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("_n", F.col(col).alias("v")))), lambda e: e["v"]), ""
            ).alias("_text"),
        )
        .filter(F.col("_rows") == every)
    )
    running = Window.partitionBy("window").orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ended = blocks.withColumn("_end", F.sum(F.octet_length("_text")).over(running))
    block = F.struct("_block", "_end", "_text")
    whole = ended.groupBy("window").agg(F.array_sort(F.collect_list(block)).alias("_blocks")).select(
        *_bounds(),
        F.array_join(F.col("_blocks._text"), "").alias("text"),
        F.transform("_blocks", lambda b: F.struct(((b["_block"] + 1) * every).alias("n"), b["_end"].alias("end"))).alias("ends"),
    )
    return growing_texts(whole, ["window_start", "window_end"])


def growing_texts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``n`` and ``text`` for each entry of ``ends``: the first ``end`` bytes of the row's ``text``.

    ``ends`` holds structs of ``n`` and ``end``, ascending. The texts of a row may be thousands of times its
    size, so they are cut ``TEXTS_PER_PART`` at a time, by tasks of their own, and never held together. The
    longest come first: writers that judge memory by the rows so far would be misled by growing ones.
    """
    size = TEXTS_PER_PART
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = F.expr(f"sequence(0, (size(ends) - 1) div {size})")
    parts = df.where(F.size("ends") > 0).select(*keys, "text", "ends", F.explode(starts).alias("_part"))
    parts = parts.withColumn("ends", F.slice("ends", F.col("_part") * size + 1, size))
    longest = F.element_at("ends", -1)["end"].cast("int")
    parts = parts.select(*keys, "_part", "ends", F.substring(F.col("text").cast("binary"), F.lit(1), longest).alias("_bytes"))
    dealt = parts.repartition(tasks, *keys, "_part")
    if not df.isStreaming:
        dealt = dealt.sortWithinPartitions(F.desc(F.octet_length("_bytes")))
    each = dealt.select(*keys, "_bytes", F.inline(F.reverse("ends")))
    return each.select(*keys, "n", F.substring("_bytes", F.lit(1), F.col("end").cast("int")).cast("string").alias("text"))
