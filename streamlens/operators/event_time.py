"""Event time with bounded disorder, lateness classes and per-window results.

Arrival order is an explicit ``seq`` column. A row's watermark is the highest
event time among rows that arrived before it (smaller ``seq``, any key) minus the
delay; rows with the same ``seq`` are copies of one arrival and share it. The
watermark is a running maximum in ``seq`` order, computed chunk by chunk
(``operators.scan``) so no task sees more than one chunk of the table.

Lateness is judged against the window's end. With ``last = window_end - 1 ms``:

* ``on_time`` when there is no watermark yet or ``watermark < last``;
* ``allowed_late`` when ``last <= watermark < last + lateness``;
* ``too_late`` otherwise; such rows go to a side output only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions import tumbling
from streamlens.operators import scan

ON_TIME = "on_time"
ALLOWED_LATE = "allowed_late"
TOO_LATE = "too_late"


def _interval(text: str) -> Column:
    return F.expr(f"INTERVAL {text}")


def with_watermark_column(
    df: DataFrame,
    ts: str,
    seq: str,
    delay: str = "5 seconds",
    out: str = "watermark",
    rows_per_chunk: int = 100_000,
    max_before=None,
) -> DataFrame:
    """Attach the watermark each row meets: max event time of earlier arrivals minus ``delay``.

    Null for rows with no earlier arrival. ``max_before`` is the highest event time
    of arrivals before ``df`` (a stream's earlier micro-batches), if any. Rows with a
    null ``ts`` should be removed first; they would otherwise have no effect but
    still get a value.
    """
    chunked = scan.seq_chunks(df, seq, rows_per_chunk)
    withmax = scan.running(chunked, [], seq, ts, "max", "_max_before", strictly_before=True)
    if max_before is not None:
        withmax = withmax.withColumn("_max_before", F.greatest("_max_before", F.lit(max_before).cast("timestamp")))
    return withmax.withColumn(out, F.col("_max_before") - _interval(delay)).drop("_max_before", scan.CHUNK)


def classify_lateness(
    df: DataFrame,
    ts: str,
    seq: str,
    size: str = "5 seconds",
    delay: str = "5 seconds",
    lateness: str = "5 seconds",
    out: str = "class",
    max_before=None,
) -> DataFrame:
    """Add ``watermark``, ``window`` and the lateness class of every row."""
    return with_lateness_class(with_watermark_column(df, ts, seq, delay, max_before=max_before), ts, size, lateness, out)


def with_task_watermark(
    df: DataFrame,
    ts: str,
    seq: str,
    task: str,
    arrival: str,
    delay: str = "5 seconds",
    idle: str = "10 seconds",
    out: str = "watermark",
    rows_per_chunk: int = 1_000_000,
) -> DataFrame:
    """Attach the watermark of a source read by parallel tasks: the minimum over the active ones.

    Each task's own watermark is the highest event time it delivered before the row, minus ``delay``. A task
    is active while its last delivery is at most ``idle`` older than the row's arrival, so a silent task does
    not hold back the others. The watermark never falls, and stays where it is while no task is active. The
    distinct tasks, as many as the source's parallelism, are collected.
    """
    tasks = sorted(r[0] for r in df.select(task).distinct().collect() if r[0] is not None)
    if not tasks:
        return df.withColumn(out, F.lit(None).cast("timestamp"))
    values = {}
    for i, number in enumerate(tasks):
        values[f"_ts_{i}"] = F.when(F.col(task) == number, F.col(ts))
        values[f"_seen_{i}"] = F.when(F.col(task) == number, F.col(arrival))
    seen = scan.maxima_before(scan.seq_chunks(df, seq, rows_per_chunk), seq, values)
    active = [F.when(F.col(f"_seen_{i}") >= F.col(arrival) - _interval(idle), F.col(f"_ts_{i}")) for i in range(len(tasks))]
    lowest = seen.withColumn("_lowest", F.array_min(F.array_compact(F.array(*active)))).drop(*values)
    highest = scan.running(lowest, [], seq, "_lowest", "max", "_reached", strictly_before=False)
    return highest.withColumn(out, F.col("_reached") - _interval(delay)).drop("_lowest", "_reached", scan.CHUNK)


def with_lateness_class(
    marked: DataFrame, ts: str, size: str = "5 seconds", lateness: str = "5 seconds", out: str = "class"
) -> DataFrame:
    """Add ``window`` and the lateness class of rows that have their ``watermark``."""
    marked = marked.withColumn("window", tumbling(ts, size))
    last = F.col("window.end") - _interval("1 millisecond")
    wm = F.col("watermark")
    cls = (
        F.when(wm.isNull() | (wm < last), F.lit(ON_TIME))
        .when(wm < last + _interval(lateness), F.lit(ALLOWED_LATE))
        .otherwise(F.lit(TOO_LATE))
    )
    return marked.withColumn(out, cls)


def delay_needed(
    df: DataFrame, ts: str, seq: str, size: str = "5 seconds", lateness: str = "5 seconds", out: str = "delay_s"
) -> DataFrame:
    """Add the smallest watermark delay, in whole seconds from 0, at which a row isn't too late for its window."""
    met = with_watermark_column(df, ts, seq, "0 seconds", out="_top").withColumn("_end", tumbling(ts, size)["end"])
    bound = F.col("_end") - _interval("1 millisecond") + _interval(lateness)
    over = F.unix_micros("_top") - F.unix_micros(bound)
    needed = F.when(over >= 0, F.floor(over / 1_000_000) + 1).otherwise(0)
    return met.withColumn(out, needed.cast("long")).drop("_top", "_end")


def split_late(classified: DataFrame, cls: str = "class") -> tuple[DataFrame, DataFrame]:
    """The main rows (on time or allowed late) and the too-late side output."""
    return classified.filter(F.col(cls) != TOO_LATE), classified.filter(F.col(cls) == TOO_LATE)


def _winner_key(ts: str, seq: str, payload: Sequence[str]) -> Column:
    # Lowest ts wins; on a tie the later arrival (highest seq) wins.
    return F.struct(F.col(ts).alias("_ts"), (-F.col(seq)).alias("_neg_seq"), *[F.col(c) for c in payload])


def window_earliest(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    seq: str,
    size: str = "5 seconds",
    payload: Sequence[str] = (),
) -> DataFrame:
    """The earliest row per key and tumbling window: lowest ``ts``, ties to the highest ``seq``.

    ``min`` over a struct is a partial aggregate, so a hot key is reduced on the
    map side before the shuffle.
    """
    rows = df.filter(F.col(ts).isNotNull()).withColumn("window", tumbling(ts, size))
    cols = [seq, ts, *[c for c in payload if c not in (seq, ts)]]
    best = rows.groupBy(*keys, "window").agg(F.min(_winner_key(ts, seq, cols)).alias("_best"))
    return best.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[F.col(f"_best.{c}").alias(c) for c in cols],
    )


def window_revisions(
    classified: DataFrame,
    keys: Sequence[str],
    ts: str,
    seq: str,
    cls: str = "class",
) -> DataFrame:
    """Every result a window emits when late rows are allowed.

    A window first fires with the earliest of its on-time rows (revision 0, no
    trigger). Each allowed-late row then re-emits the earliest of all the window's
    non-too-late rows up to it, with ``trigger_seq`` set to its ``seq``; when the
    window had no on-time row, the first of these is revision 0.
    """
    rows = classified.filter(F.col(cls) != TOO_LATE)
    part = [*keys, "window"]
    first = (
        rows.filter(F.col(cls) == ON_TIME)
        .groupBy(*part)
        .agg(F.min(_winner_key(ts, seq, [seq, ts])).alias("_fired"))
    )
    late = rows.filter(F.col(cls) == ALLOWED_LATE)
    upto = Window.partitionBy(*part).orderBy(seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late = late.withColumn("_late_best", F.min(_winner_key(ts, seq, [seq, ts])).over(upto)).withColumn(
        "_late_no", F.row_number().over(Window.partitionBy(*part).orderBy(seq))
    )
    revised = late.join(first, on=part, how="left").select(
        *part,
        (F.col("_late_no") - F.when(F.col("_fired").isNull(), 1).otherwise(0)).cast("int").alias("revision"),
        F.least("_late_best", "_fired").alias("_best"),
        F.col(seq).alias("trigger_seq"),
    )
    fired = first.select(*part, F.lit(0).alias("revision"), F.col("_fired").alias("_best"), F.lit(None).cast("long").alias("trigger_seq"))
    both = fired.unionByName(revised)
    return both.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "revision",
        F.col(f"_best.{seq}").alias("seq"),
        F.col(f"_best.{ts}").alias("ts"),
        "trigger_seq",
    )


def window_class_counts(classified: DataFrame, keys: Sequence[str], cls: str = "class") -> DataFrame:
    """On-time and allowed-late rows per key and window; too-late rows are not counted."""
    rows = classified.filter(F.col(cls) != TOO_LATE)
    return (
        rows.groupBy(*keys, "window")
        .agg(
            F.count(F.when(F.col(cls) == ON_TIME, 1)).alias(ON_TIME),
            F.count(F.when(F.col(cls) == ALLOWED_LATE, 1)).alias(ALLOWED_LATE),
        )
        .select(
            *keys,
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            ON_TIME,
            ALLOWED_LATE,
        )
    )


def late_tolerant_sum(classified: DataFrame, keys: Sequence[str], amount: str, cls: str = "class") -> DataFrame:
    """Per key and window: 64-bit sum over the rows that are not too late, and the too-late row count.

    Windows whose rows are all too late give no row.
    """
    kept = F.col(cls) != TOO_LATE
    return (
        classified.groupBy("window", *keys)
        .agg(
            F.sum(F.when(kept, F.col(amount).cast("long"))).alias("total"),
            F.count(F.when(~kept, 1)).alias("too_late_rows"),
            F.count(F.when(kept, 1)).alias("_kept_rows"),
        )
        .filter(F.col("_kept_rows") > 0)
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *keys,
            "total",
            "too_late_rows",
        )
    )
