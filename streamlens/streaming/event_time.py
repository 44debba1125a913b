"""Event-time lateness on a stream, one micro-batch at a time.

Spark's own watermark moves only between micro-batches, has a single threshold
and no side output, and the watermark-based state operators drop late rows
before user code sees them. Here each micro-batch is classified with the table
operators of ``operators.event_time``, seeded with the highest event time of the
earlier batches, inside ``foreachBatch``.

What must outlive a batch is kept as small tables per batch id: the highest event
time so far and the windows that can still change. Batch ``n`` reads the state of
batch ``n - 1`` and writes its own; every output of batch ``n`` goes to its own
folder, replaced on a re-run. A batch replayed after a failure or a restart from
the checkpoint therefore gives the same result. Windows that no later row can
reach (the watermark has passed their end plus the lateness) leave the state.

Within a stream, ``seq`` must grow from one micro-batch to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.operators import event_time as et

FINAL_BATCH = 2**62  # batch id of the emissions made when the input ends


def _interval(text: str):
    return F.expr(f"INTERVAL {text}")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class LatenessStream:
    """A ``foreachBatch`` function classifying rows as on time, allowed late or too late.

    Writes, under ``out``: ``too_late/`` (the side output, rows unchanged),
    ``counts/`` (per key and window, on-time and allowed-late rows of each batch),
    ``sums/`` when ``amount`` is given (per key and window, the 64-bit sum of the
    rows that are not too late and the count of those that are), and with
    ``revisions`` the ``emissions/`` of the earliest row per key and window: the
    first result when the window fires, then one per allowed-late row. Call
    ``finish`` once the input has ended, to fire the windows still open.
    """

    def __init__(
        self,
        out: str,
        keys: Sequence[str],
        ts: str = "ts",
        seq: str = "seq",
        size: str = "5 seconds",
        delay: str = "5 seconds",
        lateness: str = "5 seconds",
        amount: str | None = None,
        revisions: bool = False,
    ):
        self.out = out.rstrip("/")
        self.keys = list(keys)
        self.ts, self.seq = ts, seq
        self.size, self.delay, self.lateness = size, delay, lateness
        self.amount = amount
        self.revisions = revisions

    # -- per micro-batch -------------------------------------------------------------

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior_max = self._prior_max(spark, batch_id)
        # The batch is read several times (chunk sizes, running maximum); keep it for the batch.
        rows = batch.persist()
        classified = et.classify_lateness(
            rows, self.ts, self.seq, self.size, self.delay, self.lateness, max_before=prior_max
        ).persist()
        try:
            self._write(classified.filter(F.col("class") == et.TOO_LATE).drop("window", "watermark", "class"),
                        "too_late", batch_id)
            self._write(et.window_class_counts(classified, self.keys), "counts", batch_id)
            if self.amount:
                self._write(self._sums(classified), "sums", batch_id)
            batch_max = classified.agg(F.max(self.ts)).first()[0]
            new_max = max((t for t in (prior_max, batch_max) if t is not None), default=None)
            if self.revisions:
                self._revise(spark, classified, batch_id, new_max)
            self._write(spark.createDataFrame([(new_max,)], "max_ts timestamp"), "state/max", batch_id)
        finally:
            classified.unpersist()
            rows.unpersist()

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.out}/{name}/_batch={batch_id}")

    def _prior_max(self, spark: SparkSession, batch_id: int):
        prior = _read(spark, f"{self.out}/state/max/_batch={batch_id - 1}")
        return None if prior is None else prior.first()[0]

    def _sums(self, classified: DataFrame) -> DataFrame:
        kept = F.col("class") != et.TOO_LATE
        return classified.groupBy(*self.keys, "window").agg(
            F.sum(F.when(kept, F.col(self.amount).cast("long"))).alias("total"),
            F.count(F.when(~kept, 1)).alias("too_late_rows"),
            F.count(F.when(kept, 1)).alias("kept_rows"),
        ).select(*self.keys, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                 "total", "too_late_rows", "kept_rows")

    def _revise(self, spark: SparkSession, classified: DataFrame, batch_id: int, new_max) -> None:
        part = [*self.keys, "window_start", "window_end"]
        winner = et._winner_key(self.ts, self.seq, [self.seq, self.ts])
        rows = classified.filter(F.col("class") != et.TOO_LATE).select(
            *self.keys, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            self.seq, "class", winner.alias("_w"),
        )
        on_time = rows.filter(F.col("class") == et.ON_TIME).groupBy(*part).agg(F.min("_w").alias("_on_best"))
        running = Window.partitionBy(*part).orderBy(self.seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        late = (
            rows.filter(F.col("class") == et.ALLOWED_LATE)
            .withColumn("_late_no", F.row_number().over(Window.partitionBy(*part).orderBy(self.seq)))
            .withColumn("_late_best", F.min("_w").over(running))
        )
        late_totals = late.groupBy(*part).agg(F.count(F.lit(1)).alias("_n_late"), F.min("_w").alias("_late_all"))
        prior = _read(spark, f"{self.out}/state/windows/_batch={batch_id - 1}")
        if prior is None:
            prior = on_time.select(*part, F.col("_on_best").alias("best"), F.lit(0).alias("emitted")).limit(0)
        wm_end = F.lit(new_max).cast("timestamp") - _interval(self.delay) if new_max is not None else F.lit(None)
        last = F.col("window_end") - _interval("1 millisecond")
        merged = (
            prior.join(on_time, part, "full_outer")
            .join(late_totals, part, "full_outer")
            .withColumn("_before_late", F.least("best", "_on_best"))
            .withColumn("_emitted", F.coalesce("emitted", F.lit(0)))
            .withColumn(
                "_fire",
                ((F.col("_emitted") == 0) & F.col("_before_late").isNotNull()
                 & ((last <= wm_end) | (F.coalesce("_n_late", F.lit(0)) > 0))).cast("int"),
            )
        ).persist()
        try:
            fired = merged.filter(F.col("_fire") == 1).select(
                *part, F.lit(0).alias("revision"), F.col("_before_late").alias("_best"),
                F.lit(None).cast("long").alias("trigger_seq"),
            )
            revised = late.join(merged.select(*part, "_before_late", "_emitted", "_fire"), part).select(
                *part,
                (F.col("_emitted") + F.col("_fire") + F.col("_late_no") - 1).cast("int").alias("revision"),
                F.least("_before_late", "_late_best").alias("_best"),
                F.col(self.seq).alias("trigger_seq"),
            )
            self._write(self._emission_columns(fired.unionByName(revised)), "emissions", batch_id)
            state = merged.select(
                *part,
                F.least("_before_late", "_late_all").alias("best"),
                (F.col("_emitted") + F.col("_fire") + F.coalesce("_n_late", F.lit(0))).cast("int").alias("emitted"),
            )
            closed = (F.col("emitted") > 0) & (last + _interval(self.lateness) <= wm_end)
            self._write(state.filter(~F.coalesce(closed, F.lit(False))), "state/windows", batch_id)
        finally:
            merged.unpersist()

    def _emission_columns(self, df: DataFrame) -> DataFrame:
        return df.select(
            *self.keys, "window_start", "window_end", "revision",
            F.col(f"_best.{self.seq}").alias("seq"), F.col(f"_best.{self.ts}").alias("ts"), "trigger_seq",
        )

    # -- end of input and results ----------------------------------------------------

    def finish(self, spark: SparkSession) -> None:
        """Fire every window that has on-time rows and has not emitted yet: the input has ended."""
        if not self.revisions:
            return
        states = _read(spark, f"{self.out}/state/windows")
        if states is None:
            return
        last_batch = states.agg(F.max("_batch")).first()[0]
        open_windows = states.filter((F.col("_batch") == last_batch) & (F.col("emitted") == 0) & F.col("best").isNotNull())
        fired = open_windows.select(
            *self.keys, "window_start", "window_end", F.lit(0).alias("revision"), F.col("best").alias("_best"),
            F.lit(None).cast("long").alias("trigger_seq"),
        )
        self._write(self._emission_columns(fired), "emissions", FINAL_BATCH)

    def emissions(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.parquet(f"{self.out}/emissions").drop("_batch")
        return rows.select(*self.keys, "window_start", "window_end", "revision", "seq", "ts", "trigger_seq")

    def too_late(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out}/too_late").drop("_batch")

    def counts(self, spark: SparkSession) -> DataFrame:
        part = [*self.keys, "window_start", "window_end"]
        deltas = spark.read.parquet(f"{self.out}/counts")
        totals = deltas.groupBy(*part).agg(F.sum(et.ON_TIME).alias(et.ON_TIME), F.sum(et.ALLOWED_LATE).alias(et.ALLOWED_LATE))
        return totals.select(*part, et.ON_TIME, et.ALLOWED_LATE)

    def sums(self, spark: SparkSession) -> DataFrame:
        deltas = spark.read.parquet(f"{self.out}/sums")
        part = ["window_start", "window_end", *self.keys]
        totals = deltas.groupBy(*part).agg(
            F.sum("total").alias("total"), F.sum("too_late_rows").alias("too_late_rows"), F.sum("kept_rows").alias("_kept")
        )
        return totals.filter(F.col("_kept") > 0).select(*part, "total", "too_late_rows")
