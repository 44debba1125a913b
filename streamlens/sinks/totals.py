"""A relational table of running totals, kept up to date by a stream.

Every micro-batch adds its own counts per key as one partition of a changes table in Spark's catalog; the
totals are a view that sums them, one row per key. A batch that is replayed after a failure or a restart
replaces its own partition, so nothing counts twice, and no batch rewrites the counts of earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_totals(spark: SparkSession, name: str, path: str, key: str = "key") -> None:
    """Create the totals ``name`` (columns ``key`` and ``total``), empty, unless they exist; data goes to ``path``."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name}_changes ({key} STRING, n BIGINT, batch BIGINT) "
        f"USING parquet PARTITIONED BY (batch) LOCATION '{path}'"
    )
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {key}, sum(n) AS total FROM {name}_changes GROUP BY {key}"
    )


def totals_writer(name: str, key: str = "key") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that counts a micro-batch's rows per ``key`` into the totals ``name``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        # Only the named partition is replaced.
        insert = f"INSERT OVERWRITE TABLE {name}_changes PARTITION (batch = {batch_id}) SELECT {key}, n FROM {{counts}}"
        batch.sparkSession.sql(insert, counts=counts)

    return write
