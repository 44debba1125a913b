"""Compare a job's rows with a DuckDB statement of what it returns.

Rows are compared as multisets. Timestamps are compared as epoch microseconds,
floats to nine decimals, maps as dictionaries and arrays in order.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType


def _canon(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((_canon(k), _canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    return df.columns, Counter(_canon(tuple(r)) for r in rows)


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], Counter]:
    con = duckdb_connection(tables_dir)
    rel = con.sql(sql)
    names = rel.columns
    exprs = []
    for name, typ in zip(names, rel.types):
        quoted = '"' + name.replace('"', '""') + '"'
        if str(typ).startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({quoted}) AS {quoted}")
        else:
            exprs.append(quoted)
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return names, Counter(_canon(r) for r in rows)


def assert_same(df: DataFrame, sql: str, tables_dir: str, columns: list[str] | None = None) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    if columns is not None:
        assert s_cols == columns, f"columns {s_cols} != {columns}"
    assert s_cols == d_cols, f"columns {s_cols} != reference {d_cols}"
    if s_rows != d_rows:
        extra = list((s_rows - d_rows).items())[:5]
        missing = list((d_rows - s_rows).items())[:5]
        raise AssertionError(
            f"{sum(s_rows.values())} rows vs {sum(d_rows.values())} in reference; "
            f"unexpected {extra}; missing {missing}"
        )
    return sum(s_rows.values())
