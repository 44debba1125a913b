"""Jobs over lines of text (the ``text_lines`` table or text files).

Each job takes the session and the folder holding the input tables and returns
a DataFrame. Stream jobs run a bounded replay of the table as a stream, write
what the stream emits under the checkpoint root, and return that output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions import minute_bucket
from streamlens.operators import quality, runs, text, windows
from streamlens.session import run_dir
from streamlens.sources import files
from streamlens.sources.tables import read_table, read_table_stream
from streamlens.streaming import runner, stateful
from streamlens.streaming.closing import replay_to_end
from streamlens.streaming.sessions import merged_before_shuffle, session_runs, spread_over_time

LINES = "text_lines"
# Lateness a stream of arrival-stamped lines tolerates before a window's state is dropped.
ARRIVAL_SLACK = "10 seconds"
# How long, in arrival time, the ids of delivered lines are remembered to drop replayed copies.
REPLAY_HORIZON = "10 minutes"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every line with its line's ``seq`` and 0-based ``position``."""
    return text.tokenize(_lines(spark, tables_dir), "value", keep=("seq",))


def non_empty_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each non-empty word over all lines."""
    return text.word_count(_lines(spark, tables_dir), "value", drop_empty=True)


def non_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are neither null, empty nor white space only; all columns kept."""
    return text.drop_blank(_lines(spark, tables_dir), "value")


def folder_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count every word, the empty word included, over the text files under ``folder``."""
    return text.word_count(files.read_lines(spark, folder), "value")


def folder_word_report(spark: SparkSession, folder: str) -> DataFrame:
    """The folder word count rendered as ``<word>_<count>``."""
    return text.word_report(folder_word_count(spark, folder))


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text file under ``folder``."""
    return files.read_lines(spark, folder)


def offset_window_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per 10-second window whose grid is shifted by 5 seconds."""
    return windows.window_count(_lines(spark, tables_dir), "ts", "10 seconds", "5 seconds")


def offset_window_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null line values per 10-second window shifted by 5 seconds."""
    return windows.window_distinct(_lines(spark, tables_dir), "value", "ts", "10 seconds", "5 seconds")


def offset_window_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``current second:<s>, 10s count: <n>`` per shifted 10-second window."""
    return windows.window_report_lines(offset_window_line_count(spark, tables_dir))


def minute_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per one-minute window and non-blank line."""
    return windows.window_value_counts(_lines(spark, tables_dir), "value", "ts", "1 minute")


def minute_line_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-minute window, a map from every line (blank ones too) to its count."""
    return windows.window_histogram(_lines(spark, tables_dir), "value", "ts", "1 minute")


def minute_line_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-minute window, its distinct non-blank lines, most frequent first."""
    return windows.window_ranking(_lines(spark, tables_dir), "value", "ts", "1 minute")


def minute_line_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-minute window, the count map and the ranking, from one read."""
    return windows.window_reports(_lines(spark, tables_dir), "value", "ts", "1 minute")


def count_triggered_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At every third line of a 10-second window, all its lines so far, concatenated."""
    return windows.count_triggered_concat(_lines(spark, tables_dir), "value", "ts", "seq", "10 seconds", 3)


def word_count_until_idle_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table form: per word, counts of runs of occurrences ended by 5 s of idleness."""
    lines = _lines(spark, tables_dir).filter(F.col("ts").isNotNull())
    occurrences = text.words(lines, "value", drop_empty=True, keep=("ts",))
    return runs.gap_runs(occurrences, ["word"], "ts", 5.0).select("word", "run_start", "run_end", "count")


def word_count_until_idle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: per word, the count of each run of occurrences, emitted once the word is idle for 5 s.

    Only open runs stay in state; a run leaves it when it is emitted.
    """
    occurrences = lambda lines: text.words(lines, "value", drop_empty=True, keep=("ts",))
    lines = read_table_stream(spark, tables_dir, LINES).select("ts", "value")
    lines = spread_over_time(lines, "ts", _lines(spark, tables_dir).count())
    runs_of = lambda rows: session_runs(occurrences(rows), ["word"], "ts", 5.0)
    with merged_before_shuffle(spark):
        return replay_to_end(lines, runs_of, "ts", ARRIVAL_SLACK, run_dir(spark, "word_count_until_idle"))


def word_count_until_idle_wall_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live stream: each word's count once no line with it has arrived for 5 seconds of wall-clock time.

    Runs until the source is read and every word has been idle: ``word``, ``count`` and ``last_seen``.
    """
    out = run_dir(spark, "word_count_until_idle_wall_clock")
    occurrences = text.words(read_table_stream(spark, tables_dir, LINES), "value", drop_empty=True)
    live = runner.writer(stateful.count_until_idle_stream(occurrences, "word"), f"{out}/checkpoint", interval="1 second")
    runner.drain(live.start(f"{out}/rows"))
    return spark.read.parquet(f"{out}/rows")


def count_triggered_concat_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: at every third line of a 10-second window, all its lines so far, as soon as it arrives."""
    lines = read_table_stream(spark, tables_dir, LINES).where("ts IS NOT NULL").withWatermark("ts", ARRIVAL_SLACK)
    out = run_dir(spark, "count_triggered_concat_stream")
    runner.replay(stateful.count_triggered_concat_stream(lines), f"{out}/checkpoint", path=f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def _closed_windows(spark: SparkSession, tables_dir: str, job: str, result: Callable[[DataFrame], DataFrame]) -> DataFrame:
    lines = read_table_stream(spark, tables_dir, LINES).select("ts", "value")
    return replay_to_end(lines, result, "ts", ARRIVAL_SLACK, run_dir(spark, job))


def offset_window_distinct_lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: distinct line values per shifted 10-second window, once when the window closes."""
    distinct = lambda rows: windows.window_distinct(rows, "value", "ts", "10 seconds", "5 seconds")
    return _closed_windows(spark, tables_dir, "offset_window_distinct_lines_stream", distinct)


def minute_line_ranking_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: a minute's distinct non-blank lines, most frequent first, once when the minute closes."""
    ranking = lambda rows: windows.window_ranking(rows, "value", "ts", "1 minute")
    return _closed_windows(spark, tables_dir, "minute_line_ranking_stream", ranking)


def arrival_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with the processing-time clock of the job that handled it."""
    return _lines(spark, tables_dir).select("seq", "value", F.current_timestamp().alias("arrival_ts"))


def minute_bucket_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's minute bucket id, ``yyyyMMdd_HHmm`` of its own ts in UTC."""
    return _lines(spark, tables_dir).select("seq", minute_bucket("ts").alias("bucket"))


def windowed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: non-empty words per 3-second window of arrival time.

    Each window is emitted once, when the watermark has passed it.
    """
    count = lambda rows: stream_word_counts(rows, "ts", "value", "3 seconds")
    return _closed_windows(spark, tables_dir, "windowed_word_count", count)


def stream_word_counts(lines: DataFrame, ts: str, line: str, size: str) -> DataFrame:
    """Non-empty words per tumbling window, for a table or a stream."""
    occurrences = text.words(lines.filter(F.col(line).isNotNull()), line, drop_empty=True, keep=(ts,))
    return (
        occurrences.groupBy(F.window(ts, size).alias("window"), "word")
        .count()
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "word", "count")
    )


def drop_replayed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream: one row per arrival ``seq``; copies delivered again are dropped.

    A copy carries its original arrival time, so ids are remembered only for
    ``REPLAY_HORIZON`` of arrival time: a copy arriving later than that is behind the
    watermark and dropped as late. The state therefore stays bounded.
    """
    lines = read_table_stream(spark, tables_dir, LINES)
    unique = quality.drop_replayed(lines, ["seq"], event_time="ts", horizon=REPLAY_HORIZON)
    out = run_dir(spark, "drop_replayed_rows")
    runner.replay(unique, f"{out}/checkpoint", "append", path=f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


# Reference SQL (DuckDB, tables registered as views under their names). Each
# constant states what the job of the same name returns; the tests compare them.

# The words of a line split on single spaces, trailing empty words dropped.
_SPLIT_SQL = (
    "CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)
# A value made only of Java white space (U+00A0, U+2007 and U+202F are not white space).
_BLANK_SQL = (
    r"regexp_full_match(value, '[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}"
    r"\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')"
)

TOKENIZE_LINES_SQL = f"""
WITH t AS (SELECT seq, {_SPLIT_SQL} AS toks FROM text_lines WHERE value IS NOT NULL)
SELECT seq, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS token FROM t
"""

WORD_COUNT_SQL = f"""
WITH w AS (SELECT unnest({_SPLIT_SQL}) AS word FROM text_lines WHERE value IS NOT NULL)
SELECT word, count(*) AS count FROM w GROUP BY word
"""

NON_EMPTY_WORD_COUNT_SQL = f"""
WITH w AS (SELECT unnest({_SPLIT_SQL}) AS word FROM text_lines WHERE value IS NOT NULL)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word
"""

WORD_REPORT_SQL = f"SELECT word || '_' || count AS report FROM ({WORD_COUNT_SQL})"

NON_BLANK_LINES_SQL = f"SELECT * FROM text_lines WHERE value IS NOT NULL AND NOT {_BLANK_SQL}"

TEXT_TREE_SQL = "SELECT value FROM text_lines WHERE value IS NOT NULL"

# The lines of one file per source: the source name and each non-null value.
SOURCE_LINES_SQL = "SELECT source, value FROM text_lines WHERE value IS NOT NULL"


def _window_sql(size_us: int, offset_us: int = 0) -> str:
    return f"((epoch_us(ts) - {offset_us}) // {size_us}) * {size_us} + {offset_us}"


OFFSET_WINDOW_LINE_COUNT_SQL = f"""
SELECT make_timestamptz(ws) AS window_start, make_timestamptz(ws + 10000000) AS window_end, count(*) AS count
FROM (SELECT {_window_sql(10_000_000, 5_000_000)} AS ws FROM text_lines WHERE ts IS NOT NULL) GROUP BY ws
"""

OFFSET_WINDOW_DISTINCT_LINES_SQL = f"""
SELECT make_timestamptz(ws) AS window_start, make_timestamptz(ws + 10000000) AS window_end,
       count(DISTINCT value) AS distinct_count
FROM (SELECT {_window_sql(10_000_000, 5_000_000)} AS ws, value FROM text_lines
      WHERE ts IS NOT NULL AND value IS NOT NULL) GROUP BY ws
"""

OFFSET_WINDOW_REPORT_LINES_SQL = f"""
SELECT window_start, 'current second:' || second(window_end) || ', 10s count: ' || count AS report
FROM ({OFFSET_WINDOW_LINE_COUNT_SQL})
"""

_MINUTE_COUNTS_SQL = f"""
SELECT {_window_sql(60_000_000)} AS ws, value, {_BLANK_SQL} AS blank, count(*) AS n
FROM text_lines WHERE ts IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""

MINUTE_LINE_COUNTS_SQL = f"""
SELECT make_timestamptz(ws) AS window_start, make_timestamptz(ws + 60000000) AS window_end, value, n AS count
FROM ({_MINUTE_COUNTS_SQL}) WHERE NOT blank
"""

MINUTE_LINE_HISTOGRAM_SQL = f"""
SELECT make_timestamptz(ws) AS window_start, make_timestamptz(ws + 60000000) AS window_end,
       map_from_entries(list((value, n) ORDER BY value)) AS histogram
FROM ({_MINUTE_COUNTS_SQL}) GROUP BY ws
"""

MINUTE_LINE_RANKING_SQL = f"""
SELECT make_timestamptz(ws) AS window_start, make_timestamptz(ws + 60000000) AS window_end,
       coalesce(list(value ORDER BY n DESC, value) FILTER (WHERE NOT blank), []::VARCHAR[]) AS ranking
FROM ({_MINUTE_COUNTS_SQL}) GROUP BY ws
"""

MINUTE_LINE_REPORTS_SQL = f"""
SELECT make_timestamptz(ws) AS window_start, make_timestamptz(ws + 60000000) AS window_end,
       coalesce(map_from_entries(list((value, n) ORDER BY value) FILTER (WHERE NOT blank)), MAP {{}}::MAP(VARCHAR, BIGINT)) AS counts,
       coalesce(list(value ORDER BY n DESC, value) FILTER (WHERE NOT blank), []::VARCHAR[]) AS ranking
FROM ({_MINUTE_COUNTS_SQL}) GROUP BY ws
"""

COUNT_TRIGGERED_CONCAT_SQL = f"""
WITH r AS (
  SELECT {_window_sql(10_000_000)} AS ws, value, row_number() OVER (PARTITION BY {_window_sql(10_000_000)} ORDER BY seq) AS n
  FROM text_lines WHERE ts IS NOT NULL AND value IS NOT NULL),
c AS (
  SELECT ws, n, array_to_string(list(value) OVER (PARTITION BY ws ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), '') AS text
  FROM r)
SELECT make_timestamptz(ws) AS window_start, make_timestamptz(ws + 10000000) AS window_end, n, text
FROM c WHERE n % 3 = 0
"""

WORD_COUNT_UNTIL_IDLE_SQL = f"""
WITH w AS (SELECT ts, unnest({_SPLIT_SQL}) AS word FROM text_lines WHERE ts IS NOT NULL AND value IS NOT NULL),
n AS (SELECT word, ts, row_number() OVER (PARTITION BY word ORDER BY ts) AS rn FROM w WHERE word <> ''),
f AS (SELECT word, ts, rn, CASE WHEN lag(ts) OVER (PARTITION BY word ORDER BY rn) IS NULL
           OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY word ORDER BY rn)) >= 5000000 THEN 1 ELSE 0 END AS b
      FROM n),
g AS (SELECT word, ts, sum(b) OVER (PARTITION BY word ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT word, min(ts) AS run_start, max(ts) + INTERVAL 5 SECOND AS run_end, count(*) AS count FROM g GROUP BY word, run
"""

MINUTE_BUCKET_IDS_SQL = "SELECT seq, strftime(ts, '%Y%m%d_%H%M') AS bucket FROM text_lines"

WINDOWED_WORD_COUNT_SQL = f"""
WITH w AS (SELECT {_window_sql(3_000_000)} AS ws, unnest({_SPLIT_SQL}) AS word
           FROM text_lines WHERE ts IS NOT NULL AND value IS NOT NULL)
SELECT make_timestamptz(ws) AS window_start, make_timestamptz(ws + 3000000) AS window_end, word, count(*) AS count
FROM w WHERE word <> '' GROUP BY ws, word
"""

DROP_REPLAYED_ROWS_SQL = "SELECT DISTINCT * FROM text_lines"

STAMPED_BUCKET_LINES_SQL = """
SELECT strftime(ts, '%Y%m%d_%H%M') AS bucket, 'input time is ' || (epoch_us(ts) // 1000) || ', input is ' || value AS line
FROM text_lines WHERE ts IS NOT NULL AND value IS NOT NULL
"""
