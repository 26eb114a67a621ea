"""One endless job that watches several logs: lines and unusable lines per log and minute."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions import bucket_start, split_tokens
from tallyflow.plans import sql_fragments as q
from tallyflow.session import run_folder
from tallyflow.streaming.incremental import maintain_totals, read_totals
from tallyflow.streaming.sources import table_stream

#: How often new lines are counted.
EVERY = {"processingTime": "5 seconds"}
#: Fields that a usable line of each text log has at least.
LEAST_FIELDS = {"product_clicks": 3, "search_log": 2, "ad_clicks": 2}

_KEYS = ["log", "minute_start"]
_SCHEMA = "log string, minute_start timestamp, lines bigint, bad_lines bigint"


def too_few_fields(least: int, line: str = "line") -> Column:
    """Whether a line has fewer than ``least`` fields between single spaces."""
    return F.size(split_tokens(line)) < least


def invalid_text(body: str = "body") -> Column:
    """Whether a binary body is not valid UTF-8; an empty one is valid."""
    return ~F.is_valid_utf8(F.col(body).cast("string"))


def watched(source: DataFrame, log: str, bad: Column, arrival: str = "received_at") -> DataFrame:
    """``(log, minute_start, bad)`` for each row of a stream: what the monitor counts."""
    return source.select(F.lit(log).alias("log"), bucket_start(arrival, 60).alias("minute_start"), bad.alias("bad"))


def monitor_logs(logs: list[DataFrame], output: str, checkpoint: str, trigger: dict | None = None,
                 wait: bool = False) -> StreamingQuery:
    """Start counting the rows of all ``logs`` and return the running query; stop it with ``stop()``.

    Each of ``logs`` comes from :func:`watched` over any streaming source: files, a socket, Kafka. A late row
    counts in the minute when it arrived at the collector, however late that is. The state has one entry for each log
    and minute. A restart on the same ``checkpoint`` goes on counting. :func:`log_counts` reads the result at
    any time.
    """
    counts = reduce(DataFrame.unionByName, logs).groupBy(*_KEYS).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("bad").alias("bad_lines"))
    return maintain_totals(counts, _KEYS, output, checkpoint, trigger or EVERY, wait)


def log_counts(spark: SparkSession, output: str) -> DataFrame:
    """``(log, minute_start, lines, bad_lines)``: all rows counted so far."""
    return read_totals(spark, output, _KEYS, _SCHEMA)


def stream_log_monitor_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(log, minute_start, lines, bad_lines)``: how many lines each log got in each minute, and how many of them
    are unusable. The job runs on its timer until all present rows are counted, and is stopped then. Reads
    product_clicks, search_log, ad_clicks, event_bodies from ``tables_dir``."""
    logs = [watched(table_stream(spark, tables_dir, name), name, too_few_fields(least)) for name, least in LEAST_FIELDS.items()]
    logs.append(watched(table_stream(spark, tables_dir, "event_bodies"), "event_bodies", invalid_text()))
    run = run_folder(spark, "stream-log-monitor")
    query = monitor_logs(logs, f"{run}/out", f"{run}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return log_counts(spark, f"{run}/out")


_TEXT_LOGS = " UNION ALL ".join(
    f"SELECT '{name}' AS log, received_at, len({q.java_split('line')}) < {least} AS bad FROM {name}"
    for name, least in LEAST_FIELDS.items())

#: Bodies are compared apart, as DuckDB cannot tell whether bytes are valid UTF-8.
TEXT_LOG_COUNTS_SQL = f"""
SELECT log, make_timestamp(epoch_us(received_at) // 60000000 * 60000000) AS minute_start, count(*)::BIGINT AS lines,
       count_if(bad)::BIGINT AS bad_lines
FROM ({_TEXT_LOGS}) GROUP BY 1, 2
"""
