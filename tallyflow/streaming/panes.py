"""Sliding-window results of endless streams, kept without streaming state.

Every micro-batch

1. counts its own rows per slide-wide pane and key and writes these counts to the pane log, in a folder of
   the pane's hour and the batch (a retried batch replaces what it wrote);
2. finds the window hours that its panes touch, reads the log of these hours only, and adds up their panes;
3. stores these window hours anew in the result. The last few versions of an hour stay, so that whoever is
   reading the result meanwhile finds all files; the latest one counts.

Nothing is kept in memory or in a state store between batches, so a stream may run for years. A late row
touches its old hour again and counts there. The pane log lies in the checkpoint folder: a stream that
starts anew with another checkpoint starts with an empty log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.windows import pane_counts, windows_from_panes
from tallyflow.streaming.runner import BatchFunction, foreach_batch, read_or_empty

_HOUR_US = 3_600_000_000
#: Up to so many hours are named in the path to read; with more, the whole log is listed.
_NAMED_HOURS = 200
#: Versions of a window hour that the result holds: a reader has the time of all batches but one to finish.
_VERSIONS = 4


def _hour(micros: Column) -> Column:
    return F.floor(micros / _HOUR_US).cast("bigint")


def _logged_panes(spark: SparkSession, pane_log: str, hours: list[int]) -> DataFrame:
    """The panes of ``hours``, of which the log has at least one."""
    path = pane_log
    if len(hours) <= _NAMED_HOURS:
        path = f"{pane_log}/pane_hour={{{','.join(map(str, hours))}}}"
    return spark.read.option("basePath", pane_log).parquet(path).where(F.col("pane_hour").isin(hours))


def window_batch_writer(spark: SparkSession, ts: str, keys: list[str], measure: str, output: str, pane_log: str,
                        length_seconds: int, slide_seconds: int,
                        finish: Callable[[DataFrame], DataFrame] | None = None,
                        window_column: str = "window_start") -> BatchFunction:
    """The batch function behind :func:`maintain_windows`: takes the rows of one micro-batch and brings
    ``output`` up to date. Running it again for the same batch leaves the same result."""

    def process(batch: DataFrame, batch_id: int) -> None:
        panes = pane_counts(batch, ts, keys, slide_seconds).persist()
        try:
            back = F.explode(F.sequence(F.lit(0), F.lit(length_seconds // slide_seconds - 1))).alias("back")
            starts = panes.select("_slot").distinct().select("_slot", back)
            hours = sorted(row["hour"] for row in starts.select(
                _hour(F.col("_slot") - F.col("back") * slide_seconds * 1_000_000).alias("hour")).distinct().collect())
            if not hours:
                return
            logged = panes.withColumn("pane_hour", _hour(F.col("_slot"))).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            # Each task writes a range of hours; the hash lets a large hour span several tasks.
            logged.repartitionByRange("pane_hour", F.xxhash64("_slot", *keys)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("pane_hour", "batch_id").parquet(pane_log)
        finally:
            panes.unpersist()
        needed = sorted({hour + later for hour in hours for later in range(2 + length_seconds // 3600)})
        windows = windows_from_panes(_logged_panes(spark, pane_log, needed), keys, measure, length_seconds, slide_seconds)
        windows = windows.where(_hour(F.unix_micros("window_start")).isin(hours))
        rows = finish(windows) if finish else windows
        rows.withColumn("version", F.lit(batch_id).cast("bigint")).withColumn(
            "window_hour", _hour(F.unix_micros(window_column))).withColumn("slot", F.lit(batch_id % _VERSIONS)).repartitionByRange(
            "window_hour", F.xxhash64(*rows.columns)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("window_hour", "slot").parquet(output)

    return process


def maintain_windows(rows: DataFrame, ts: str, keys: list[str], measure: str, output: str, checkpoint: str,
                     length_seconds: int, slide_seconds: int,
                     finish: Callable[[DataFrame], DataFrame] | None = None,
                     trigger: dict | None = None, wait: bool = True, window_column: str = "window_start"):
    """Count the ``rows`` of a stream per window of their time ``ts`` and keep ``output`` up to date.

    ``finish`` turns window counts ``(window_start, window_end, *keys, measure)`` into the rows to store (a
    ranking, a projection) and names the window's start ``window_column``. Tumbling windows are the case
    ``length_seconds == slide_seconds``.
    """
    process = window_batch_writer(rows.sparkSession, ts, keys, measure, output, f"{checkpoint}/panes",
                                  length_seconds, slide_seconds, finish, window_column)
    return foreach_batch(rows, process, checkpoint, trigger=trigger, wait=wait)


def read_windows(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The maintained result (empty when nothing was written). It may be read while the stream goes on."""
    stored = read_or_empty(spark, output, schema + ", version bigint, window_hour bigint, slot int")
    latest = stored.groupBy("window_hour").agg(F.max("version").alias("version"))
    return stored.join(latest, ["window_hour", "version"], "left_semi").drop("window_hour", "version", "slot")
