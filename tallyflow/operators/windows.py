"""Time-window counts that work the same on batch and streaming DataFrames."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LENGTH = "60 seconds"
WINDOW_SLIDE = "10 seconds"

_UNITS = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}


def _seconds(interval: str) -> int | None:
    m = re.fullmatch(r"\s*(\d+)\s+([a-z]+)\s*", interval.lower())
    if not m or m.group(2) not in _UNITS:
        return None
    return int(m.group(1)) * _UNITS[m.group(2)]


def interval_counts(rows: DataFrame, ts: str, keys: list[str], seconds: int, alias: str = "count") -> DataFrame:
    """``(batch_start, *keys, alias)``: counts per epoch-aligned ``seconds``-wide interval of ``ts``."""
    counted = rows.groupBy(F.window(ts, f"{seconds} seconds"), *keys).agg(F.count(F.lit(1)).alias(alias))
    return counted.select(F.col("window.start").alias("batch_start"), *keys, alias)


def sliding_counts(rows: DataFrame, ts: str, keys: list[str], alias: str, length: str = WINDOW_LENGTH,
                   slide: str = WINDOW_SLIDE, watermark: str | None = None) -> DataFrame:
    """``(window_start, window_end, *keys, alias)``: counts per sliding window; every row counts in
    each of the ``length / slide`` windows that contain its time. Windows are aligned to the epoch.

    Streams use Spark's window aggregation (``watermark`` bounds its state). Batch inputs whose
    length is a multiple of the slide are counted per slide-wide slot first - a partial aggregate
    that absorbs hot keys before any shuffle - and each slot count is then added to the windows
    covering it, so rows are never expanded one by one.
    """
    length_s, slide_s = _seconds(length), _seconds(slide)
    if rows.isStreaming or not length_s or not slide_s or length_s % slide_s:
        if watermark and rows.isStreaming:
            rows = rows.withWatermark(ts, watermark)
        counted = rows.groupBy(F.window(ts, length, slide), *keys).agg(F.count(F.lit(1)).alias(alias))
        return counted.select(F.col("window.start").alias("window_start"),
                              F.col("window.end").alias("window_end"), *keys, alias)
    return windows_from_panes(pane_counts(rows, ts, keys, slide_s), keys, alias, length_s, slide_s)


def pane_counts(rows: DataFrame, ts: str, keys: list[str], slide_seconds: int) -> DataFrame:
    """``(_slot, *keys, _n)``: counts per slide-wide pane (``_slot`` in epoch microseconds).

    Works on streams too, where it is the only state a sliding-window job needs: each row is
    counted once, in its pane, instead of once per window.
    """
    slide_us = slide_seconds * 1_000_000
    micros = F.unix_micros(F.col(ts))
    return rows.where(F.col(ts).isNotNull()) \
        .select((micros - F.pmod(micros, F.lit(slide_us))).alias("_slot"), *keys) \
        .groupBy("_slot", *keys).agg(F.count(F.lit(1)).alias("_n"))


def windows_from_panes(panes: DataFrame, keys: list[str], alias: str, length_seconds: int, slide_seconds: int) -> DataFrame:
    """Sliding-window counts from pane counts: each pane adds its count to the
    ``length / slide`` windows that cover it."""
    slide_us, length_us = slide_seconds * 1_000_000, length_seconds * 1_000_000
    per_window = panes.select(F.explode(F.sequence(F.lit(0), F.lit(length_seconds // slide_seconds - 1)))
                              .alias("_i"), "_slot", *keys, "_n") \
        .select((F.col("_slot") - F.col("_i") * slide_us).alias("_window"), *keys, "_n")
    counted = per_window.groupBy("_window", *keys).agg(F.sum("_n").alias(alias))
    return counted.select(F.timestamp_micros("_window").alias("window_start"),
                          F.timestamp_micros(F.col("_window") + length_us).alias("window_end"), *keys, alias)
