"""Approximate aggregates with bounded memory: distinct counts and heavy hitters.

``heavy_hitters`` is a Misra-Gries summary built per partition over Arrow batches, so no task keeps
more than one batch plus ``counters`` entries; the partition summaries are merged by a small
aggregate. The merged counts never exceed the exact ones and fall short by at most
``N / (counters + 1)`` for ``N`` counted rows, and every item more frequent than that bound is kept.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The per-partition summary functions travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct(df: DataFrame, groups: list[str], column: str, alias: str,
                    lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct ``column`` values per group, from a HyperLogLog sketch.

    Each group keeps one sketch of at most ``2 ** lg_config_k`` buckets whatever its number of rows;
    partial sketches are built inside each partition and merged after the shuffle. With the default
    ``lg_config_k = 14`` the relative standard error is about 0.8%, and small groups are counted
    exactly. The sketches are mergeable, so per-day or per-batch sketches can be unioned later.
    """
    return df.groupBy(*groups).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)).cast("bigint").alias(alias))


def _summarise(column: str, counters: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pandas as pd

        held = pd.Series(dtype="int64")
        for batch in batches:
            values = batch.column(column)
            values = values.filter(pc.is_valid(values))
            if len(values) == 0:
                continue
            counted = pc.value_counts(values)
            fresh = pd.Series(counted.field("counts").to_numpy(zero_copy_only=False),
                              index=counted.field("values").to_pandas(), dtype="int64")
            held = held.add(fresh, fill_value=0).astype("int64")
            if len(held) > counters:
                cut = held.nlargest(counters + 1).iloc[-1]
                held = (held - cut).clip(lower=0).nlargest(counters)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held.index.tolist(), pa.string()), pa.array(held.to_numpy(), pa.int64())],
            names=["item", "count"])
    return summarise


def heavy_hitters(df: DataFrame, column: str, counters: int = 200) -> DataFrame:
    """``(item, count)`` lower-bound counts of the frequent values of a string column.

    Each partition summarises its rows in ``counters`` entries; the summaries are summed per item.
    """
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInArrow(
        _summarise(column, counters), "item string, count bigint")
    return summaries.groupBy("item").agg(F.sum("count").alias("count"))


def windowed_misra_gries_state(item: str, counters: int, length_us: int, slide_us: int, span_us: int):
    """State function for ``applyInPandasWithState`` keeping Misra-Gries summaries of open windows.

    The first column of the group key is a stretch of time, given by its start: the group keeps the windows
    that start within ``span_us`` microseconds from there. Its state holds at most ``counters`` (item, count)
    pairs for each of them that is still open, so it is bounded by the stretch, whatever the volume, the number
    of distinct items or the time that a batch spans. A row has the starts of the first and last window that
    it belongs to (``first_us`` and ``last_us``, epoch microseconds). Rows arrive in Arrow-sized batches and are
    folded in one batch at a time. Once the watermark passes a window's end, its summary is emitted as
    ``(window_us, item, count)`` rows and dropped; rows of windows that closed earlier are late and are discarded.
    """
    import pandas as pd

    def open_at(windows: pd.Series, watermark_ms: int) -> pd.Series:
        return (windows + length_us) // 1000 > watermark_ms

    def counts_per_window(batch: pd.DataFrame) -> pd.DataFrame:
        counted = batch.groupby(["first_us", "last_us", item]).size().rename("count").reset_index()
        steps = range(0, int((counted["last_us"] - counted["first_us"]).max()) + 1, slide_us)
        placed = pd.concat([counted.assign(window_us=counted["first_us"] + step) for step in steps])
        return placed.loc[placed["window_us"] <= placed["last_us"], ["window_us", item, "count"]]

    def reduce_per_window(held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("count", ascending=False, kind="stable")
        place = held.groupby("window_us").cumcount()
        if (place < counters).all():
            return held
        cut = held[place == counters].set_index("window_us")["count"]
        held["count"] -= held["window_us"].map(cut).fillna(0).astype("int64")
        return held[place < counters]

    def update(key, batches, state):
        watermark_ms = state.getCurrentWatermarkMs()
        windows, items, counts = state.get if state.exists else ([], [], [])
        held = pd.DataFrame({"window_us": pd.Series(list(windows), dtype="int64"), item: pd.Series(list(items), dtype=object),
                             "count": pd.Series(list(counts), dtype="int64")})
        if not state.hasTimedOut:
            for batch in batches:
                if batch.empty:
                    continue
                fresh = counts_per_window(batch)
                fresh = fresh[fresh["window_us"].between(key[0], key[0] + span_us - 1) & open_at(fresh["window_us"], watermark_ms)]
                held = pd.concat([held, fresh]).groupby(["window_us", item], as_index=False)["count"].sum()
                held = reduce_per_window(held)
        still_open = open_at(held["window_us"], watermark_ms)
        closed, held = held[~still_open], held[still_open]
        if held.empty:
            state.remove()
        else:
            state.update((held["window_us"].tolist(), held[item].tolist(), held["count"].tolist()))
            state.setTimeoutTimestamp(int(held["window_us"].min() + length_us) // 1000)
        if not closed.empty:
            yield closed

    return update
