"""Ordering, top-k and numbering operators that scale past a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.session import ensure_checkpoint_dir


def _ordering(measure: str, tie: str | Sequence[str]) -> list[Column]:
    ties = [tie] if isinstance(tie, str) else list(tie)
    return [F.col(measure).desc()] + [F.col(t).asc() for t in ties]


def top_n_per_group(df: DataFrame, groups: Sequence[str], measure: str, tie: str | Sequence[str],
                    n: int = 3, rank: str = "rank") -> DataFrame:
    """The ``n`` rows with the largest ``measure`` in each group, numbered 1..n in ``rank``.

    Ties on the measure are broken by ``tie`` ascending, so results repeat run to run. The
    ``row_number`` filter is planned as a partial per-partition limit before the shuffle and a final
    one after it, so no group ships more than ``n`` rows per partition.
    """
    w = Window.partitionBy(*groups).orderBy(*_ordering(measure, tie))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def sort_by_measure(df: DataFrame, measure: str, tie: str | Sequence[str]) -> DataFrame:
    """Global order by ``measure`` descending, then ``tie`` ascending (a range-partitioned sort)."""
    return df.orderBy(*_ordering(measure, tie))


def top_k(df: DataFrame, measure: str, tie: str | Sequence[str], k: int = 3,
          position: str = "position") -> DataFrame:
    """The first ``k`` rows of ``sort_by_measure``, numbered 1..k in ``position``.

    Planned as a take-ordered: each partition keeps its best ``k`` rows and only those meet.
    """
    best = df.orderBy(*_ordering(measure, tie)).limit(k)
    w = Window.orderBy(*_ordering(measure, tie))
    return best.withColumn(position, F.row_number().over(w).cast("bigint"))


def number_rows(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number all rows 1..n in the given total order, without a single-partition window.

    The rows are range-sorted and written to the shared checkpoint folder, which fixes each
    partition's contents. Every row then gets its partition's offset (a prefix sum over one row per
    partition, broadcast) plus its place inside the partition. No shuffle follows the checkpoint and
    the broadcast join keeps the order of its streamed side, so rows come back in position order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_part", F.spark_partition_id()) \
                    .withColumn("_row_id", F.monotonically_increasing_id())
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a size-bounded broadcast.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    local = F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return numbered.withColumn(position, F.col("_offset") + local + 1) \
                   .drop("_part", "_row_id", "_offset")


def top_values_per_group(df: DataFrame, key: str, value: str, k: int = 3,
                         alias: str = "values") -> DataFrame:
    """The ``k`` largest values of each key as a descending list, equal values kept as separate
    entries and padded with nulls to exactly ``k`` elements.

    Values are counted per (key, value) first, so a skewed key ships one row per distinct value;
    only the ``k`` largest distinct values per key survive the ranking, each repeated at most ``k``
    times before the list is cut to length.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    best = counted.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    pairs = F.sort_array(F.collect_list(F.struct(F.col("_r"), F.col(value).alias("v"), F.col("_n").alias("n"))))
    repeated = F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["v"], F.least(p["n"], F.lit(k)).cast("int"))))
    padded = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.get(repeated, i))
    return best.groupBy(key).agg(padded.alias(alias))
