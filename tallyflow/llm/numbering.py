"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.storage import stored

#: Rows that one task numbers in one go.
PART_ROWS = 200_000


def numbered(rows: DataFrame, group: str, order: list[str], name: str, count: int) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``. ``count`` is the number of rows.

    Each group is dealt by a hash of ``order`` over parts that are numbered side by side; the sizes of
    the parts before it shift each one's numbers. No task holds more than a part.
    """
    parts = F.lit(max(1, -(-count // PART_ROWS)))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), parts))
    sizes = dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = stored(sizes.withColumn("_before", F.sum("_size").over(
        Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).select(
        F.col(group).alias("_group"), F.col("_part").alias("_of_part"), F.coalesce("_before", F.lit(0)).alias("_before")),
        "parts")
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (dealt.withColumn(name, within)
            .join(before, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_of_part")))
            .withColumn(name, F.col(name) + F.col("_before")).drop("_part", "_group", "_of_part", "_before"))
