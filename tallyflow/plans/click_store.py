"""A lasting store of clean product clicks, one partition a day, that can be loaded again and again.

A load adds what its days lack and changes nothing else. So loading the same lines twice, in another order
or after a crash halfway leads to the same tables: what got there counts as present, and the next load adds
the rest. Only days that the new lines belong to are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions import field_at, split_tokens, utc_date
from tallyflow.plans import sql_fragments as q
from tallyflow.session import read_table, run_folder
from tallyflow.streaming.runner import read_or_empty

_CLEAN = "user <> '' and product <> '' and category <> ''"
CLICKS_SCHEMA = "click_id bigint, received_at timestamp, user string, product string, category string, day date"
SET_ASIDE_SCHEMA = "click_id bigint, received_at timestamp, line string, day date"


def stored_clicks(spark: SparkSession, store: str) -> DataFrame:
    """``(day, click_id, received_at, user, product, category)``: the clean clicks of a store."""
    return read_or_empty(spark, f"{store}/clicks", CLICKS_SCHEMA).select(
        "day", "click_id", "received_at", "user", "product", "category")


def set_aside_clicks(spark: SparkSession, store: str) -> DataFrame:
    """``(day, click_id, received_at, line)``: the unusable lines of a store."""
    return read_or_empty(spark, f"{store}/set_aside", SET_ASIDE_SCHEMA).select("day", "click_id", "received_at", "line")


def _add_missing(rows: DataFrame, table: DataFrame, path: str) -> None:
    """Append the rows whose click is not in ``table`` yet."""
    days = [row["day"] for row in rows.select("day").distinct().collect()]
    present = table.where(F.col("day").isin(days)).select("day", "click_id")
    missing = rows.dropDuplicates(["day", "click_id"]).join(present, ["day", "click_id"], "left_anti")
    # Each task writes a range of clicks of few days, so that a day gets few files and a large one several.
    missing.repartitionByRange("day", "click_id").write.mode("append").partitionBy("day").parquet(path)


def load_clicks(lines: DataFrame, store: str) -> None:
    """Add the click ``lines`` (click_id, received_at, line) to the tables in the folder ``store``.

    Rows with one ``click_id`` are one click. Lines without user, product or category are set aside whole,
    in a table of their own. One load at a time may run.
    """
    spark = lines.sparkSession
    tokens = split_tokens("line")
    fields = [field_at(tokens, place).alias(name) for place, name in enumerate(("user", "product", "category"))]
    parsed = lines.select("click_id", "received_at", *fields, "line", utc_date("received_at").alias("day"))
    clean = F.coalesce(F.expr(_CLEAN), F.lit(False))
    _add_missing(parsed.where(clean).drop("line"), stored_clicks(spark, store), f"{store}/clicks")
    _add_missing(parsed.where(~clean).select("click_id", "received_at", "line", "day"),
                 set_aside_clicks(spark, store), f"{store}/set_aside")


def daily_click_store_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(day, click_id, received_at, user, product, category)``: the click log loaded into a new store of clean
    clicks by day. Reads product_clicks from ``tables_dir``."""
    store = run_folder(spark, "click-store")
    load_clicks(read_table(spark, tables_dir, "product_clicks"), store)
    return stored_clicks(spark, store)


_DAY = "CAST(make_timestamp(epoch_us(received_at)) AS DATE)"
_USABLE = " AND ".join(f"coalesce({q.java_field('line', k)}, '') <> ''" for k in range(3))

DAILY_CLICK_STORE_SQL = f"""
SELECT DISTINCT {_DAY} AS day, click_id, received_at, {q.java_field('line', 0)} AS "user",
       {q.java_field('line', 1)} AS product, {q.java_field('line', 2)} AS category
FROM product_clicks WHERE {_USABLE}
"""

SET_ASIDE_CLICKS_SQL = f"""
SELECT DISTINCT {_DAY} AS day, click_id, received_at, line FROM product_clicks WHERE NOT ({_USABLE})
"""
