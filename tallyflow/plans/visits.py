"""Visits: the clicks of one user without a long pause between them.

A user's clicks are first cut at every full hour, and each hour is grouped on its own, so that a user who
clicks all day is spread over many tasks. What an hour leaves is one row for each part of a visit; these
few rows are then joined across the hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions import utc_hour
from tallyflow.operators.relational import spread
from tallyflow.plans import sql_fragments as q
from tallyflow.plans.clicks import parse_click_lines
from tallyflow.session import read_table

#: A longer pause ends a visit; one of exactly this length doesn't.
PAUSE_MINUTES = 30


def filled_clicks(parsed: DataFrame) -> DataFrame:
    """Parsed clicks whose user, product and category are all there and not empty."""
    return parsed.where("user <> '' and product <> '' and category <> ''")


def _begins(previous_end: Column, start: Column, pause_minutes: int) -> Column:
    """1 where a row begins something new: it has no predecessor, or the pause since then is too long."""
    pause = F.unix_micros(start) - F.unix_micros(previous_end)
    return F.when(pause <= pause_minutes * 60_000_000, 0).otherwise(1)


def user_visits(parsed: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``(user, visit_start, visit_end, clicks, products)``, one row per visit.

    ``parsed`` has ``click_id``, ``received_at``, ``user``, ``product`` and ``category``. Rows with the same
    ``click_id`` are one click delivered again. A visit may pass midnight; its ``products`` are distinct.
    """
    hourly = filled_clicks(parsed).select("click_id", "received_at", "user", "product",
                                          utc_hour("received_at").alias("hour"))
    # One shuffle: redeliveries have the same user and hour, so they meet here, too.
    clicks = parsed.count()
    hourly = spread(hourly, clicks, "user", "hour").dropDuplicates(["user", "hour", "click_id"])
    in_order = Window.partitionBy("user", "hour").orderBy("received_at")
    begins = _begins(F.lag("received_at").over(in_order), F.col("received_at"), pause_minutes)
    numbered = hourly.withColumn("begins", begins).withColumn(
        "part", F.sum("begins").over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    products = numbered.groupBy("user", "hour", "part", "product").agg(
        F.min("received_at").alias("start"), F.max("received_at").alias("end"), F.count(F.lit(1)).alias("clicks"))

    parts = products.groupBy("user", "hour", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    by_user = Window.partitionBy("user").orderBy("start")
    visits = parts.withColumn("begins", _begins(F.lag("end").over(by_user), F.col("start"), pause_minutes)).select(
        "user", "hour", "part", F.last(F.when(F.col("begins") == 1, F.col("start")), ignorenulls=True).over(by_user)
        .alias("visit_start"))
    found = spread(products, clicks, "user", "hour", "part").join(
        spread(visits, clicks, "user", "hour", "part"), ["user", "hour", "part"])
    return (spread(found, clicks, "user", "visit_start").groupBy("user", "visit_start").agg(
        F.max("end").alias("visit_end"), F.sum("clicks").alias("clicks"), F.count_distinct("product").alias("products")))


def user_visits_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(user, visit_start, visit_end, clicks, products)``: each user's clicks, grouped into visits that end
    with more than 30 minutes without a click. Reads product_clicks from ``tables_dir``."""
    return user_visits(parse_click_lines(read_table(spark, tables_dir, "product_clicks")))


USER_VISITS_SQL = f"""
WITH clicks AS (
  SELECT DISTINCT click_id, received_at, {q.java_field('line', 0)} AS "user", {q.java_field('line', 1)} AS product
  FROM product_clicks
  WHERE {q.java_field('line', 0)} <> '' AND {q.java_field('line', 1)} <> '' AND {q.java_field('line', 2)} <> ''),
marked AS (
  SELECT *, coalesce(received_at - lag(received_at) OVER later > INTERVAL 30 MINUTE, true) AS begins
  FROM clicks WINDOW later AS (PARTITION BY "user" ORDER BY received_at, click_id)),
numbered AS (
  SELECT *, sum(begins::INTEGER) OVER (PARTITION BY "user" ORDER BY received_at, click_id) AS visit FROM marked)
SELECT "user", min(received_at) AS visit_start, max(received_at) AS visit_end, count(*)::BIGINT AS clicks,
       count(DISTINCT product)::BIGINT AS products
FROM numbered GROUP BY "user", visit
"""
