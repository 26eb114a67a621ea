"""Product click-log jobs: parsing, per-category counts, top products and distinct users.

A click line is ``user product category``, split at single spaces (Java rules). Lines with fewer
than three fields are left out of counts; extra fields are ignored. Names keep their underscores and
case: the fields are real columns, never re-packed into one string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions import field_at, split_tokens, utc_date
from tallyflow.operators import count_by_key, top_n_per_group
from tallyflow.operators.windows import sliding_counts
from tallyflow.operators.sketches import approx_distinct
from tallyflow.plans import sql_fragments as q
from tallyflow.session import read_table


def parse_click_lines(clicks: DataFrame, line: str = "line") -> DataFrame:
    """``(click_id, received_at, user, product, category)``, one row per delivered line."""
    tokens = split_tokens(line)
    return clicks.select(
        "click_id", "received_at",
        field_at(tokens, 0).alias("user"),
        field_at(tokens, 1).alias("product"),
        field_at(tokens, 2).alias("category"),
    )


def complete_clicks(parsed: DataFrame) -> DataFrame:
    """Parsed clicks that have a category (and so a user and a product)."""
    return parsed.where(F.col("category").isNotNull())


def clicks_per_category(parsed: DataFrame) -> DataFrame:
    """``(category, clicks)`` over every delivered line."""
    return count_by_key(complete_clicks(parsed), "category", "clicks")


def top_products_per_category(parsed: DataFrame, k: int = 3) -> DataFrame:
    """``(category, rank, product, click_count)``: the ``k`` most-clicked products per category,
    ties broken by product ascending."""
    counts = count_by_key(complete_clicks(parsed), ["category", "product"], "click_count")
    ranked = top_n_per_group(counts, ["category"], "click_count", "product", k)
    return ranked.select("category", "rank", "product", "click_count")


def hot_products_per_day(parsed: DataFrame, k: int = 3) -> DataFrame:
    """``(day, category, rank, product, click_count)``: top ``k`` products per UTC day and category."""
    dated = complete_clicks(parsed).withColumn("day", utc_date("received_at"))
    counts = count_by_key(dated, ["day", "category", "product"], "click_count")
    ranked = top_n_per_group(counts, ["day", "category"], "click_count", "product", k)
    return ranked.select("day", "category", "rank", "product", "click_count")


def approx_distinct_users_per_category(parsed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``(category, users_estimate)`` from a fixed-size HyperLogLog sketch per category."""
    return approx_distinct(complete_clicks(parsed), ["category"], "user", "users_estimate", lg_config_k)


def hot_products_per_window(parsed: DataFrame, k: int = 3, length: str = "60 seconds",
                            slide: str = "10 seconds") -> DataFrame:
    """``(window_start, window_end, category, rank, product, click_count)``: the top ``k`` products
    per category in every sliding window over the whole log.

    The batch form of the hot-products stream (for backfills and checks): identical results over the
    same rows, since every row counts in each window that contains its arrival time.
    """
    counts = sliding_counts(complete_clicks(parsed), "received_at", ["category", "product"], "click_count",
                            length, slide)
    ranked = top_n_per_group(counts, ["window_start", "category"], "click_count", "product", k)
    return ranked.select("window_start", "window_end", "category", "rank", "product", "click_count")


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_click_lines(read_table(spark, tables_dir, "product_clicks"))


def parse_click_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(click_id, received_at, user, product, category)``, one row per delivered line. Reads
    product_clicks from ``tables_dir``.
    """
    return _parsed(spark, tables_dir)


def clicks_per_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(category, clicks)`` over every delivered line. Reads product_clicks from ``tables_dir``."""
    return clicks_per_category(_parsed(spark, tables_dir))


def top_products_per_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(category, rank, product, click_count)``: the ``k`` most-clicked products per category,
    ties broken by product ascending. Reads product_clicks from ``tables_dir``.
    """
    return top_products_per_category(_parsed(spark, tables_dir))


def hot_products_per_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(day, category, rank, product, click_count)``: top ``k`` products per UTC day and category.
    Reads product_clicks from ``tables_dir``.
    """
    return hot_products_per_day(_parsed(spark, tables_dir))


def approx_distinct_users_per_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(category, users_estimate)`` from a fixed-size HyperLogLog sketch per category. Reads
    product_clicks from ``tables_dir``.
    """
    return approx_distinct_users_per_category(_parsed(spark, tables_dir))


def hot_products_per_window_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(window_start, window_end, category, rank, product, click_count)``: the top ``k`` products
    per category in every sliding window over the whole log. Reads product_clicks from
    ``tables_dir``.
    """
    return hot_products_per_window(_parsed(spark, tables_dir))


PARSE_CLICK_LINES_SQL = f"""
SELECT click_id, received_at, {q.java_field('line', 0)} AS "user",
       {q.java_field('line', 1)} AS product, {q.java_field('line', 2)} AS category
FROM product_clicks
"""

CLICKS_PER_CATEGORY_SQL = f"""
SELECT category, count(*)::BIGINT AS clicks FROM ({PARSE_CLICK_LINES_SQL})
WHERE category IS NOT NULL GROUP BY category
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category, rank::INTEGER AS rank, product, click_count FROM (
  SELECT category, product, click_count,
         row_number() OVER (PARTITION BY category ORDER BY click_count DESC, product) AS rank
  FROM (SELECT category, product, count(*)::BIGINT AS click_count FROM ({PARSE_CLICK_LINES_SQL})
        WHERE category IS NOT NULL GROUP BY category, product))
WHERE rank <= 3
"""

HOT_PRODUCTS_PER_DAY_SQL = f"""
SELECT day, category, rank::INTEGER AS rank, product, click_count FROM (
  SELECT day, category, product, click_count,
         row_number() OVER (PARTITION BY day, category ORDER BY click_count DESC, product) AS rank
  FROM (SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS day, category, product,
               count(*)::BIGINT AS click_count
        FROM ({PARSE_CLICK_LINES_SQL}) WHERE category IS NOT NULL GROUP BY ALL))
WHERE rank <= 3
"""


SLIDING_PRODUCT_COUNTS_SQL = q.sliding_window_sql(
    f"SELECT * FROM ({PARSE_CLICK_LINES_SQL}) WHERE category IS NOT NULL", "category, product", "click_count")

HOT_PRODUCTS_PER_WINDOW_SQL = f"""
SELECT window_start, window_end, category, rank::INTEGER AS rank, product, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, category ORDER BY click_count DESC, product) AS rank
  FROM ({SLIDING_PRODUCT_COUNTS_SQL}))
WHERE rank <= 3
"""
