"""Search-log jobs: term extraction, hourly top terms and approximate overall top terms.

A search line is ``session term ...``; the term is the token at zero-based position 1 of the
single-space split (Java rules). The empty string is a term; lines without position 1 have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions import field_at, split_tokens, utc_hour
from tallyflow.operators import count_by_key, top_n_per_group
from tallyflow.operators.sketches import heavy_hitters
from tallyflow.operators.windows import sliding_counts
from tallyflow.plans import sql_fragments as q
from tallyflow.session import read_table


def search_terms(searches: DataFrame, line: str = "line") -> DataFrame:
    """``(search_id, received_at, term)``, one row per delivered line; term null when missing."""
    return searches.select("search_id", "received_at", field_at(split_tokens(line), 1).alias("term"))


def hot_terms_per_hour(terms: DataFrame, k: int = 3) -> DataFrame:
    """``(hour_start, rank, term, search_count)``: the ``k`` most searched terms of each UTC hour."""
    hourly = terms.where(F.col("term").isNotNull()).withColumn("hour_start", utc_hour("received_at"))
    counts = count_by_key(hourly, ["hour_start", "term"], "search_count")
    ranked = top_n_per_group(counts, ["hour_start"], "search_count", "term", k)
    return ranked.select("hour_start", "rank", "term", "search_count")


def hot_terms_per_window(terms: DataFrame, k: int = 3, length: str = "60 seconds",
                         slide: str = "10 seconds") -> DataFrame:
    """``(window_start, window_end, rank, term, search_count)``: the top ``k`` terms in every sliding
    window over the whole log; the batch form of the hot-terms stream."""
    counts = sliding_counts(terms.where(F.col("term").isNotNull()), "received_at", ["term"], "search_count",
                            length, slide)
    ranked = top_n_per_group(counts, ["window_start"], "search_count", "term", k)
    return ranked.select("window_start", "window_end", "rank", "term", "search_count")


def approx_top_terms(terms: DataFrame, k: int = 10, counters: int = 200) -> DataFrame:
    """``(term, count_estimate)``: the ``k`` most searched terms from a Misra-Gries summary.

    With ``counters`` entries per summary, every estimate is at most ``N / (counters + 1)`` below
    the exact count (``N`` = counted rows), so the default keeps the error under 0.5% of ``N``.
    """
    summary = heavy_hitters(terms.where(F.col("term").isNotNull()), "term", counters)
    best = summary.orderBy(F.col("count").desc(), F.col("item").asc()).limit(k)
    return best.select(F.col("item").alias("term"), F.col("count").alias("count_estimate"))


def _terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_terms(read_table(spark, tables_dir, "search_log"))


def search_terms_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(search_id, received_at, term)``, one row per delivered line; term null when missing. Reads
    search_log from ``tables_dir``.
    """
    return _terms(spark, tables_dir)


def hot_terms_per_hour_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(hour_start, rank, term, search_count)``: the ``k`` most searched terms of each UTC hour.
    Reads search_log from ``tables_dir``.
    """
    return hot_terms_per_hour(_terms(spark, tables_dir))


def approx_top_terms_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, count_estimate)``: the ``k`` most searched terms from a Misra-Gries summary. Reads
    search_log from ``tables_dir``.
    """
    return approx_top_terms(_terms(spark, tables_dir))


def hot_terms_per_window_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(window_start, window_end, rank, term, search_count)``: the top ``k`` terms in every
    sliding window over the whole log; the batch form of the hot-terms stream. Reads search_log from
    ``tables_dir``.
    """
    return hot_terms_per_window(_terms(spark, tables_dir))


SEARCH_TERMS_SQL = f"""
SELECT search_id, received_at, {q.java_field('line', 1)} AS term FROM search_log
"""

HOT_TERMS_PER_HOUR_SQL = f"""
SELECT hour_start, rank::INTEGER AS rank, term, search_count FROM (
  SELECT hour_start, term, search_count,
         row_number() OVER (PARTITION BY hour_start ORDER BY search_count DESC, term) AS rank
  FROM (SELECT make_timestamp(epoch_us(received_at) // 3600000000 * 3600000000) AS hour_start, term,
               count(*)::BIGINT AS search_count
        FROM ({SEARCH_TERMS_SQL}) WHERE term IS NOT NULL GROUP BY ALL))
WHERE rank <= 3
"""

SLIDING_TERM_COUNTS_SQL = q.sliding_window_sql(
    f"SELECT received_at, term FROM ({SEARCH_TERMS_SQL}) WHERE term IS NOT NULL", "term", "search_count")

HOT_TERMS_PER_WINDOW_SQL = f"""
SELECT window_start, window_end, rank::INTEGER AS rank, term, search_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY search_count DESC, term) AS rank
  FROM ({SLIDING_TERM_COUNTS_SQL}))
WHERE rank <= 3
"""
