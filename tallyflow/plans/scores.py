"""Jobs over 'class score' text lines: parsing, totals, per-class lists, sums and top scores.

A line is split at single spaces (Java rules); field 0 is the class and field 1 the score. The
score must be an optionally signed decimal integer in the 32-bit range once surrounding tabs are
removed; anything else (missing, ``88.5``, ``absent``, out of range) makes the score null and the
line malformed. Further fields are ignored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions import field_at, split_tokens, strict_int
from tallyflow.operators import (
    cached,
    group_values,
    map_column,
    observed_total,
    release,
    top_values_per_group,
    total,
)
from tallyflow.plans import sql_fragments as q
from tallyflow.session import read_table, run_folder

log = logging.getLogger(__name__)


def parse_score_lines(lines: DataFrame, key: str = "line_id", column: str = "value") -> DataFrame:
    """``(line_id, class, score)`` for every line; ``score`` is null for malformed lines."""
    tokens = split_tokens(column)
    return lines.select(
        key,
        field_at(tokens, 0).alias("class"),
        strict_int(field_at(tokens, 1), strip="\t").alias("score"),
    )


def malformed_score_lines(lines: DataFrame, key: str = "line_id", column: str = "value") -> DataFrame:
    """``(line_id, value)`` of the lines whose score is missing or not a 32-bit integer."""
    tokens = split_tokens(column)
    bad = strict_int(field_at(tokens, 1), strip="\t").isNull()
    return lines.where(bad).select(key, column)


def valid_scores(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("score").isNotNull())


def double_scores(parsed: DataFrame) -> DataFrame:
    """``(line_id, score, doubled)`` for valid lines; ``doubled`` is 64-bit, so it cannot overflow."""
    return map_column(valid_scores(parsed).select("line_id", "score"), "score", "doubled", 2)


def total_score(parsed: DataFrame) -> DataFrame:
    """One row: the 64-bit sum of all valid scores (null when there are none)."""
    return total(parsed, "score", "total")


def observed_score_total(parsed: DataFrame):
    """The parsed rows unchanged, plus an ``Observation`` whose ``total`` is the score sum,
    gathered while the rows are produced (no second scan)."""
    return observed_total(parsed, "score", name="score_total", alias="total")


def scores_by_class(parsed: DataFrame) -> DataFrame:
    """``(class, scores)``: every valid score of each class in ascending order, duplicates kept."""
    return group_values(valid_scores(parsed), "class", "score", "scores")


def score_sum_by_class(parsed: DataFrame) -> DataFrame:
    """``(class, lines, score_sum)``: number of valid lines and 64-bit score sum per class."""
    return valid_scores(parsed).groupBy("class").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("score").cast("bigint")).alias("score_sum"))


def cached_score_summaries(parsed: DataFrame) -> DataFrame:
    """Keep the parsed rows, compute the valid-line count and the score total from the kept copy,
    release it, and return both figures as one row ``(valid_lines, total)``."""
    spark = parsed.sparkSession
    kept = cached(parsed)
    try:
        valid_lines = kept.where(F.col("score").isNotNull()).count()
        score_sum = kept.agg(F.sum(F.col("score").cast("bigint"))).first()[0]
    finally:
        release(kept)
    return spark.createDataFrame([(valid_lines, score_sum)], "valid_lines bigint, total bigint")


def top_scores(parsed: DataFrame, k: int = 3) -> DataFrame:
    """``(class, scores)``: the ``k`` largest scores of each class, descending, equal scores kept,
    padded with nulls to ``k`` entries. Malformed lines are left out."""
    return top_values_per_group(valid_scores(parsed), "class", "score", k, "scores")


def quarantine(rows: DataFrame, path: str) -> int:
    """Write rows set aside as malformed to ``path`` (Parquet) and return how many there were."""
    rows.write.mode("errorifexists").parquet(path)
    count = rows.sparkSession.read.parquet(path).count()
    log.warning("%d malformed lines set aside in %s", count, path)
    return count


def _score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_lines")


def parse_score_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, class, score)`` for every line; ``score`` is null for malformed lines. Reads
    score_lines from ``tables_dir``.
    """
    return parse_score_lines(_score_lines(spark, tables_dir))


def double_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, score, doubled)`` for valid lines; ``doubled`` is 64-bit, so it cannot overflow.
    Reads score_lines from ``tables_dir``.
    """
    return double_scores(parse_score_lines(_score_lines(spark, tables_dir)))


def total_score_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the 64-bit sum of all valid scores (null when there are none). Reads score_lines
    from ``tables_dir``.
    """
    return total_score(parse_score_lines(_score_lines(spark, tables_dir)))


def observed_score_total_to(parsed: DataFrame, path: str) -> tuple[DataFrame, int | None]:
    """Write the parsed rows to ``path`` (Parquet) and, from that same pass, the score total.

    Returns the written rows and the total; the total is also logged as a side metric.
    """
    rows, observation = observed_score_total(parsed)
    rows.write.mode("errorifexists").parquet(path)
    score_total = observation.get["total"]
    log.warning("observed score total %s for the rows written to %s", score_total, path)
    return parsed.sparkSession.read.parquet(path), score_total


def observed_score_total_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed rows unchanged, plus an ``Observation`` whose ``total`` is the score sum, gathered
    while the rows are produced (no second scan). Reads score_lines from ``tables_dir``.
    """
    rows, _ = observed_score_total_to(parse_score_lines(_score_lines(spark, tables_dir)),
                                      run_folder(spark, "observed-score-lines"))
    return rows


def scores_by_class_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(class, scores)``: every valid score of each class in ascending order, duplicates kept.
    Reads score_lines from ``tables_dir``.
    """
    return scores_by_class(parse_score_lines(_score_lines(spark, tables_dir)))


def score_sum_by_class_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(class, lines, score_sum)``: number of valid lines and 64-bit score sum per class. Reads
    score_lines from ``tables_dir``.
    """
    return score_sum_by_class(parse_score_lines(_score_lines(spark, tables_dir)))


def cached_score_summaries_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the parsed rows, compute the valid-line count and the score total from the kept copy,
    release it, and return both figures as one row ``(valid_lines, total)``. Reads score_lines from
    ``tables_dir``.
    """
    return cached_score_summaries(parse_score_lines(_score_lines(spark, tables_dir)))


def top_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(class, scores)``: the ``k`` largest scores of each class, descending, equal scores kept,
    padded with nulls to ``k`` entries. Malformed lines are left out. Reads score_lines from
    ``tables_dir``.
    """
    lines = _score_lines(spark, tables_dir)
    quarantine(malformed_score_lines(lines), run_folder(spark, "malformed-score-lines"))
    return top_scores(parse_score_lines(lines))


PARSE_SCORE_LINES_SQL = f"""
SELECT line_id, {q.java_field('value', 0)} AS class,
       {q.strict_int("trim(" + q.java_field('value', 1) + ", chr(9))")} AS score
FROM score_lines
"""

DOUBLE_SCORES_SQL = f"""
SELECT line_id, score, score::BIGINT * 2 AS doubled FROM ({PARSE_SCORE_LINES_SQL}) WHERE score IS NOT NULL
"""

TOTAL_SCORE_SQL = f"SELECT sum(score::BIGINT)::BIGINT AS total FROM ({PARSE_SCORE_LINES_SQL})"

OBSERVED_SCORE_TOTAL_SQL = PARSE_SCORE_LINES_SQL

SCORES_BY_CLASS_SQL = f"""
SELECT class, list(score ORDER BY score) AS scores
FROM ({PARSE_SCORE_LINES_SQL}) WHERE score IS NOT NULL GROUP BY class
"""

SCORE_SUM_BY_CLASS_SQL = f"""
SELECT class, count(*)::BIGINT AS lines, sum(score::BIGINT)::BIGINT AS score_sum
FROM ({PARSE_SCORE_LINES_SQL}) WHERE score IS NOT NULL GROUP BY class
"""

CACHED_SCORE_SUMMARIES_SQL = f"""
SELECT count(score)::BIGINT AS valid_lines, sum(score::BIGINT)::BIGINT AS total FROM ({PARSE_SCORE_LINES_SQL})
"""

TOP_SCORES_SQL = f"""
SELECT class, [s[1], s[2], s[3]] AS scores
FROM (SELECT class, list(score ORDER BY score DESC) AS s
      FROM ({PARSE_SCORE_LINES_SQL}) WHERE score IS NOT NULL GROUP BY class)
"""
