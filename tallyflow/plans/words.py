"""Word jobs over lines of text: counts, frequency order, top words and token positions.

Words are the pieces between single spaces (Java ``split(" ")`` rules, see
``tallyflow.functions.split_tokens``); every piece counts, the empty one included, and words are
compared as exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions import split_tokens
from tallyflow.operators import count_by_key, number_rows, top_k
from tallyflow.plans import sql_fragments as q
from tallyflow.session import read_table
from tallyflow.sources.files import read_text_files


def words(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per word occurrence."""
    return lines.select(F.explode(split_tokens(column)).alias("word"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(word, count)``: occurrences of every distinct word, combined per partition before the shuffle."""
    return count_by_key(words(lines, column), "word", "count")


def word_count_per_file(lines: DataFrame, file_column: str = "file_name", column: str = "value") -> DataFrame:
    """``(file_name, word, count)``: occurrences of every word within each file only."""
    pieces = lines.select(file_column, F.explode(split_tokens(column)).alias("word"))
    return count_by_key(pieces, [file_column, "word"], "count")


def word_count_of_files(spark: SparkSession, folder: str) -> DataFrame:
    """Word count of every line of the text files under ``folder``."""
    return word_count(read_text_files(spark, folder))


def words_by_frequency(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(position, word, count)`` for all words, most frequent first, ties by word ascending.

    Positions run 1..n without gaps; rows come back in position order.
    """
    counts = word_count(lines, column)
    numbered = number_rows(counts, [F.col("count").desc(), F.col("word").asc()])
    return numbered.select("position", "word", "count")


def top_words(lines: DataFrame, k: int = 3, column: str = "value", show: bool = False) -> DataFrame:
    """``(position, word, count)`` for the ``k`` most frequent words; ``show`` prints a preview."""
    best = top_k(word_count(lines, column), "count", "word", k).select("position", "word", "count")
    if show:
        best.show(k, truncate=False)
    return best


def tokens_per_line(lines: DataFrame, key: str = "line_id", column: str = "value") -> DataFrame:
    """``(line_id, position, token)``: one row per token with its zero-based position in the line."""
    return lines.select(key, F.posexplode(split_tokens(column)).alias("position", "token"))


def word_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, count)``: occurrences of every distinct word, combined per partition before the
    shuffle. Reads text_lines from ``tables_dir``.
    """
    return word_count(read_table(spark, tables_dir, "text_lines"))


def word_count_per_file_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_name, word, count)``: occurrences of every word within each file only; the batch form
    of the per-file stream counts. Reads text_lines from ``tables_dir``."""
    return word_count_per_file(read_table(spark, tables_dir, "text_lines"))


def words_by_frequency_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(position, word, count)`` for all words, most frequent first, ties by word ascending. Reads
    text_lines from ``tables_dir``.
    """
    return words_by_frequency(read_table(spark, tables_dir, "text_lines"))


def top_words_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(position, word, count)`` for the ``k`` most frequent words; ``show`` prints a preview.
    Reads text_lines from ``tables_dir``.
    """
    return top_words(read_table(spark, tables_dir, "text_lines"), show=True)


def tokens_per_line_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, position, token)``: one row per token with its zero-based position in the line.
    Reads text_lines from ``tables_dir``.
    """
    return tokens_per_line(read_table(spark, tables_dir, "text_lines"))


WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({q.java_split('value')}) AS word FROM text_lines)
GROUP BY word
"""

WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_name, word, count(*)::BIGINT AS count
FROM (SELECT file_name, unnest({q.java_split('value')}) AS word FROM text_lines)
GROUP BY 1, 2
"""

WORDS_BY_FREQUENCY_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::BIGINT AS position, word, count
FROM ({WORD_COUNT_SQL})
ORDER BY position
"""

TOP_WORDS_SQL = f"""
SELECT * FROM ({WORDS_BY_FREQUENCY_SQL}) WHERE position <= 3
"""

TOKENS_PER_LINE_SQL = f"""
SELECT line_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS position, unnest(toks) AS token
FROM (SELECT line_id, {q.java_split('value')} AS toks FROM text_lines)
"""
