"""Bloom filters as small tables: 64-bit words that are broadcast and probed with a join.

A key sets three bits of one word. The number of words is bounded, and so is what is broadcast; with
more keys than fit, more rows pass the filter, and nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 32 MB of bits. A filter never has more words.
MAX_WORDS = 1 << 22
_KEYS_PER_WORD = 4


def words_for(keys: int) -> int:
    """Words of a filter for so many keys: a power of two, up to the bound."""
    return min(MAX_WORDS, 1 << max(10, (keys // _KEYS_PER_WORD).bit_length()))


def _word(key: Column, words: int) -> Column:
    return F.pmod(key, F.lit(words)).cast("int")


def _places(key: Column) -> list[Column]:
    return [F.shiftrightunsigned(key, by).bitwiseAND(F.lit(63)).cast("int") for by in (46, 52, 58)]


def _one_bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def key_filter(keys: DataFrame, column: str, words: int) -> DataFrame:
    """The filter of all values of the 64-bit hash ``column``."""
    key = F.col(column)
    bits = [_one_bit(place) for place in _places(key)]
    return (keys.select(_word(key, words).alias("word"),
                        bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).alias("bits"))
            .groupBy("word").agg(F.bit_or("bits").alias("bits")))


def repeated_key_filter(keys: DataFrame, column: str, words: int) -> DataFrame:
    """The filter of the values that ``column`` holds more than once: bits set by two rows."""
    key = F.col(column)
    return (keys.select(_word(key, words).alias("word"),
                        F.explode(F.array_distinct(F.array(*_places(key)))).alias("place"))
            .groupBy("word", "place").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
            .groupBy("word").agg(F.bit_or(_one_bit(F.col("place"))).alias("bits")))


def with_membership(rows: DataFrame, column: str, key_bits: DataFrame, words: int, name: str) -> DataFrame:
    """Add the boolean ``name``: false where the value of ``column`` is surely not in the filter.
    The rows stay where they are; only the filter moves."""
    table = F.broadcast(key_bits.select(F.col("word").alias("_filter_word"), F.col("bits").alias("_filter_bits")))
    key = F.col(column)
    joined = rows.join(table, _word(key, words) == F.col("_filter_word"), "left")
    held = F.lit(True)
    for place in _places(key):
        held = held & (F.col("_filter_bits").bitwiseAND(_one_bit(place)) != 0)
    return joined.withColumn(name, F.coalesce(held, F.lit(False))).drop("_filter_word", "_filter_bits")


def matching(rows: DataFrame, keys: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match a row of ``keys`` in the columns ``on`` and those that
    surely don't, so that a join need only move the former. ``keys`` is a stored table."""
    words = words_for(keys.count())
    key_bits = key_filter(keys.select(F.xxhash64(*on).alias("key")), "key", words)
    marked = with_membership(rows.withColumn("_key", F.xxhash64(*on)), "_key", key_bits, words, "_may_match").drop("_key")
    return marked.where("_may_match").drop("_may_match"), marked.where("not _may_match").drop("_may_match")
