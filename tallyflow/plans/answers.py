"""The text lines that answer each search best, ranked by BM25.

Rare words tell lines apart, common ones hardly do, so a search never reads all lines of its most common
word. Its words are ordered by the most that each can add to a score. A line whose strongest word is the
weakest of the search has no other one, and then it must be among the best lines of that word alone. For a
stronger word, only lines are read in which it weighs enough to reach the score that is already certain:
the tenth best of any single word. The result is the same as if every line were scored.

A common word stands in many lines, so rows are dealt out by word and line, in tasks of bounded size. The
words that are searched for at all are few next to the lines and go to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.operators.relational import spread
from tallyflow.session import read_table, run_folder

#: BM25: how soon repeats of a word stop counting, and how much long lines are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Lines of one word are filed by how much it weighs in them, in steps of one part in so many.
_STEPS = 32
#: Scores are rounded to six decimals; bounds leave room for that.
_ROUNDING = 1e-5


def words_of(text: Column) -> Column:
    """Runs of letters, marks and digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def searched_queries(searches: DataFrame) -> DataFrame:
    """``(query)``: the distinct words behind the first space of each search line, in order, once each.
    Searches without words are left out."""
    asked = F.when(F.instr("line", " ") > 0, F.substring("line", F.instr("line", " ") + 1, F.length("line")))
    query = F.array_join(F.array_sort(F.array_distinct(words_of(asked))), " ")
    return searches.select(query.alias("query")).where("query <> ''").distinct()


def _weighted_words(lines: DataFrame, words: DataFrame) -> tuple[DataFrame, int]:
    """``(word, line_id, weight)`` for the given words, without the rarity of the word; and the number of lines."""
    texts = lines.select("line_id", words_of(F.col("value")).alias("words")).withColumn("length", F.size("words"))
    total, mean = texts.agg(F.count(F.lit(1)), F.avg("length")).first()
    found = texts.select("line_id", "length", F.explode("words").alias("word")).join(F.broadcast(words), "word", "left_semi")
    counts = spread(found, round(total * (mean or 0)), "word", "line_id").groupBy("word", "line_id", "length").agg(
        F.count(F.lit(1)).alias("times"))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean or 1.0))
    weight = (SATURATION + 1) * F.col("times") / (F.col("times") + held_back)
    return counts.select("word", "line_id", weight.alias("weight"), F.floor(weight * _STEPS).cast("int").alias("step")), total


def best_answers(queries: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """``(query, rank, line_id, score)``: the ``k`` best of the ``lines`` (line_id, value) for each distinct
    ``query``, whose words are separated by single spaces. Equal scores are ordered by ``line_id``; lines
    without any of the words are no answers."""
    spark = lines.sparkSession
    folder = run_folder(spark, "answers")
    asked = queries.select("query", F.explode(F.split("query", " ")).alias("word"))
    weighted, total = _weighted_words(lines, asked.select("word").distinct())
    weighted.write.parquet(f"{folder}/words")
    weighted = spark.read.parquet(f"{folder}/words")
    rows = weighted.count()

    found_in = weighted.groupBy("word").agg(F.count(F.lit(1)).alias("lines"), F.max("weight").alias("most"))
    rarity = F.log(1 + (total - F.col("lines") + 0.5) / (F.col("lines") + 0.5))
    rarities = found_in.select("word", rarity.alias("rarity"), "most")
    best = Window.partitionBy("word").orderBy(F.col("score").desc(), "line_id")
    alone = weighted.join(F.broadcast(rarities), "word").select(
        "word", "line_id", F.round(F.col("rarity") * F.col("weight"), 6).alias("score"))
    alone = spread(alone, rows, "word", "line_id").withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    alone.write.parquet(f"{folder}/alone")
    alone = spark.read.parquet(f"{folder}/alone")

    certain = alone.where(F.col("place") == k).select("word", F.col("score").alias("certain"))
    weakest_first = Window.partitionBy("query").orderBy(F.col("rarity") * F.col("most"), "word")
    bounds = asked.join(rarities, "word").join(certain, "word", "left").select(
        "*", F.row_number().over(weakest_first).alias("place"),
        F.coalesce(F.sum(F.col("rarity") * F.col("most")).over(weakest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        .alias("weaker"),
        F.coalesce(F.max("certain").over(Window.partitionBy("query")), F.lit(0.0)).alias("reached"))
    bounds.write.parquet(f"{folder}/bounds")
    bounds = spark.read.parquet(f"{folder}/bounds")
    least = F.greatest((F.col("reached") - F.col("weaker") - _ROUNDING) / F.col("rarity"), F.lit(0.0))
    stronger = bounds.where("place > 1").select("query", "word", "most", least.alias("least")).where("least <= most").select(
        "query", "word", "least", F.explode(F.sequence(F.floor(F.col("least") * _STEPS).cast("int"),
                                                       F.floor(F.col("most") * _STEPS).cast("int"))).alias("step"))
    needed = F.broadcast(stronger.groupBy("word").agg(F.min("least").alias("needed")))
    heavy = weighted.join(needed, "word").where("weight >= needed").drop("needed")
    candidates = spread(stronger, rows, "word", "step").join(spread(heavy, rows, "word", "step"), ["word", "step"]).where(
        "weight >= least").select("query", "line_id").unionByName(
        bounds.where("place = 1").select("query", "word").join(alone, "word").select("query", "line_id"))
    candidates.write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    candidates = spread(candidates, candidates.count(), "query", "line_id").distinct()

    pairs = candidates.join(bounds.select("query", "word", "rarity"), "query")
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    scored = pairs.count()
    both = rows + scored
    scores = spread(pairs, both, "word", "line_id").join(spread(weighted, both, "word", "line_id"), ["word", "line_id"])
    scores = spread(scores, scored, "query", "line_id").groupBy("query", "line_id").agg(
        F.round(F.sum(F.col("rarity") * F.col("weight")), 6).alias("score"))
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "line_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query", "rank", "line_id", "score")


def answer_searches_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(query, rank, line_id, score)``: for every query of the search log, the ten text lines that answer it
    best, to fill the search page ahead of time. Reads search_log and text_lines from ``tables_dir``."""
    return best_answers(searched_queries(read_table(spark, tables_dir, "search_log")), read_table(spark, tables_dir, "text_lines"))


ANSWER_SEARCHES_SQL = r"""
WITH texts AS (
  SELECT line_id, regexp_extract_all(lower(value), '[\p{L}\p{M}\p{N}]+') AS words FROM text_lines),
size AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM texts),
counts AS (
  SELECT line_id, word, length, count(*) AS times
  FROM (SELECT line_id, len(words) AS length, unnest(words) AS word FROM texts) GROUP BY ALL),
found_in AS (SELECT word, count(*) AS lines FROM counts GROUP BY word),
queries AS (
  SELECT DISTINCT list_sort(list_distinct(regexp_extract_all(lower(line[instr(line, ' ') + 1:]), '[\p{L}\p{M}\p{N}]+'))) AS words
  FROM search_log WHERE instr(line, ' ') > 0),
asked AS (SELECT array_to_string(words, ' ') AS query, unnest(words) AS word FROM queries),
scores AS (
  SELECT query, line_id, round(sum(ln(1 + (total - lines + 0.5) / (lines + 0.5))
                                   * 2.2 * times / (times + 0.3 + 0.9 * length / mean)), 6) AS score
  FROM asked JOIN counts USING (word) JOIN found_in USING (word), size GROUP BY ALL)
SELECT query, rank::INTEGER AS rank, line_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, line_id) AS rank FROM scores)
WHERE rank <= 10
"""
