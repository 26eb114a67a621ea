"""Related search terms: those that the same sessions searched for.

The likeness of two terms is the number of sessions with both, divided by the number with at least one.
Most sessions are short, and their pairs of terms are simply counted. A session with very many terms, such
as that of a crawler, would give a square of them. For terms that only busy sessions connect, the pairs
are not needed: they all have these sessions in common, so the best partners are those with the fewest
sessions of their own. They are found once for each combination of busy sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions import field_at, split_tokens
from tallyflow.plans import sql_fragments as q
from tallyflow.session import read_table

#: A session with more terms is busy: its pairs are not listed.
BUSY_SESSION_TERMS = 500


def session_terms(searches: DataFrame, line: str = "line") -> DataFrame:
    """``(session, term)``: which terms each session searched for, once each."""
    tokens = split_tokens(line)
    return searches.select(field_at(tokens, 0).alias("session"), field_at(tokens, 1).alias("term")).where(
        "session <> '' and term <> ''").distinct()


def _listed_pairs(terms: DataFrame, busy_sets: DataFrame) -> DataFrame:
    """``(term, related_term, sessions_both)`` for terms that some session of ``terms`` has both of."""
    others = terms.withColumnRenamed("term", "related_term")
    pairs = terms.join(others, "session").where("term < related_term").groupBy("term", "related_term").agg(
        F.count(F.lit(1)).alias("listed"))
    for name in ("term", "related_term"):
        pairs = pairs.join(busy_sets.select(F.col("term").alias(name), F.col("busy").alias(f"busy_{name}")), name, "left")
    in_busy = F.coalesce(F.size(F.array_intersect("busy_term", "busy_related_term")), F.lit(0))
    in_busy = F.when(F.col("busy_term").isNull() | F.col("busy_related_term").isNull(), 0).otherwise(in_busy)
    both_ways = F.explode(F.array(F.struct("term", "related_term"), F.struct(
        F.col("related_term").alias("term"), F.col("term").alias("related_term")))).alias("pair")
    return pairs.select(both_ways, (F.col("listed") + in_busy).alias("sessions_both")).select("pair.*", "sessions_both")


def _busy_pairs(busy_sets: DataFrame, sizes: DataFrame, k: int) -> DataFrame:
    """Each term with the best ``k`` partners, and one to spare for itself, from every combination of busy
    sessions that has one in common with its own."""
    best = Window.partitionBy("busy").orderBy("sessions", "term")
    partners = busy_sets.join(sizes, "term").withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    partners = partners.groupBy("busy").agg(F.collect_list("term").alias("partners"))
    sets = partners.withColumn("session", F.explode("busy"))
    meeting = sets.select("busy", "session").join(
        sets.select(F.col("busy").alias("other"), "partners", "session"), "session").groupBy("busy", "other").agg(
        F.count(F.lit(1)).alias("sessions_both"), F.any_value("partners").alias("partners"))
    return busy_sets.join(meeting, "busy").select("term", F.explode("partners").alias("related_term"), "sessions_both").where(
        "term <> related_term")


def related_terms(terms: DataFrame, k: int = 3, busy_terms: int = BUSY_SESSION_TERMS) -> DataFrame:
    """``(term, rank, related_term, sessions_both, likeness)``: the ``k`` terms most like each term.

    ``terms`` are distinct ``(session, term)`` rows. Equal likeness is ordered by ``sessions_both``, most
    first, then by the related term. Terms that were never searched together with another have no rows.
    """
    sizes = terms.groupBy("term").agg(F.count(F.lit(1)).alias("sessions"))
    busy = terms.groupBy("session").agg(F.count(F.lit(1)).alias("terms")).where(F.col("terms") > busy_terms).select("session")
    busy_sets = terms.join(busy, "session", "left_semi").groupBy("term").agg(
        F.sort_array(F.collect_list("session")).alias("busy"))
    listed = _listed_pairs(terms.join(busy, "session", "left_anti"), busy_sets)
    # Pairs in both lists have their full count in the first one.
    pairs = listed.unionByName(_busy_pairs(busy_sets, sizes, k)).groupBy("term", "related_term").agg(
        F.max("sessions_both").alias("sessions_both"))
    either = F.col("sessions") + F.col("related_sessions") - F.col("sessions_both")
    alike = (pairs.join(sizes, "term")
             .join(sizes.withColumnsRenamed({"term": "related_term", "sessions": "related_sessions"}), "related_term")
             .withColumn("likeness", F.col("sessions_both") / either))
    order = Window.partitionBy("term").orderBy(F.col("likeness").desc(), F.col("sessions_both").desc(), "related_term")
    return alike.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "term", "rank", "related_term", "sessions_both", "likeness")


def related_terms_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, rank, related_term, sessions_both, likeness)``: for every search term, the three others most
    alike in the sessions that searched them. Reads search_log from ``tables_dir``."""
    return related_terms(session_terms(read_table(spark, tables_dir, "search_log")))


RELATED_TERMS_SQL = f"""
WITH terms AS (
  SELECT DISTINCT {q.java_field('line', 0)} AS session, {q.java_field('line', 1)} AS term FROM search_log
  WHERE {q.java_field('line', 0)} <> '' AND {q.java_field('line', 1)} <> ''),
sizes AS (SELECT term, count(*) AS sessions FROM terms GROUP BY term),
pairs AS (
  SELECT a.term, b.term AS related_term, count(*)::BIGINT AS sessions_both
  FROM terms a JOIN terms b ON a.session = b.session AND a.term <> b.term GROUP BY 1, 2),
alike AS (
  SELECT pairs.*, sessions_both / (x.sessions + y.sessions - sessions_both) AS likeness
  FROM pairs JOIN sizes x ON x.term = pairs.term JOIN sizes y ON y.term = related_term)
SELECT term, rank::INTEGER AS rank, related_term, sessions_both, likeness FROM (
  SELECT *, row_number() OVER (PARTITION BY term ORDER BY likeness DESC, sessions_both DESC, related_term) AS rank
  FROM alike)
WHERE rank <= 3
"""
