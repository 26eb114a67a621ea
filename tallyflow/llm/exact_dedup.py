"""Exact deduplication that moves only rows whose text may occur twice.

The first pass hashes every text and builds a Bloom filter of the hashes seen more than once. The
second pass probes it: rows outside the filter are unique and stay where they are; the others are
grouped by their SHA-256 digest.

Texts are equal when they are identical without ASCII white space. Of equal texts the one with the
most characters stays, then the one with the smallest id (a null id comes last); of rows that are
equal in both, any one. A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.bloom import repeated_key_filter, with_membership, words_for
from tallyflow.llm.storage import stored
from tallyflow.session import read_table


def _digest(text: Column) -> Column:
    squeezed = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")
    return F.sha2(squeezed.cast("binary"), 256)


def _length(text: Column) -> Column:
    return F.coalesce(F.length(text), F.lit(0))


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the id of the row that stays of its group, the size of
    the group, whether it stays itself, and the digest of its text without white space."""
    digests = stored(docs.select(
        F.col(id_column).alias("id"), F.unhex(_digest(F.col(text_column))).alias("digest"),
        _length(F.col(text_column)).alias("length"), F.monotonically_increasing_id().alias("row"),
    ).withColumn("hash", F.xxhash64("digest")), "digests")
    words = words_for(digests.count())
    marked = with_membership(digests, "hash", repeated_key_filter(digests, "hash", words), words, "repeated")
    order = F.struct(-F.col("length"), F.col("id").isNull(), F.col("id"), F.col("row"))
    groups = marked.where("repeated").groupBy("digest").agg(
        F.min(order).alias("first"), F.count(F.lit(1)).alias("size"))
    groups = groups.select("digest", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"), "size")
    columns = ("id", "keep_id", "size", "kept", "digest")
    alone = marked.where("not repeated").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("size"), F.lit(True).alias("kept"), "digest")
    grouped = marked.where("repeated").join(groups, "digest").withColumn("kept", F.expr("row = keep_row"))
    return alone.unionByName(grouped.select(*columns)).select(
        F.col("id").alias(id_column), "keep_id", F.col("size").alias("group_size"), "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicate_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns. Texts that occur once are not moved."""
    rows = docs.select(F.struct("*").alias("row"), _digest(F.col(text_column)).alias("digest"),
                       F.struct(_length(F.col(text_column)), F.col(id_column).isNotNull(),
                                -F.col(id_column)).alias("order"))
    rows = rows.withColumn("hash", F.xxhash64("digest"))
    hashes = stored(rows.select("hash"), "hashes")
    words = words_for(hashes.count())
    marked = with_membership(rows, "hash", repeated_key_filter(hashes, "hash", words), words, "repeated")
    kept = marked.where("repeated").groupBy("digest").agg(F.max_by("row", "order").alias("row"))
    return marked.where("not repeated").select("row.*").unionByName(kept.select("row.*"))


def documents_by_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies of another one, and which one of them to keep."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))


#: The same result in plain SQL, without the filter.
DOCUMENTS_BY_DIGEST_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER same AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""
