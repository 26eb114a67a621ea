"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, as a stored table with the columns of ``documents``:

1. toxicity: texts that the classifier calls toxic go;
2. exact dedup: of equal texts, the longest form stays;
3. near dedup: of each group of near duplicates, the smallest document id stays;
4. decontamination: documents that contain a benchmark question go;
5. packing: what is left is tokenised and placed in sequences of 2048 tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyflow.llm import decontamination, exact_dedup, near_dedup, packing, toxicity
from tallyflow.llm.storage import stored
from tallyflow.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.without_toxic_documents(docs, read_table(spark, tables_dir, "labels"),
                                            read_table(spark, tables_dir, "documents"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_duplicate_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_dedup.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontamination.without_contaminated_documents(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; the result has a row for each packed piece."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
