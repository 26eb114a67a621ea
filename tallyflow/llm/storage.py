"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tallyflow.session import setting, shared_dir

#: Rows that a Python worker should get at once where they hold whole texts: Spark and the worker each keep
#: a batch in memory, outside of Spark's heap.
TEXT_ROWS = 1000


def stored(df: DataFrame, name: str, python_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return the written table.

    Later steps start from the files: nothing is computed twice, and a lost executor costs only the
    tasks it was running. The files stay, like other checkpoints, since lazy results read them.
    ``python_rows`` bounds the batches that Python workers get meanwhile, by default as the session does.
    """
    spark = df.sparkSession
    folder = (spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)).rstrip("/")
    path = f"{folder}/tallyflow/{name}-{uuid.uuid4().hex[:12]}"
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", python_rows):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
