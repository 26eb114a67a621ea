"""Run streaming queries and read their results back as batch DataFrames.

Sinks are chosen so that a retried micro-batch never duplicates output:

* ``append_files``     the Parquet file sink, exactly-once through its metadata log;
* ``replace_snapshot`` ``foreachBatch`` overwriting one folder with the batch's full result
  (complete mode), so a retry rewrites the same snapshot;
* ``batch_partitions`` ``foreachBatch`` writing each batch to its own ``batch_id=<n>`` folder with
  overwrite, so a retry replaces only its own batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyflow.session import on_local_disk, setting, shared_dir

BatchFunction = Callable[[DataFrame, int], None]

_FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"


def _file_manager(spark: SparkSession, checkpoint: str) -> str | None:
    """The class that writes the files of ``checkpoint``, or None to leave the choice to Spark and the session.

    On a local disk Spark's own choice starts several processes for each file, and every batch writes a few
    files, however small it is. The class named here renames files itself, which such a disk does in one step.
    """
    if spark.conf.get(_FILE_MANAGER, None) or not on_local_disk(spark, checkpoint):
        return None
    package = "streaming" if spark.version.startswith("4.0.") else "streaming.checkpointing"
    return f"org.apache.spark.sql.execution.{package}.FileSystemBasedCheckpointFileManager"


def _start(stream: DataFrame, writer, checkpoint: str, trigger: dict | None, query_name: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    # A query copies the session's settings when it starts, so a change is needed only that long.
    with setting(stream.sparkSession, _FILE_MANAGER, _file_manager(stream.sparkSession, checkpoint)):
        return writer.start()


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error
    return query


def append_files(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                 query_name: str | None = None, wait: bool = True) -> StreamingQuery:
    """Append every row of a stateless (or watermarked append-mode) stream to Parquet at ``path``."""
    writer = stream.writeStream.format("parquet").option("path", path).outputMode("append")
    return _finish(_start(stream, writer, checkpoint, trigger, query_name), wait)


def foreach_batch(stream: DataFrame, fn: BatchFunction, checkpoint: str, output_mode: str = "append",
                  trigger: dict | None = None, query_name: str | None = None,
                  wait: bool = True, partitions: int | None = None) -> StreamingQuery:
    """Hand every micro-batch to ``fn(batch_df, batch_id)``.

    ``partitions`` is the number of tasks of each shuffle and of parts of the state, by default that of the
    session. Every batch pays for each of them, however few rows it has. A query that restarts on its
    checkpoint keeps the number that its state has.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(fn)
    with setting(stream.sparkSession, "spark.sql.shuffle.partitions", partitions):
        query = _start(stream, writer, checkpoint, trigger, query_name)
    return _finish(query, wait)


def replace_snapshot(path: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> BatchFunction:
    """Batch function that overwrites ``path`` with the (transformed) batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(path)
    return write


def batch_partitions(path: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> BatchFunction:
    """Batch function that writes the (transformed) batch to ``path/batch_id=<n>``, replacing it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def _missing(error: Exception) -> bool:
    text = str(error)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def read_or_empty(spark, path: str, schema: str) -> DataFrame:
    """Parquet at ``path``, or an empty frame of ``schema`` when no batch has written there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as error:
        if _missing(error):
            return spark.createDataFrame([], schema)
        raise


def read_snapshot(spark, path: str, schema: str) -> DataFrame:
    """The last snapshot written at ``path`` by ``replace_snapshot``."""
    return read_or_empty(spark, path, schema)


def read_batches(spark, path: str, schema: str) -> DataFrame:
    """All ``batch_id=<n>`` folders written at ``path`` (with a ``batch_id`` column)."""
    return read_or_empty(spark, path, schema + ", batch_id bigint")


def stream_checkpointed(spark, query_name: str) -> str:
    """The checkpoint folder of a named, long-running query: one folder per query, stable across
    restarts, so a restarted query resumes its offsets and state instead of starting over."""
    return f"{shared_dir(spark)}/tallyflow/checkpoints/{query_name}"


def console_preview(stream: DataFrame, checkpoint: str, num_rows: int = 20, output_mode: str = "append",
                    trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Print the first ``num_rows`` rows of every micro-batch on the console (a preview for people
    watching a job; results meant for use go to a durable sink)."""
    writer = stream.writeStream.format("console").option("numRows", num_rows).option("truncate", "false") \
        .outputMode(output_mode)
    return _finish(_start(stream, writer, checkpoint, trigger, None), wait)
