"""Stream sources: tables landing as Parquet files, text files landing in a folder, binary events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions import decode_body
from tallyflow.session import table_path
from tallyflow.sources.files import relative_file_name

#: Spark skips files that are much older than the newest one it has seen, by default 7 days. Copies and
#: backfills keep old times, so no file is ever too old here.
_ANY_AGE = {"maxFileAge": "36500d"}


def table_stream(spark: SparkSession, folder: str, name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table as they land in ``folder``.

    With ``name``, only the table ``<name>.parquet`` of the folder is read, be it one file or a folder
    of part files; without it, every Parquet file is. The schema is taken from the files present.
    """
    present = path = folder
    if name is not None:
        present = table_path(folder, name)
        # A stream takes a single file by a pattern only, so the first letter becomes one.
        path = table_path(folder, f"[{name[0]}]{name[1:]}")
    stream_reader = spark.readStream.schema(spark.read.parquet(present).schema).options(**_ANY_AGE)
    if max_files_per_trigger:
        stream_reader = stream_reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream_reader.parquet(path)


def text_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """``(file_name, value)``: the lines of text files as they land under ``folder``.

    Files already present are read too, oldest first; with ``max_files_per_trigger=1`` every file
    is its own micro-batch. Only ``\\n`` ends a line; ``file_name`` is relative to ``folder``.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n").options(**_ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(relative_file_name(folder).alias("file_name"), "value")


def line_stream(source: DataFrame, value: str = "value", arrival: str = "received_at") -> DataFrame:
    """Normalise any stream of text lines to ``(value, ts)``: the line and its arrival time."""
    return source.select(F.col(value).alias("value"), F.col(arrival).alias("ts"))


def decoded_bodies(events: DataFrame) -> DataFrame:
    """``(event_id, received_at, line)``: binary event bodies decoded as UTF-8 text; headers dropped."""
    return events.select("event_id", "received_at", decode_body("body").alias("line"))


def stream_lines(spark: SparkSession, source_format: str, options: dict | None = None, value: str = "value",
                 arrival: str | None = None) -> DataFrame:
    """``(value, ts)`` from any streaming source of text lines (``socket``, ``text``, ``kafka``, ...).

    ``arrival`` names the source's arrival-time column; without one, rows are stamped with the time
    they are processed.
    """
    source = spark.readStream.format(source_format).options(**_ANY_AGE | (options or {})).load()
    ts = F.col(arrival) if arrival else F.current_timestamp()
    return source.select(F.col(value).cast("string").alias("value"), ts.alias("ts"))


stream_text_files = text_file_stream
stream_event_bodies = decoded_bodies
