"""Tables that are replaced in one step, for readers that must never see half of a new one.

A version is written to a folder of its own. It counts from the moment when a one-row file that names
it appears among the releases, and a single file appears whole or not at all. Readers take the latest
release; those that read an older version go on undisturbed. After a crash at any step the table is the
old one or the new one, and publishing again is safe.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyflow.streaming.runner import read_or_empty

_RELEASE = "number bigint, version string"


def latest_release(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Number and folder of the current version, or ``(0, None)`` before the first one."""
    releases = read_or_empty(spark, f"{folder}/releases", _RELEASE)
    newest = releases.orderBy(releases["number"].desc(), releases["version"].desc()).first()
    return (newest["number"], newest["version"]) if newest else (0, None)


def publish(rows: DataFrame, folder: str) -> int:
    """Write ``rows`` as the next version of the table in ``folder`` and switch readers to it. Returns its
    number. ``rows`` may be derived from the current version. One job at a time may publish."""
    spark = rows.sparkSession
    number = latest_release(spark, folder)[0] + 1
    version = f"versions/{number}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{folder}/{version}")
    spark.createDataFrame([(number, version)], _RELEASE).coalesce(1).write.mode("append").parquet(f"{folder}/releases")
    return number


def current(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """The current version of the table in ``folder``; before the first one, an empty table of ``schema``."""
    version = latest_release(spark, folder)[1]
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"No version has been published in {folder}.")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{folder}/{version}")
