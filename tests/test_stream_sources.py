"""Streams read every file of a table, however it is stored and however old its files are."""

import os
import time

from tallyflow.functions.json import json_columns
from tallyflow.streaming.sources import table_stream, text_file_stream


def _drain(stream, folder, name):
    query = (stream.writeStream.format("parquet").option("checkpointLocation", f"{folder}/{name}-state")
             .trigger(availableNow=True).start(f"{folder}/{name}"))
    query.awaitTermination()
    return stream.sparkSession.read.parquet(f"{folder}/{name}")


def test_table_of_several_part_files(spark, tmp_path):
    spark.range(100).repartition(4).write.parquet(f"{tmp_path}/tables/numbers.parquet")
    spark.range(5).write.parquet(f"{tmp_path}/tables/other.parquet")
    rows = _drain(table_stream(spark, f"{tmp_path}/tables", "numbers"), tmp_path, "out")
    assert sorted(row.id for row in rows.collect()) == list(range(100))


def test_file_much_older_than_the_newest_is_read_after_a_restart(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "new.txt").write_text("new\n")
    _drain(text_file_stream(spark, str(landing)), tmp_path, "out")
    (landing / "old.txt").write_text("old\n")
    then = time.time() - 10 * 86400
    os.utime(landing / "old.txt", (then, then))
    rows = _drain(text_file_stream(spark, str(landing)), tmp_path, "out")
    assert sorted(row.value for row in rows.collect()) == ["new", "old"]


def test_only_complete_json_objects_are_records(spark):
    texts = ['{"a": 1}', ' {"a": 1} ', '{"a": 1} junk', '{"a": 1}}', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}',
             '{"a": 1}]', '[{"a": 1}]', "", None, '{"a": 1']
    rows = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "k int, text string")
    found = {row.k: row.a for row in rows.select("k", *json_columns("text", "a int")).collect()}
    assert [found[k] for k in range(len(texts))] == [1, 1] + [None] * 9
