"""Streams that run until stopped, with input that arrives meanwhile. All rows are made up for the tests."""

import datetime as dt
import time
from collections import Counter

from pyspark.sql import functions as F

from tallyflow.session import read_table
from tallyflow.sources.versions import current, publish
from tallyflow.streaming import jobs as streams
from tallyflow.streaming.monitor import (
    TEXT_LOG_COUNTS_SQL,
    invalid_text,
    log_counts,
    monitor_logs,
    stream_log_monitor_from_tables,
    too_few_fields,
    watched,
)
from tallyflow.streaming.panes import read_windows
from tallyflow.streaming.renewed_blocklist import LIST_SCHEMA, block_always, filter_with_renewed_list, passed_clicks

from tests.compare import duckdb_rows, spark_rows

MONDAY = dt.datetime(2026, 3, 2)


def until(condition, seconds=90):
    end = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < end, "the stream did not get there in time"
        time.sleep(0.5)


def test_monitor_counts_what_arrives_while_it_runs(spark, tmp_path):
    lines, bodies = str(tmp_path / "lines"), str(tmp_path / "bodies")

    def add(rows, path, kind):
        spark.createDataFrame(rows, f"received_at timestamp, {kind}").coalesce(1).write.mode("append").parquet(path)

    minute = dt.timedelta(minutes=1)
    add([(MONDAY, "u p c"), (MONDAY, "u p")], lines, "line string")
    add([(MONDAY, b"fine"), (MONDAY, b""), (MONDAY + minute, b"\xff")], bodies, "body binary")
    logs = [watched(spark.readStream.schema("received_at timestamp, line string").parquet(lines), "clicks", too_few_fields(3)),
            watched(spark.readStream.schema("received_at timestamp, body binary").parquet(bodies), "bodies", invalid_text()),
            watched(spark.readStream.format("rate").option("rowsPerSecond", 5).load(), "rate", F.lit(False), "timestamp")]
    output = str(tmp_path / "out")
    query = monitor_logs(logs, output, str(tmp_path / "checkpoint"), {"processingTime": "1 second"})

    def counts():
        return {(row["log"], row["minute_start"]): (row["lines"], row["bad_lines"])
                for row in log_counts(spark, output).where("log <> 'rate'").collect()}
    try:
        until(lambda: counts() == {("clicks", MONDAY): (2, 1), ("bodies", MONDAY): (2, 0), ("bodies", MONDAY + minute): (1, 1)})
        add([(MONDAY + 60 * minute, "a b c d")], lines, "line string")
        until(lambda: counts().get(("clicks", MONDAY + 60 * minute)) == (1, 0))
        add([(MONDAY, " ")], lines, "line string")  # an hour late
        until(lambda: counts()[("clicks", MONDAY)] == (3, 2))
        assert query.isActive
        assert log_counts(spark, output).where("log = 'rate'").count() > 0
    finally:
        query.stop()


def test_monitor_of_the_tables(spark, tables_dir):
    columns, rows = spark_rows(stream_log_monitor_from_tables(spark, tables_dir))
    expected_columns, expected = duckdb_rows(TEXT_LOG_COUNTS_SQL, tables_dir)
    assert columns == expected_columns
    assert Counter(row for row in rows if row[0] != "event_bodies") == Counter(expected)
    bodies = Counter()
    for row in read_table(spark, tables_dir, "event_bodies").select("received_at", "body").collect():
        minute = row["received_at"].replace(second=0, microsecond=0)
        bodies[minute, "lines"] += 1
        try:
            bytes(row["body"]).decode("utf-8")
        except UnicodeDecodeError:
            bodies[minute, "bad"] += 1
    found = {(row[1], name): count for row in rows if row[0] == "event_bodies" for name, count in (("lines", row[2]), ("bad", row[3]))}
    assert {key: count for key, count in found.items() if count} == dict(bodies)


def test_word_counts_and_hot_terms_run_until_stopped(spark, tmp_path):
    """Any source will do: both jobs read the same folder, one as text lines, one as searches."""
    source = str(tmp_path / "searches")
    schema = "search_id long, received_at timestamp, line string"

    def add(*lines):
        spark.createDataFrame([(n, MONDAY, line) for n, line in enumerate(lines)], schema).coalesce(1).write.mode(
            "append").parquet(source)

    add("s1 rain", "s2 rain", "s3 snow")
    every = {"processingTime": "1 second"}
    searches = spark.readStream.schema(schema).parquet(source)
    lines = searches.select(F.col("line").alias("value"), F.col("received_at").alias("ts"))
    terms, words = str(tmp_path / "terms"), str(tmp_path / "words")
    queries = [streams.hot_terms(searches, terms, str(tmp_path / "c1"), every, wait=False),
               streams.interval_word_count(lines, words, str(tmp_path / "c2"), trigger=every, wait=False)]

    def first_terms():
        rows = streams.hot_terms_so_far(spark, terms).where(F.col("window_start") == MONDAY).orderBy("rank").collect()
        return [(row["term"], row["search_count"]) for row in rows]

    def rain():
        counted = read_windows(spark, words, "batch_start timestamp, word string, count bigint")
        return [row["count"] for row in counted.where("word = 'rain'").collect()]
    try:
        until(lambda: first_terms() == [("rain", 2), ("snow", 1)] and rain() == [2])
        add("s4 snow", "s5 snow", "s5 rain extra")
        until(lambda: first_terms() == [("rain", 3), ("snow", 3)] and rain() == [3])
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()


def test_a_running_filter_takes_up_renewed_lists(spark, tmp_path):
    """A bot is blocked from the day after its busy one, and a user whom another job blocks from the next batch on."""
    source, folder, output = (str(tmp_path / name) for name in ("clicks", "list", "out"))
    schema = "ad_click_id long, received_at timestamp, line string"

    def add(day, users, first):
        rows = [(first + n, MONDAY + dt.timedelta(days=day, minutes=n), f"x {user}") for n, user in enumerate(users)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)

    def passed():
        return sorted(row["ad_click_id"] for row in passed_clicks(spark, output).collect())

    crowd = [f"user{n}" for n in range(150)]
    block_always(spark.createDataFrame([("villain", True), ("user3", False)], "user string, blocked boolean"), folder)
    add(0, ["villain", "bot", "bot", *crowd], 0)
    query = filter_with_renewed_list(spark.readStream.schema(schema).parquet(source), folder, output,
                                     str(tmp_path / "checkpoint"), trigger={"processingTime": "1 second"}, wait=False)
    try:
        until(lambda: passed() == list(range(1, 153)))
        add(1, ["bot", "user1", "villain", "user2"], 1000)
        until(lambda: passed()[152:] == [1001, 1003])
        entries = current(spark, folder)
        publish(entries.unionByName(spark.createDataFrame([("user2", MONDAY.date())], LIST_SCHEMA)), folder)
        add(1, ["user2", "user5"], 2000)
        until(lambda: passed()[154:] == [2001])
        assert query.isActive
    finally:
        query.stop()
