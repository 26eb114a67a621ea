"""Jobs over folders of files, catalog tables, databases and streams, on inputs the tests write."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyflow.plans import students, words
from tallyflow.streaming import jobs as streams
from tallyflow.streaming.panes import read_windows, window_batch_writer


def _write(path, text, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    os.utime(path, (mtime, mtime))


def test_file_batches_are_counted_separately(spark, tmp_path):
    root = str(tmp_path / "in")
    _write(f"{root}/f0.txt", "a b a\n", 1_700_000_000)
    _write(f"{root}/f1.txt", "b c\n", 1_700_000_010)
    out = streams.file_word_counts(spark, root, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert sorted(tuple(r) for r in out.collect()) == [
        ("f0.txt", "a", 2), ("f0.txt", "b", 1), ("f1.txt", "b", 1), ("f1.txt", "c", 1)]


def test_running_counts_resume_after_restart(spark, tmp_path):
    root, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _write(f"{root}/f0.txt", "a b a\n", 1_700_000_000)
    first = streams.running_word_count(spark, root, out, ck)
    assert {r.word: r["count"] for r in first.collect()} == {"a": 2, "b": 1}
    _write(f"{root}/f1.txt", "b c\n", 1_700_000_010)
    second = streams.running_word_count(spark, root, out, ck)
    assert {r.word: r["count"] for r in second.collect()} == {"a": 2, "b": 2, "c": 1}
    _write(f"{root}/f2.txt", "a\n", 1_700_000_020)
    third = streams.running_word_count(spark, root, out, ck)
    assert {r.word: r["count"] for r in third.collect()} == {"a": 3, "b": 2, "c": 1}


def test_text_file_stream_reads_present_and_new_files_once(spark, tmp_path):
    root, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _write(f"{root}/a/f0.txt", "one\n\n", 1_700_000_000)
    streams.text_file_lines(spark, root, out, ck)
    _write(f"{root}/a/f1.txt", "two  words\n", 1_700_000_010)
    got = streams.text_file_lines(spark, root, out, ck)
    assert Counter(tuple(r) for r in got.collect()) == Counter(
        [("a/f0.txt", "one"), ("a/f0.txt", ""), ("a/f1.txt", "two  words")])


def test_catalog_tables_join_hive_text(spark, tmp_path):
    infos = tmp_path / "student_infos.txt"
    scores = tmp_path / "student_scores.txt"
    infos.write_bytes("Ann\x0118\nBob\x01\\N\nCid\x0119\r\nDee 20\n\x0121\n".encode())
    scores.write_bytes("Ann\x0180\nAnn\x0190\nBob\x0199\nCid\x0179\n\x0185\n\n".encode())
    got = students.qualify_and_enrich_tables(spark, str(infos), str(scores), "test_students",
                                             database_location=str(tmp_path / "db"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(
        [("Ann", 18, 80), ("Ann", 18, 90), ("Bob", None, 99), ("", 21, 85)], key=str)
    assert got.columns == ["name", "age", "score"]


def test_sliding_window_edges(spark):
    base = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [(base + dt.timedelta(seconds=s), "k") for s in (0, 59, 60)]
    df = spark.createDataFrame(rows, "received_at timestamp, key string")
    counts = streams.sliding_counts(df, "received_at", ["key"], "n")
    by_start = {(r.window_start - base).total_seconds(): r.n for r in counts.collect()}
    assert by_start[0] == 2 and by_start[10] == 2 and by_start[60] == 1
    assert len(by_start) == 12 and sum(by_start.values()) == 18


def test_hot_products_stream_resumes_on_its_checkpoint(spark, tmp_path):
    base = dt.datetime(2026, 3, 2, 10, 0, 5)
    # Click lines made up for the test; "usb_hub" and "home_office" keep their underscores.
    part0 = [(1, base, "u1 usb_hub home_office"), (2, base, "u2 usb_hub home_office"),
             (3, base, "u3 lamp home_office")]
    part1 = [(4, base, "u4 lamp home_office"), (5, base, "u5 lamp home_office"), (6, base, "u6 short")]
    schema = "click_id long, received_at timestamp, line string"
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    spark.createDataFrame(part0, schema).coalesce(1).write.mode("append").parquet(src)
    first = streams.hot_products_of_files(spark, src, out, ck)
    assert {(r.product, r["rank"], r.click_count) for r in first.collect()} == {("usb_hub", 1, 2), ("lamp", 2, 1)}
    spark.createDataFrame(part1, schema).coalesce(1).write.mode("append").parquet(src)
    second = streams.hot_products_of_files(spark, src, out, ck)
    top = {(r.category, r.product, r["rank"], r.click_count) for r in second.collect()}
    assert top == {("home_office", "lamp", 1, 3), ("home_office", "usb_hub", 2, 2)}
    assert second.select(F.countDistinct("window_start")).first()[0] == 6


def _click_files(spark, folder, batches):
    """Write one Parquet file per batch, with increasing modification times (arrival order)."""
    schema = "click_id long, received_at timestamp, line string"
    for i, rows in enumerate(batches):
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        for name in set(os.listdir(folder)) - before:
            if name.endswith(".parquet"):
                os.utime(os.path.join(folder, name), (1_700_000_000 + 10 * i,) * 2)


def test_watermarked_hot_products_drop_late_clicks(spark, tmp_path):
    base = dt.datetime(2026, 3, 2, 10, 0, 0)
    # Click lines made up for the test.
    early = [(1, base + dt.timedelta(seconds=5), "u1 lamp home"), (2, base + dt.timedelta(seconds=6), "u2 lamp home")]
    later = [(3, base + dt.timedelta(hours=2), "u3 desk home")]
    filler = [(6, base + dt.timedelta(hours=2, seconds=30), "u6 desk home")]
    late = [(4, base + dt.timedelta(seconds=7), "u4 desk home"), (5, base + dt.timedelta(hours=3), "u5 desk home")]
    src = str(tmp_path / "in")
    # Windows close in the batch after the watermark passes them; the late click arrives after that.
    _click_files(spark, src, [early, later, filler, late])
    out = streams.hot_products_watermarked(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"),
                                           watermark="10 minutes")
    first_windows = out.where(F.col("window_start") < base + dt.timedelta(minutes=5)).collect()
    assert len(first_windows) == 6
    assert all(r.product == "lamp" and r.click_count == 2 for r in first_windows)


def test_approx_hot_products_within_bound(spark, tmp_path):
    import random

    rnd = random.Random(11)
    base = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows, exact = [], Counter()
    for i in range(3000):
        t = base + dt.timedelta(seconds=rnd.randint(0, 25))
        product = f"p{min(int(rnd.paretovariate(1.2)), 40)}"
        rows.append((i, t, f"u{i % 50} {product} cat"))
    # A single late-night click moves the watermark past every window above.
    rows_last = [(99999, base + dt.timedelta(hours=1), "u0 p1 cat")]
    src = str(tmp_path / "in")
    _click_files(spark, src, [rows[:1500], rows[1500:], rows_last])
    counters = 5
    out = streams.approx_hot_products(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"),
                                      counters=counters, shards=4, watermark="1 minute")
    got = out.where(F.col("window_start") == base).collect()
    for _, t, line in rows:
        if base <= t < base + dt.timedelta(seconds=60):
            exact[line.split(" ")[1]] += 1
    n = sum(exact.values())
    assert len(got) == 3
    for r in got:
        assert 0 <= exact[r.product] - r.click_estimate <= n / (counters + 1)
    assert {r.product for r in got if r["rank"] == 1} == {exact.most_common(1)[0][0]}


def test_approx_hot_products_keep_each_stretch_of_time_apart(spark, tmp_path):
    base = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [(i, base + dt.timedelta(seconds=7 * i), f"u0 p{i % 4} cat") for i in range(1000)]
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    _click_files(spark, src, [rows, [(9999, base + dt.timedelta(days=1), "u0 p1 cat")]])
    query = streams.approx_hot_products(spark, src, out, str(tmp_path / "ck"), k=4, shards=1, wait=False)
    query.awaitTermination()
    # Two hours of clicks in one batch: no group holds more than its ten minutes of windows.
    assert query.recentProgress[0].stateOperators[0].numRowsTotal >= 12
    exact = Counter()
    for _, t, line in rows:
        last = t.replace(second=t.second // 10 * 10)
        exact.update((last - dt.timedelta(seconds=10 * k), line.split(" ")[1]) for k in range(6))
    got = {(r.window_start, r.product): r.click_estimate for r in spark.read.parquet(out).collect()}
    assert got == exact


def test_running_counts_can_emit_changed_words_only(spark, tmp_path):
    root, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _write(f"{root}/f0.txt", "a b a\n", 1_700_000_000)
    _write(f"{root}/f1.txt", "b c\n", 1_700_000_010)
    got = streams.running_word_count(spark, root, out, ck, emit="changed")
    assert {r.word: r["count"] for r in got.collect()} == {"a": 2, "b": 2, "c": 1}
    assert spark.read.parquet(out + "/changes").where("batch_id = 1").count() == 2


def test_console_preview_runs_to_completion(spark, tmp_path, capsys):
    from tallyflow.streaming.runner import console_preview
    from tallyflow.streaming.sources import text_file_stream

    root = str(tmp_path / "in")
    _write(f"{root}/f0.txt", "a b\n", 1_700_000_000)
    query = console_preview(text_file_stream(spark, root), str(tmp_path / "ck"), num_rows=5)
    assert query.lastProgress["numInputRows"] == 1


def test_file_word_counts_do_not_depend_on_batching(spark, tmp_path):
    root = str(tmp_path / "in")
    for i, text in enumerate(["a b a\n", "b c\n", "a\n"]):
        _write(f"{root}/f{i}.txt", text, 1_700_000_000 + 10 * i)
    one = streams.file_word_counts(spark, root, str(tmp_path / "o1"), str(tmp_path / "c1"))
    many = streams.file_word_counts(spark, root, str(tmp_path / "o2"), str(tmp_path / "c2"), files_per_batch=10)
    assert sorted(tuple(r) for r in one.collect()) == sorted(tuple(r) for r in many.collect())


def test_window_writer_survives_retried_batches(spark, tmp_path):
    from tallyflow.streaming.panes import read_windows, window_batch_writer

    ten = dt.datetime(2026, 3, 2, 10)
    write = window_batch_writer(spark, "ts", ["k"], "n", str(tmp_path / "out"), str(tmp_path / "log"), 60, 10)
    batch0 = spark.createDataFrame([(ten, "a"), (ten, "a"), (ten + dt.timedelta(seconds=10), "b")], "ts timestamp, k string")
    # Batch 1 brings three late rows for the pane (10:00:00, a) and one an hour later.
    batch1 = spark.createDataFrame([(ten, "a")] * 3 + [(ten + dt.timedelta(hours=1), "c")], "ts timestamp, k string")
    for batch, number in ((batch0, 0), (batch0, 0), (batch1, 1), (batch1, 1), (batch1.limit(0), 2)):
        write(batch, number)
    got = read_windows(spark, str(tmp_path / "out"), "window_start timestamp, window_end timestamp, k string, n bigint")
    counts = Counter()
    for r in got.collect():
        counts[(r.k, r.n)] += 1
    # Every pane lands in six windows; pane (10:00:00, a) now counts 5, b and c stay at 1.
    assert counts == Counter({("a", 5): 6, ("b", 1): 6, ("c", 1): 6})


def test_a_stream_over_many_hours_keeps_no_state(spark, tmp_path):
    """Forty hours in ten batches, then a row that is 39 hours late."""
    source, output, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    start = dt.datetime(2026, 3, 2)
    schema = "search_id long, received_at timestamp, line string"
    for batch in range(11):
        hours = range(4 * batch, 4 * batch + 4) if batch < 10 else [1]
        rows = [(n, start + dt.timedelta(hours=n), "session rain") for n in hours]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        query = streams.hot_terms(spark.readStream.schema(schema).parquet(source), output, checkpoint)
        assert not query.lastProgress["stateOperators"]
    found = streams.hot_terms_so_far(spark, output)
    late = found.where(F.col("window_start") == start + dt.timedelta(hours=1)).collect()
    assert [(r.term, r.search_count) for r in late] == [("rain", 2)]
    assert found.count() == 40 * 6


def test_stream_lines_from_any_source(spark, tmp_path):
    from tallyflow.streaming.runner import append_files
    from tallyflow.streaming.sources import stream_lines

    root = str(tmp_path / "in")
    _write(f"{root}/f0.txt", "a b\n\nc\n", 1_700_000_000)
    lines = stream_lines(spark, "text", {"path": root, "lineSep": "\n"})
    append_files(lines, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted(r.value for r in got) == ["", "a b", "c"]
    assert all(r.ts is not None for r in got)


def test_closed_window_writer_survives_retried_batches(spark, tmp_path):
    write = streams.closed_window_writer(spark, str(tmp_path / "out"))
    base = 1_772_445_600_000_000  # an hour boundary, in epoch microseconds
    schema = "_slot long, category string, product string, _n long"
    # Batch 0 closes panes up to base + 50 s; batch 1 closes panes up to base + 120 s.
    batch0 = spark.createDataFrame([(base, "home", "lamp", 2), (base + 50_000_000, "home", "desk", 1)], schema)
    batch1 = spark.createDataFrame([(base + 120_000_000, "home", "desk", 4)], schema)
    for batch, batch_id in ((batch0, 0), (batch0, 0), (batch1, 1), (batch1, 1)):
        write(batch, batch_id)
    rows = spark.read.parquet(str(tmp_path / "out" / "windows")).collect()
    keys = [(r.window_start, r.category, r["rank"]) for r in rows]
    assert len(keys) == len(set(keys))
    first = sorted((r.product, r.click_count) for r in rows if r.window_start == dt.datetime(2026, 3, 2, 10, 0))
    assert first == [("desk", 1), ("lamp", 2)]
    # Windows with clicks and a closed last pane: starts base-50 s .. base + 50 s and base + 70 s
    # (the window starting at base + 60 s holds no clicks).
    assert len({r.window_start for r in rows}) == 12


def test_a_batch_of_one_file_takes_few_tasks(spark, tmp_path):
    """Each batch loads and stores every part of the state and writes a file for each, so there are few."""
    root, before = str(tmp_path / "in"), spark.conf.get("spark.sql.shuffle.partitions")
    _write(f"{root}/f0.txt", " ".join(f"word{n}" for n in range(500)) + "\n", 1_700_000_000)
    assert streams.file_word_counts(spark, root, str(tmp_path / "o1"), str(tmp_path / "c1")).count() == 500
    assert streams.running_word_count(spark, root, str(tmp_path / "o2"), str(tmp_path / "c2")).count() == 500
    for folder in (tmp_path / "o1" / "batch_id=0", tmp_path / "o2"):
        assert len(list(folder.glob("*.parquet"))) <= streams.FILE_PARTITIONS
    assert len(list((tmp_path / "c2" / "state" / "0").glob("[0-9]*"))) == streams.FILE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_a_result_can_be_read_while_a_batch_replaces_it(spark, tmp_path):
    output, schema = str(tmp_path / "out"), "window_start timestamp, window_end timestamp, term string, n bigint"
    write = window_batch_writer(spark, "ts", ["term"], "n", output, str(tmp_path / "panes"), 10, 10)
    rows = spark.createDataFrame([(dt.datetime(2026, 3, 2), "rain")], "ts timestamp, term string")
    write(rows, 0)
    reader = read_windows(spark, output, schema)
    write(rows, 1)
    assert [row["n"] for row in reader.collect()] == [1]
    for batch in (1, 2, 3, 4, 5):  # the first one again
        write(rows, batch)
    assert [row["n"] for row in read_windows(spark, output, schema).collect()] == [6]


def test_a_restart_keeps_the_parts_of_its_state(spark, tmp_path):
    root, out, ck = (str(tmp_path / name) for name in ("in", "out", "ck"))
    _write(f"{root}/f0.txt", "a b a\n", 1_700_000_000)
    streams.running_word_count(spark, root, out, ck, partitions=3)
    _write(f"{root}/f1.txt", "b c\n", 1_700_000_010)
    second = streams.running_word_count(spark, root, out, ck)
    assert {r.word: r["count"] for r in second.collect()} == {"a": 2, "b": 2, "c": 1}
    assert len(list((tmp_path / "ck" / "state" / "0").glob("[0-9]*"))) == 3


def test_checkpoint_files_on_a_local_disk_take_no_processes(spark, tmp_path):
    """A query renames them itself; the session keeps its settings, and its own choice of a class counts."""
    from tallyflow.session import on_local_disk, setting
    from tallyflow.streaming.runner import foreach_batch
    from tallyflow.streaming.sources import text_file_stream

    root, name = str(tmp_path / "in"), "spark.sql.streaming.checkpointFileManagerClass"
    _write(f"{root}/f0.txt", "a b\n", 1_700_000_000)
    used = []

    def note(batch, batch_id):
        used.append(batch.sparkSession.conf.get(name, None))

    foreach_batch(text_file_stream(spark, root), note, str(tmp_path / "c1"))
    assert used.pop().endswith(".FileSystemBasedCheckpointFileManager")
    assert spark.conf.get(name, None) is None
    package = "streaming" if spark.version.startswith("4.0.") else "streaming.checkpointing"
    chosen = f"org.apache.spark.sql.execution.{package}.FileContextBasedCheckpointFileManager"
    with setting(spark, name, chosen):
        foreach_batch(text_file_stream(spark, root), note, str(tmp_path / "c2"))
    assert used == [chosen]
    assert on_local_disk(spark, "file:/data") and not on_local_disk(spark, "hdfs://nn/data")
