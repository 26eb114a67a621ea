"""Stream forms of the counting, ranking and filtering jobs.

Each job has a stream-level function (streaming DataFrame in, streaming DataFrame out) and a runner
that starts it on a source, writes to a sink in a fresh folder under the shared folder, waits for
the ``availableNow`` run to finish and returns the sink's contents as a batch DataFrame.

Windows are ``[start, start + length)`` aligned to the epoch on the row's arrival time
(``received_at``). Jobs that must count rows however late they arrive write one count per pane (10 s, or
the interval itself for arrival intervals) and micro-batch to a log on disk and rebuild just the window
hours that a batch touches (``tallyflow.streaming.panes``). Where bounded state matters more than late rows, the watermarked and approximate
hot-products jobs close windows behind a watermark and drop their state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tallyflow.functions import field_at, split_tokens
from tallyflow.operators import flagged_keys, mark_flagged, top_n_per_group
from tallyflow.operators.sketches import windowed_misra_gries_state
from tallyflow.operators.windows import (
    WINDOW_LENGTH,
    WINDOW_SLIDE,
    sliding_counts,
    windows_from_panes,
)
from tallyflow.plans import sql_fragments as q
from tallyflow.plans.ads import click_user, filter_blocked_clicks
from tallyflow.plans.clicks import (
    CLICKS_PER_CATEGORY_SQL,
    HOT_PRODUCTS_PER_WINDOW_SQL,
    SLIDING_PRODUCT_COUNTS_SQL,
    complete_clicks,
    parse_click_lines,
)
from tallyflow.plans.search import HOT_TERMS_PER_WINDOW_SQL, SLIDING_TERM_COUNTS_SQL, search_terms
from tallyflow.session import read_table, run_folder
from tallyflow.sources.jdbc import execute_together, read_jdbc, write_jdbc
from tallyflow.streaming.incremental import maintain_totals, read_totals
from tallyflow.streaming.panes import maintain_windows, read_windows
from tallyflow.streaming.runner import (
    append_files,
    batch_partitions,
    foreach_batch,
    read_batches,
    read_or_empty,
    read_snapshot,
    replace_snapshot,
)
from tallyflow.streaming.sources import decoded_bodies, line_stream, table_stream, text_file_stream

TOP_K = 3
#: Tasks of each shuffle where a batch is one text file: more of them only add to the time of every batch.
FILE_PARTITIONS = 4
#: Windows in a row whose summaries of products are kept together.
SUMMARY_WINDOWS = 60


# ----------------------------------------------------------------------------- stream transforms

def timed_words(lines: DataFrame, column: str, ts: str) -> DataFrame:
    """``(ts, word)`` for every word occurrence of a stream of timed lines."""
    return lines.select(F.col(ts).alias("ts"), F.explode(split_tokens(column)).alias("word"))


def product_window_counts(clicks: DataFrame, watermark: str | None = None, length: str = WINDOW_LENGTH,
                          slide: str = WINDOW_SLIDE) -> DataFrame:
    """Clicks per (sliding window, category, product), counted directly per window (with a
    watermark, windows close and leave state once the watermark passes their end)."""
    return sliding_counts(complete_clicks(parse_click_lines(clicks)), "received_at",
                          ["category", "product"], "click_count", length, slide, watermark)


PANE_SECONDS = 10
WINDOW_SECONDS = 60


def counted_clicks(clicks: DataFrame) -> DataFrame:
    """The clicks of a stream that hot-products jobs count: parsed, and with a category."""
    return complete_clicks(parse_click_lines(clicks))


def counted_searches(searches: DataFrame) -> DataFrame:
    """The searches of a stream that hot-terms jobs count: those with a term."""
    return search_terms(searches).where(F.col("term").isNotNull())


def rank_products(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` products per window and category (a batch step, run on each emitted batch)."""
    ranked = top_n_per_group(counts, ["window_start", "category"], "click_count", "product", k)
    return ranked.select("window_start", "window_end", "category", "rank", "product", "click_count")


def rank_terms(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    ranked = top_n_per_group(counts, ["window_start"], "search_count", "term", k)
    return ranked.select("window_start", "window_end", "rank", "term", "search_count")


def blocked_users(blocklist: DataFrame) -> DataFrame:
    """Distinct users listed with ``blocked = true``."""
    return flagged_keys(blocklist, "user", "blocked")


# ----------------------------------------------------------------------------- runners

def _running_totals(spark: SparkSession, counts: DataFrame, keys: list[str], job: str, schema: str) -> DataFrame:
    """Running totals kept in checkpointed state; each batch appends only the totals it changed and
    the latest total per key is resolved on read."""
    run = run_folder(spark, job)
    maintain_totals(counts, keys, f"{run}/out", f"{run}/checkpoint")
    return read_totals(spark, f"{run}/out", keys, schema)


def _appended(spark: SparkSession, stream: DataFrame, job: str) -> DataFrame:
    run = run_folder(spark, job)
    append_files(stream, f"{run}/out", f"{run}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{run}/out")


def filter_clicks(clicks: DataFrame, blocklist: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                  wait: bool = True):
    """Write the rows of any stream of ad clicks (ad_click_id, line) whose user isn't blocked to ``output``.
    ``tallyflow.streaming.renewed_blocklist`` has the form whose list changes while it runs."""
    passing = filter_blocked_clicks(clicks, blocklist).select("ad_click_id", "line")
    return append_files(passing, output, checkpoint, trigger, wait=wait)


def stream_blocklist_filter_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad clicks of users not on the blocklist, each delivered row passed through unchanged."""
    run = run_folder(spark, "stream-blocklist-filter")
    filter_clicks(table_stream(spark, tables_dir, "ad_clicks"), read_table(spark, tables_dir, "blocklist"),
                  f"{run}/out", f"{run}/checkpoint")
    return spark.read.schema("ad_click_id bigint, line string").parquet(f"{run}/out")


def blocklist_filter_to_files(spark: SparkSession, source_folder: str, blocklist: DataFrame,
                              output: str, checkpoint: str, files_per_batch: int = 100) -> DataFrame:
    """Filter the ad-click Parquet files present in ``source_folder`` into ``output`` and stop.

    Started again on the same ``checkpoint`` after more files land, it processes only the new
    files: no row is lost or written twice across the restart.
    """
    filter_clicks(table_stream(spark, source_folder, max_files_per_trigger=files_per_batch), blocklist, output, checkpoint)
    return spark.read.schema("ad_click_id bigint, line string").parquet(output)


def stream_flag_ad_clicks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ad click with its user and a ``blocked`` flag from a stream-static left join."""
    clicks = table_stream(spark, tables_dir, "ad_clicks")
    flagged = mark_flagged(clicks, click_user(), read_table(spark, tables_dir, "blocklist"),
                           "user", "blocked", "blocked")
    out = flagged.select("ad_click_id", click_user().alias("user"), "line", "blocked")
    return _appended(spark, out, "stream-flag-ad-clicks")


def stream_blocked_click_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per blocked user, the number of ad clicks the blocklist filter removes (running total)."""
    clicks = table_stream(spark, tables_dir, "ad_clicks")
    blocked = blocked_users(read_table(spark, tables_dir, "blocklist"))
    dropped = clicks.select(click_user().alias("user")).join(blocked, "user", "inner")
    counts = dropped.groupBy("user").agg(F.count(F.lit(1)).alias("dropped_clicks"))
    return _running_totals(spark, counts, ["user"], "stream-blocked-click-audit", "user string, dropped_clicks bigint")


def stream_valid_clicks_per_user_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running ad-click totals per (day token, user) after the blocklist filter."""
    clicks = table_stream(spark, tables_dir, "ad_clicks")
    passing = filter_blocked_clicks(clicks, read_table(spark, tables_dir, "blocklist"))
    tokens = split_tokens("line")
    keyed = passing.select(field_at(tokens, 0).alias("day_token"), field_at(tokens, 1).alias("user")) \
                   .where(F.col("user").isNotNull())
    counts = keyed.groupBy("day_token", "user").agg(F.count(F.lit(1)).alias("clicks"))
    return _running_totals(spark, counts, ["day_token", "user"], "stream-valid-clicks-per-user",
                           "day_token string, user string, clicks bigint")


def stream_decoded_bodies_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary collector events turned into a stream of text lines."""
    events = table_stream(spark, tables_dir, "event_bodies")
    return _appended(spark, decoded_bodies(events), "stream-decoded-bodies")


def interval_counts_stream(rows: DataFrame, ts: str, keys: list[str], measure: str, seconds: int, output: str,
                           checkpoint: str, finish=None, trigger: dict | None = None, wait: bool = True):
    """Keep counts per epoch-aligned ``seconds``-wide arrival interval of any stream in ``output``; each batch
    rewrites only the hours it touched."""
    def as_intervals(windows: DataFrame) -> DataFrame:
        out = windows.withColumnRenamed("window_start", "batch_start").drop("window_end")
        return finish(out) if finish else out

    return maintain_windows(rows, ts, keys, measure, output, checkpoint, seconds, seconds, as_intervals,
                            trigger, wait, window_column="batch_start")


def _interval_job(spark: SparkSession, rows: DataFrame, ts: str, keys: list[str], measure: str, seconds: int,
                  job: str, schema: str, finish=None) -> DataFrame:
    run = run_folder(spark, job)
    interval_counts_stream(rows, ts, keys, measure, seconds, f"{run}/out", f"{run}/checkpoint", finish)
    return read_windows(spark, f"{run}/out", schema)


def interval_word_count(lines: DataFrame, output: str, checkpoint: str, seconds: int = 1,
                        trigger: dict | None = None, wait: bool = True):
    """Keep word counts per arrival interval of any stream of timed lines ``(value, ts)`` in ``output``, for
    example those of ``stream_lines`` from a socket."""
    return interval_counts_stream(timed_words(lines, "value", "ts"), "ts", ["word"], "count", seconds, output,
                                  checkpoint, trigger=trigger, wait=wait)


def stream_event_word_count_from_tables(spark: SparkSession, tables_dir: str, seconds: int = 5) -> DataFrame:
    """Word counts per ``seconds``-wide arrival interval of decoded event bodies."""
    lines = decoded_bodies(table_stream(spark, tables_dir, "event_bodies"))
    return _interval_job(spark, timed_words(lines, "line", "received_at"), "ts", ["word"], "count", seconds,
                         "stream-event-word-count", "batch_start timestamp, word string, count bigint")


def stream_socket_word_count_from_tables(spark: SparkSession, tables_dir: str, seconds: int = 1) -> DataFrame:
    """Word counts per one-second arrival interval of a stream of timed text lines."""
    lines = line_stream(table_stream(spark, tables_dir, "text_lines"), "value", "received_at")
    return _interval_job(spark, timed_words(lines, "value", "ts"), "ts", ["word"], "count", seconds,
                         "stream-socket-word-count", "batch_start timestamp, word string, count bigint")


def stream_batch_top_terms_from_tables(spark: SparkSession, tables_dir: str, seconds: int = 1,
                                       k: int = TOP_K) -> DataFrame:
    """The ``k`` most searched terms of each one-second arrival batch, ranked batch by batch."""
    searches = table_stream(spark, tables_dir, "search_log")
    terms = search_terms(searches).where(F.col("term").isNotNull())

    def rank(counts: DataFrame) -> DataFrame:
        ranked = top_n_per_group(counts, ["batch_start"], "search_count", "term", k)
        return ranked.select("batch_start", "rank", "term", "search_count")

    return _interval_job(spark, terms, "received_at", ["term"], "search_count", seconds,
                         "stream-batch-top-terms", "batch_start timestamp, rank int, term string, search_count bigint",
                         rank)


def stream_running_category_clicks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running click totals per category, kept in checkpointed state."""
    clicks = complete_clicks(parse_click_lines(table_stream(spark, tables_dir, "product_clicks")))
    counts = clicks.groupBy("category").agg(F.count(F.lit(1)).alias("clicks"))
    return _running_totals(spark, counts, ["category"], "stream-running-category-clicks",
                           "category string, clicks bigint")


def _maintained(spark: SparkSession, rows: DataFrame, keys: list[str], measure: str, job: str, schema: str) -> DataFrame:
    run = run_folder(spark, job)
    maintain_windows(rows, "received_at", keys, measure, f"{run}/out", f"{run}/checkpoint", WINDOW_SECONDS, PANE_SECONDS)
    return read_windows(spark, f"{run}/out", schema)


def hot_products(clicks: DataFrame, output: str, checkpoint: str, trigger: dict | None = None, wait: bool = True):
    """Keep the top 3 products per category in every 60 s window sliding by 10 s in ``output``.

    ``clicks`` (click_id, received_at, line) may come from any streaming source. With a ``trigger`` such as
    ``{"processingTime": "10 seconds"}`` and ``wait=False`` the job runs until the returned query is stopped;
    :func:`hot_products_so_far` reads the result meanwhile. A restart on the same ``checkpoint`` goes on.
    """
    return maintain_windows(counted_clicks(clicks), "received_at", ["category", "product"], "click_count", output,
                            checkpoint, WINDOW_SECONDS, PANE_SECONDS, rank_products, trigger, wait)


def hot_products_so_far(spark: SparkSession, output: str) -> DataFrame:
    """The ranking that :func:`hot_products` keeps in ``output``."""
    return read_windows(spark, output, HOT_PRODUCTS_SCHEMA)


def hot_terms(searches: DataFrame, output: str, checkpoint: str, trigger: dict | None = None, wait: bool = True):
    """Keep the top 3 search terms in every 60 s window sliding by 10 s in ``output``; ``searches`` (search_id,
    received_at, line), ``trigger`` and ``wait`` are as in :func:`hot_products`."""
    return maintain_windows(counted_searches(searches), "received_at", ["term"], "search_count", output, checkpoint,
                            WINDOW_SECONDS, PANE_SECONDS, rank_terms, trigger, wait)


def hot_terms_so_far(spark: SparkSession, output: str) -> DataFrame:
    """The ranking that :func:`hot_terms` keeps in ``output``."""
    return read_windows(spark, output, HOT_TERMS_SCHEMA)


SLIDING_PRODUCT_COUNTS_SCHEMA = ("window_start timestamp, window_end timestamp, category string, "
                                 "product string, click_count bigint")


def stream_sliding_product_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per category and product in every 60 s window sliding by 10 s."""
    rows = counted_clicks(table_stream(spark, tables_dir, "product_clicks"))
    return _maintained(spark, rows, ["category", "product"], "click_count", "stream-sliding-product-counts",
                       SLIDING_PRODUCT_COUNTS_SCHEMA)


def stream_hot_products_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 3 products per category in every 60 s window sliding by 10 s."""
    run = run_folder(spark, "stream-hot-products")
    hot_products(table_stream(spark, tables_dir, "product_clicks"), f"{run}/out", f"{run}/checkpoint")
    return hot_products_so_far(spark, f"{run}/out")


HOT_TERMS_SCHEMA = "window_start timestamp, window_end timestamp, rank int, term string, search_count bigint"
HOT_PRODUCTS_SCHEMA = ("window_start timestamp, window_end timestamp, category string, rank int, "
                       "product string, click_count bigint")


def hot_products_of_files(spark: SparkSession, source_folder: str, output: str, checkpoint: str,
                          max_files_per_trigger: int = 10) -> DataFrame:
    """Hot products over the product-click Parquet files present in ``source_folder``, then stop.

    Window counts live beside the checkpoint's own files: a restart on the same ``checkpoint`` after more files land
    continues the counts, and ``output`` always holds the ranking over everything seen so far.
    """
    clicks = table_stream(spark, source_folder, max_files_per_trigger=max_files_per_trigger)
    hot_products(clicks, output, checkpoint)
    return hot_products_so_far(spark, output)


def hot_products_watermarked(spark: SparkSession, source_folder: str, output: str, checkpoint: str,
                             watermark: str = "10 minutes", max_files_per_trigger: int = 1,
                             trigger: dict | None = None, wait: bool = True):
    """Hot products for an endless click stream with bounded state.

    Clicks are counted per 10 s pane with a watermark ``watermark`` behind the latest arrival time:
    a pane is emitted once, when the watermark passes its end, and its state is dropped; clicks
    older than the watermark are discarded. Closed panes go to an hourly changelog
    (``output/panes``). A window is complete once the pane holding its last 10 s has closed, so each
    batch ranks exactly the windows completed since the previous batch and writes them to
    ``output/windows/batch_id=<n>``; a retried batch rewrites the same rows.
    """
    clicks = table_stream(spark, source_folder, max_files_per_trigger=max_files_per_trigger)
    parsed = complete_clicks(parse_click_lines(clicks)).withWatermark("received_at", watermark)
    panes = parsed.groupBy(F.window("received_at", f"{PANE_SECONDS} seconds"), "category", "product") \
        .agg(F.count(F.lit(1)).alias("_n")) \
        .select(F.unix_micros(F.col("window.start")).alias("_slot"), "category", "product", "_n")
    query = foreach_batch(panes, closed_window_writer(spark, output), checkpoint, "append",
                          trigger=trigger, wait=wait)
    if not wait:
        return query
    return read_batches(spark, f"{output}/windows", HOT_PRODUCTS_SCHEMA).drop("batch_id")


def closed_window_writer(spark: SparkSession, output: str):
    """Batch function for ``hot_products_watermarked``: append closed panes, then rank the windows
    whose last pane closed in this batch."""
    slide_us, length_us = PANE_SECONDS * 1_000_000, WINDOW_SECONDS * 1_000_000
    hour_us = 3_600_000_000

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            progress = read_or_empty(spark, f"{output}/progress", "through bigint, batch_id bigint")
            before = progress.where(F.col("batch_id") < batch_id).agg(F.max("through")).first()[0]
            newest = batch.agg(F.max("_slot")).first()[0]
            changed = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
                           .withColumn("pane_hour", F.floor(F.col("_slot") / hour_us).cast("bigint"))
            changed.repartitionByRange("pane_hour", F.xxhash64(*batch.columns)).write.mode("append").partitionBy("pane_hour") \
                .parquet(f"{output}/panes")
            through = newest if before is None or (newest is not None and newest > before) else before
            spark.createDataFrame([(through,)], "through bigint").write.mode("overwrite") \
                .parquet(f"{output}/progress/batch_id={batch_id}")
            if through is None or through == before:
                return
            # Windows [s, s + length) whose last pane (s + length - slide) closed in this batch.
            high = through - (length_us - slide_us)
            low = None if before is None else before - (length_us - slide_us)
            first_pane = None if low is None else low + slide_us
            stored = spark.read.parquet(f"{output}/panes")
            if first_pane is not None:
                stored = stored.where(F.col("pane_hour") >= first_pane // hour_us)
            stored = stored.where(F.col("pane_hour") <= (high + length_us) // hour_us)
            latest = stored.groupBy("_slot", "category", "product").agg(F.max_by("_n", "batch_id").alias("_n"))
            windows = windows_from_panes(latest, ["category", "product"], "click_count", WINDOW_SECONDS,
                                         PANE_SECONDS)
            start_us = F.unix_micros("window_start")
            closed = windows.where(start_us <= high)
            if low is not None:
                closed = closed.where(start_us > low)
            rank_products(closed).write.mode("overwrite").parquet(f"{output}/windows/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return process


def stream_sliding_term_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches per term in every 60 s window sliding by 10 s, with no top-k cut."""
    rows = counted_searches(table_stream(spark, tables_dir, "search_log"))
    return _maintained(spark, rows, ["term"], "search_count", "stream-sliding-term-counts",
                       "window_start timestamp, window_end timestamp, term string, search_count bigint")


def stream_hot_terms_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 3 search terms in every 60 s window sliding by 10 s."""
    run = run_folder(spark, "stream-hot-terms")
    hot_terms(table_stream(spark, tables_dir, "search_log"), f"{run}/out", f"{run}/checkpoint")
    return hot_terms_so_far(spark, f"{run}/out")


# ----------------------------------------------------------------------------- text-file streams

def _file_words(batch: DataFrame) -> DataFrame:
    words = batch.select("file_name", F.explode(split_tokens("value")).alias("word"))
    return words.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("count"))


def file_word_counts(spark: SparkSession, folder: str, output: str, checkpoint: str,
                     files_per_batch: int = 1, partitions: int | None = FILE_PARTITIONS) -> DataFrame:
    """Word counts of each text file landing in ``folder``, one micro-batch per file by default.

    Each batch is counted on its own (no state between batches), per file, and written under its
    batch id. A file is always read whole within one batch, so the per-file counts do not depend on
    ``files_per_batch``; raise it when many small files land at once, and ``partitions`` for large files.
    """
    lines = text_file_stream(spark, folder, max_files_per_trigger=files_per_batch)
    foreach_batch(lines, batch_partitions(output, _file_words), checkpoint, "append", partitions=partitions)
    written = read_batches(spark, output, "file_name string, word string, count bigint")
    return written.groupBy("file_name", "word").agg(F.sum("count").alias("count"))


def text_file_lines(spark: SparkSession, folder: str, output: str, checkpoint: str) -> DataFrame:
    """``(file_name, value)`` for every line of the text files landing in ``folder``."""
    lines = text_file_stream(spark, folder, max_files_per_trigger=None)
    append_files(lines, output, checkpoint)
    return spark.read.schema(lines.schema).parquet(output)


def running_word_totals(lines: DataFrame) -> DataFrame:
    """Occurrences of each word since the start of a stream of text lines (column ``value``)."""
    return lines.select(F.explode(split_tokens("value")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(spark: SparkSession, folder: str, output: str, checkpoint: str,
                       emit: str = "all", files_per_batch: int = 1,
                       partitions: int | None = FILE_PARTITIONS) -> DataFrame:
    """Running word totals over the text files landing in ``folder``, ``files_per_batch`` files per
    batch (one by default).

    The totals live in the checkpointed state, and a restart on the same ``checkpoint`` resumes
    them. With ``emit="all"`` every batch replaces ``output`` with the full table of words seen so
    far; with ``emit="changed"`` a batch appends only the words whose totals changed (for
    vocabularies too large to rewrite every batch) and the latest totals are resolved on read. The state
    has as many ``partitions`` as the first start gives it; a large vocabulary needs more.
    """
    counts = running_word_totals(text_file_stream(spark, folder, max_files_per_trigger=files_per_batch))
    if emit == "changed":
        maintain_totals(counts, ["word"], output, checkpoint, partitions=partitions)
        return read_totals(spark, output, ["word"], "word string, count bigint")
    if emit != "all":
        raise ValueError(f"emit must be 'all' or 'changed', not {emit!r}")
    foreach_batch(counts, replace_snapshot(output), checkpoint, "complete", partitions=partitions)
    return read_snapshot(spark, output, "word string, count bigint")


# ----------------------------------------------------------------------------- reference SQL

_BLOCKED = 'SELECT DISTINCT "user" FROM blocklist WHERE blocked'
_AD_USER = q.java_field("line", 1)

STREAM_BLOCKLIST_FILTER_SQL = f"""
SELECT ad_click_id, line FROM ad_clicks
WHERE {_AD_USER} IS NULL OR {_AD_USER} NOT IN ({_BLOCKED})
"""

STREAM_FLAG_AD_CLICKS_SQL = f"""
SELECT ad_click_id, {_AD_USER} AS "user", line,
       coalesce({_AD_USER} IN ({_BLOCKED}), false) AS blocked
FROM ad_clicks
"""

STREAM_BLOCKED_CLICK_AUDIT_SQL = f"""
SELECT {_AD_USER} AS "user", count(*)::BIGINT AS dropped_clicks FROM ad_clicks
WHERE {_AD_USER} IN ({_BLOCKED}) GROUP BY 1
"""

STREAM_VALID_CLICKS_PER_USER_SQL = f"""
SELECT {q.java_field("line", 0)} AS day_token, {_AD_USER} AS "user", count(*)::BIGINT AS clicks
FROM ad_clicks WHERE {_AD_USER} IS NOT NULL AND {_AD_USER} NOT IN ({_BLOCKED}) GROUP BY 1, 2
"""

STREAM_SOCKET_WORD_COUNT_SQL = f"""
SELECT make_timestamp(epoch_us(received_at) // 1000000 * 1000000) AS batch_start, word, count(*)::BIGINT AS count
FROM (SELECT received_at, unnest({q.java_split("value")}) AS word FROM text_lines) GROUP BY 1, 2
"""

_TERMS = f"SELECT received_at, {q.java_field('line', 1)} AS term FROM search_log"

STREAM_BATCH_TOP_TERMS_SQL = f"""
SELECT batch_start, rank::INTEGER AS rank, term, search_count FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY search_count DESC, term) AS rank
  FROM (SELECT make_timestamp(epoch_us(received_at) // 1000000 * 1000000) AS batch_start, term,
               count(*)::BIGINT AS search_count
        FROM ({_TERMS}) WHERE term IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""

STREAM_RUNNING_CATEGORY_CLICKS_SQL = CLICKS_PER_CATEGORY_SQL


STREAM_SLIDING_PRODUCT_COUNTS_SQL = SLIDING_PRODUCT_COUNTS_SQL

STREAM_HOT_PRODUCTS_SQL = HOT_PRODUCTS_PER_WINDOW_SQL

STREAM_SLIDING_TERM_COUNTS_SQL = SLIDING_TERM_COUNTS_SQL

STREAM_HOT_TERMS_SQL = HOT_TERMS_PER_WINDOW_SQL


# ----------------------------------------------------------------------------- database snapshots

def jdbc_snapshot_writer(spark: SparkSession, url: str, table: str, properties: dict | None = None):
    """Batch function appending each batch to a database table tagged with its ``batch_id``.

    The rows first go to the table ``<table>_next``, which nobody reads. One transaction then removes what an
    earlier attempt of the same batch has stored and takes the rows over. So readers see whole snapshots only,
    each of them once, wherever a run breaks off.
    """
    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        snapshot = batch.select(F.lit(batch_id).cast("bigint").alias("batch_id"), *batch.columns)
        write_jdbc(snapshot, url, f"{table}_next", properties, mode="overwrite")
        write_jdbc(snapshot.sparkSession.createDataFrame([], snapshot.schema), url, table, properties)  # creates it
        execute_together(spark, url, [(f'DELETE FROM {table} WHERE "batch_id" = ?', [int(batch_id)]),
                                      (f"INSERT INTO {table} SELECT * FROM {table}_next", [])], properties)

    return write_snapshot


def persist_word_count(lines: DataFrame, url: str, table: str, checkpoint: str, properties: dict | None = None,
                       trigger: dict | None = None, wait: bool = True, partitions: int | None = None):
    """Append the running word totals of any stream of text lines (column ``value``) to a database table after
    every batch, as one snapshot for each ``batch_id``."""
    return foreach_batch(running_word_totals(lines), jdbc_snapshot_writer(lines.sparkSession, url, table, properties),
                         checkpoint, "complete", trigger=trigger, wait=wait, partitions=partitions)


def persisted_word_count(spark: SparkSession, folder: str, url: str, table: str, checkpoint: str,
                         properties: dict | None = None) -> DataFrame:
    """:func:`persist_word_count` over the text files landing in ``folder``, one batch per file, until all are
    read. Returns the table read back."""
    persist_word_count(text_file_stream(spark, folder, max_files_per_trigger=1), url, table, checkpoint, properties,
                       partitions=FILE_PARTITIONS)
    stored = read_jdbc(spark, url, table, properties, push_down_predicate=False)
    return stored.select(F.col("batch_id").cast("bigint"), F.col("word").cast("string"),
                         F.col("count").cast("bigint"))


# ----------------------------------------------------------------------------- approximate hot products

def approx_hot_products(spark: SparkSession, source_folder: str, output: str, checkpoint: str,
                        k: int = TOP_K, counters: int = 100, shards: int = 8, watermark: str = "10 minutes",
                        length_seconds: int = 60, slide_seconds: int = 10,
                        max_files_per_trigger: int = 1, trigger: dict | None = None, wait: bool = True):
    """Estimated top ``k`` products per sliding window of an endless click stream, in bounded state.

    Every click counts in its ``length / slide`` windows, within one of ``shards`` shards chosen by its
    click id, so a hot product or a busy window is spread over several tasks. Each shard keeps a
    Misra-Gries summary of at most ``counters`` products per open window, those of ``SUMMARY_WINDOWS``
    windows in a row together, so a batch that spans days is many small groups. When the watermark passes
    a window's end its summaries are emitted, summed per product across shards and ranked. An
    estimate is never above the true count and at most ``clicks in window / (counters + 1)`` below.
    Output rows: ``(window_start, window_end, rank, product, click_estimate)`` under
    ``output/batch_id=<n>``.
    """
    length_us, slide_us = length_seconds * 1_000_000, slide_seconds * 1_000_000
    span_us = SUMMARY_WINDOWS * slide_us

    def start_of(micros: Column, step: int) -> Column:
        return micros - F.pmod(micros, F.lit(step))

    clicks = table_stream(spark, source_folder, max_files_per_trigger=max_files_per_trigger)
    parsed = parse_click_lines(clicks).where("product IS NOT NULL AND received_at IS NOT NULL").withWatermark("received_at", watermark)
    arrival = F.unix_micros("received_at")
    placed = parsed.select(
        start_of(arrival - length_us, slide_us).alias("before_us"), start_of(arrival, slide_us).alias("last_us"),
        F.pmod(F.xxhash64("click_id"), F.lit(shards)).cast("int").alias("shard"),
        "product", "received_at").withColumn("first_us", F.col("before_us") + slide_us).drop("before_us")
    spans = F.sequence(start_of(F.col("first_us"), span_us), start_of(F.col("last_us"), span_us), F.lit(span_us).cast("bigint"))
    summaries = placed.withColumn("span_us", F.explode(spans)).groupBy("span_us", "shard").applyInPandasWithState(
        windowed_misra_gries_state("product", counters, length_us, slide_us, span_us),
        "window_us long, product string, count long",
        "windows array<long>, items array<string>, counts array<long>",
        "append", GroupStateTimeout.EventTimeTimeout)

    def rank(batch: DataFrame) -> DataFrame:
        merged = batch.groupBy("window_us", "product").agg(F.sum("count").alias("click_estimate"))
        ranked = top_n_per_group(merged, ["window_us"], "click_estimate", "product", k)
        return ranked.select(F.timestamp_micros("window_us").alias("window_start"),
                             F.timestamp_micros(F.col("window_us") + length_seconds * 1_000_000).alias("window_end"),
                             "rank", "product", "click_estimate")

    query = foreach_batch(summaries, batch_partitions(output, rank), checkpoint, "append",
                          trigger=trigger, wait=wait)
    if not wait:
        return query
    return read_batches(spark, output, "window_start timestamp, window_end timestamp, rank int, "
                                       "product string, click_estimate bigint").drop("batch_id")
