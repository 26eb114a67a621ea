"""An ad-click filter whose blocklist is renewed from the stream itself, day after day, while it runs.

Each entry of the list says from which day on a user is blocked. When the first click of a new day arrives,
the clicks of the days before it are evaluated, their heavy users join the list, and the list is published
as a new version. Every micro-batch reads the version that is current, so a list that another job publishes
in the meantime takes effect with the next batch, too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions import utc_date
from tallyflow.plans import sql_fragments as q
from tallyflow.plans.ads import click_user
from tallyflow.plans.blocklist import HEAVY_PERCENT, HEAVY_USERS_SQL, daily_user_clicks, heavy_users
from tallyflow.session import read_table, run_folder
from tallyflow.sources.versions import current, publish
from tallyflow.streaming.runner import foreach_batch, read_or_empty
from tallyflow.streaming.sources import table_stream

#: ``since`` is the first day when the user is blocked.
LIST_SCHEMA = "user string, since date"
_ALWAYS = dt.date(1970, 1, 1)
_SEEN = "ad_click_id bigint, received_at timestamp, line string, day date, batch_id bigint"


def block_always(blocklist: DataFrame, folder: str) -> None:
    """Publish the users of ``blocklist`` (user, blocked) with ``blocked = true`` as the list to start with."""
    publish(blocklist.where("blocked").select("user", F.lit(_ALWAYS).alias("since")).distinct(), folder)


def _renew(spark: SparkSession, seen: str, folder: str, newest: dt.date, percent: int) -> None:
    """Add the heavy users of all days before ``newest`` that have not been evaluated."""
    evaluated = current(spark, f"{folder}/evaluated", "day date")
    days = read_or_empty(spark, seen, _SEEN).where(F.col("day") < newest).join(evaluated, "day", "left_anti")
    ended = [row["day"] for row in days.select("day").distinct().collect()]
    if not ended:
        return
    clicks = read_or_empty(spark, seen, _SEEN).where(F.col("day").isin(ended))
    heavy = heavy_users(daily_user_clicks(clicks), percent).select("user", F.date_add("day", 1).alias("since"))
    entries = current(spark, folder, LIST_SCHEMA).unionByName(heavy)
    publish(entries.groupBy("user").agg(F.min("since").alias("since")), folder)
    # After a crash before this line, the days are evaluated again, with the same result.
    publish(evaluated.unionByName(spark.createDataFrame([(day,) for day in ended], "day date")), f"{folder}/evaluated")


def filter_with_renewed_list(clicks: DataFrame, folder: str, output: str, checkpoint: str, percent: int = HEAVY_PERCENT,
                             trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Write the rows of a stream of ad clicks whose user isn't blocked on the click's own day to ``output``.

    ``clicks`` (ad_click_id, received_at, line) may come from any streaming source and in any batches, as long as
    a day's clicks arrive before those of the next one; a later row is judged by the list of its own day, but no
    longer counts for it. ``folder`` holds the list, see :func:`block_always`. A retried batch replaces what it wrote.
    """
    spark = clicks.sparkSession
    seen = f"{output}/seen"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("ad_click_id", "received_at", "line", utc_date("received_at").alias("day"),
                            F.lit(batch_id).cast("bigint").alias("batch_id")).persist()
        try:
            newest = rows.agg(F.max("day")).first()[0]
            if newest is None:
                return
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(seen)
            _renew(spark, seen, folder, newest, percent)
            blocked = current(spark, folder, LIST_SCHEMA).select(F.col("user").alias("_user"), "since")
            passing = rows.join(blocked, (click_user() == F.col("_user")) & (F.col("since") <= F.col("day")), "left_anti")
            passing.select("ad_click_id", "line").write.mode("overwrite").parquet(f"{output}/passed/batch_id={batch_id}")
        finally:
            rows.unpersist()

    return foreach_batch(clicks, process, checkpoint, trigger=trigger, wait=wait)


def passed_clicks(spark: SparkSession, output: str) -> DataFrame:
    """``(ad_click_id, line)``: all clicks that the filter has let pass."""
    return read_or_empty(spark, f"{output}/passed", "ad_click_id bigint, line string, batch_id bigint").select("ad_click_id", "line")


def stream_renewed_blocklist_filter_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(ad_click_id, line)``: ad clicks of users who are neither on the blocklist nor made 1 % or more of the
    clicks of an earlier day. Reads ad_clicks, blocklist from ``tables_dir``."""
    run = run_folder(spark, "stream-renewed-blocklist-filter")
    block_always(read_table(spark, tables_dir, "blocklist"), f"{run}/blocklist")
    filter_with_renewed_list(table_stream(spark, tables_dir, "ad_clicks"), f"{run}/blocklist", f"{run}/out", f"{run}/checkpoint")
    return passed_clicks(spark, f"{run}/out")


STREAM_RENEWED_BLOCKLIST_FILTER_SQL = f"""
WITH blocked AS (
  SELECT "user", DATE '1970-01-01' AS since FROM blocklist WHERE blocked
  UNION ALL SELECT "user", CAST(day + INTERVAL 1 DAY AS DATE) FROM ({HEAVY_USERS_SQL}))
SELECT ad_click_id, line FROM ad_clicks
WHERE NOT EXISTS (
  SELECT 1 FROM blocked WHERE blocked."user" = {q.java_field('ad_clicks.line', 1)}
  AND since <= CAST(make_timestamp(epoch_us(received_at)) AS DATE))
"""
