"""Renewal of the ad-click blocklist from the click log.

A user is heavy on a day if they make a large share of its ad clicks. Heavy users are blocked, those who
were blocked stay so, and contradictory entries are settled: one with ``blocked = true`` is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions import utc_date
from tallyflow.plans import sql_fragments as q
from tallyflow.plans.ads import click_user
from tallyflow.session import read_table, run_folder
from tallyflow.sources.versions import current, publish

#: From this share of a day's clicks on, a user is heavy that day.
HEAVY_PERCENT = 1


def daily_user_clicks(clicks: DataFrame) -> DataFrame:
    """``(day, user, clicks)``: ad clicks by UTC day of arrival, each ``ad_click_id`` once; clicks without
    a user are ignored."""
    named = clicks.select("ad_click_id", utc_date("received_at").alias("day"), click_user().alias("user"))
    return named.where("user <> ''").distinct().groupBy("day", "user").agg(F.count(F.lit(1)).alias("clicks"))


def heavy_users(daily: DataFrame, percent: int = HEAVY_PERCENT) -> DataFrame:
    """``(day, user)`` for users with at least ``percent`` hundredths of the day's clicks."""
    totals = daily.groupBy("day").agg(F.sum("clicks").alias("day_clicks"))
    return daily.join(totals, "day").where(100 * F.col("clicks") >= percent * F.col("day_clicks")).select("day", "user")


def renewed_blocklist(blocklist: DataFrame, clicks: DataFrame, percent: int = HEAVY_PERCENT) -> DataFrame:
    """``(user, blocked)``: one row for each user who is listed or heavy; ``blocked`` is never null."""
    heavy = heavy_users(daily_user_clicks(clicks), percent).select("user", F.lit(True).alias("blocked"))
    return blocklist.select("user", "blocked").unionByName(heavy).groupBy("user").agg(
        F.coalesce(F.bool_or("blocked"), F.lit(False)).alias("blocked"))


def renew_blocklist(spark: SparkSession, clicks: DataFrame, folder: str, first: DataFrame | None = None,
                    percent: int = HEAVY_PERCENT) -> DataFrame:
    """Renew the blocklist kept in ``folder`` and return its new version.

    ``folder`` holds a table that changes in one step (see ``tallyflow.sources.versions``); filters read it
    with ``current``. ``first`` is the list to start from where ``folder`` has none yet.
    """
    listed = current(spark, folder, "user string, blocked boolean")
    if first is not None:
        listed = listed.unionByName(first.select("user", "blocked"))
    publish(renewed_blocklist(listed, clicks, percent), folder)
    return current(spark, folder)


def renew_blocklist_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(user, blocked)``: the blocklist with contradictory entries settled and with all users who made 1 % or
    more of a day's ad clicks, published as a table for the click filters. Reads ad_clicks, blocklist from
    ``tables_dir``."""
    return renew_blocklist(spark, read_table(spark, tables_dir, "ad_clicks"), run_folder(spark, "blocklist"),
                           read_table(spark, tables_dir, "blocklist"))


HEAVY_USERS_SQL = f"""
SELECT day, "user" FROM (
  SELECT day, "user", count(*) AS clicks, sum(count(*)) OVER (PARTITION BY day) AS day_clicks
  FROM (SELECT DISTINCT ad_click_id, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS day,
               {q.java_field('line', 1)} AS "user" FROM ad_clicks)
  WHERE "user" <> '' GROUP BY day, "user")
WHERE clicks * 100 >= day_clicks
"""

RENEW_BLOCKLIST_SQL = f"""
SELECT "user", coalesce(bool_or(blocked), false) AS blocked
FROM (SELECT "user", blocked FROM blocklist UNION ALL SELECT "user", true FROM ({HEAVY_USERS_SQL}))
GROUP BY "user"
"""
