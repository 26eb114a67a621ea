"""Ad click-log jobs: keying clicks by user and filtering them against a blocklist.

An ad click line is ``yyyyMMdd user``; the user is the token at zero-based position 1 of the
single-space split (Java rules). A user is blocked when some blocklist row names exactly that user
(case-sensitive) with ``blocked = true``; null and false flags never block, and repeated blocklist
rows never duplicate or resurrect a click.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyflow.functions import field_at, split_tokens
from tallyflow.operators import exclude_flagged, flagged_keys, from_collection
from tallyflow.plans import sql_fragments as q
from tallyflow.session import read_table

# The in-code blocklist used when none is given: one bot account, blocked.
DEFAULT_LITERAL_BLOCKLIST = [("promo_bot9", True)]


def click_user(line: str = "line"):
    return field_at(split_tokens(line), 1)


def key_ad_clicks_by_user(clicks: DataFrame, line: str = "line") -> DataFrame:
    """``(ad_click_id, user, line)``: the user field as key, the whole line kept."""
    return clicks.select("ad_click_id", click_user(line).alias("user"), line)


def filter_blocked_clicks(clicks: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Clicks whose user is not blocked, rows unchanged; lines without a user pass."""
    return exclude_flagged(clicks, click_user(), blocklist, "user", "blocked")


def filter_by_literal_blocklist(clicks: DataFrame,
                                pairs: Iterable[tuple[str, bool]] = DEFAULT_LITERAL_BLOCKLIST) -> DataFrame:
    """``(ad_click_id, line)`` of clicks not blocked by an in-code list of (user, blocked) pairs."""
    listed = from_collection(clicks.sparkSession, list(pairs), "user string, blocked boolean")
    return filter_blocked_clicks(clicks, listed).select("ad_click_id", "line")


def blocked_users_seen(clicks: DataFrame, blocklist: DataFrame) -> DataFrame:
    """``(user)``: blocked users that appear in at least one click line.

    Clicks are semi-joined against the blocked users, and only the matching users are de-duplicated.
    """
    blocked = flagged_keys(blocklist, "user", "blocked")
    users = clicks.select(click_user().alias("user"))
    return users.join(blocked, "user", "left_semi").distinct()


def key_ad_clicks_by_user_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(ad_click_id, user, line)``: the user field as key, the whole line kept. Reads ad_clicks
    from ``tables_dir``.
    """
    return key_ad_clicks_by_user(read_table(spark, tables_dir, "ad_clicks"))


def filter_by_literal_blocklist_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(ad_click_id, line)`` of clicks not blocked by an in-code list of (user, blocked) pairs.
    Reads ad_clicks from ``tables_dir``.
    """
    return filter_by_literal_blocklist(read_table(spark, tables_dir, "ad_clicks"))


def blocked_users_seen_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(user)``: blocked users that appear in at least one click line. Reads ad_clicks, blocklist
    from ``tables_dir``.
    """
    return blocked_users_seen(read_table(spark, tables_dir, "ad_clicks"),
                              read_table(spark, tables_dir, "blocklist"))


KEY_AD_CLICKS_BY_USER_SQL = f"""
SELECT ad_click_id, {q.java_field('line', 1)} AS "user", line FROM ad_clicks
"""

FILTER_BY_LITERAL_BLOCKLIST_SQL = f"""
SELECT ad_click_id, line FROM ad_clicks
WHERE {q.java_field('line', 1)} IS DISTINCT FROM 'promo_bot9'
"""

BLOCKED_USERS_SEEN_SQL = f"""
SELECT DISTINCT b."user" FROM blocklist b
WHERE b.blocked AND EXISTS (SELECT 1 FROM ad_clicks a WHERE {q.java_field('a.line', 1)} = b."user")
"""
