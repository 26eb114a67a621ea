"""Visits and related terms on rows made up for the tests, against plain versions."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from tallyflow.operators import relational
from tallyflow.plans.related import related_terms
from tallyflow.plans.visits import user_visits

MONDAY = dt.datetime(2026, 3, 2)


def clicks_at(spark, rows):
    """Clicks as (click_id, minutes after midnight, user, product)."""
    return spark.createDataFrame([(n, MONDAY + dt.timedelta(minutes=m), user, product, "c") for n, m, user, product in rows],
                                 "click_id long, received_at timestamp, user string, product string, category string")


def minutes(moment):
    return (moment - MONDAY).total_seconds() / 60


def test_a_visit_ends_after_more_than_half_an_hour(spark):
    rows = [(1, 10, "a", "p"), (2, 40, "a", "q"), (3, 70 + 1 / 60, "a", "p"), (4, 100, "a", "p"), (4, 100, "a", "p"),
            (5, 1430, "a", "p"), (6, 1450, "a", "r"), (7, 1450, "a", "r"), (8, 20, "b", "p"), (9, 30, "a", "")]
    found = sorted((v["user"], minutes(v["visit_start"]), minutes(v["visit_end"]), v["clicks"], v["products"])
                   for v in user_visits(clicks_at(spark, rows)).collect())
    assert found == [("a", 10, 40, 2, 2), ("a", 70 + 1 / 60, 100, 2, 1), ("a", 1430, 1450, 3, 2), ("b", 20, 20, 1, 1)]


def test_visits_of_a_user_who_never_stops(spark):
    """One user makes most of the clicks; their only visit lasts two days and is put together from hours."""
    rows = [(n, n, "crawler", f"p{n % 50}") for n in range(2880)] + [(5000 + n, 31 * n, "slow", "p") for n in range(90)]
    visits = user_visits(clicks_at(spark, rows))
    found = [tuple(v)[3:] for v in visits.where("user = 'crawler'").collect()]
    assert found == [(2880, 50)]
    assert visits.where("user = 'slow'").count() == 90
    plan = visits._jdf.queryExecution().toString()
    assert "hashpartitioning(user" in plan and "hour" in plan


def most_alike(sessions, k):
    by_term = defaultdict(set)
    for session, term in sessions:
        by_term[term].add(session)
    out = []
    for term, own in by_term.items():
        others = [(-len(own & theirs) / len(own | theirs), -len(own & theirs), other)
                  for other, theirs in by_term.items() if other != term and own & theirs]
        out += [(term, rank, other, -both, -likeness) for rank, (likeness, both, other) in enumerate(sorted(others)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("busy_terms", [3, 8, 1000])
def test_busy_sessions_lose_no_related_term(spark, busy_terms):
    chosen = random.Random(3)
    sessions = {(f"s{s}", f"t{int(chosen.paretovariate(0.7)) % 60}") for s in range(60) for _ in range(chosen.choice([1, 2, 3, 9, 40]))}
    terms = spark.createDataFrame(sorted(sessions), "session string, term string")
    found = sorted(tuple(row) for row in related_terms(terms, 3, busy_terms).collect())
    assert found == most_alike(sessions, 3)


def test_a_session_with_very_many_terms(spark):
    """All pairs of its 100,000 terms would be ten thousand million rows."""
    crawler = spark.range(100_000).selectExpr("'crawler' as session", "format_string('t%06d', id) as term")
    others = spark.createDataFrame([("s", "t000007"), ("s", "t099999")], "session string, term string")
    found = related_terms(crawler.unionByName(others))
    assert found.count() == 300_000
    best = {row["term"]: row["related_term"] for row in found.where("rank = 1").collect()}
    assert (best["t000007"], best["t099999"]) == ("t099999", "t000007")
    assert (best["t000000"], best["t000001"], best["t050000"]) == ("t000001", "t000000", "t000000")


def test_more_clicks_mean_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 4)
    clicks = clicks_at(spark, [(n, 45 * n, f"u{n % 5}", "p") for n in range(50)])
    visits = user_visits(clicks)
    assert visits.rdd.getNumPartitions() == 13
    assert visits.count() == 50
