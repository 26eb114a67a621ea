"""Answers to searches and recommended products on rows made up for the tests, against plain versions."""

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import relational
from tallyflow.plans import answers
from tallyflow.plans.answers import best_answers, searched_queries
from tallyflow.plans.clicks import parse_click_lines
from tallyflow.plans.recommendations import recommend_products, share_found, user_products
from tallyflow.session import read_table


def scored(queries, lines, k):
    mean = sum(len(text.split()) for _, text in lines) / len(lines)
    found_in = Counter(word for _, text in lines for word in set(text.split()))
    out = []
    for query in queries:
        scores = []
        for line, text in lines:
            counts, length = Counter(text.split()), len(text.split())
            parts = [math.log(1 + (len(lines) - found_in[w] + 0.5) / (found_in[w] + 0.5)) * 2.2 * counts[w]
                     / (counts[w] + 0.3 + 0.9 * length / mean) for w in query.split() if w in counts]
            if parts:
                scores.append((-round(sum(parts), 6), line))
        out += [(query, rank, line, -score) for rank, (score, line) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k", [1, 3, 10])
def test_best_answers_equal_scoring_every_line(spark, k):
    """Some words stand in nearly all lines, many lines are alike, and some searches have common words only."""
    chosen = random.Random(5)

    def word():
        return f"w{int(chosen.paretovariate(0.6)) % 40}"

    lines = [(n, " ".join(word() for _ in range(chosen.choice([0, 1, 2, 5, 30])))) for n in range(600)]
    queries = sorted({" ".join(sorted({word() for _ in range(chosen.choice([1, 2, 3, 5]))})) for _ in range(80)} | {"w1 w2", "unseen"})
    found = best_answers(spark.createDataFrame([(q,) for q in queries], "query string"),
                         spark.createDataFrame(lines, "line_id long, value string"), k)
    rows = sorted(tuple(row) for row in found.collect())
    expected = scored(queries, lines, k)
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert [row[3] for row in rows] == pytest.approx([row[3] for row in expected], abs=2e-6)


def test_lines_of_a_common_word_are_dealt_to_many_tasks(spark, tmp_path, monkeypatch):
    """Each task writes a file; every line has the same word."""
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(answers, "run_folder", lambda *_: str(tmp_path))
    lines = [(n, "common" + " other" * (n % 3)) for n in range(2000)]
    found = best_answers(spark.createDataFrame([("common other",)], "query string"),
                         spark.createDataFrame(lines, "line_id long, value string"))
    assert sorted(tuple(row)[:3] for row in found.collect()) == [row[:3] for row in scored(["common other"], lines, 10)]
    sizes = spark.read.parquet(str(tmp_path / "words")).groupBy(F.input_file_name()).count().collect()
    assert max(row["count"] for row in sizes) < 200


def test_queries_are_sets_of_words(spark):
    lines = ["s1 Red, red shoes!", "s2 shoes RED", "s3", "s4 ", "s5 ...", "", " Zebra", "s6 é-e"]
    found = searched_queries(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert sorted(row["query"] for row in found.collect()) == ["e é", "red shoes", "zebra"]


def test_no_lines_and_no_queries(spark):
    queries, lines = spark.createDataFrame([("a",)], "query string"), spark.createDataFrame([(1, "a")], "line_id long, value string")
    assert best_answers(queries, lines.limit(0)).count() == 0
    assert best_answers(queries.limit(0), lines).count() == 0


def owned_by(spark, rows):
    """Clicks as (minute, user, product, category), with what each user owns."""
    start = dt.datetime(2026, 3, 2)
    return user_products(spark.createDataFrame(
        [(n, start + dt.timedelta(minutes=minute), *names) for n, (minute, *names) in enumerate(rows)],
        "click_id long, received_at timestamp, user string, product string, category string"))


def test_the_product_found_last_is_held_back(spark):
    owned = owned_by(spark, [(1, "a", "p", "x"), (2, "a", "q", "x"), (2, "a", "r", "x"), (2, "a", "r", "y"), (9, "a", "p", "x"),
                             (1, "b", "p", "x"), (3, "b", "", "x")])
    assert sorted(tuple(row) for row in owned.where("held_back").collect()) == [("a", "r", "x", True), ("a", "r", "y", True)]


def test_everyone_gets_new_products_of_their_taste(spark):
    """Readers click books and cooks click pots; one crawler knows all products but the one held back."""
    chosen = random.Random(2)
    rows = [(chosen.randrange(10_000), f"{kind}{user}", f"{kind}-{int(chosen.paretovariate(0.8)) % 40}", kind)
            for kind in ("book", "pot") for user in range(60) for _ in range(12)]
    rows += [(n, "crawler", f"{kind}-{n}", kind) for kind in ("book", "pot") for n in range(40)]
    owned = owned_by(spark, rows).cache()
    recommended = recommend_products(owned, general_taste=1.0).cache()
    learned = owned.where("not held_back").select("user", "product").distinct()
    assert recommended.join(learned, ["user", "product"]).count() == 0
    sizes = {row["user"]: row["count"] for row in recommended.groupBy("user").count().collect()}
    assert sizes.pop("crawler") == 1
    assert len(sizes) == 120 and set(sizes.values()) == {10}
    assert recommended.select("user", "rank").distinct().count() == recommended.select("user", "product").distinct().count()
    own_kind = recommended.where("user <> 'crawler' and rank = 1").select(
        F.avg((F.regexp_extract("user", "[a-z]+", 0) == F.regexp_extract("product", "[a-z]+", 0)).cast("int"))).first()[0]
    assert own_kind > 0.9


def test_recommendations_find_what_was_held_back(spark, tables_dir):
    owned = user_products(parse_click_lines(read_table(spark, tables_dir, "product_clicks"))).cache()
    popular = recommend_products(owned.withColumn("category", F.lit("all")))
    assert share_found(recommend_products(owned), owned) >= 0.9 * share_found(popular, owned)


def test_what_users_might_like_is_not_shuffled(spark, tmp_path):
    rows = [(f"u{n % 7}", f"p{n * n % 23}", f"c{n % 3}", False) for n in range(90)]
    spark.createDataFrame(rows, "user string, product string, category string, held_back boolean").distinct().write.parquet(
        str(tmp_path / "owned"))
    recommended = recommend_products(spark.read.parquet(str(tmp_path / "owned")), 3)
    plan = recommended._jdf.queryExecution().executedPlan().toString()
    assert "Generate explode" in plan
    assert "Exchange" not in plan[:plan.index("Generate explode")]
