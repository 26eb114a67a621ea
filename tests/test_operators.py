"""Operators against small hand-made inputs and brute-force answers."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tallyflow.operators import (
    exclude_flagged, filter_in, group_values, mark_flagged, number_rows, observed_total,
    top_n_per_group, top_values_per_group, total, union_all,
)
from tallyflow.operators.sketches import approx_distinct, heavy_hitters


def test_top_values_keep_ties_and_pad(spark):
    df = spark.createDataFrame([("x", 70), ("x", 90), ("x", 90), ("x", 80), ("y", 60), ("z", None)],
                               "k string, v int")
    got = {r.k: r.vals for r in top_values_per_group(df, "k", "v", 3, "vals").collect()}
    assert got == {"x": [90, 90, 80], "y": [60, None, None]}


def test_top_values_many_equal(spark):
    df = spark.createDataFrame([("x", 5)] * 10 + [("x", 9)], "k string, v int")
    assert top_values_per_group(df, "k", "v", 3, "vals").first().vals == [9, 5, 5]


def test_top_n_breaks_ties_by_item(spark):
    df = spark.createDataFrame([("g", "d", 2), ("g", "c", 1), ("g", "b", 1), ("g", "a", 1)],
                               "g string, item string, n long")
    got = [(r.item, r["rank"]) for r in top_n_per_group(df, ["g"], "n", "item", 3).orderBy("rank").collect()]
    assert got == [("d", 1), ("a", 2), ("b", 3)]


def test_exclude_flagged_with_repeated_and_conflicting_flags(spark):
    clicks = spark.createDataFrame([(1, "p"), (2, "q"), (3, "r"), (4, None), (5, "s")], "id int, user string")
    flags = spark.createDataFrame([("p", True), ("q", False), ("s", True), ("s", False), ("s", True),
                                   ("r", None)], "user string, blocked boolean")
    kept = exclude_flagged(clicks, F.col("user"), flags, "user", "blocked")
    assert sorted(r.id for r in kept.collect()) == [2, 3, 4]
    marked = mark_flagged(clicks, F.col("user"), flags, "user", "blocked", "blocked")
    assert sorted((r.id, r.blocked) for r in marked.collect()) == [
        (1, True), (2, False), (3, False), (4, False), (5, True)]


def test_union_casts_mixed_types(spark):
    a = spark.createDataFrame([("x",), ("4",)], "value string")
    b = spark.createDataFrame([(4,), (5,)], "n int")
    assert Counter(r.value for r in union_all(a, b).collect()) == Counter(["x", "4", "4", "5"])


def test_filter_in_quotes_and_empty_list(spark):
    df = spark.createDataFrame([("O'Neil",), ("b",), (None,), ("",)], "name string")
    assert [r.name for r in filter_in(df, "name", ["O'Neil", "O'Neil", ""]).collect()] == ["O'Neil", ""]
    assert filter_in(df, "name", []).count() == 0


def test_total_does_not_wrap_and_is_null_when_empty(spark):
    df = spark.createDataFrame([(2147483647,), (1,)], "v int")
    assert total(df, "v").first().total == 2147483648
    assert total(df.where("v < 0"), "v").first().total is None


def test_observed_total_is_gathered_in_the_same_pass(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 6)] + [(None,)], "v int")
    rows, observation = observed_total(df, "v")
    assert rows.count() == 6
    assert observation.get["total"] == 15


def test_group_values_sorted_with_duplicates(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 3), ("b", 2), ("a", None)], "k string, v int")
    assert {r.k: r.vals for r in group_values(df, "k", "v", "vals").collect()} == {"a": [1, 3, 3], "b": [2]}


def test_number_rows_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(f"w{i}", rnd.randint(1, 30)) for i in range(500)]
    df = spark.createDataFrame(rows, "word string, count long").repartition(7)
    numbered = number_rows(df, [F.col("count").desc(), F.col("word").asc()])
    got = [(r.position, r.word, r["count"]) for r in numbered.collect()]
    expected = [(i + 1, w, c) for i, (w, c) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])))]
    assert got == expected


def test_heavy_hitters_error_bound(spark):
    rnd = random.Random(3)
    items = [f"t{min(int(rnd.paretovariate(1.1)), 5000)}" for _ in range(20000)]
    df = spark.createDataFrame([(x,) for x in items], "term string").repartition(5)
    counters = 50
    exact = Counter(items)
    bound = len(items) / (counters + 1)
    got = {r.item: r["count"] for r in heavy_hitters(df, "term", counters).collect()}
    for item, est in got.items():
        assert 0 <= exact[item] - est <= bound
    for item, n in exact.items():
        if n > bound:
            assert item in got


def test_approx_distinct_close(spark):
    rows = [("a", f"u{i % 900}") for i in range(5000)] + [("b", "u1"), ("b", "u2")]
    got = {r.g: r.n for r in approx_distinct(spark.createDataFrame(rows, "g string, u string"),
                                             ["g"], "u", "n").collect()}
    assert abs(got["a"] - 900) <= 90 and got["b"] == 2


def test_heavy_hitters_of_equally_frequent_items(spark):
    df = spark.createDataFrame([(f"t{k % 300}",) for k in range(3000)], "term string").coalesce(1)
    got = {r.item: r["count"] for r in heavy_hitters(df, "term", 200).collect()}
    assert len(got) == 200
    assert all(10 - 3000 / 201 <= n <= 10 for n in got.values())


def test_parse_fields_policies(spark):
    from tallyflow.operators import parse_fields
    import pytest

    # Lines made up for the test: extra field, missing field, fraction.
    df = spark.createDataFrame([("x 9 extra",), ("y",), ("z 1.5",)], "line string")
    fields = [("key", 0, "string"), ("n", 1, "int")]
    assert [tuple(r) for r in parse_fields(df, "line", fields, on_malformed="drop").collect()] == [("x", 9)]
    assert sorted(tuple(r) for r in parse_fields(df, "line", fields).collect()) == [
        ("x", 9), ("y", None), ("z", None)]
    with pytest.raises(Exception):
        parse_fields(df, "line", fields, on_malformed="fail").collect()


def test_sql_over_views_binds_values(spark):
    from tallyflow.operators import sql_over_views

    df = spark.createDataFrame([(1, "O'Neil"), (2, "b")], "id long, name string")
    got = sql_over_views(spark, {"named": df}, "SELECT id FROM named WHERE name = :n", {"n": "O'Neil"})
    assert [r.id for r in got.collect()] == [1]


def test_preview_orders_and_limits(spark):
    from tallyflow.operators import preview

    df = spark.createDataFrame([("a", 1), ("b", 3), ("c", 3)], "w string, n long")
    assert [r.w for r in preview(df, [F.col("n").desc(), F.col("w")], 2, show=False)] == ["b", "c"]


def test_parse_json_column(spark):
    from tallyflow.functions.json import parse_json_column

    df = spark.createDataFrame([('{"name": "a", "age": 19}',), ('{"name": "b", "age": "19"}',), ("{",)], "j string")
    got = [r[0] for r in df.select(parse_json_column("j", {"name": "string", "age": "int"})).collect()]
    assert [None if g is None else tuple(g) for g in got] == [("a", 19), ("b", None), None]


def test_observed_score_total_written_in_one_pass(spark, tmp_path):
    from tallyflow.plans.scores import observed_score_total_to, parse_score_lines

    # Score lines made up for the test, with a malformed one.
    lines = spark.createDataFrame([(1, "a 5"), (2, "b x"), (3, "a 2147483647")], "line_id long, value string")
    rows, score_total = observed_score_total_to(parse_score_lines(lines), str(tmp_path / "rows"))
    assert score_total == 2147483652
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "a", 5), (2, "b", None), (3, "a", 2147483647)]


def test_threshold_and_join_with_quotes_and_nulls(spark):
    from tallyflow.plans.students import qualify_and_enrich

    # Names made up for the test; one carries an apostrophe.
    scores = spark.createDataFrame([("O'Neil", 80), ("b", 79), ("c", 95), ("d", None)], "name string, score int")
    ages = spark.createDataFrame([("O'Neil", 20), ("b", 21)], "name string, age int")
    assert [tuple(r) for r in qualify_and_enrich(scores, ages).collect()] == [("O'Neil", 80, 20)]


def test_click_fields_keep_underscores(spark):
    from tallyflow.plans.clicks import parse_click_lines

    # A click line made up for the test.
    df = spark.createDataFrame([(1, None, "u1 usb_hub home_office")], "click_id long, received_at timestamp, line string")
    row = parse_click_lines(df).first()
    assert (row.user, row.product, row.category) == ("u1", "usb_hub", "home_office")


def test_json_objects_may_repeat_a_field(spark, tmp_path):
    from tallyflow.plans import students

    rows = spark.createDataFrame([(1, '{"name": "Aya", "score": 70, "score": 90}'), (2, '{"name": "Bo", "score": 81')], "line_id long, json string")
    good, bad = students.parse_student_scores_json(rows)
    assert [tuple(r) for r in good.collect()] == [(1, "Aya", 90)]
    assert [r.line_id for r in bad.collect()] == [2]
    infos = spark.createDataFrame([(1, '{"name": "Aya", "age": 1, "age": 20}')], "line_id long, json string")
    assert [tuple(r) for r in students.parse_student_infos_json(infos).collect()] == [(1, "Aya", 20)]
    found = students.qualify_and_enrich_json(spark, rows, infos, str(tmp_path / "out"))
    assert [tuple(r) for r in found.collect()] == [("Aya", 90, 20)]


def test_students_are_merged_whatever_their_spelling(spark):
    """The records are made up for the test."""
    from tallyflow.plans.student_records import merged_students, student_mentions

    lines = "line_id long, json string"
    scores = spark.createDataFrame([(1, '{"name": " Aya ", "score": 70}'), (2, '{"name": "AYA", "score": 71}'), (3, '{"name": "Bo"'),
                                    (4, '{"name": "  ", "score": 1}'), (5, '{"name": "\u00c9va", "score": "9"}')], lines)
    infos = spark.createDataFrame([(1, '{"name": "aya", "age": 20}'), (2, '{"name": "Aya", "age": 19}')], lines)
    hive = spark.createDataFrame([(1, "student_infos.txt", "Aya\x0119"), (2, "student_infos.txt", "Cy 18"), (3, "other.txt", "Di\x011"),
                                  (4, "student_scores.txt", "\\N\x015"), (5, "student_infos.txt", "aya\x0120")],
                                 "line_id long, file_name string, line string")
    mentions = student_mentions(scores, infos, hive)
    assert sorted(tuple(r) for r in merged_students(mentions).collect()) == [("aya", 20, 2, 2, 70.5), ("\u00e9va", None, 0, 0, None)]
    aside = mentions.where("student is null").select("source", "line_id").collect()
    assert sorted(tuple(r) for r in aside) == [("hive_lines", 2), ("hive_lines", 4), ("student_scores", 3), ("student_scores", 4)]
