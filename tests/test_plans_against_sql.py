"""Every table-reading job compared with its DuckDB reference SQL, on sf0.01 and on the odd tables."""

import pytest

from tallyflow.plans import  clicks, search, words
from tallyflow.streaming import jobs as streams


def test_words_by_frequency_comes_back_in_position_order(spark, tables_dir):
    positions = [r.position for r in words.words_by_frequency_from_tables(spark, tables_dir).collect()]
    assert positions == list(range(1, len(positions) + 1))


def test_hot_products_stream_equals_batch(spark, tables_dir):
    from collections import Counter

    batch = clicks.hot_products_per_window_from_tables(spark, tables_dir)
    stream = streams.stream_hot_products_from_tables(spark, tables_dir)
    assert batch.columns == stream.columns
    assert Counter(tuple(r) for r in batch.collect()) == Counter(tuple(r) for r in stream.collect())


def test_approx_distinct_users_within_allowed_error(spark, tables_dir):
    from tests.compare import duckdb_rows

    got = {r.category: r.users_estimate for r in clicks.approx_distinct_users_per_category_from_tables(
        spark, tables_dir).collect()}
    _, exact_rows = duckdb_rows(f"""
        SELECT category, count(DISTINCT "user") FROM ({clicks.PARSE_CLICK_LINES_SQL})
        WHERE category IS NOT NULL GROUP BY category""", tables_dir)
    exact = dict(exact_rows)
    assert set(got) == set(exact)
    for category, n in exact.items():
        assert abs(got[category] - n) <= max(0.1 * n, 3)


def test_approx_top_terms_within_allowed_error(spark, tables_dir):
    from tests.compare import duckdb_rows

    got = {r.term: r.count_estimate for r in search.approx_top_terms_from_tables(spark, tables_dir).collect()}
    _, exact_rows = duckdb_rows(f"""
        SELECT term, count(*) FROM ({search.SEARCH_TERMS_SQL}) WHERE term IS NOT NULL GROUP BY term
        ORDER BY 2 DESC, 1""", tables_dir)
    exact = dict(exact_rows)
    total = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    assert len(got) == min(10, len(exact))
    for term, estimate in got.items():
        assert abs(exact[term] - estimate) <= 0.01 * total
    for term, n in exact.items():
        if n > c10 + 0.02 * total:
            assert term in got


def test_hot_terms_stream_equals_batch(spark, tables_dir):
    from collections import Counter

    batch = search.hot_terms_per_window_from_tables(spark, tables_dir)
    stream = streams.stream_hot_terms_from_tables(spark, tables_dir)
    assert batch.columns == stream.columns
    assert Counter(tuple(r) for r in batch.collect()) == Counter(tuple(r) for r in stream.collect())
