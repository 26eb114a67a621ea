"""Physical plans: pushed filters, pruned columns, partial top-k and no Python on the hot path."""

from pyspark.sql import functions as F

from tallyflow.plans import clicks, scores, search, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_products_use_partial_group_limit_and_no_python(spark, tables_dir):
    plan = _plan(clicks.top_products_per_category_from_tables(spark, tables_dir))
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, tables_dir):
    plan = _plan(clicks.clicks_per_category_from_tables(spark, tables_dir))
    assert "ReadSchema: struct<line:string>" in plan


def test_aggregates_combine_before_the_shuffle(spark, tables_dir):
    plan = _plan(words.word_count_from_tables(spark, tables_dir))
    assert plan.count("HashAggregate") >= 2
    plan = _plan(scores.scores_by_class_from_tables(spark, tables_dir))
    assert "partial_count" in plan


def test_hourly_terms_stay_in_codegen(spark, tables_dir):
    plan = _plan(search.hot_terms_per_hour_from_tables(spark, tables_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filter_pushdown_for_threshold(spark, tables_dir):
    df = spark.read.parquet(f"{tables_dir}/people.parquet").where(F.col("age") >= 80).select("name")
    assert "GreaterThanOrEqual(age,80)" in _plan(df)


def test_top_scores_limit_each_class_before_the_shuffle(spark, tables_dir):
    plan = _plan(scores.top_scores_from_tables(spark, tables_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_sliding_windows_count_panes_before_expanding(spark, tables_dir):
    plan = _plan(clicks.hot_products_per_window_from_tables(spark, tables_dir))
    assert "partial_count" in plan and "Expand" not in plan
