"""Tables that outlive a job: repeated loads, interrupted ones, and versions that change in one step. The
clicks are made up for the tests."""

import datetime as dt

import pytest

from tallyflow.plans.ads import filter_blocked_clicks
from tallyflow.plans.blocklist import renew_blocklist
from tallyflow.plans.click_store import DAILY_CLICK_STORE_SQL, SET_ASIDE_CLICKS_SQL, load_clicks, set_aside_clicks, stored_clicks
from tallyflow.session import read_table
from tallyflow.sources.versions import current, latest_release, publish

from tests.compare import assert_same_rows

MONDAY = dt.datetime(2026, 3, 2)


def test_loading_again_changes_nothing(spark, tables_dir, tmp_path):
    lines = read_table(spark, tables_dir, "product_clicks")
    store = str(tmp_path / "store")
    load_clicks(lines.where("click_id % 3 = 0"), store)
    load_clicks(lines.orderBy("line"), store)
    files = {path for path in (tmp_path / "store").rglob("*.parquet")}
    load_clicks(lines, store)
    assert_same_rows(stored_clicks(spark, store), DAILY_CLICK_STORE_SQL, tables_dir)
    assert_same_rows(set_aside_clicks(spark, store), SET_ASIDE_CLICKS_SQL, tables_dir)
    assert files <= set((tmp_path / "store").rglob("*.parquet"))
    assert (tmp_path / "store" / "clicks" / "day=2026-03-02").is_dir()


def test_a_load_that_broke_off_is_completed(spark, tables_dir, tmp_path, monkeypatch):
    """The first load ends between the two tables, and of the first one only some files have arrived."""
    lines = read_table(spark, tables_dir, "product_clicks")
    store = str(tmp_path / "store")
    with monkeypatch.context() as broken:
        broken.setattr("tallyflow.plans.click_store.set_aside_clicks", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_clicks(lines, store)
    written = sorted((tmp_path / "store" / "clicks").rglob("part-*.parquet"))
    for file in written[::2]:
        file.rename(file.with_name("_" + file.name))
    assert stored_clicks(spark, store).count() < spark.read.parquet(f"{tables_dir}/product_clicks.parquet").count() * 0.9
    load_clicks(lines, store)
    assert_same_rows(stored_clicks(spark, store), DAILY_CLICK_STORE_SQL, tables_dir)
    assert_same_rows(set_aside_clicks(spark, store), SET_ASIDE_CLICKS_SQL, tables_dir)


def test_readers_see_whole_versions_only(spark, tmp_path):
    folder = str(tmp_path / "list")
    assert current(spark, folder, "n bigint").count() == 0
    with pytest.raises(FileNotFoundError):
        current(spark, folder)
    assert publish(spark.range(3), folder) == 1
    before = current(spark, folder)
    # A version that was being written when its job died.
    spark.range(100).write.parquet(f"{folder}/versions/2-lost")
    assert latest_release(spark, folder)[0] == 1
    assert publish(before.selectExpr("id + 10 as id"), folder) == 2
    assert sorted(row["id"] for row in current(spark, folder).collect()) == [10, 11, 12]
    assert sorted(row["id"] for row in before.collect()) == [0, 1, 2]


def test_filters_take_up_the_renewed_blocklist(spark, tmp_path):
    folder = str(tmp_path / "blocklist")
    listed = spark.createDataFrame([("old", True), ("old", False), ("fine", None), ("fine", None)], "user string, blocked boolean")
    rows = [(n, MONDAY, f"20260302 user{n}") for n in range(198)] + [(1000, MONDAY, "20260302 bot"), (1001, MONDAY, "20260302 bot"),
                                                                      (1001, MONDAY, "20260302 bot"), (1002, MONDAY, "20260302")]
    clicks = spark.createDataFrame(rows, "ad_click_id long, received_at timestamp, line string")
    found = {row["user"]: row["blocked"] for row in renew_blocklist(spark, clicks, folder, listed).collect()}
    assert found == {"old": True, "fine": False, "bot": True}
    assert filter_blocked_clicks(clicks, current(spark, folder)).count() == 199
    # Nobody is unblocked by a quiet day.
    assert renew_blocklist(spark, clicks.limit(0), folder).where("blocked").count() == 2
