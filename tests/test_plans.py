"""Physical plans stay on the JVM and avoid all-pairs joins."""

import pytest

from tillstar import jobs
from tillstar.plans import reports
from tests.feeds import feed_frame, listing_frame, row

PLANNED = ["orders_details", "error_log_by_row", "daily_branch_sales", "load_clients", "resolve_order_lines",
           "scd2_change_points", "client_purchase_summary", "shared_phone_clients", "replayed_files"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_or_all_pairs_join(spark, tiny_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tiny_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filters_and_columns_reach_the_scan(spark, tiny_dir):
    df = jobs.invoice_branch_collisions(spark, tiny_dir)
    plan = _plan(df)
    assert "ReadSchema: struct<invoice_id:int,branch_id:bigint>" in plan


def test_cleaning_does_not_shuffle_the_feed(spark, tiny_dir):
    # without a threshold, as with a large feed, Spark broadcasts nothing on its own
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.error_log_by_row(spark, tiny_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_price_change_effect_cleans_the_feed_once(spark, tiny_dir):
    df = jobs.price_change_effect(spark, tiny_dir)
    # what is left reads the stored days only
    assert "FileScan" not in _plan(df)


def test_replayed_files_shuffles_only_rows_of_paired_files(spark):
    feed = feed_frame(spark, {"a.csv": [row(), row(city="Bree")], "b.csv": [row(), row(city="Bree")], "c.csv": [row()]})
    listing = listing_frame(spark, [("a.csv", "2024-01-02 08:00:00"), ("b.csv", "2024-01-03 08:00:00"), ("c.csv", "2024-01-04 08:00:00")])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = reports.replayed_files(feed, listing)
        plan = _plan(found)
        rows = [tuple(r) for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert rows == [("b.csv", "a.csv", 2)]
    # both sides meet their pairs before they are shuffled to meet each other
    assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") == 3
