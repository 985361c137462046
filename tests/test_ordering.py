"""Landing order, dense positions and surrogate keys."""

from pyspark.sql import functions as F

from tillstar.operators import dimensions, ordering

from tests.feeds import feed_frame, listing_frame, row


def test_running_position_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    out = ordering.running_position(df, ["k"], "pos", buckets=7)
    rows = sorted((r.k, r.pos) for r in out.collect())
    assert [p for _, p in rows] == list(range(5000))


def test_weighted_running_position(spark):
    df = spark.createDataFrame([(1, 3), (2, 5), (3, 2), (4, 7)], "k int, w int")
    got = {r.k: r.pos for r in ordering.running_position(df, ["k"], "pos", weight="w", buckets=3).collect()}
    assert got == {1: 0, 2: 3, 3: 8, 4: 10}


def test_source_row_index_follows_landing_order(spark):
    feed = feed_frame(spark, {"late.csv": [row(), row(invoice_id="7")], "early.csv": [row(), row(), row()]})
    listing = listing_frame(spark, [("late.csv", "2024-01-05 00:00:00"), ("early.csv", "2024-01-01 00:00:00")])
    got = {(r.source_file, r.row_idx): r.global_idx for r in ordering.source_row_index(feed, listing).collect()}
    assert got == {("early.csv", 0): 0, ("early.csv", 1): 1, ("early.csv", 2): 2,
                   ("late.csv", 0): 3, ("late.csv", 1): 4}


def test_new_branch_ids_follow_first_appearance(spark):
    clean = spark.createDataFrame(
        [("b.csv", 0, "West", "Avon"), ("a.csv", 1, "East", "Bath"), ("a.csv", 0, "North", "Avon"),
         ("b.csv", 1, "North", "Avon"), ("a.csv", 2, "North", "Cork")],
        "source_file string, row_idx long, branch_name string, city string")
    listing = listing_frame(spark, [("a.csv", "2024-01-01 00:00:00"), ("b.csv", "2024-01-02 00:00:00")])
    existing = spark.createDataFrame([(5, "North", "Avon")], "branch_id long, branch_name string, city string")
    clean = ordering.with_file_order(clean, listing)
    got = {(r.branch_name, r.city): r.branch_id for r in dimensions.load_branches(clean, existing).collect()}
    assert got == {("East", "Bath"): 6, ("North", "Cork"): 7, ("West", "Avon"): 8}
