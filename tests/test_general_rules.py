"""General cleaning rules, CSV texts, checked loads and the newer reports, against answers
worked out by hand. All rows are made up for the tests."""

import datetime as dt

from tillstar.operators import rules
from tillstar.plans import reports
from tillstar.plans.checked_load import publish_batches
from tillstar.schemas import  WAREHOUSE_SCHEMAS


def test_another_table_is_cleaned_by_its_own_rules(spark):
    plants = spark.createDataFrame(
        [("fern", 3.0), ("fern", 3.0), ("fern", 3.0), (None, None), (None, None), (" moss ", 1.0), ("9", 1.0), ("ivy", 0.0),
         ("ivy", float("nan"))], "name string, height double")
    chain = [rules.repeated("again"), rules.missing("empty", "name", "height"), rules.pattern("odd_name", "name", "^[a-z]+$"),
             rules.positive("flat", "height")]
    got = sorted((str(r.name), str(r.height), r.errors) for r in rules.clean_with_rules(plants, chain).collect())
    assert got == sorted([
        ("fern", "3.0", []), ("fern", "3.0", ["again"]), ("fern", "3.0", ["again"]), ("None", "None", ["again"]),
        ("None", "None", ["empty", "empty"]), ("moss", "1.0", []), ("9", "1.0", ["odd_name"]), ("ivy", "0.0", ["flat"]),
        ("ivy", "nan", ["flat"])])


def test_a_very_frequent_row_stays_whole(spark):
    table = spark.range(10_000).selectExpr("'x' as a")
    got = rules.clean_with_rules(table, [rules.repeated("again")]).groupBy("errors").count().collect()
    assert sorted((r.errors, r["count"]) for r in got) == [([], 1), (["again"], 9_999)]


def _headers(spark, rows):
    day = dt.date(2024, 1, 1)
    return spark.createDataFrame([(invoice, client, batch, 1, 1, day, "09:00:00", "Cash") for batch, invoice, client in rows],
                                 WAREHOUSE_SCHEMAS["orders"])


def test_batches_that_break_a_constraint_are_refused_whole(spark, scratch):
    ids = {"clients": 1, "salesmen": 1, "branches": 1}
    parents = {name: spark.range(1, n + 1).toDF(WAREHOUSE_SCHEMAS[name][0].name) for name, n in ids.items()}
    parents["etl_batch"] = spark.range(1, 9).toDF("batch_id")
    offered = _headers(spark, [
        (1, 10, 1), (1, 11, None),      # stored
        (2, 10, 1), (2, 12, 1),         # 10 is stored by batch 1
        (3, 12, 1),                     # stored, as batch 2 was refused
        (4, 13, 1), (4, 13, 1),         # repeats itself
        (5, 14, 7), (5, 12, 1),         # unknown client, and 12 is stored by batch 3
        (9, 15, 1)])                    # unknown batch
    got = publish_batches(offered, parents, f"{scratch}/orders")
    assert {r.batch_id: (r.offered, r.repeated_keys, r.dangling, r.published) for r in got.collect()} == {
        1: (2, 0, 0, True), 2: (2, 1, 0, False), 3: (1, 0, 0, True), 4: (2, 1, 0, False), 5: (2, 1, 1, False),
        9: (1, 0, 1, False)}
    stored = spark.read.parquet(f"{scratch}/orders/orders").collect()
    assert sorted(r.invoice_id for r in stored) == [10, 11, 12]


def _sales(spark, rows):
    return spark.createDataFrame(
        [(i, "North", "Avon", product, "Home", float(price), units, dt.date(2024, 1, day), dt.datetime(2024, 2, 1), "f", n)
         for n, (i, product, price, units, day) in enumerate(rows)],
        "invoice_id int, branch_name string, city string, product_name string, product_line string, product_price float, "
        "amount int, order_date date, file_modified_at timestamp, file_path string, row_idx long")


def test_units_before_and_after_a_price_change(spark):
    sales = _sales(spark, [(1, "a", 5, 4, 1), (2, "a", 5, 2, 3), (3, "a", 6, 3, 5), (4, "a", 5, 8, 7), (5, "b", 1, 1, 8)])
    got = {(r.product_name, r.date_from.day): (r.price, r.units, r.days, r.units_per_day, r.previous_price,
                                               r.previous_units_per_day) for r in reports.price_change_effect(sales).collect()}
    assert got == {("a", 1): (5, 6, 4, 1.5, None, None), ("a", 5): (6, 3, 2, 1.5, 5, 1.5), ("a", 7): (5, 8, 2, 4, 6, 1.5),
                   ("b", 8): (1, 1, 1, 1, None, None)}


def test_products_of_one_invoice(spark):
    sales = _sales(spark, [(1, "a", 1, 1, 1), (1, "b", 1, 1, 1), (1, "b", 1, 1, 1), (2, "a", 1, 1, 1), (3, "b", 1, 1, 1),
                           (4, "c", 1, 1, 1)])
    got = [tuple(r) for r in reports.products_bought_together(sales).collect()]
    assert got == [("a", "b", 1, 2, 2, 1.0)]
