"""The cleaning rules on hand-built rows with known outcomes."""

import re

from tillstar.operators.quality import judge_rows, kept_rows, rejected_rows
from tillstar.plans.cleaning import clean_feed, errors_json

from tests.feeds import feed_frame, row

CASES = [
    (row(), []),
    (row(unit_price="10.0"), ["duplicate"]),
    (row(city="", payment=""), ["missing_value", "missing_value"]),
    (row(last_name="NA"), ["missing_value"]),
    (row(email="bad", quantity="-1"), ["invalid_email"]),
    (row(phone_number="-5"), ["invalid_phone"]),
    (row(phone_number="0155"), []),
    (row(first_name="9da", last_name="_x"), ["invalid_person_name"]),
    (row(first_name="A1!"), []),
    (row(first_name="  Ada  "), []),
    (row(unit_price="0", quantity="-1"), ["negative_value"]),
    (row(quantity="3.7"), []),
    (row(quantity="0.5"), ["negative_value"]),
]


def test_rule_outcomes(spark):
    feed = feed_frame(spark, {"f.csv": [values for values, _ in CASES]})
    judged = {r.row_idx: list(r.errors) for r in judge_rows(feed).collect()}
    assert judged == {i: expected for i, (_, expected) in enumerate(CASES)}


def test_kept_values(spark):
    feed = feed_frame(spark, {"f.csv": [values for values, _ in CASES]})
    kept, rejected = clean_feed(feed)
    rows = {r.row_idx: r for r in kept.collect()}
    assert rows[6].client_phone == "+155"
    assert rows[11].amount == 3
    assert rows[9].client_fname == "Ada"
    assert rows[0].product_price == 10.0 and rows[0].invoice_id == 100
    assert str(rows[0].order_date) == "2024-01-01" and rows[0].order_time == "09:00:00"
    assert kept.count() + rejected.count() == feed.count()


def test_bad_values_reject_only_their_row(spark):
    cases = {
        "inv.csv": (row(invoice_id="abc"), "invalid_invoice_id"),
        "price.csv": (row(unit_price="abc"), "invalid_price"),
        "qty.csv": (row(quantity="abc"), "invalid_quantity"),
        "date.csv": (row(sale_date="2024-02-30"), "invalid_date"),
        "time.csv": (row(sale_time="25:00:00"), "invalid_time"),
        "phone.csv": (row(phone_number="abc"), "invalid_phone"),
    }
    feed = feed_frame(spark, {name: [row(), bad] for name, (bad, _) in cases.items()})
    got = {(r.source_file, r.row_idx): list(r.errors) for r in judge_rows(feed).collect()}
    for name, (_, error) in cases.items():
        assert got[(name, 0)] == []
        assert got[(name, 1)] == [error]


def test_float_written_numbers_are_repaired(spark):
    feed = feed_frame(spark, {"f.csv": [row(invoice_id="100.0", quantity="2.0", phone_number="15550001.0",
                                            email=" ada@example.com\t")]})
    kept, _ = clean_feed(feed)
    r = kept.first()
    assert (r.invoice_id, r.amount, r.client_phone, r.client_email) == (100, 2, "+15550001", "ada@example.com")


def test_dates_times_and_numbers(spark):
    feed = feed_frame(spark, {"f.csv": [
        row(sale_date="2023-7-4", sale_time="9:5:7"),
        row(invoice_id="101", sale_date="31/12/2023"),
        row(invoice_id="102", sale_time="12:00"),
        row(invoice_id="103", sale_time="noon"),
        row(invoice_id="1e3", unit_price="12,50"),
        row(invoice_id="104", quantity="1e1", unit_price="inf"),
        row(invoice_id="99999999999"),
    ]})
    got = {r.row_idx: r for r in judge_rows(feed).collect()}
    assert list(got[0].errors) == [] and str(got[0].order_date) == "2023-07-04" and got[0].order_time == "09:05:07"
    assert list(got[1].errors) == ["invalid_date"]
    assert list(got[2].errors) == ["invalid_time"]
    assert list(got[3].errors) == ["invalid_time"]
    assert list(got[4].errors) == ["invalid_price"]
    assert list(got[5].errors) == ["invalid_price"]
    assert list(got[6].errors) == ["invalid_invoice_id"]


def test_duplicates_are_per_file_and_numeric(spark):
    feed = feed_frame(spark, {"a.csv": [row(), row(invoice_id="100.0", quantity="2.00"), row(city=None)],
                              "b.csv": [row()]})
    got = {(r.source_file, r.row_idx): list(r.errors) for r in judge_rows(feed).collect()}
    assert got[("a.csv", 1)] == ["duplicate"]
    assert got[("b.csv", 0)] == []
    assert got[("a.csv", 2)] == ["missing_value"]


def test_errors_json_is_one_object_in_numeric_key_order(spark):
    import json
    feed = feed_frame(spark, {"f.csv": [values for values, _ in CASES]})
    _, rejected = clean_feed(feed)
    text = errors_json(rejected).first().errors_json
    parsed = json.loads(text)
    assert list(parsed) == sorted(parsed, key=int)
    assert parsed["1"] == ["duplicate"] and parsed["2"] == ["missing_value", "missing_value"]


def test_generated_code_is_small_enough_to_be_compiled(spark, capsys):
    """The JVM never compiles a method of more than 8,000 bytes, which makes it many times slower."""
    judged = judge_rows(feed_frame(spark, {"a.csv": [row()]}))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for rows in (kept_rows(judged), rejected_rows(judged)):
            rows.explain("codegen")
            sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
            assert sizes and max(sizes) <= 8000, sizes
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
