"""Cells that take a short way through the parsing, and those that must not."""

import pytest
from pyspark.sql import functions as F

from tests.feeds import feed_frame, row
from tillstar.functions import normalize_phone, parse_number, strip_space
from tillstar.operators.quality import judge_rows, name_ok

# made up for the test
CELLS = ["12", "12\n", "\x8512", "12 ", "12.", ".5", "1e3", "+7", "-7", "inf", "1d", " 3.50 ", "　x", "x\xa0", "é", " é ", "~", "\x7f", "",
         "0", "00.0", ".0", "+.0", "+0155.0", "1.0.0", "Ada", "[a", "`a", "zed", "{z", "Zed"]


@pytest.fixture(scope="module")
def parsed(spark):
    cells = spark.createDataFrame([(c,) for c in CELLS], "c string")
    old_phone = F.concat(F.lit("+"), F.regexp_replace(F.regexp_replace("c", r"\.0\z", ""), r"(?U)^\+?0*(?=\d)", ""))
    return cells.select("c", strip_space("c").alias("text"), parse_number("c").alias("number"), name_ok(F.col("c")).alias("name"),
                        normalize_phone("c").alias("phone"), old_phone.alias("two_steps")).collect()


def test_short_ways_give_the_same_values(parsed):
    numbers = {"12": 12, "12\n": 12, "\x8512": 12, "12 ": 12, "12.": 12, ".5": .5, "1e3": 1000, "+7": 7, "-7": -7, " 3.50 ": 3.5,
               "0": 0, "00.0": 0, ".0": 0, "+.0": 0, "+0155.0": 155}
    for r in parsed:
        assert r.text == r.c.strip(), r
        assert r.number == numbers.get(r.c), r
        assert r.name == (r.c[:1].isascii() and r.c[:1].isalpha()), r
        assert r.phone == r.two_steps, r


def test_numbers_are_compared_only_where_all_other_columns_agree(spark):
    feed = feed_frame(spark, {"a.csv": [row(quantity="2"), row(quantity="3"), row(quantity="2.0"), row(quantity="3"), row(city="Bath", quantity="2")]})
    assert {r.row_idx for r in judge_rows(feed).collect() if "duplicate" in r.errors} == {2, 3}
