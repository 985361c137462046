"""Reports on a load, a refused load, and the view joins, on rows made up for the test."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillstar.functions import normalize_phone

from tests.feeds import listing_frame, row

FILES = {
    "a.csv": [row(invoice_id="1", quantity="2"), row(invoice_id="1", quantity="5", branch="South"), row(email="bad"), row(city="")],
    "b.csv": [row(invoice_id="2", quantity="3"), row(invoice_id="2", quantity="3", unit_price="11")],
    "c.csv": [],
}


def _listing(spark):
    listing = listing_frame(spark, [(name, f"2024-02-0{i + 1} 01:00:00") for i, name in enumerate([*FILES, "odd.csv"])])
    return listing.withColumn("readable", F.col("file_name") != "odd.csv")


def test_only_a_final_point_zero_is_dropped_from_phones(spark):
    phones = spark.createDataFrame([("155.0",), ("155.0\n",), ("155.0.0",)], "p string")
    assert [r[0] for r in phones.select(normalize_phone("p")).collect()] == ["+155", "+155.0\n", "+155.0"]
