"""Known answers for single clauses: ids over several columns, headers in another order,
names, numbers and times at their edges. All sales rows are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillstar.functions.datetimes import parse_sale_time
from tillstar.operators.ordering import running_position
from tillstar.operators.quality import dedup_rows
from tillstar.plans import reports
from tillstar.schemas import EXPECTED_HEADER
from tillstar.sources.landing import header_check

from tests.feeds import feed_frame, row


@pytest.mark.parametrize("partitions", [3, 8])
def test_positions_with_more_columns_are_dense(spark, partitions):
    rows = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("name"), F.col("id").alias("x"))
    got = running_position(rows, ["name"], "pos", buckets=partitions).select("name", "pos", "x").collect()
    assert [r.pos for r in sorted(got, key=lambda r: r.name)] == list(range(20_000))


def test_long_phones_that_differ_are_no_duplicates(spark):
    rows = [row(phone_number="9007199254740992"), row(phone_number="9007199254740993"),
            row(phone_number="9007199254740993.0"), row(city=None, branch="x"), row(city="x", branch=None), row(city="x", branch=None)]
    assert sorted(r.row_idx for r in dedup_rows(feed_frame(spark, {"a.csv": rows})).collect()) == [2, 5]


def test_names_that_read_alike_are_counted_apart(spark):
    clean = spark.createDataFrame([("1", "Ann Marie", "Lee"), ("1", "Ann", "Marie Lee"), ("2", "Bo", "Ek"), ("2", "Bo", "Ek")],
                                  "client_phone string, client_fname string, client_lname string")
    clients = spark.createDataFrame([], "client_id long, first_name string, last_name string")
    phones = spark.createDataFrame([], "person_id long, phone_number string")
    got = reports.shared_phone_clients(clean, clients, phones).collect()
    assert [(r.phone, r.names) for r in got] == [("1", 2)]


def test_small_groups_are_counted_exactly(spark):
    clean = spark.range(400 * 99).select(
        (F.col("id") % 400).cast("string").alias("branch_name"), F.lit("c").alias("city"),
        F.lit(dt.date(2024, 1, 5)).alias("order_date"), F.concat("id", F.lit("@x.org")).alias("client_email"))
    got = reports.approx_distinct_clients_by_branch(clean).collect()
    assert len(got) == 400 and all(abs(r.clients - 99) <= 1 for r in got)


def test_times_and_headers_at_their_edges(spark):
    times = spark.createDataFrame([("09:00:00\n",), ("9:5:7",)], "t string").select(parse_sale_time("t").alias("t"))
    assert [r.t for r in times.collect()] == [None, "09:05:07"]
    header = ",".join(["\t" + EXPECTED_HEADER[0], *EXPECTED_HEADER[1:]])
    assert header_check(spark.createDataFrame([("p", "f", header)], "path string, file_name string, header string")).count() == 0
