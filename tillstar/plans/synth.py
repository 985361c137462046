"""Synthetic feeds drawn from the warehouse, and fault injection.

Draws are deterministic integer hashes of (seed, row number, purpose), so
the same parameters always give the same rows and generation runs in
parallel from ``spark.range`` with no driver-side loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstar.operators.ordering import running_position
from tillstar.schemas import FEED_COLUMNS


def _draw(seed: int, purpose: int, modulus) -> F.Column:
    """A deterministic value in [0, modulus) for the current row."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), F.col("id")), F.lit(modulus)).cast("long")


def _indexed(df: DataFrame, order_cols: list[str]) -> tuple[DataFrame, int]:
    """Rows numbered 0..n-1 in a fixed order, and n."""
    return running_position(df, order_cols, "_ix"), df.count()


def synth_sales_feed(spark: SparkSession, wh: dict, n: int, seed: int = 42,
                     sale_date: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """n rows drawn from the warehouse's branches, clients (with one of
    their phones and emails) and current prices."""
    branches, nb = _indexed(wh["branches"].select("branch_id", "branch_name", "city"), ["branch_id"])
    contacts = (wh["clients"].join(wh["client_phones"], wh["clients"].client_id == wh["client_phones"].person_id)
                .select("client_id", "first_name", "last_name", "phone_number")
                .join(wh["client_emails"].select(F.col("person_id").alias("client_id"), "email"), ["client_id"]))
    contacts, nc = _indexed(contacts, ["client_id", "phone_number", "email"])
    prices, np_ = _indexed(wh["products"].filter(F.col("is_current"))
                           .select("product_id", "product_name", "product_line", "price"), ["product_id"])
    if min(nb, nc, np_) == 0:
        raise ValueError("the warehouse needs branches, clients with contacts and current prices")
    rows = spark.range(n).select(
        "id",
        _draw(seed, 1, nb).alias("_b"), _draw(seed, 2, nc).alias("_c"), _draw(seed, 3, np_).alias("_p"),
        (_draw(seed, 4, 10) + 1).cast("int").alias("amount"),
        (_draw(seed, 5, 5901) + 100).cast("int").alias("invoice_id"),
        F.element_at(F.array(F.lit("Cash"), F.lit("Credit Card"), F.lit("E-wallet")),
                     (_draw(seed, 6, 3) + 1).cast("int")).alias("payment_method"),
        F.lit(sale_date).alias("order_date"),
        F.format_string("%02d:%02d:%02d", _draw(seed, 7, 24), _draw(seed, 8, 60), _draw(seed, 9, 60))
        .alias("order_time"))
    out = (rows.join(branches.withColumnRenamed("_ix", "_b"), ["_b"])
           .join(contacts.withColumnRenamed("_ix", "_c"), ["_c"])
           .join(prices.withColumnRenamed("_ix", "_p"), ["_p"]))
    return out.select(F.col("id").alias("row_idx"), "invoice_id", "branch_name", "city",
                      F.col("first_name").alias("client_fname"), F.col("last_name").alias("client_lname"),
                      F.col("email").alias("client_email"), F.col("phone_number").alias("client_phone"),
                      "product_name", "product_line", F.col("price").cast("float").alias("product_price"),
                      "amount", "payment_method")


def inject_nulls(feed: DataFrame, p: float = 0.01, seed: int = 42) -> DataFrame:
    """A copy of the feed where each raw cell is null independently with
    probability p (a hash of seed, file, row and column decides)."""
    def keep(i: int) -> F.Column:
        h = F.xxhash64(F.lit(seed), F.lit(i), F.col("source_file"), F.col("row_idx"))
        return (F.pmod(h, F.lit(1 << 30)) / float(1 << 30)) >= p
    return feed.select("source_file", "row_idx",
                       *[F.when(keep(i), F.col(c)).alias(c) for i, c in enumerate(FEED_COLUMNS)])
