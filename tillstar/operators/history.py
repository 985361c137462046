"""Type-2 price history: new versions, validity intervals, current flags,
change points from the feed and interval checks.

A version is (product_name, product_line, price) with a start date; its
end is the next version's start within (name, line, description), or the
open end 9999-12-31. Prices compare as 32-bit floats, as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillstar.operators.dimensions import assign_ids, max_id
from tillstar.operators.ordering import landing_key
from tillstar.schemas import OPEN_END

VERSION_GROUP = ["product_name", "product_line", "product_description"]
PRODUCT_COLUMNS = ["product_id", "product_name", "product_line", "product_description", "price",
                   "date_from", "date_to", "is_current"]


def _open_end():
    return F.lit(OPEN_END)


def price_first_seen(clean: DataFrame) -> DataFrame:
    """Earliest order date of each (name, line, 32-bit price) triple."""
    return (clean.withColumn("price", F.col("product_price").cast("float"))
            .groupBy("product_name", "product_line", "price")
            .agg(F.min("order_date").alias("first_date")))


def scd2_new_versions(first_seen: DataFrame, products: DataFrame) -> DataFrame:
    """Triples never stored in any version, opened at their first date; a
    price returning to a stored value opens nothing."""
    stored = products.select("product_name", "product_line", F.col("price").cast("float").alias("price"))
    return (first_seen.join(stored, ["product_name", "product_line", "price"], "left_anti")
            .select("product_name", "product_line", "price", F.col("first_date").alias("date_from"),
                    F.lit(None).cast("string").alias("product_description")))


def number_versions(new_versions: DataFrame, products: DataFrame) -> DataFrame:
    """New versions with product ids above every stored id, in order of
    (date_from, name, line, price)."""
    return assign_ids(new_versions, "product_id", max_id(products, "product_id"),
                      order_cols=("date_from", "product_name", "product_line", "price"))


def close_intervals(versions: DataFrame) -> DataFrame:
    """Every version with date_to = next start in its group (null
    description equal to null), else the open end, and is_current."""
    w = Window.partitionBy(*VERSION_GROUP).orderBy("date_from", "product_id")
    date_to = F.coalesce(F.lead("date_from").over(w), _open_end())
    return (versions.withColumn("date_to", date_to)
            .withColumn("is_current", F.col("date_to") == _open_end())
            .select(*PRODUCT_COLUMNS))


def append_versions(products: DataFrame, numbered_new: DataFrame) -> DataFrame:
    """Stored versions plus new ones by column name; missing columns null."""
    new = numbered_new.select("product_id", "product_name", "product_line", "product_description",
                              F.col("price").cast("float").alias("price"), "date_from")
    return products.select(*PRODUCT_COLUMNS).unionByName(new, allowMissingColumns=True)


def current_flag(products: DataFrame) -> DataFrame:
    """product_id and is_current = (date_to is the open end); null date_to is false."""
    return products.select("product_id", F.coalesce(F.col("date_to") == _open_end(), F.lit(False)).alias("is_current"))


def price_days(clean: DataFrame, *totals: Column) -> DataFrame:
    """Price of every product and sale day, with further aggregates of the day's rows.

    A day's price is the price of its row latest in landing order; it is also the price of
    the version valid on that day. Rows per (product, day) collapse in a partial aggregation
    before any shuffle, so a product holding a large share of the feed is not a hot group."""
    last = F.max(F.struct(landing_key().alias("k"), F.col("product_price").cast("float").alias("p")))
    return (clean.groupBy("product_name", "product_line", "order_date").agg(last.alias("_last"), *totals)
            .withColumn("price", F.col("_last.p")).drop("_last"))


def change_points(clean: DataFrame) -> DataFrame:
    """Full price history from the feed: a version on the first day and on
    every day whose price differs from the previous day's."""
    daily = price_days(clean).withColumnRenamed("order_date", "date_from")
    w = Window.partitionBy("product_name", "product_line").orderBy("date_from")
    starts = (daily.withColumn("_prev", F.lag("price").over(w))
              .withColumn("_first", F.row_number().over(w) == 1)
              .filter(F.col("_first") | ~F.col("_prev").eqNullSafe(F.col("price")))
              .drop("_prev", "_first"))
    return (starts.withColumn("date_to", F.coalesce(F.lead("date_from").over(w), _open_end()))
            .withColumn("is_current", F.col("date_to") == _open_end())
            .select("product_name", "product_line", "price", "date_from", "date_to", "is_current"))


def check_intervals(products: DataFrame) -> DataFrame:
    """Versions breaking the interval rules: 'overlap', 'gap', 'empty',
    'flag', and 'current_count' for groups without exactly one current."""
    w = Window.partitionBy(*VERSION_GROUP).orderBy("date_from", "product_id")
    nxt = F.lead("date_from").over(w)
    rows = products.withColumn("_next", nxt)
    expected_flag = F.coalesce(F.col("date_to") == _open_end(), F.lit(False))
    problems = F.array_compact(F.array(
        F.when(F.col("_next").isNotNull() & (F.col("date_to") > F.col("_next")), F.lit("overlap")),
        F.when(F.col("_next").isNotNull() & (F.col("date_to") < F.col("_next")), F.lit("gap")),
        F.when(F.col("date_to") <= F.col("date_from"), F.lit("empty")),
        F.when(~F.coalesce(F.col("is_current"), F.lit(False)).eqNullSafe(expected_flag), F.lit("flag")),
    ))
    per_row = (rows.select("product_id", "product_name", "product_line", F.explode(problems).alias("problem")))
    groups = (products.groupBy(*VERSION_GROUP)
              .agg(F.sum(F.when(F.col("is_current"), 1).otherwise(0)).alias("_current"))
              .filter("_current <> 1")
              .select(F.lit(None).cast("long").alias("product_id"), "product_name", "product_line",
                      F.lit("current_count").alias("problem")))
    return per_row.unionByName(groups)
