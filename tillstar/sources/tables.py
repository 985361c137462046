"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import FEED_COLUMNS

# Warehouse table name -> file name of its Parquet table in a data folder.
WAREHOUSE_FILES = {
    "branches": "wh_branches",
    "salesmen": "wh_salesmen",
    "clients": "wh_clients",
    "client_phones": "wh_client_phones",
    "client_emails": "wh_client_emails",
    "products": "wh_products",
    "etl_batch": "wh_etl_batch",
    "orders": "wh_orders",
    "order_lines": "wh_order_lines",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed: source_file, row_idx and the sixteen raw text columns.

    A small feed may be stored so that a few tasks read all of it; its rows are then dealt out to
    all cores, since parsing them takes longer than reading. A large feed is not moved."""
    feed = read_table(spark, data_dir, "sales_feed").select("source_file", "row_idx", *FEED_COLUMNS)
    cores = spark.sparkContext.defaultParallelism
    return feed.repartition(cores, "source_file", "row_idx") if feed.rdd.getNumPartitions() < cores else feed


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing-folder listing: path, file_name, size_bytes, modified_at, header."""
    return read_table(spark, data_dir, "landed_files")


def read_warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The nine warehouse tables of a data folder, by warehouse table name."""
    return {name: read_table(spark, data_dir, file) for name, file in WAREHOUSE_FILES.items()}
