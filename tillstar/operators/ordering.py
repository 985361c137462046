"""Landing order and distributed dense positions.

Files are processed in landing order: ascending modification time, ties by
path; rows within a file by row_idx. Dense positions over that order (row
numbers across the whole feed, surrogate keys of new dimension members) are
computed with a two-level scan: rows are range-partitioned on the order key
into buckets, each bucket is numbered by a window of its own, and bucket
offsets come from the per-bucket totals. No step sees more than one bucket,
so no global single-partition window is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillstar.session import checkpoint_root


def _late(data_type) -> Column:
    """A time after every landing: files missing from the listing sort last."""
    return F.lit("9999-12-31 00:00:00").cast(data_type)


def with_file_order(feed: DataFrame, landed_files: DataFrame,
                    file_col: str = "source_file") -> DataFrame:
    """Adds ``file_modified_at`` and ``file_path`` to every feed row.

    Joined on file name; a file missing from the listing sorts last, by name.
    The listing is small next to the feed, so adaptive execution broadcasts
    it when its measured size allows and falls back to a sort-merge join.
    """
    files = landed_files.select(
        F.col("file_name").alias("_lf_name"),
        F.col("modified_at").alias("_lf_modified_at"),
        F.col("path").alias("_lf_path"))
    joined = feed.join(files, feed[file_col] == files["_lf_name"], "left")
    return (joined
            .withColumn("file_modified_at", F.coalesce(F.col("_lf_modified_at"),
                                                       _late(landed_files.schema["modified_at"].dataType)))
            .withColumn("file_path", F.coalesce("_lf_path", F.col(file_col)))
            .drop("_lf_name", "_lf_modified_at", "_lf_path"))


def landing_key(row_col: str = "row_idx") -> Column:
    """A struct that orders rows in landing order (compare with min/max)."""
    return F.struct(F.col("file_modified_at").alias("m"), F.col("file_path").alias("p"),
                    F.col(row_col).alias("r"))


def running_position(df: DataFrame, order_cols: list, out: str,
                     weight: str | None = None, buckets: int | None = None) -> DataFrame:
    """Adds ``out``: the sum of ``weight`` (1 when None) over all rows strictly
    before each row in ``order_cols`` order, so 0, 1, 2, ... for unit weights.

    ``order_cols`` must order the rows totally. Rows are range-partitioned
    into ``buckets`` (default: the shuffle partition count) on the order key;
    the running sum is taken per bucket and shifted by the totals of earlier
    buckets, a table of at most ``buckets`` rows. The bucketed rows are
    checkpointed: bucket borders come from a sample, and rows and totals must see
    the same ones.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w_col = F.col(weight) if weight else F.lit(1).cast("long")
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_bucket", F.spark_partition_id())
              .withColumn("_w", w_col.cast("long")).checkpoint())
    within = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_run", F.sum("_w").over(within))
    totals = ranged.groupBy("_bucket").agg(F.sum("_w").alias("_total"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_bucket")
            .withColumn(out, F.col("_offset") + F.col("_run") - F.col("_w"))
            .drop("_bucket", "_w", "_run", "_offset"))


def file_sequence(landed_files: DataFrame) -> DataFrame:
    """One row per landed file with ``file_seq``: its 0-based rank in landing
    order (modified_at, then path)."""
    return running_position(landed_files, ["modified_at", "path"], "file_seq")


def source_row_index(feed: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Global dense position of every feed row across all files.

    Files in landing order, rows within a file by row_idx; ``global_idx`` runs
    0..n-1. Only the per-file row counts are scanned in order; each row's
    position within its file comes from a window partitioned by file.
    """
    rows = feed.select("source_file", "row_idx")
    counts = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("_rows"))
    files = with_file_order(counts, landed_files)
    offsets = running_position(files, ["file_modified_at", "file_path", "source_file"],
                               "_file_offset", weight="_rows")
    in_file = Window.partitionBy("source_file").orderBy("row_idx")
    positioned = rows.withColumn("_pos", F.row_number().over(in_file) - 1)
    return (positioned.join(offsets.select("source_file", "_file_offset"), "source_file")
            .select("source_file", "row_idx",
                    (F.col("_file_offset") + F.col("_pos")).cast("long").alias("global_idx")))
