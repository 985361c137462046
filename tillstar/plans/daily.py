"""The daily run: newest landed file -> header check -> clean -> stage ->
quarantine rejects -> load the warehouse all or nothing -> audit -> archive
the file -> refresh the views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstar.operators import ordering
from tillstar.operators.quality import judge_rows, kept_rows, rejected_rows
from tillstar.plans import views
from tillstar.plans.store import WarehouseStore, new_attempt
from tillstar.session import checkpoint_root
from tillstar.sources import landing


def load_file(spark: SparkSession, store: WarehouseStore, listing: DataFrame, file_rows: DataFrame,
              file_name: str, clock=None) -> DataFrame:
    """Cleans one file's feed rows, stages the kept ones (the newest staging attempt is the
    current staging table), appends the rejects to the quarantine table and loads the batch,
    all under one attempt name. Returns the audit row, which also holds rows_read."""
    checkpoint_root(spark)
    batch_id, attempt = store.next_batch_id(), new_attempt()
    judged = judge_rows(file_rows).checkpoint()
    staged = store.write("staging", kept_rows(judged), batch_id, attempt)
    rejected = store.write("quarantine", rejected_rows(judged), batch_id, attempt)
    return store.load(ordering.with_file_order(staged, listing), rejected, file_name, clock=clock, batch_id=batch_id,
                      rows_read=judged.count(), materialized=True, attempt=attempt)


def daily_sales_load(spark: SparkSession, listing: DataFrame, feed: DataFrame, store: WarehouseStore,
                     processed_dir: str | None = None, clock=None) -> DataFrame:
    """Runs the daily load for the newest landed file and returns its audit
    row (with rows_read) plus the row counts of the refreshed views. A file
    whose header fails the check is quarantined and nothing is loaded."""
    newest = landing.newest_file(listing).first()
    if newest is None:
        raise RuntimeError("the landing folder holds no file")
    bad = landing.header_check(listing.filter(F.col("path") == newest.path))
    if bad.limit(1).count() > 0:
        store.write("quarantined_files", bad, store.next_batch_id())
        return spark.createDataFrame([(newest.file_name, "header")], "source_name string, quarantined string")
    rows = feed.filter(F.col("source_file") == newest.file_name)
    audit = load_file(spark, store, listing, rows, newest.file_name, clock)
    plan = landing.archive_plan(listing.filter(F.col("path") == newest.path), store.audit(), processed_dir)
    landing.move_files(spark, [(r.path, r.target) for r in plan.filter("archived").collect()])
    registered = views.register_views(store.tables())
    counts = {name: spark.table(name).count() for name in registered}
    return audit.select("*", *[F.lit(v).cast("long").alias(f"{k}_rows") for k, v in counts.items()])
