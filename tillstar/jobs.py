"""Runnable jobs: each takes a SparkSession and the folder holding the
feed tables (sales_feed, landed_files) and the warehouse tables (wh_*), and
returns a DataFrame. Jobs that must persist something write below the
session's checkpoint folder (see :mod:`tillstar.session`)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstar.operators import dimensions, history, identity, integrity, ordering, quality, rules
from tillstar.plans import cleaning, daily, reconciliation, reports, synth, views
from tillstar.plans.load import BatchLoad
from tillstar.plans.many_files import load_files
from tillstar.plans.store import WarehouseStore, utc_now
from tillstar.schemas import FEED_COLUMNS, STAGING_COLUMNS, STAGING_SCHEMA
from tillstar.session import checkpoint_root, new_work_dir
from tillstar.sources import files, landing
from tillstar.sources.csv_text import scan_csv_texts
from tillstar.sources.tables import (
    WAREHOUSE_FILES, read_feed, read_landed_files, read_table, read_warehouse,
)


# ---------------------------------------------------------------- cleaning

def na_token_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with missing-value tokens as nulls."""
    return quality.na_token_nulls(read_feed(spark, data_dir))


def source_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense global position of every feed row in landing order."""
    return ordering.source_row_index(read_feed(spark, data_dir), read_landed_files(spark, data_dir))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row of the same file."""
    return quality.dedup_rows(read_feed(spark, data_dir))


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with missing cells, one log entry per missing cell."""
    return quality.require_not_null(read_feed(spark, data_dir))


def cast_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice, price and quantity with the first number error."""
    return quality.cast_checked(read_feed(spark, data_dir))


def normalize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones repaired from float notation."""
    return quality.normalize_phones(read_feed(spark, data_dir))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed sale dates and date errors."""
    return quality.parse_dates(read_feed(spark, data_dir))


def parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed sale times and time errors."""
    return quality.parse_times(read_feed(spark, data_dir))


def validate_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed emails and whether their shape is valid."""
    return quality.validate_email(read_feed(spark, data_dir))


def validate_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired, trimmed phones and whether they are valid."""
    return quality.validate_phone(read_feed(spark, data_dir))


def validate_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed client and seller names and whether all four are valid."""
    return quality.validate_person_names(read_feed(spark, data_dir))


def require_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose price or truncated quantity is not above zero."""
    return quality.require_positive(read_feed(spark, data_dir))


def error_log_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered error names of every rejected feed row."""
    return cleaning.error_log_by_row(read_feed(spark, data_dir))


def error_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged error entry with its numeric code."""
    return cleaning.error_codes(cleaning.error_log_by_row(read_feed(spark, data_dir)))


def errors_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's error log as one JSON object."""
    return cleaning.errors_json(cleaning.error_log_by_row(read_feed(spark, data_dir)))


def rejects_by_file_and_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per file and error name, with their share of the file."""
    feed = read_feed(spark, data_dir)
    return cleaning.rejects_by_file_and_code(feed, cleaning.error_log_by_row(feed))


def batch_error_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored error logs of past loads, one row per row and error."""
    return cleaning.batch_error_history(read_table(spark, data_dir, "wh_etl_batch"))


def clean_with_rules(spark: SparkSession, data_dir: str, chain: list[rules.Rule] | None = None) -> DataFrame:
    """Web events with the errors of every row, by a list of rules (default: copies, missing
    cells, unknown event types and values that are not above zero)."""
    chain = chain or [
        rules.repeated("duplicate"),
        rules.missing("missing_value", "event_id", "ts", "user_id", "event_type", "value"),
        rules.pattern("invalid_event", "event_type", "^(click|view|purchase|signup)$"),
        rules.positive("negative_value", "value"),
    ]
    return rules.clean_with_rules(read_table(spark, data_dir, "events"), chain)


# ---------------------------------------------------------------- views

def clients_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with every combination of their phones and emails."""
    return views.clients_info(read_warehouse(spark, data_dir))


def current_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every product."""
    return views.current_product_prices(read_warehouse(spark, data_dir)["products"])


def order_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers joined to lines, branch, seller and client."""
    return views.order_star_join(read_warehouse(spark, data_dir))


def price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with the product version valid on the order date."""
    return views.price_as_of(read_warehouse(spark, data_dir))


def orders_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order detail view: quantity per invoice, client, branch, seller,
    time, payment, product and valid price."""
    return views.orders_details(read_warehouse(spark, data_dir))


def orders_without_price_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with no product version valid on their date, by product."""
    return views.orders_without_price_version(read_warehouse(spark, data_dir))


def invoice_branch_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice numbers used at several branches."""
    return views.invoice_branch_collisions(read_table(spark, data_dir, "wh_orders"))


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the three views and returns their row counts."""
    registered = views.register_views(read_warehouse(spark, data_dir))
    counts = [(name, spark.table(name).count()) for name in registered]
    return spark.createDataFrame(counts, "view_name string, rows bigint")


# ---------------------------------------------------------------- shared inputs

def _clean(spark: SparkSession, data_dir: str, file_name: str | None = None,
           reused: bool = False) -> DataFrame:
    """Kept rows of every landed file (or of one file), with landing order.

    A job that reads the clean rows several times (one scan per load step
    or scalar) gets them checkpointed once to the shared checkpoint folder,
    so the cleaning chain runs once per job."""
    feed = read_feed(spark, data_dir)
    if file_name is not None:
        feed = feed.filter(F.col("source_file") == file_name)
    kept, _ = cleaning.clean_feed(feed)
    clean = ordering.with_file_order(kept, read_landed_files(spark, data_dir))
    if reused:
        checkpoint_root(spark)
        clean = clean.checkpoint()
    return clean


def _newest_name(spark: SparkSession, data_dir: str) -> str:
    """Name of the newest landed file, the one a daily run takes."""
    row = landing.newest_file(read_landed_files(spark, data_dir)).first()
    if row is None:
        raise RuntimeError("the landing folder holds no file")
    return row.file_name


def _batch_plan(spark: SparkSession, data_dir: str, file_name: str | None = None,
                batch_id: int | None = None) -> BatchLoad:
    """The load of one landed file (default: the newest) into the warehouse."""
    file_name = file_name or _newest_name(spark, data_dir)
    wh = read_warehouse(spark, data_dir)
    if batch_id is None:
        batch_id = next_batch_id_value(wh["etl_batch"])
    return BatchLoad(wh, _clean(spark, data_dir, file_name, reused=True), batch_id)


def next_batch_id_value(etl_batch: DataFrame) -> int:
    row = (etl_batch.filter(F.col("start_time").isNotNull() & F.col("finish_time").isNotNull())
           .agg(F.max("batch_id")).first())
    return int(row[0] or 0) + 1


def _store(spark: SparkSession, data_dir: str, purpose: str) -> WarehouseStore:
    """A fresh store in the work folder, seeded with the data folder's warehouse."""
    return WarehouseStore(spark, new_work_dir(spark, purpose), read_warehouse(spark, data_dir))


# ---------------------------------------------------------------- landing and files

def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV files with size and modification time."""
    return landing.landing_manifest(read_landed_files(spark, data_dir))


def newest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed file a daily run processes."""
    return landing.newest_file(read_landed_files(spark, data_dir))


def oldest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed file with the earliest modification time."""
    return landing.oldest_file(read_landed_files(spark, data_dir))


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whose header would load columns into the wrong fields;
    they are written to a quarantine list before any cleaning."""
    bad = landing.header_check(read_landed_files(spark, data_dir))
    out = new_work_dir(spark, "quarantined-files")
    bad.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows of landed CSV texts, columns matched by header name. Unreadable files are
    written to a quarantine folder beside the rows."""
    out = new_work_dir(spark, "csv-scan")
    outcome = F.when(F.col("readable"), "read").otherwise("quarantined")
    scanned = scan_csv_texts(read_table(spark, data_dir, "landed_csv")).withColumn("outcome", outcome)
    scanned.drop("readable").write.mode("errorifexists").partitionBy("outcome").parquet(out)
    stored = spark.read.schema(scanned.drop("readable").schema).parquet(out)
    return stored.filter("outcome = 'read'").select("source_file", "row_idx", *FEED_COLUMNS)


def clean_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning chain over every landed file: writes the judged rows once, in a folder
    for each outcome, and returns the kept rows."""
    judged = quality.judge_rows(read_feed(spark, data_dir))
    out = new_work_dir(spark, "cleaned")
    judged = judged.withColumn("outcome", F.when(F.size("errors") == 0, "kept").otherwise("rejected"))
    judged.write.mode("errorifexists").partitionBy("outcome").parquet(out)
    stored = spark.read.schema(judged.schema).parquet(out)
    return quality.kept_rows(stored.filter(F.col("outcome") == "kept"))


def staging_load(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """Replaces the staging table with one file's kept rows (default: the
    newest file). A file whose header fails the check is not staged."""
    file_name = file_name or _newest_name(spark, data_dir)
    listing = read_landed_files(spark, data_dir).filter(F.col("file_name") == file_name)
    if landing.header_check(listing).limit(1).count() > 0:
        kept = spark.createDataFrame([], STAGING_SCHEMA)
    else:
        kept = _clean(spark, data_dir, file_name).select(*STAGING_COLUMNS)
    store = WarehouseStore(spark, f"{checkpoint_root(spark)}/tillstar/staged")
    store.write("staging", kept, 0)
    return store.latest("staging").select(*STAGING_COLUMNS)


def cleaned_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one headered CSV per landed file, cleaned_<file name>, and
    reads them back with the staging types."""
    kept, _ = cleaning.clean_feed(read_feed(spark, data_dir))
    out = new_work_dir(spark, "cleaned-csv")
    files.write_cleaned_csv(spark, kept, out)
    return files.read_cleaned_csv(spark, out)


def error_log_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the rejected rows as JSON lines and reads them back."""
    log = cleaning.error_log_by_row(read_feed(spark, data_dir))
    out = new_work_dir(spark, "error-log")
    files.write_error_log(log, out)
    return files.read_error_log(spark, out)


def jdbc_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the nine warehouse tables to an in-process Derby database
    and compares what reads back with what went in."""
    url = f"jdbc:derby:memory:tillstar_{new_work_dir(spark, 'db').rsplit('-', 1)[1]};create=true"
    wh = {WAREHOUSE_FILES[name]: df for name, df in read_warehouse(spark, data_dir).items()}
    files.publish_jdbc(wh, url)
    rows = []
    for name, df in wh.items():
        back = files.read_jdbc(spark, url, name).select(*df.columns)
        for field in df.schema.fields:
            back = back.withColumn(field.name, F.col(field.name).cast(field.dataType))
        written = df.count()
        read = back.count()
        same = (written == read and df.exceptAll(back).limit(1).count() == 0
                and back.exceptAll(df).limit(1).count() == 0)
        rows.append((name, written, read, same))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read_back bigint, same boolean")


def archive_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landed files a finished batch loaded, and where they move;
    files that exist at their listed path are moved."""
    plan = landing.archive_plan(read_landed_files(spark, data_dir), read_table(spark, data_dir, "wh_etl_batch"))
    moves = [(r.path, r.target) for r in plan.filter("archived").select("path", "target").toLocalIterator()]
    landing.move_files(spark, moves)
    return plan


# ---------------------------------------------------------------- dimensions

def load_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """New branches of the clean feed, as one batch."""
    return dimensions.load_branches(_clean(spark, data_dir), read_table(spark, data_dir, "wh_branches"))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """New branch ids: the largest stored id plus the rank of first appearance."""
    return load_branches(spark, data_dir).select("branch_name", "city", "branch_id")


def load_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """New client names whose phone and email are also unknown."""
    wh = read_warehouse(spark, data_dir)
    return dimensions.load_clients(_clean(spark, data_dir, reused=True), wh["clients"], wh["client_phones"],
                                   wh["client_emails"])


def _clients_after(clean, wh):
    """Stored clients plus the batch's new clients."""
    new = dimensions.load_clients(clean, wh["clients"], wh["client_phones"], wh["client_emails"])
    return wh["clients"].select("client_id", "first_name", "last_name").unionByName(new)


def load_client_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown emails with their owners (null when the name has no client)."""
    wh = read_warehouse(spark, data_dir)
    clean = _clean(spark, data_dir, reused=True)
    return dimensions.load_client_emails(clean, _clients_after(clean, wh), wh["client_emails"])


def load_client_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown phones of named clients."""
    wh = read_warehouse(spark, data_dir)
    clean = _clean(spark, data_dir, reused=True)
    return dimensions.load_client_phones(clean, _clients_after(clean, wh), wh["client_phones"])


def load_salesmen(spark: SparkSession, data_dir: str) -> DataFrame:
    """New seller names."""
    return dimensions.load_salesmen(_clean(spark, data_dir), read_table(spark, data_dir, "wh_salesmen"))


def next_batch_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id the next load batch gets."""
    value = next_batch_id_value(read_table(spark, data_dir, "wh_etl_batch"))
    return spark.createDataFrame([(value,)], "next_batch_id bigint")


# ---------------------------------------------------------------- price history

def price_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest order date of every (product, line, price) of the clean feed."""
    return history.price_first_seen(_clean(spark, data_dir))


def scd2_new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price triples never stored in any version."""
    return history.scd2_new_versions(history.price_first_seen(_clean(spark, data_dir)),
                                     read_table(spark, data_dir, "wh_products"))


def _numbered_versions(spark, data_dir):
    products = read_table(spark, data_dir, "wh_products")
    new = history.scd2_new_versions(history.price_first_seen(_clean(spark, data_dir, reused=True)), products)
    return products, history.number_versions(new, products)


def scd2_close_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version with recomputed end dates after adding the new ones."""
    products, numbered = _numbered_versions(spark, data_dir)
    return history.close_intervals(history.append_versions(products, numbered))


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions plus the new ones, written as a new batch partition."""
    products, numbered = _numbered_versions(spark, data_dir)
    store = WarehouseStore(spark, new_work_dir(spark, "append"), {"products": products})
    new = numbered.select("product_id", "product_name", "product_line", "product_description",
                          F.col("price").cast("float").alias("price"), "date_from")
    stored_new = store.write("products", new, next_batch_id_value(read_table(spark, data_dir, "wh_etl_batch")))
    return products.unionByName(stored_new.drop("load_batch"), allowMissingColumns=True).select(
        *history.PRODUCT_COLUMNS)


def scd2_current_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each stored version is the open-ended one."""
    return history.current_flag(read_table(spark, data_dir, "wh_products"))


def scd2_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full price history of the feed, one version per price change."""
    return history.change_points(_clean(spark, data_dir))


def check_scd2_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored price histories that break the interval rules."""
    return history.check_intervals(read_table(spark, data_dir, "wh_products"))


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per day under every price version and under the one before."""
    return reports.price_change_effect(_clean(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold on the same invoice and how much more often than chance."""
    return reports.products_bought_together(_clean(spark, data_dir))


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: price versions, changes and price range in the feed."""
    return reports.price_change_history(_clean(spark, data_dir))


# ---------------------------------------------------------------- facts and the batch load
# The warehouse tables of a data folder are taken as they are, so loads of many files don't refuse broken references.
# These jobs load one landed file: ``file_name``, or the newest one, as batch ``batch_id``, or
# the one after the last finished batch.

def resolve_fact_keys(spark: SparkSession, data_dir: str, file_name: str | None = None,
                      batch_id: int | None = None) -> DataFrame:
    """Client, seller and branch ids of the newest file's clean rows."""
    return _batch_plan(spark, data_dir, file_name, batch_id).resolved()


def upsert_order_headers(spark: SparkSession, data_dir: str, file_name: str | None = None,
                         batch_id: int | None = None) -> DataFrame:
    """One header per (invoice, branch) of the newest file."""
    return _batch_plan(spark, data_dir, file_name, batch_id).headers()


def new_orders_only(spark: SparkSession, data_dir: str, file_name: str | None = None,
                    batch_id: int | None = None) -> DataFrame:
    """Headers of the newest file not stored yet, appended to the orders table."""
    plan = _batch_plan(spark, data_dir, file_name, batch_id)
    store = _store(spark, data_dir, "orders")
    return store.write("orders", plan.orders(), plan.batch_id).drop("load_batch")


def resolve_order_lines(spark: SparkSession, data_dir: str, file_name: str | None = None,
                        batch_id: int | None = None) -> DataFrame:
    """Order lines of the newest file, matched to every header and version."""
    return _batch_plan(spark, data_dir, file_name, batch_id).resolved_lines()


def new_lines_only(spark: SparkSession, data_dir: str, file_name: str | None = None,
                   batch_id: int | None = None) -> DataFrame:
    """Lines of the newest file not stored yet, appended to the line table."""
    plan = _batch_plan(spark, data_dir, file_name, batch_id)
    store = _store(spark, data_dir, "lines")
    return store.write("order_lines", plan.order_lines(), plan.batch_id).drop("load_batch")


def _loaded_file(spark: SparkSession, data_dir: str, file_name: str | None, batch_id: int | None, clock=utc_now) -> tuple[WarehouseStore, DataFrame]:
    """A store that has loaded one file, and the audit row of the load."""
    file_name = file_name or _newest_name(spark, data_dir)
    feed = read_feed(spark, data_dir).filter(F.col("source_file") == file_name)
    kept, rejected = cleaning.clean_feed(feed)
    kept = ordering.with_file_order(kept, read_landed_files(spark, data_dir))
    store = _store(spark, data_dir, "load")
    return store, store.load(kept, rejected, file_name, clock=clock, batch_id=batch_id)


def batch_audit(spark: SparkSession, data_dir: str, file_name: str | None = None, batch_id: int | None = None,
                start: dt.datetime | None = None, finish: dt.datetime | None = None) -> DataFrame:
    """Loads a file and returns its audit row, written last, with ``start`` and ``finish`` as
    its times (by default when the load began and ended)."""
    times = iter([start, finish])
    _, audit = _loaded_file(spark, data_dir, file_name, batch_id, lambda: next(times) or utc_now())
    return audit.select("batch_id", "source_name", "start_time", "finish_time", "etl_errors", "rejected")


def load_batch(spark: SparkSession, data_dir: str, file_name: str | None = None,
               batch_id: int | None = None) -> DataFrame:
    """Loads a file into every warehouse table, in order and all or nothing; returns the rows
    each table gained."""
    store, audit = _loaded_file(spark, data_dir, file_name, batch_id)
    return store.rows_added(audit.first().batch_id)


def daily_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run over the data folder's landing listing and warehouse."""
    return daily.daily_sales_load(spark, read_landed_files(spark, data_dir), read_feed(spark, data_dir),
                                  _store(spark, data_dir, "daily"))


def multi_file_ingest(spark: SparkSession, data_dir: str, at_once: int | None = None) -> DataFrame:
    """Loads all landed files that are not loaded yet, together or ``at_once`` at a time; returns what each one's
    batch read, rejected and added to every table."""
    return load_files(_store(spark, data_dir, "many"), read_landed_files(spark, data_dir), read_feed(spark, data_dir), at_once,
                      check_keys=False)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the feed's files and the landed CSV texts, and reports what each left in quarantine."""
    texts = read_table(spark, data_dir, "landed_csv")
    scanned = scan_csv_texts(texts).checkpoint()
    readable = scanned.groupBy(F.col("source_file").alias("file_name")).agg(F.min("readable").alias("readable"))
    listed = read_landed_files(spark, data_dir).select("file_name", "modified_at", landing.names_match("header").alias("readable"))
    # a text with a header only has no rows, but can be read
    listing = listed.unionByName(texts.select("file_name", "modified_at").join(readable, "file_name", "left")
                                 .fillna(True, "readable"))
    rows = read_feed(spark, data_dir).unionByName(scanned.filter("readable").select("source_file", "row_idx", *FEED_COLUMNS))
    store = _store(spark, data_dir, "quarantine")
    load_files(store, listing, rows, check_keys=False)
    return reconciliation.quarantine_report(store)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold in the clean feed against units in the warehouse, after loading every landed file."""
    store = _store(spark, data_dir, "reconciled")
    load_files(store, read_landed_files(spark, data_dir), read_feed(spark, data_dir), check_keys=False)
    return reconciliation.load_reconciliation(store)


# ---------------------------------------------------------------- checks

def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated primary keys of the warehouse tables."""
    return integrity.check_primary_keys(read_warehouse(spark, data_dir), WAREHOUSE_FILES)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """References that point to no parent row."""
    return integrity.check_foreign_keys(read_warehouse(spark, data_dir), WAREHOUSE_FILES)


def check_column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values longer than their declared width, in the warehouse and in the
    clean feed."""
    kept = _clean(spark, data_dir, reused=True)
    return integrity.check_column_bounds(read_warehouse(spark, data_dir), kept, WAREHOUSE_FILES)


# ---------------------------------------------------------------- reports

def daily_branch_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, lines, invoices and revenue per branch and day."""
    return reports.daily_branch_sales(_clean(spark, data_dir))


def top_products_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling products of each branch."""
    return reports.top_products_by_branch(_clean(spark, data_dir))


def client_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, units, spend and purchase dates per client email."""
    return reports.client_purchase_summary(_clean(spark, data_dir))


def shared_phone_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones used by more than one client name."""
    wh = read_warehouse(spark, data_dir)
    return reports.shared_phone_clients(_clean(spark, data_dir), wh["clients"], wh["client_phones"])


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client records linked by shared phones or emails."""
    wh = read_warehouse(spark, data_dir)
    return identity.client_identity_clusters(_clean(spark, data_dir, reused=True), wh["clients"], wh["client_phones"],
                                             wh["client_emails"])


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, rows dated more than a day before the file landed."""
    return reports.late_rows_report(_clean(spark, data_dir), read_landed_files(spark, data_dir))


def replayed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that repeat an earlier landed file exactly."""
    return reports.replayed_files(read_feed(spark, data_dir), read_landed_files(spark, data_dir))


def orders_details_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail view from the clean feed with every line counted once."""
    return reports.orders_details_exact(_clean(spark, data_dir, reused=True))


def approx_distinct_clients_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client emails per branch and month."""
    return reports.approx_distinct_clients_by_branch(_clean(spark, data_dir))


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of units per line per product."""
    return reports.approx_quantity_quantiles(_clean(spark, data_dir))


def synth_sales_feed(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """A synthetic feed drawn from the warehouse, as many rows as the
    landed feed holds unless n is given."""
    n = n if n is not None else read_feed(spark, data_dir).count()
    return synth.synth_sales_feed(spark, read_warehouse(spark, data_dir), n, seed)


def inject_nulls(spark: SparkSession, data_dir: str, p: float = 0.01, seed: int = 42) -> DataFrame:
    """A copy of the feed with cells nulled at random with probability p."""
    return synth.inject_nulls(read_feed(spark, data_dir), p, seed)


def missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing cells per raw feed column."""
    return reports.missing_cells(read_feed(spark, data_dir))
