"""Business and data-quality reports over the clean feed and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillstar.functions import full_name, is_missing
from tillstar.operators.history import change_points, price_days
from tillstar.schemas import FEED_COLUMNS
from tillstar.session import checkpoint_root

#: Repeated files, a few names each, that are held in the memory of every executor.
MOST_BROADCAST = 1_000_000


def daily_branch_sales(clean: DataFrame) -> DataFrame:
    """Lines, distinct invoices, units and revenue per branch and day."""
    return (clean.groupBy("branch_name", "city", "order_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("invoice_id").alias("invoices"),
                 F.sum("amount").cast("long").alias("units"),
                 F.sum(F.col("amount").cast("double") * F.col("product_price").cast("double")).alias("revenue")))


def top_products_by_branch(clean: DataFrame, k: int = 5) -> DataFrame:
    """The k products with most units per branch, ties by name (a top-k
    report, so the limit is the feature). Units are summed before ranking,
    so the window sees one row per (branch, product)."""
    units = (clean.groupBy("branch_name", "city", "product_name")
             .agg(F.sum("amount").cast("long").alias("units")))
    w = Window.partitionBy("branch_name", "city").orderBy(F.col("units").desc(), F.col("product_name").asc())
    return (units.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("branch_name", "city", F.col("rank").cast("int").alias("rank"), "product_name", "units"))


def client_purchase_summary(clean: DataFrame) -> DataFrame:
    """Per client email: invoices (distinct invoice and branch), units,
    spend, first and last purchase and how many names used the email."""
    return (clean.groupBy("client_email")
            .agg(F.countDistinct("invoice_id", "branch_name").alias("invoices"),
                 F.sum("amount").cast("long").alias("units"),
                 F.sum(F.col("amount").cast("double") * F.col("product_price").cast("double")).alias("spend"),
                 F.min("order_date").alias("first_date"),
                 F.max("order_date").alias("last_date"),
                 F.countDistinct("client_fname", "client_lname").alias("names")))


def shared_phone_clients(clean: DataFrame, clients: DataFrame, phones: DataFrame) -> DataFrame:
    """Phones used by two or more distinct client names in the feed or the
    warehouse, with the sorted distinct names."""
    feed_names = clean.select(F.col("client_phone").alias("phone"), F.col("client_fname").alias("first"),
                              F.col("client_lname").alias("last"))
    wh_names = (phones.join(clients, phones.person_id == clients.client_id)
                .select(F.col("phone_number").alias("phone"), F.col("first_name").alias("first"),
                        F.col("last_name").alias("last")))
    # "Ann Marie" + "Lee" and "Ann" + "Marie Lee" are two names that read the same
    names = feed_names.unionByName(wh_names).dropna().distinct()
    return (names.groupBy("phone")
            .agg(F.count(F.lit(1)).alias("names"),
                 F.array_sort(F.collect_set(full_name("first", "last"))).alias("name_list"))
            .filter("names >= 2"))


def late_rows_report(clean: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Per file, rows dated more than a day before the file landed."""
    files = landed_files.select(F.col("file_name").alias("source_file"), "file_name",
                                F.to_date("modified_at").alias("_landed"))
    lagged = (clean.select("source_file", "order_date").join(files, ["source_file"])
              .withColumn("lag_days", F.datediff("_landed", "order_date")))
    return (lagged.filter("lag_days > 1").groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.max("lag_days").cast("int").alias("max_lag_days")))


def replayed_files(feed: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Files whose rows repeat an earlier landed file exactly.

    Each file is summarised by its row count and an order-independent
    content digest (the sum of 64-bit hashes of row_idx and the sixteen raw
    values). Within a group of equal summaries every file is paired with the
    group's earliest file only, never with all others, and each pair is
    confirmed by an exact row-by-row comparison, so a hash collision cannot
    report a false copy. The pairs are found first and sent to all tasks, so that
    only rows of paired files are shuffled."""
    checkpoint_root(feed.sparkSession)
    cells = [F.col(c) for c in FEED_COLUMNS]
    row_hash = F.xxhash64(F.col("row_idx"), *[F.coalesce(c, F.lit("\u0000")) for c in cells],
                          *[c.isNull() for c in cells])
    digests = (feed.groupBy("source_file")
               .agg(F.count(F.lit(1)).alias("rows"), F.sum(row_hash.cast("decimal(38,0)")).alias("_digest")))
    files = landed_files.select(F.col("file_name").alias("source_file"), "modified_at", "path")
    summary = digests.join(files, ["source_file"], "left")
    w = Window.partitionBy("rows", "_digest").orderBy(F.col("modified_at").asc_nulls_last(),
                                                      F.col("path").asc_nulls_last(), "source_file")
    ranked = (summary.withColumn("_rank", F.row_number().over(w))
              .withColumn("original", F.first("source_file").over(w)))
    pairs = ranked.filter("_rank > 1").select(F.col("source_file").alias("file"), "original", "rows").checkpoint()
    originals = pairs.select("original").distinct()
    if pairs.count() <= MOST_BROADCAST:
        pairs, originals = F.broadcast(pairs), F.broadcast(originals)
    left = feed.select(F.col("source_file").alias("file"), "row_idx", F.struct(*cells).alias("_v"))
    right = (feed.select(F.col("source_file").alias("original"), "row_idx", F.struct(*cells).alias("_w"))
             .join(originals, "original", "left_semi"))
    matched = (left.join(pairs.drop("rows"), "file").join(right, ["original", "row_idx"])
               .filter(F.col("_v") == F.col("_w"))
               .groupBy("file", "original").agg(F.count(F.lit(1)).alias("_matched")))
    return (matched.join(pairs, ["file", "original"]).filter(F.col("_matched") == F.col("rows"))
            .select(F.col("file").alias("file_name"), "original", "rows"))


def price_change_history(clean: DataFrame) -> DataFrame:
    """Per product: versions, changes, lowest and highest price, first
    version start and current price, from the feed's full price history."""
    versions = change_points(clean)
    return (versions.groupBy("product_name", "product_line")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.min("date_from").alias("first_date"),
                 F.max(F.when(F.col("is_current"), F.col("price"))).alias("current_price"))
            .select("product_name", "product_line", "versions", (F.col("versions") - 1).alias("changes"),
                    "min_price", "max_price", "first_date", "current_price"))


def price_change_effect(clean: DataFrame) -> DataFrame:
    """Units sold per day under every price version and under the one before.

    The current version runs to the latest sale day of the whole feed. Every sale day belongs
    to one version, so days are numbered by version and no range join is needed."""
    product = Window.partitionBy("product_name", "product_line")
    by_day = product.orderBy("order_date")
    checkpoint_root(clean.sparkSession)
    # read twice, and small next to the clean rows
    days = price_days(clean, F.sum("amount").cast("long").alias("units")).checkpoint()
    changed = ~F.col("price").eqNullSafe(F.lag("price").over(by_day))
    numbered = (days.withColumn("_changed", changed.cast("int"))
                .withColumn("_version", F.sum("_changed").over(by_day)))
    versions = (numbered.groupBy("product_name", "product_line", "_version")
                .agg(F.min("order_date").alias("date_from"), F.first("price").alias("price"),
                     F.sum("units").alias("units")))
    by_version = product.orderBy("date_from")
    last_day = days.select(F.max("order_date")).scalar()
    end = F.coalesce(F.lead("date_from").over(by_version), F.date_add(last_day, 1))
    return (versions.withColumn("days", F.datediff(end, "date_from"))
            .withColumn("units_per_day", F.col("units") / F.col("days"))
            .select("product_name", "product_line", "date_from", "price", "units", "days", "units_per_day",
                    F.lag("price").over(by_version).alias("previous_price"),
                    F.lag("units_per_day").over(by_version).alias("previous_units_per_day")))


def products_bought_together(clean: DataFrame) -> DataFrame:
    """Pairs of products that share an invoice, and their lift: how much more often than chance.

    An invoice of one branch and city is one basket; repeated lines count once. A basket holds
    at most one row per product of the catalogue, which bounds its pairs."""
    checkpoint_root(clean.sparkSession)
    basket = ["invoice_id", "branch_name", "city"]
    lines = clean.select(*basket, "product_name").distinct().checkpoint()
    baskets = lines.select(*basket).distinct().select(F.count(F.lit(1))).scalar()
    sold = lines.groupBy("product_name").agg(F.count(F.lit(1)).alias("_baskets"))
    pairs = (lines.withColumnRenamed("product_name", "product_a")
             .join(lines.withColumnRenamed("product_name", "product_b"), basket)
             .filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")))
    lift = F.col("baskets").cast("double") * baskets / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return (pairs.join(sold.toDF("product_a", "baskets_a"), "product_a")
            .join(sold.toDF("product_b", "baskets_b"), "product_b")
            .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift")))


def orders_details_exact(clean: DataFrame) -> DataFrame:
    """Detail view from the clean feed: every line once, at its own branch,
    priced by the feed's own price history on the order date."""
    priced = clean.join(price_days(clean), ["product_name", "product_line", "order_date"], "left")
    keys = ["invoice_id", "client_name", "branch_name", "branch_city", "salesman_name", "order_date",
            "order_time", "payment_method", "product_name", "product_line", "price"]
    return (priced.select(
                "invoice_id", full_name("client_fname", "client_lname").alias("client_name"), "branch_name",
                F.col("city").alias("branch_city"),
                full_name("salesman_fname", "salesman_lname").alias("salesman_name"),
                "order_date", "order_time", "payment_method", "product_name", "product_line", "price",
                "amount")
            .groupBy(*keys).agg(F.sum(F.col("amount").cast("decimal(10,2)")).alias("quantity"))
            .select("invoice_id", "client_name", "branch_name", "branch_city", "salesman_name", "order_date",
                    "order_time", "payment_method", "product_name", "product_line",
                    F.lit(None).cast("string").alias("product_description"), "price", "quantity"))


def approx_distinct_clients_by_branch(clean: DataFrame, precision: int = 12) -> DataFrame:
    """Estimated distinct client emails per branch and month.

    Sketches with 2**``precision`` registers merge across partitions; they hold small sets
    exactly and larger ones within a few percent."""
    return (clean.withColumn("month", F.trunc("order_date", "month"))
            .groupBy("branch_name", "city", "month")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("client_email", precision)), F.lit(0)).alias("clients")))


def approx_quantity_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of units per line per product
    (mergeable quantile sketches; rank error about 1/accuracy)."""
    return (clean.groupBy("product_name")
            .agg(F.percentile_approx("amount", [0.5, 0.95], accuracy).alias("_q"),
                 F.count(F.lit(1)).alias("lines"))
            .select("product_name", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p95"), "lines"))


def missing_cells(feed: DataFrame) -> DataFrame:
    """Share of missing cells per column, a quick feed health check."""
    return feed.select(*[F.avg(is_missing(c).cast("double")).alias(c) for c in FEED_COLUMNS])
