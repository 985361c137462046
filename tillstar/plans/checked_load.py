"""Publishing batches of order headers only while the warehouse's keys and references hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillstar.operators.integrity import FOREIGN_KEYS, PRIMARY_KEYS
from tillstar.session import checkpoint_root

KEY = PRIMARY_KEYS["orders"]


def has_unknown_reference(headers: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Adds ``_dangling``: a non-null reference of the header has no parent row."""
    dangling = F.lit(False)
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child != "orders":
            continue
        known = parents[parent].select(F.col(parent_column).alias(column)).distinct().withColumn(f"_{parent}", F.lit(True))
        headers = headers.join(known, column, "left")
        dangling = dangling | (F.col(column).isNotNull() & F.col(f"_{parent}").isNull())
    return headers.withColumn("_dangling", dangling)


def judge_batches(offered: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """One verdict per ``batch_id`` for headers offered in ascending batch order to an empty
    order table: offered, repeated_keys (offered more than once, or stored by an earlier
    batch), dangling and published. A batch is refused whole if either count is above zero.

    All batches are judged together. A batch is published once no earlier batch that is still
    open offers one of its keys, and refused once a published one holds one. Every round
    settles the earliest open batch at least; batches without shared keys settle at once."""
    checkpoint_root(offered.sparkSession)
    checked = has_unknown_reference(offered.filter("batch_id is not null"), parents)
    keys = (checked.groupBy("batch_id", *KEY)
            .agg(F.count(F.lit(1)).alias("_offers"), F.sum(F.col("_dangling").cast("long")).alias("_dangling"))
            .checkpoint())
    alone = (keys.groupBy("batch_id")
             .agg(((F.max("_offers") == 1) & (F.sum("_dangling") == 0)).alias("_good")))
    # open batches have a null verdict
    verdicts = alone.select("batch_id", F.when(~F.col("_good"), False).alias("published")).checkpoint()
    shared = (keys.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_batches")).filter("_batches > 1")
              .select(*KEY).join(keys, KEY).select("batch_id", *KEY).checkpoint())
    while verdicts.filter("published is null").limit(1).count():
        rivals = shared.join(verdicts, "batch_id").filter("published is null or published")
        first = rivals.groupBy(*KEY).agg(
            F.min("batch_id").alias("_first"), F.min(F.when(F.col("published"), F.col("batch_id"))).alias("_holder"))
        seen = (rivals.filter("published is null").join(first, KEY).groupBy("batch_id")
                .agg(F.max(F.coalesce(F.col("_holder") < F.col("batch_id"), F.lit(False))).alias("_taken"),
                     F.max(F.col("_first") < F.col("batch_id")).alias("_waits")))
        settled = (F.when(F.col("published").isNotNull(), F.col("published"))
                   .when(F.col("_taken"), False).when(F.col("_waits"), None).otherwise(True))
        verdicts = verdicts.join(seen, "batch_id", "left").select("batch_id", settled.alias("published")).checkpoint()
    holders = (shared.join(verdicts.filter("published"), "batch_id")
               .groupBy(*KEY).agg(F.min("batch_id").alias("_holder")))
    repeated = (F.col("_offers") > 1) | F.coalesce(F.col("_holder") < F.col("batch_id"), F.lit(False))
    return (keys.join(holders, KEY, "left").groupBy("batch_id")
            .agg(F.sum("_offers").alias("offered"), F.sum(repeated.cast("long")).alias("repeated_keys"),
                 F.sum("_dangling").alias("dangling"))
            .join(verdicts, "batch_id"))


def publish_batches(offered: DataFrame, parents: dict[str, DataFrame], folder: str) -> DataFrame:
    """Stores the headers of the batches that keep every constraint in ``folder``/orders and
    the verdicts on all batches in ``folder``/verdicts; returns the verdicts."""
    spark = offered.sparkSession
    judge_batches(offered, parents).write.mode("errorifexists").parquet(f"{folder}/verdicts")
    verdicts = spark.read.parquet(f"{folder}/verdicts")
    (offered.join(verdicts.filter("published").select("batch_id"), "batch_id", "left_semi")
     .write.mode("errorifexists").parquet(f"{folder}/orders"))
    return verdicts
