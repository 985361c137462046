"""The cleaning chain over a whole feed and the reports built on its error log."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillstar.operators.quality import judge_rows, kept_rows, rejected_rows
from tillstar.schemas import ERROR_CODES


def clean_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows typed as staging, rejected rows with errors), judged per file."""
    judged = judge_rows(feed)
    return kept_rows(judged), rejected_rows(judged)


def error_log_by_row(feed: DataFrame) -> DataFrame:
    """source_file, row_idx, errors for every rejected feed row."""
    return rejected_rows(judge_rows(feed))


def error_code_table(spark) -> DataFrame:
    """The eleven error names with their numeric codes."""
    return spark.createDataFrame(list(ERROR_CODES.items()), "error string, code int")


def error_codes(error_log: DataFrame) -> DataFrame:
    """One row per logged error entry with its position and numeric code.

    The code lookup is a literal map inside the projection, so no join."""
    code_map = F.create_map(*[x for name, code in ERROR_CODES.items()
                              for x in (F.lit(name), F.lit(code))])
    return (error_log.select("source_file", "row_idx", F.posexplode("errors").alias("pos", "error"))
            .withColumn("code", F.element_at(code_map, F.col("error")))
            .select("source_file", "row_idx", F.col("pos").cast("int").alias("pos"), "error",
                    F.col("code").cast("int").alias("code")))


def errors_json(error_log: DataFrame) -> DataFrame:
    """Per file, the error log as one JSON object from row position to error
    names, keys in ascending numeric order, encoded once.

    A file's rejected rows are bounded by the file's size, so each group is
    small whatever the size of the feed."""
    entries = F.array_sort(F.collect_list(F.struct("row_idx", "errors")))
    as_text = F.transform(entries, lambda e: F.struct(e["row_idx"].cast("string").alias("k"),
                                                      e["errors"].alias("v")))
    return (error_log.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rejected"),
                 F.to_json(F.map_from_entries(as_text)).alias("errors_json")))


def rejects_by_file_and_code(feed: DataFrame, error_log: DataFrame) -> DataFrame:
    """Rejected rows per file and error name, and their share of the file's rows."""
    per_error = (error_log.select("source_file", "row_idx", F.explode(F.array_distinct("errors")).alias("error"))
                 .groupBy("source_file", "error").agg(F.count(F.lit(1)).alias("rows")))
    totals = feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("_file_rows"))
    return (per_error.join(totals, "source_file")
            .select("source_file", "error", "rows",
                    (F.col("rows") / F.col("_file_rows")).cast("double").alias("share")))


def decode_error_log(text_col: str = "etl_errors"):
    """The stored error log as map<string, array<string>>.

    Stored logs are JSON strings holding a JSON object (encoded twice); a log
    stored as a plain object is read as well. Undecodable text gives null."""
    variant = F.try_parse_json(F.col(text_col))
    inner = F.coalesce(F.try_variant_get(variant, "$", "string"), F.col(text_col))
    return F.from_json(inner, "map<string,array<string>>", {"mode": "PERMISSIVE"})


def batch_error_history(etl_batch: DataFrame) -> DataFrame:
    """One row per past batch, rejected row and error entry."""
    logs = etl_batch.select("batch_id", "source_name", decode_error_log().alias("_log"))
    rows = logs.select("batch_id", "source_name", F.explode("_log").alias("_k", "_errors"))
    return (rows.select("batch_id", "source_name", F.col("_k").try_cast("bigint").alias("row_idx"),
                        F.posexplode("_errors").alias("pos", "error"))
            .filter(F.col("row_idx").isNotNull())
            .select("batch_id", "source_name", "row_idx", F.col("pos").cast("int").alias("pos"), "error"))
