"""Cleans a table of documents for training and encodes it, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes every
stage's result as Parquet in the shared work folder and reads it back, so a lost
executor repeats one stage at most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillstar.llm import byte_pairs, disclosure, quality_rules
from tillstar.llm.decontamination import find_items
from tillstar.llm.ngram_join import ngram_join
from tillstar.llm.queries import tokenizer_file
from tillstar.session import new_work_dir
from tillstar.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all columns but text together in _document, where no operator touches them.

    _row numbers the rows, as a doc_id may be missing or repeated. Stages read stored
    files, whose rows get the same numbers every time."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select("doc_id", "text", others.alias("_document"), F.monotonically_increasing_id().alias("_row"))


def _restored(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The documents of packed rows, with some columns changed."""
    return rows.select(*[changed.get(c, F.col("text") if c == "text" else F.col("_document").getField(c)).alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    rules = quality_rules.fit_rules(docs.select("doc_id", "text"), read_table(spark, data_dir, "labels"))
    return _restored(quality_rules.judge(_packed(docs), rules).filter("kept"), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of every group of near duplicates."""
    rows = _packed(docs)
    groups = ngram_join(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    firsts = (groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id")
              .agg(F.min(order).alias("first")).select("first._row"))
    return _restored(rows.join(firsts, "_row", "left_semi"), docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = _packed(docs)
    leaks = find_items(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    return _restored(rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti"), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data and terms that disclose it masked; n_chars follows the text."""
    clean = disclosure.find_disclosures(_packed(docs)).withColumn("text", disclosure.cleaned(F.col("text"), F.col("spans")))
    if "n_chars" not in docs.columns:
        return _restored(clean, docs.columns)
    return _restored(clean, docs.columns, n_chars=F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and the token ids of every text."""
    entries = byte_pairs.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_pairs.encode(docs.select("doc_id", "text"), entries).select("doc_id", "token_ids")


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_leaks", drop_leaks),
    ("personal_data", mask_personal_data),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of all documents of ``data_dir`` that the stages keep."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
