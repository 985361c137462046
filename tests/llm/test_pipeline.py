"""Stages of the corpus pipeline on rows whose doc_id is missing or repeated."""

import os

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_leaks, keep_one_of_each, run


def _text(name):
    return " ".join(f"{name}{i}" for i in range(30))


def _stored(spark, scratch, rows):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/docs")
    return spark.read.parquet(f"{scratch}/docs")


def test_one_of_each_group_stays(spark, scratch):
    rows = [(9, _text("a")), (4, _text("a")), (4, _text("a")), (None, _text("a")), (4, _text("b")),
            (None, _text("c")), (None, _text("c")), (7, None)]
    kept = keep_one_of_each(spark, _stored(spark, scratch, rows), scratch).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(4, _text("a")), (4, _text("b")), (None, _text("c")), (7, None)], key=str)


def test_only_rows_with_leaks_go(spark, scratch):
    spark.createDataFrame([(1, _text("a"))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, _text("a")), (1, _text("b")), (None, _text("a")), (None, _text("c"))]
    kept = drop_leaks(spark, _stored(spark, scratch, rows), scratch).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, _text("b")), (None, _text("c"))], key=str)


def test_columns_with_the_operators_names_come_through(spark, scratch):
    """Labels, personal data and the benchmark item are made up for the test."""
    names = ["_row", "spans", "stats", "kept", "reason", "base_failed"]
    good, poor = [(i, _text(f"w{i}x")) for i in range(40)], [(i, _text(f"p{i}x") + " $$$") for i in range(40, 80)]
    rows = good + poor + [(90, _text("w3x")), (91, _text("leak")), (92, _text("mail") + " ann.lee@example.com"), (93, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("int"))
    docs = docs.select("*", *[F.concat(F.lit(f"{name} "), F.col("doc_id").cast("string")).alias(name) for name in names])
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40), 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, _text("leak"))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stored = spark.read.parquet(f"{scratch}/documents.parquet")
    for at, (name, stage) in enumerate(STAGES[:-1]):
        stage(spark, stored, scratch).write.parquet(f"{scratch}/stage{at}")
        stored = spark.read.parquet(f"{scratch}/stage{at}")
        assert stored.columns == docs.columns
    left = {r.doc_id: r for r in stored.collect()}
    assert set(range(40)) | {92} >= set(left) >= set(range(30)) | {92} and 91 not in left
    assert all(r[name] == f"{name} {i}" for i, r in left.items() for name in names)
    assert left[92].text == _text("mail") + " <EMAIL>" and left[92].n_chars == len(left[92].text)
    assert {r.doc_id for r in run(spark, scratch).collect()} == set(left)


def test_empty_tables(spark, scratch):
    for name, kind in [("documents", "doc_id long, text string"), ("labels", "doc_id long, quality int, toxic int"),
                       ("benchmark", "item_id long, text string")]:
        spark.createDataFrame([], kind).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert run(spark, scratch).count() == 0
