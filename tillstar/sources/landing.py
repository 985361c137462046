"""The landing folder: listing, newest and oldest file, header checks and
archiving of loaded files.

A listing has columns path, file_name, size_bytes, modified_at and header.
:func:`list_landing` builds one from a real folder with the binary-file
source, which reads file metadata without reading file contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstar.functions.text import strip_space
from tillstar.schemas import EXPECTED_HEADER
from tillstar.sources.files import plain_local_files


def list_landing(spark: SparkSession, folder: str, suffix: str = ".csv") -> DataFrame:
    """path, file_name, size_bytes, modified_at of the files directly in a
    folder whose names end with ``suffix`` (not recursive)."""
    plain_local_files(spark, folder)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}")
             .option("recursiveFileLookup", "false").load(folder)
             .select("path", "length", "modificationTime"))
    return files.select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"),
                        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def landing_manifest(listing: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Listed files whose name ends with the suffix (case-sensitive)."""
    return (listing.filter(F.col("file_name").endswith(suffix))
            .select("path", "file_name", "size_bytes", "modified_at"))


def _pick(listing: DataFrame, newest: bool, suffix: str) -> DataFrame:
    order = F.col("modified_at").desc() if newest else F.col("modified_at").asc()
    return (landing_manifest(listing, suffix).orderBy(order, F.col("path").asc()).limit(1)
            .select("path", "file_name", "modified_at"))


def newest_file(listing: DataFrame, suffix: str = ".csv") -> DataFrame:
    """The one file with the latest modification time, ties to the smallest
    path; no row when the folder holds none (a top-1 pick, so the limit is
    the feature)."""
    return _pick(listing, True, suffix)


def oldest_file(listing: DataFrame, suffix: str = ".csv") -> DataFrame:
    """The one file with the earliest modification time, ties to the smallest path."""
    return _pick(listing, False, suffix)


def header_names(header_col: str = "header"):
    """The header's column names with surrounding white space removed."""
    return F.transform(F.split(F.col(header_col), ","), strip_space)


def names_match(header_col: str = "header"):
    """Whether a header holds the expected names once each, in any order."""
    expected = F.array(*[F.lit(name) for name in sorted(EXPECTED_HEADER)])
    return F.coalesce(F.array_sort(header_names(header_col)) == expected, F.lit(False))


def header_check(listing: DataFrame) -> DataFrame:
    """Files whose header is not exactly the expected sixteen names in the
    expected order: problem 'order' when the same names appear in another
    order, else 'names'. Files with other names are quarantined before cleaning;
    another order does no harm, because columns are matched by name."""
    expected = F.array(*[F.lit(n) for n in EXPECTED_HEADER])
    names = header_names()
    same_set = F.array_sort(names) == F.array_sort(expected)
    return (listing.filter(names != expected)
            .select("path", "file_name", "header",
                    F.when(same_set, F.lit("order")).otherwise(F.lit("names")).alias("problem")))


def archive_plan(listing: DataFrame, etl_batch: DataFrame, processed_dir: str | None = None) -> DataFrame:
    """Per listed file: archived = its name is the source of a finished
    batch, and target = the processed folder plus its name when archived.

    ``processed_dir`` defaults to a 'processed' folder beside the file's
    landing folder."""
    done = (etl_batch.filter(F.col("start_time").isNotNull() & F.col("finish_time").isNotNull())
            .select(F.col("source_name").alias("file_name")).distinct().withColumn("_done", F.lit(True)))
    if processed_dir is None:
        landing = F.regexp_extract("path", r"^(.*)/[^/]*/[^/]*$", 1)
        folder = F.concat(landing, F.lit("/processed/"))
    else:
        folder = F.lit(processed_dir.rstrip("/") + "/")
    plan = listing.join(done, ["file_name"], "left")
    archived = F.coalesce(F.col("_done"), F.lit(False))
    return plan.select("path", "file_name", archived.alias("archived"),
                       F.when(archived, F.concat(folder, F.col("file_name"))).alias("target"))


def move_files(spark: SparkSession, moves: list[tuple[str, str]]) -> int:
    """Renames (source, target) paths through the Hadoop file system; a
    source that no longer exists is skipped. Returns how many moved.

    Renames are metadata operations on the file system; no file content
    passes through the driver."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    moved = 0
    for source, target in moves:
        src = jvm.org.apache.hadoop.fs.Path(source)
        dst = jvm.org.apache.hadoop.fs.Path(target)
        fs = src.getFileSystem(conf)
        if not fs.exists(src):
            continue
        fs.mkdirs(dst.getParent())
        if fs.rename(src, dst):
            moved += 1
    return moved
