"""Helpers for operators of several steps: count tables of a fixed size, summed over all rows of a table,
the groups of rows that arrive sorted by a key, and steps whose shuffle files go once their result is stored."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Counters that travel in one row.
_PART = 1 << 15
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Checkpoints made inside leave no shuffle files behind. Spark would else keep them until the
    driver's next garbage collection, so that a job of several steps needs the disk of all of them."""
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def _pack(counts: np.ndarray) -> bytes:
    """The counts in as few bytes each as the largest one needs."""
    kind = next(k for k in ("<u1", "<u2", "<u4", "<u8") if counts.max() <= np.iinfo(k).max)
    return counts.astype(kind).tobytes()


def _unpack(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(packed, dtype=f"<u{len(packed) // size}").astype(np.int64)


def count_tables(rows: DataFrame, tables: int, buckets: int,
                 found: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]) -> np.ndarray:
    """Counts of hashed features over all rows, as an array [tables, buckets].

    ``found`` yields (table, bucket numbers) for a batch. Each task counts into
    one array of the fixed size and sends its filled parts; the parts are summed
    as they stream in. What reaches the driver is the array itself, whose size
    depends on the two parameters alone."""
    part = min(_PART, buckets)
    parts = -(-buckets // part)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((tables, parts * part), dtype=np.int64)
        waiting: dict[int, list] = {}

        def settle(table: int) -> None:
            totals[table] += np.bincount(np.concatenate(waiting.pop(table)), minlength=parts * part)

        for batch in batches:
            for table, at in found(batch):
                waiting.setdefault(table, []).append(at)
                if sum(map(len, waiting[table])) >= buckets:
                    settle(table)
        for table in list(waiting):
            settle(table)
        for key, counts in enumerate(totals.reshape(-1, part)):
            if counts.any():
                yield pa.RecordBatch.from_pydict({"part": pa.array([key], pa.int32()),
                                                  "counts": pa.array([_pack(counts)], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                sums[key] = sums.get(key, 0) + _unpack(counts.as_py(), part)
        for key, counts in sums.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([key], pa.int32()),
                                              "counts": pa.array([_pack(counts)], pa.binary())})

    kind = "part int, counts binary"
    out = np.zeros((tables * parts, part), dtype=np.int64)
    for row in rows.mapInArrow(count, kind).repartition("part").mapInArrow(add, kind).collect():
        out[row.part] = _unpack(row.counts, part)
    return out.reshape(tables, parts * part)[:, :buckets]


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of an integer column, one table at a time.

    Equal keys must follow each other, as after ``sortWithinPartitions``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        if held and held[-1][key][-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for begin, end in zip(cuts, cuts[1:]):
            held.append(batch.slice(begin, end - begin))
            if end < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)
