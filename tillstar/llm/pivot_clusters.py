"""k-means over whole-number vectors that skips distances by Ptolemy's inequality.

For any four points, d(x,c) * d(p,q) >= |d(x,p) * d(c,q) - d(x,q) * d(c,p)|. Every vector's distances to a few fixed
pivots are computed once and stored beside it. In each round, pairs of pivots then give a lower bound of the
distance to every centroid; only centroids whose bound does not exceed the best distance found are
measured. Bounds are lowered by more than their rounding errors, and distances are exact whole numbers, so the
result is that of measuring everything.

A round is one pass over the stored vectors. What reaches the driver is one sum per centroid
and component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillstar.session import checkpoint_root

#: Vectors that are measured at a time.
_ROWS = 4096
#: Share by which bounds are lowered; far more than the rounding errors of the few steps behind them.
_MARGIN = 1e-9
#: Components may be as large as this, so that squared distances of up to 1,024 components fit 64 bits.
LARGEST = 1 << 25


def squared_distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to ``centre``."""
    apart = vectors - centre
    return np.einsum("ij,ij->i", apart, apart)


def lower_bounds(to_pivots: np.ndarray, pivots: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """[vectors, centres]: what each distance is at least, from the pivots taken in pairs."""
    least = np.zeros((len(to_pivots), len(centres)))
    for one in range(0, len(pivots) - 1, 2):
        p, q = pivots[one], pivots[one + 1]
        between = np.sqrt(float(squared_distances(p[None], q)[0]))
        if not between:
            continue
        to_p, to_q = (np.sqrt(squared_distances(centres, x).astype(float)) for x in (p, q))
        left, right = np.outer(to_pivots[:, one], to_q), np.outer(to_pivots[:, one + 1], to_p)
        np.maximum(least, (np.abs(left - right) - _MARGIN * (left + right)) / between, out=least)
    return least * (1 - _MARGIN)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray,
            centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(nearest centre, squared distance, distances measured); ties go to the smaller number."""
    bounds = lower_bounds(to_pivots, pivots, centres) ** 2 * (1 - _MARGIN)
    cluster = bounds.argmin(axis=1)
    best = np.empty(len(vectors), dtype=np.int64)
    guess = cluster.copy()
    measured = len(vectors)
    for c in range(len(centres)):
        own = guess == c
        best[own] = squared_distances(vectors[own], centres[c])
    for c in range(len(centres)):
        left = np.flatnonzero((guess != c) & (bounds[:, c] <= best))
        found = squared_distances(vectors[left], centres[c])
        closer = (found < best[left]) | ((found == best[left]) & (c < cluster[left]))
        best[left[closer]], cluster[left[closer]] = found[closer], c
        measured += len(left)
    return cluster, best, measured


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(-1, width)


def _parts(batches: Iterator[pa.RecordBatch], pivots: int, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            yield part, _matrix(part["vector"], "<i4", size).astype(np.int64), _matrix(part["to_pivots"], "<f8", pivots)


def _stored(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Vectors as bytes, with their distances to the pivots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                rows = part["vector"].flatten().to_numpy().reshape(-1, pivots.shape[1])
                away = np.stack([np.sqrt(squared_distances(rows, p).astype(float)) for p in pivots], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"], pa.array([r.tobytes() for r in rows.astype("<i4")], pa.binary()),
                     pa.array([r.tobytes() for r in away], pa.binary())], names=["vec_id", "vector", "to_pivots"])

    return vectors.mapInArrow(run, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, vector binary, to_pivots binary").checkpoint()


def _means(stored: DataFrame, pivots: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The centres moved to their vectors' means, rounded down; those without vectors stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centres), np.zeros(len(centres), dtype=np.int64)
        for _, vectors, to_pivots in _parts(batches, len(pivots), centres.shape[1]):
            cluster = nearest(vectors, to_pivots, pivots, centres)[0]
            for c in np.unique(cluster):
                sums[c] += vectors[cluster == c].sum(axis=0)
                counts[c] += np.count_nonzero(cluster == c)
        for c in np.flatnonzero(counts):
            yield pa.RecordBatch.from_pydict({"cluster": np.full(centres.shape[1] + 1, c), "at": np.arange(-1, centres.shape[1]),
                                              "total": np.append(counts[c], sums[c])})

    totals = stored.mapInArrow(run, "cluster long, at long, total long").groupBy("cluster", "at").agg(F.sum("total").alias("total"))
    found: dict[int, dict[int, int]] = {}
    for row in totals.collect():
        found.setdefault(row.cluster, {})[row.at] = row.total
    moved = centres.copy()
    for c, values in found.items():
        moved[c] = [values[i] // values[-1] for i in range(centres.shape[1])]
    return moved


def cluster_vectors(vectors: DataFrame, first: Callable[[DataFrame], DataFrame], clusters: int,
                    rounds: int) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every vector, and the final centroids.

    ``vectors`` needs vec_id and ``vector``, an array of whole numbers (long), all of one length, without nulls and of
    ``LARGEST`` at most in size. ``first`` sorts them; the first ``clusters`` rows are the centroids 0, 1, ... to start with, and
    also the pivots. ``rounds`` times, every vector goes to its nearest centroid (ties: the smaller number) and every centroid
    that has vectors becomes their mean, rounded down. distance is the squared distance to the final centroid.
    With fewer vectors than ``clusters`` there are as many centroids as vectors; an empty table gives an empty result.
    Rows that repeat a vec_id count each on their own."""
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select("vec_id", "vector")
    kind = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    centres = np.array([r.vector for r in first(rows).limit(clusters).collect()], dtype=np.int64)
    if not len(centres):
        return spark.createDataFrame([], kind), centres
    if rows.filter(F.array_max(F.transform("vector", F.abs)) > LARGEST).limit(1).count():
        raise ValueError(f"components of more than {LARGEST} are not supported")
    pivots = centres.copy()
    stored = _stored(rows, pivots)
    for _ in range(rounds):
        centres = _means(stored, pivots, centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own, to_pivots in _parts(batches, len(pivots), centres.shape[1]):
            cluster, distance, _ = nearest(own, to_pivots, pivots, centres)
            yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return stored.mapInArrow(run, kind), centres
