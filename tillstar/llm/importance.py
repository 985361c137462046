"""Importance resampling: choose raw documents that read like a target set.

Two generative models are counted over hashed word unigrams and bigrams, one of the
target documents and one of all raw documents. A document's weight is the
log ratio of the probabilities of its worst stretch under the two, for n-grams of a standard
length of text, so that documents of any length compare and a few insults in a long text
are not lost in its mean. Gumbel noise on the log weight and a
top-k draw k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tillstar.llm.packed import count_tables
from tillstar.llm.shingles import sliced
from tillstar.session import checkpoint_root

#: Priorities are compared as whole numbers of this many units.
_UNITS = 1 << 20


def _buckets(texts: pa.Array, buckets: int):
    """(first row, end row, bucket numbers, their bounds by text): each word, and
    each word with the next one."""
    for begin, end, words in sliced(texts):
        single, pairs = words.hashes, np.zeros_like(words.hashes)
        pairs[:-1] = (single[:-1] * np.uint64(3)) ^ single[1:]
        lasts = words.bounds[1:][np.diff(words.bounds) > 0] - 1
        pairs[lasts] = single[lasts]  # the last word has no next one and counts twice
        both = np.stack([single, pairs], axis=1).ravel()
        yield begin, end, (both >> np.uint64(24)).astype(np.int64) % buckets, words.bounds * 2


def log_ratios(docs: DataFrame, target: str = "in_target", buckets: int = 1_000_000, smoothing: float = 1.0) -> np.ndarray:
    """For every bucket, the log of its probability in the target documents over that in all of ``docs``.

    ``docs`` needs text and a boolean column ``target``. One pass counts both over all rows."""
    def found(batch):
        chosen = batch[target].fill_null(False).to_numpy(zero_copy_only=False)
        for begin, end, grams, bounds in _buckets(batch["text"], buckets):
            yield 0, grams[np.repeat(chosen[begin:end], np.diff(bounds))]
            yield 1, grams

    counts = count_tables(docs.select("text", target), 2, buckets, found) + smoothing
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def _worst(ratios: np.ndarray, bounds: np.ndarray, stretch: int) -> np.ndarray:
    """The smallest mean of ``stretch`` numbers in a row, or of all if there are fewer, between each
    two bounds; NaN if there are none."""
    out, sizes = np.full(len(bounds) - 1, np.nan), np.diff(bounds)
    if len(ratios):
        sums = np.concatenate([[0], np.cumsum(ratios)])
        ends = np.minimum(np.arange(len(ratios)) + stretch, np.repeat(bounds[1:], sizes))
        begins = np.maximum(ends - stretch, np.repeat(bounds[:-1], sizes))
        out[sizes > 0] = np.minimum.reduceat((sums[ends] - sums[begins]) / (ends - begins), bounds[:-1][sizes > 0])
    return out


def log_weights(docs: DataFrame, ratios: np.ndarray, text_col: str = "text", standard: int = 200,
                stretch: int = 3) -> DataFrame:
    """Adds log_weight: the mean log ratio of the n-grams in the text's worst ``stretch`` words times
    ``standard``; null for a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    kept = [c for c in docs.columns if c not in (text_col, "log_weight")]

    def run(batches):
        for batch in batches:
            weights = np.full(batch.num_rows, np.nan)
            for begin, end, grams, bounds in _buckets(batch[text_col], len(shared.value)):
                weights[begin:end] = standard * _worst(shared.value[grams].reshape(-1, 2).mean(axis=1), bounds // 2, stretch)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(weights, from_pandas=True)], names=[*kept, "log_weight"])

    frame = docs.select(*kept, text_col)
    return frame.mapInArrow(run, docs.select(*kept).withColumn("log_weight", F.lit(None).cast("double")).schema)


def kth_largest(rows: DataFrame, column: str, k: int) -> int | None:
    """The k-th largest value of a whole-number column, exactly.

    Each pass counts the rows in 4,096 equal ranges and goes on with the one that
    holds the k-th, so a few passes do for any table and only counts are collected."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return None
    while low < high:
        width = -(-(high - low + 1) // 4096)
        inside = rows.filter(F.col(column).between(low, high))
        counts = inside.groupBy(F.floor((F.col(column) - low) / width).cast("int").alias("at")).count().collect()
        for at, count in sorted(counts, reverse=True):
            if k <= count:
                low, high = low + at * width, min(high, low + (at + 1) * width - 1)
                break
            k -= count
        else:
            return low
    return low


def _gumbel(seed: int, *columns: str) -> Column:
    """Noise that depends on the row and the seed only, so that a task that runs again
    draws the same."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def resample(docs: DataFrame, share: float, target: str = "in_target", seed: int = 0) -> DataFrame:
    """(doc_id, log_weight, priority, kept) for every row of ``docs``.

    ``docs`` needs doc_id, text and ``target``, a boolean column that marks the documents to be like; null is false.
    log_weight is the log ratio of both models for 200 words like the text's worst stretch: 0 for a stretch as likely
    among all documents as in the target. Gumbel noise has a spread of about 1.3, so chance decides between documents whose
    log weights differ by a few units, and hardly ever against a difference of ten.
    kept is true for the ``share`` of the documents with words that have the largest priorities, log_weight
    plus noise. Ties at the edge are all kept, so rows that repeat a document
    stay or go together. A text without words has null weight and is not kept."""
    checkpoint_root(docs.sparkSession)
    ratios = log_ratios(docs, target)
    noisy = F.round((F.col("log_weight") + _gumbel(seed, "doc_id", "log_weight")) * _UNITS).cast("long")
    scored = log_weights(docs.select("doc_id", "text"), ratios).withColumn("units", noisy).checkpoint()
    k = math.ceil(share * scored.filter("units is not null").count())
    least = kth_largest(scored, "units", k)
    kept = F.coalesce(F.col("units") >= F.lit(least), F.lit(False)) if least is not None else F.lit(False)
    return scored.select("doc_id", "log_weight", (F.col("units") / _UNITS).alias("priority"), kept.alias("kept"))
