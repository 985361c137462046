"""Near-duplicate documents: an exact Jaccard join on word shingles.

Each document is the set of its distinct word shingles. Two documents link
when they share at least ``percent`` of the shingles that either has; linked
documents form a group.

Candidates come from adaptive multi-match prefixes. All sets are sorted in one
global order, frequent shingles last. If x and y are similar enough, the first
``n - ceil(percent * n) + k`` shingles of both have at least k in common, for any
k. A document whose prefix promises many candidates gets a larger k: a longer
prefix, and correspondingly more shared shingles before a pair is looked at.
A pair must share the smaller k of its two documents.

Frequencies only steer the order and k, never the result, so a count table of
fixed size is enough for them. Equal sets are compared once. Candidate pairs are
gathered into clusters, every cluster's sets are fetched once and compared
exactly, in blocks when the cluster is large, and only a spanning set of links is
kept of each block. A group of thousands of near copies thus never becomes
a table of pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tillstar.llm.packed import count_tables, sorted_groups
from tillstar.llm.shingles import sliced
from tillstar.operators.components import connected_components
from tillstar.session import checkpoint_root

#: Counters for shingle frequencies; more of them tell apart rarer shingles.
FREQUENCY_BUCKETS = 1 << 22
#: Up to this many sets that share a prefix shingle are paired directly.
PAIRED = 256
#: Sets compared with one another at a time.
BLOCK = 512


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text."""
    for begin, end, words in sliced(texts):
        hashes, bounds = words.shingles(size)
        for row in range(begin, end):
            yield row, np.unique(hashes[bounds[row - begin]: bounds[row - begin + 1]])


def _identity(shingles: np.ndarray) -> int | None:
    """A number for a set; equal sets have equal numbers."""
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _frequency_levels(texts: DataFrame, size: int) -> np.ndarray:
    """For every bucket of shingle hashes 0 when its count is ordinary, else
    one more for each doubling."""
    shift = np.uint64(64 - (FREQUENCY_BUCKETS - 1).bit_length())

    def found(batch: pa.RecordBatch):
        for _, _, words in sliced(batch["text"]):
            yield 0, (words.shingles(size)[0] >> shift).astype(np.int64)

    counts = count_tables(texts.select("text"), 1, FREQUENCY_BUCKETS, found)[0]
    usual = counts.mean() + 4 * np.sqrt(counts.mean()) + 4
    return np.where(counts > usual, 1 + np.log2(np.maximum(counts / usual, 1)), 0).astype(np.uint8)


def _prefixes(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, node, need, prefix) for every document."""
    levels = texts.sparkSession.sparkContext.broadcast(_frequency_levels(texts, size))
    shift = np.uint64(64 - (FREQUENCY_BUCKETS - 1).bit_length())

    def prefix(shingles: np.ndarray) -> tuple[int, np.ndarray]:
        n = len(shingles)
        level = levels.value[(shingles >> shift).astype(np.int64)]
        order = np.argsort(level, kind="stable")
        least = n - -(-percent * n // 100) + 1
        cost = least + 8 * int(level[order[:least]].sum())
        need = min(1 + cost // 4, n - least + 1)
        return need, shingles[order[: least + need - 1]]

    def run(batches):
        for batch in batches:
            rows = []
            for row, shingles in _sets(batch["text"], size):
                need, first = prefix(shingles) if len(shingles) else (0, shingles)
                rows.append((len(shingles), _identity(shingles), need, first.view(np.int64)))
            if rows:
                counts, nodes, needs, firsts = zip(*rows)
                places = np.concatenate([[0], np.cumsum([len(x) for x in firsts])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()),
                     pa.array(needs, pa.int32()), pa.ListArray.from_arrays(places, np.concatenate(firsts))],
                    names=["doc_id", "n_shingles", "node", "need", "prefix"])

    return texts.mapInArrow(run, "doc_id long, n_shingles long, node long, need int, prefix array<long>")


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """(src, dst): sets that share enough of their prefixes, and for a shingle that
    very many prefixes share, each of its sets with one of them."""
    per_shingle = Window.partitionBy("shingle")
    shared = (sets.select("node", F.explode("prefix").alias("shingle"))
              .withColumn("m", F.count(F.lit(1)).over(per_shingle)).filter("m > 1").checkpoint())
    few = (shared.filter(F.col("m") <= PAIRED).groupBy("shingle")
           .agg(F.sort_array(F.collect_list("node")).alias("nodes")).groupBy("nodes").agg(F.count(F.lit(1)).alias("k")))
    pairs = (few.select("k", "nodes", F.posexplode("nodes").alias("i", "a"))
             .select("k", "a", F.explode(F.expr("slice(nodes, i + 2, size(nodes))")).alias("b"))
             .groupBy("a", "b").agg(F.sum("k").alias("k")))
    known = sets.select("node", "need", F.col("n_shingles").alias("n"))
    close = (pairs.join(known.toDF("a", "need_a", "n_a"), "a").join(known.toDF("b", "need_b", "n_b"), "b")
             .filter((F.col("k") >= F.least("need_a", "need_b"))
                     & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
             .select(F.col("a").alias("src"), F.col("b").alias("dst")))
    many = shared.filter(F.col("m") > PAIRED)
    stars = many.join(many.groupBy("shingle").agg(F.min("node").alias("hub")), "shingle").select(
        F.col("node").alias("src"), F.col("hub").alias("dst"))
    # a pair may share both kinds of shingle: the rare ones alone then fall short of the count,
    # but the frequent one already puts both sets into one cluster
    return close.unionByName(stars.filter("src != dst").distinct())


def _blocks(clusters: DataFrame) -> DataFrame:
    """(block, node): every two sets of a cluster meet in some block of bounded size."""
    sizes = clusters.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK // 2)).cast("int").alias("cuts"))
    cut = clusters.join(sizes, "label").withColumn("own", F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int"))
    return (cut.select("node", "label", "own", F.explode(F.expr("sequence(0, cuts - 1)")).alias("other"))
            .select(F.xxhash64("label", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "node"))


def _spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all that similar sets connect."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts[which] > 1
    place = np.cumsum(counts > 1) - 1
    owner, which = owner[common], place[which[common]]
    order = np.argsort(which, kind="stable")
    owner, which = owner[order], which[order]
    shared = np.zeros((len(sets), len(sets)))
    for begin in range(0, int(which[-1]) + 1 if len(which) else 0, 2048):
        lo, hi = np.searchsorted(which, [begin, begin + 2048])
        has = np.zeros((len(sets), 2048), dtype=np.float32)
        has[owner[lo:hi], which[lo:hi] - begin] = 1
        shared += has @ has.T
    sizes = np.array([len(x) for x in sets])
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    unseen, links = np.ones(len(sets), dtype=bool), []
    for first in range(len(sets)):
        waiting = [first] if unseen[first] else []
        unseen[first] = False
        while waiting:
            at = waiting.pop()
            new = np.flatnonzero(linked[at] & unseen).tolist()
            unseen[new] = False
            links += [(at, x) for x in new]
            waiting += new
    return links


def ngram_join(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose word shingles are alike: (doc_id, n_shingles,
    component_id), one row for each row of ``docs``.

    ``docs`` needs doc_id (whole numbers) and text; other columns are ignored.
    A text with fewer than ``size`` words has one shingle, all of its words;
    without text or words it has none and links with nothing. component_id is
    the smallest doc_id of the group, the document's own when it has no links.
    Rows that repeat a doc_id are compared like any others. A row whose doc_id is
    null is linked too; a group without any doc_id has a null component_id."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = _prefixes(texts, size, percent).checkpoint()
    sets = rows.filter("node is not null").dropDuplicates(["node"])
    clusters = connected_components(_candidates(sets, percent))
    asked = clusters.select("node")
    owners = (rows.join(asked, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
              .select("doc_id").distinct())
    fetched = texts.join(owners, texts.doc_id.eqNullSafe(owners.doc_id), "left_semi")

    def fetch(batches):
        for batch in batches:
            found = [(_identity(x), x.tobytes()) for _, x in _sets(batch["text"], size)]
            if found:
                nodes, packed = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(packed, pa.binary())],
                                                 names=["node", "shingles"])

    def link(batches):
        for group in sorted_groups(batches, "block"):
            nodes = group["node"].to_pylist()
            unique = {n: np.frombuffer(x.as_py(), dtype=np.uint64) for n, x in zip(nodes, group["shingles"])}
            names = list(unique)
            links = _spanning_links(list(unique.values()), percent)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([names[a] for a, _ in links], pa.int64()),
                                                  pa.array([names[b] for _, b in links], pa.int64())],
                                                 names=["src", "dst"])

    contents = fetched.mapInArrow(fetch, "node long, shingles binary")
    links = (_blocks(clusters).distinct().join(contents, "node").repartition("block").sortWithinPartitions("block")
             .mapInArrow(link, "src long, dst long"))
    labels = connected_components(links)
    named = rows.select("doc_id", "n_shingles", "node").join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "node").alias("group"))
    smallest = named.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id"))
