"""Benchmark decontamination: documents that hold items of a benchmark.

Every window of a document's words about as long as an item, and as half of it, gets a
64-bit SimHash; so do the first and last windows of each item, and its half-length ones at every place. Four tables of 16-bit
blocks find all pairs of fingerprints that differ in three bits at most: one of
the blocks must then be equal. An item with an edit in one place still has an
untouched half, and one with edits at both ends an untouched middle. Each candidate is verified exactly, by the weight of the item's word
shingles that stand around its windows in the document, also with words put in between; a shingle that many
items share weighs less.

Documents are never moved. Items travel to them in blocks of a fixed size, and each block reads the documents once.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillstar.llm.shingles import Words, sliced

#: Bits in which fingerprints may differ; one less than the number of index blocks.
RADIUS = 3
#: Bytes of benchmark text that are sent to the executors at a time.
ITEM_BYTES = 4 << 20
#: Window lengths in words: each half as much again as the one before, and none over 255,
#: so that a window's count of any bit fits in a byte.
_LENGTHS = [math.ceil(5 * 1.5 ** i) for i in range(10)]
_SLICE_BYTES = 1 << 17


def _length(words: int) -> int:
    """The longest window length that ``words`` words hold."""
    return max(n for n in _LENGTHS if n <= words)


def _running_bits(words: np.ndarray) -> np.ndarray:
    """Sums of all hashes before each place, bit by bit: eight counters of a byte in every number.

    Counters spill over into each other, but the difference of two sums is again
    the exact count of each bit in between."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).view(np.uint64)
    sums = np.zeros((len(words) + 1, 8), dtype=np.uint64)
    np.cumsum(bits, axis=0, out=sums[1:])
    return sums


def _fingerprints(sums: np.ndarray, length: int) -> np.ndarray:
    """The SimHash of every window of ``length`` words: the bits that most words have set."""
    most = (sums[length:] - sums[:-length]).view(np.uint8) > length // 2
    return np.packbits(most, axis=1).view(np.uint64).ravel()


def _narrowest(places: np.ndarray, kinds: np.ndarray) -> tuple[int, int]:
    """First and last place of the shortest stretch that holds every kind."""
    latest, total, best = {}, len(np.unique(kinds)), (int(places[0]), int(places[-1]))
    for end, kind in zip(places.tolist(), kinds.tolist()):
        latest.pop(kind, None)
        latest[kind] = end
        begin = next(iter(latest.values()))
        if len(latest) == total and end - begin < best[1] - best[0]:
            best = begin, end
    return best


class ItemIndex:
    """Fingerprints and weighted shingles of a block of items."""

    def __init__(self, items: list[tuple[object, str]], size: int, shared: dict[int, int] | None = None):
        """``shared`` has the number of items for every shingle that several items of the whole
        benchmark hold; without it, ``items`` are the whole benchmark."""
        self.size, self.items, weight = size, [], defaultdict(int)
        marks = defaultdict(list)
        for begin, _, words in sliced(pa.array([text for _, text in items], pa.string())):
            shingles, bounds = words.shingles(size)
            for i, (lo, hi) in enumerate(zip(words.bounds, words.bounds[1:])):
                if hi - lo < size:
                    continue
                own, n = np.unique(shingles[bounds[i]: bounds[i + 1]]), int(hi - lo)
                for shingle in own.tolist():
                    weight[shingle] += 1
                sums = _running_bits(words.hashes[lo:hi])
                half = _length(max(size, n // 2))
                for length in {_length(n), half}:
                    prints = _fingerprints(sums, length)
                    for at in range(n - length + 1) if length == half else {0, n - length}:
                        marks[length].append((prints[at], len(self.items), at))
                self.items.append((items[begin + i][0], n, own))
        if shared is not None:
            weight = defaultdict(lambda: 1, shared)
        self.weights = [np.array([1 / weight[s] for s in own.tolist()]) for _, _, own in self.items]
        self.tables = {}
        for length, found in marks.items():
            prints, owners, places = (np.array(x) for x in zip(*found))
            blocks = prints.astype(np.uint64).view(np.uint16).reshape(-1, RADIUS + 1)
            order = np.argsort(blocks, axis=0, kind="stable")
            starts = [np.searchsorted(blocks[order[:, b], b], np.arange((1 << 16) + 1)) for b in range(RADIUS + 1)]
            filled = [np.diff(s) > 0 for s in starts]
            self.tables[length] = prints.astype(np.uint64), owners, places, order, starts, filled

    def near(self, prints: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(window, mark): all pairs within the radius."""
        marks, _, _, order, starts, filled = self.tables[length]
        windows, found = [], []
        for b, block in enumerate(prints.view(np.uint16).reshape(-1, RADIUS + 1).T):
            hit = np.flatnonzero(filled[b][block])
            first, last = starts[b][block[hit]], starts[b][block[hit].astype(np.int64) + 1]
            counts = last - first
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - first, counts)
            window, mark = np.repeat(hit, counts), order[at, b]
            close = np.bitwise_count(prints[window] ^ marks[mark]) <= RADIUS
            windows.append(window[close])
            found.append(mark[close])
        return np.concatenate(windows), np.concatenate(found)

    def search(self, words: Words, least: float) -> list[tuple[int, object, float, int, int]]:
        """(text, item, similarity, first word, end word): the best place of each item in each text."""
        sums, candidates = _running_bits(words.hashes), set()
        for length, (_, owners, places, *_) in self.tables.items():
            if len(words.hashes) >= length:
                windows, marks = self.near(_fingerprints(sums, length), length)
                text = np.searchsorted(words.bounds, windows, side="right") - 1
                inside = windows + length <= words.bounds[text + 1]
                candidates |= set(zip(text[inside].tolist(), owners[marks[inside]].tolist(),
                                      (windows - places[marks])[inside].tolist()))
        if not candidates:
            return []
        shingles, bounds = words.shingles(self.size)
        best, places = {}, defaultdict(list)
        for text, item, start in sorted(candidates):
            places[text, item].append(start - int(words.bounds[text]))
        for (text, item), firsts in places.items():
            _, n, own = self.items[item]
            weights, here = self.weights[item], shingles[bounds[text]: bounds[text + 1]]
            length, found = int(words.bounds[text + 1] - words.bounds[text]), (0.0,)
            for first in firsts:
                share = np.isin(own, here[max(first, 0): max(first + n - self.size + 1, 0)])
                similarity = float(weights[share].sum() / weights.sum())
                if similarity > found[0]:
                    found = similarity, max(first, 0), min(first + n, length)
            # words put into the item move its end away from its begin
            for i, first in enumerate(firsts if found[0] < 1 else []):
                last = firsts[bisect_left(firsts, first + n, i) - 1]
                low = max(first - n // 4, 0)
                part = here[low: max(last + n + n // 4 - self.size + 1, 0)]
                at = np.flatnonzero(np.isin(part, own))
                which = np.searchsorted(own, part[at])
                share = np.unique(which)
                similarity = float(weights[share].sum() / weights.sum())
                if similarity > found[0]:
                    begin, end = _narrowest(at, which)
                    found = similarity, low + begin, low + end + self.size
            if found[0] >= least:
                best[text, item] = found
        return [(text, self.items[item][0], *rest) for (text, item), rest in best.items()]


def _item_shingles(size: int):
    """The different shingles of every item, with the item's block."""
    def run(batches):
        for batch in batches:
            for begin, _, words in sliced(batch["text"]):
                shingles, bounds = words.shingles(size)
                for i in np.flatnonzero(np.diff(words.bounds) >= size).tolist():
                    own = np.unique(shingles[bounds[i]: bounds[i + 1]]).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), batch["block"][begin + i].as_py(), dtype=np.int64)), pa.array(own)],
                        names=["block", "shingle"])

    return run


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, size: int = 5) -> DataFrame:
    """(doc_id, item_id, similarity, start_word, end_word): each item found in each document, at
    its best place.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; ids are whole numbers. Other columns
    are ignored. Words are compared without regard to A-Z case. similarity is the share of the item's shingle weight that the
    document has at that place. Null and empty texts match nothing, nor do items of fewer than
    ``size`` words, which ordinary prose would hold by chance. Repeated documents are each listed,
    repeated items once."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // ITEM_BYTES))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    shingles = items.mapInArrow(_item_shingles(size), "block long, shingle long")
    counts = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    found = None
    for block in range(blocks):
        own = [(r.item_id, r.text) for r in items.filter(F.col("block") == block).collect()]
        several = None if blocks == 1 else {
            r.shingle % (1 << 64): r.n
            for r in shingles.filter(F.col("block") == block).select("shingle").distinct().join(counts, "shingle").collect()}
        shared = docs.sparkSession.sparkContext.broadcast((own, several))
        part = texts.mapInArrow(_searcher(shared, least, size),
                                "doc_id long, item_id long, similarity double, start_word long, end_word long")
        found = part if found is None else found.unionByName(part)
    return found


def _searcher(shared, least: float, size: int):
    def run(batches):
        items, several = shared.value
        index = ItemIndex(items, size, several)
        for batch in batches:
            rows = [(begin + text, *rest) for begin, _, words in sliced(batch["text"], _SLICE_BYTES)
                    for text, *rest in index.search(words, least)]
            if rows:
                places, names, *rest = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(places)), pa.array(names, pa.int64()), pa.array(rest[0], pa.float64()),
                     pa.array(rest[1], pa.int64()), pa.array(rest[2], pa.int64())],
                    names=["doc_id", "item_id", "similarity", "start_word", "end_word"])

    return run
