"""Stretches of a text that repeat themselves: the same words over and over.

A run is a stretch of words with a period: words that many places apart are equal. It is as
long as it can be, and at least ``LEAST_TURNS`` periods long.

Candidates come from a harmonic grid. For every period p, a run holds a grid point (every 2p
words) with p equal pairs of words behind it, so a text of n words has about n/2 * log(n) points, and a few
compared words rule out nearly all. How far the text agrees with itself from a point on (the longest common
extension) is then looked up: only suffixes at the places of a difference cover are sorted. Any two places reach sorted ones after
the same few words, which are compared, and a sparse table over the sorted suffixes answers the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Periods that a run must last.
LEAST_TURNS = 4
#: Words that a run must have.
LEAST_WORDS = 6
#: Grid points that are looked at together.
_POINTS = 1 << 20

#: A difference cover: every difference of two places modulo SPAN is one of two members.
SPAN = 13
COVER = (0, 1, 3, 9)
#: For two places modulo SPAN, the fewest words after which both are in the cover.
_SHIFT = np.array([[next(d for d in range(SPAN) if (i + d) % SPAN in COVER and (j + d) % SPAN in COVER)
                    for j in range(SPAN)] for i in range(SPAN)])


class CommonExtensions:
    """Answers how many words agree from two places of a text on.

    ``words`` are whole numbers from 0, equal for equal words."""

    def __init__(self, words: np.ndarray):
        size = len(words) + SPAN
        # behind the text stand numbers that occur once, so that no two places agree beyond its end
        self.words = np.concatenate([words, -1 - np.arange(2 * SPAN)])
        sampled = [np.arange(c, size, SPAN) for c in COVER]
        at = np.concatenate(sampled)
        self._index = np.full(size, -1)
        self._index[at] = np.arange(len(at))
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, SPAN)[at]
        order = np.lexsort(blocks.T[::-1])
        new = np.append(False, (blocks[order[1:]] != blocks[order[:-1]]).any(axis=1))
        rank = np.empty(len(at), dtype=np.int64)
        rank[order] = np.cumsum(new)
        # sorted by one block, then two, four, ... until all suffixes differ
        levels, step = [rank], 1
        while rank.max() < len(at) - 1:
            later = np.append(rank[step:], np.full(min(step, len(at)), -1))[: len(at)]
            rank = np.unique(rank * (len(at) + 1) + later + 1, return_inverse=True)[1]
            levels.append(rank)
            step *= 2
        self._rank = rank
        places = np.argsort(rank)
        a, b = places[:-1].copy(), places[1:].copy()
        common = np.zeros(len(a), dtype=np.int64)
        for k in reversed(range(len(levels))):
            same = levels[k][a] == levels[k][b]
            common += same << k
            a, b = a + (same << k), b + (same << k)
        self._least = [common]
        while 2 << len(self._least) - 1 <= len(common):
            half, last = 1 << len(self._least) - 1, self._least[-1]
            self._least.append(np.minimum(last[:-half], last[half:]))

    def _agree(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words that agree from i and j on, ``most`` at most."""
        out, open_ = np.zeros(len(i), dtype=np.int64), np.flatnonzero(most > 0)
        while len(open_):
            open_ = open_[self.words[i[open_] + out[open_]] == self.words[j[open_] + out[open_]]]
            out[open_] += 1
            open_ = open_[out[open_] < most[open_]]
        return out

    def of(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Words that agree from each place i and its (different) place j on."""
        shift = _SHIFT[i % SPAN, j % SPAN]
        out = self._agree(i, j, shift)
        on = np.flatnonzero(out == shift)
        a, b = i[on] + out[on], j[on] + out[on]
        inside = np.maximum(a, b) < len(self._index)
        on, a, b = on[inside], a[inside], b[inside]
        ranks = np.sort(np.stack([self._rank[self._index[a]], self._rank[self._index[b]]]), axis=0)
        level = np.frexp(ranks[1] - ranks[0])[1] - 1
        blocks = np.zeros(len(on), dtype=np.int64)
        for k in np.unique(level):
            own = level == k
            blocks[own] = np.minimum(self._least[k][ranks[0][own]], self._least[k][ranks[1][own] - (1 << k)])
        agreed = SPAN * blocks
        out[on] += agreed + self._agree(a + agreed, b + agreed, np.full(len(on), SPAN))
        return out


def _candidates(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(grid points, periods) where three pairs of words a period apart are equal."""
    periods = np.arange(1, len(words) // LEAST_TURNS + 1)
    points = (len(words) - 2 * periods) // (2 * periods) + 1
    totals = np.cumsum(points)
    cuts = np.searchsorted(totals, np.arange(_POINTS, totals[-1] + _POINTS, _POINTS), side="right")
    for begin, end in zip([0, *cuts], [*cuts, len(periods)]):
        if begin == end:
            continue
        per = points[begin:end]
        p = np.repeat(periods[begin:end], per)
        i = 2 * p * (np.arange(len(p)) - np.repeat(np.cumsum(per) - per, per))
        for ahead in (lambda p: 0, lambda p: p - 1, lambda p: p // 2):
            at = i + ahead(p)
            same = words[at] == words[at + p]
            i, p = i[same], p[same]
        if len(i):
            yield i, p


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, smallest period) of all runs, by start, then period."""
    words = np.asarray(words, dtype=np.int64)
    found = [np.zeros((0, 3), dtype=np.int64)]
    if len(words) >= LEAST_WORDS:
        forward = back = None
        for i, p in _candidates(words):
            if forward is None:
                forward, back = CommonExtensions(words), CommonExtensions(words[::-1])
            end = i + p + forward.of(i, i + p)
            start = i - back.of(len(words) - i, len(words) - i - p)
            keep = end - start >= np.maximum(LEAST_WORDS, LEAST_TURNS * p)
            found.append(np.stack([start, end - start, p], axis=1)[keep])
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    # multiples of a period have the same stretch; the smallest comes first
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))] if len(runs) else runs


def _first_turns(runs: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words stay when every run is cut back to its first period."""
    edges = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges[:-1]) == 0


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs``.

    runs lists (start, length, period) of every run, in words from 0, by start, then period. collapsed is the
    text without the words after the first period of any run, joined by single spaces. Words are
    separated by spaces, tabs and line breaks (ASCII) and compare exactly. Null and empty texts have no runs and
    an empty collapsed text. Rows are handled one by one, so repeated and missing doc_ids do no
    harm; other columns are ignored. A text is handled as a whole by one task, in memory that grows with its length."""
    kind = "array<struct<start: bigint, length: bigint, period: bigint>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_runs, texts = [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()
                numbers: dict[bytes, int] = {}
                runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64))
                if len(runs):
                    words = compress(words, _first_turns(runs, len(words)))
                all_runs.append([dict(zip(("start", "length", "period"), r)) for r in runs.tolist()])
                texts.append(b" ".join(words).decode())
            fields = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(all_runs, pa.list_(fields)), pa.array(texts, pa.string())],
                                             names=["doc_id", "runs", "collapsed"])

    rows = docs.select("doc_id", docs[text_col].alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs {kind}, collapsed string")
