"""Byte-pair merging of one short text, and memories that stay bounded."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from heapq import heapify, heappop, heappush

#: The split pattern of the byte-level vocabularies: contractions, then runs of
#: letters, digits or other marks with one space in front, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: The same for texts of ASCII characters only, in the syntax of the faster ``re``.
ASCII_SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+"
                       r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")

#: The rank of neighbours that are never joined.
NEVER = 1 << 62
#: Up to this many parts, looking through all of them for the next merge is fastest.
_SHORT = 48


class Memory(dict):
    """A dictionary that computes what it lacks, and starts anew when full."""

    def __init__(self, compute: Callable, limit: int = 400_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def merge(parts: Sequence, rank: Callable) -> list:
    """Joins the neighbours of lowest rank, leftmost first, until none may join.

    ``rank(a, b)`` is ``NEVER`` for neighbours that don't. Long texts take n log n steps."""
    parts = list(parts)
    if len(parts) > _SHORT:
        return _merge_long(parts, rank)
    ranks = [rank(a, b) for a, b in zip(parts, parts[1:])]
    while ranks and (least := min(ranks)) < NEVER:
        i = ranks.index(least)
        parts[i: i + 2] = [parts[i] + parts[i + 1]]
        del ranks[i]
        if i:
            ranks[i - 1] = rank(parts[i - 1], parts[i])
        if i < len(ranks):
            ranks[i] = rank(parts[i], parts[i + 1])
    return parts


def _merge_long(parts: list, rank: Callable) -> list:
    """The same with a heap of possible merges and links between what is left."""
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap = [(rank(a, b), i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
    heapify(heap)
    while heap and heap[0][0] < NEVER:
        _, i, a, b = heappop(heap)
        j = after[i]
        if parts[i] != a or j >= len(parts) or parts[j] != b:
            continue
        parts[i], parts[j] = a + b, None
        after[i] = after[j]
        if after[i] < len(parts):
            before[after[i]] = i
            heappush(heap, (rank(parts[i], parts[after[i]]), i, parts[i], parts[after[i]]))
        if before[i] >= 0:
            heappush(heap, (rank(parts[before[i]], parts[i]), before[i], parts[before[i]], parts[i]))
    return [p for p in parts if p is not None]
