"""Word and word-shingle hashes of whole text columns, vectorised per batch.

Words are the runs of bytes outside space, tab, line feed, vertical tab, form
feed and carriage return; A-Z are lower-cased, everything else is kept. A
batch's texts are hashed straight from the Arrow string buffer, eight bytes of
every word at a time, so no Python object is made per word.

Equal words always hash alike, on every machine and in every run. Different
words or shingles share a 64-bit hash with a chance of about 2**-60 a pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 2 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Longer words are hashed one at a time.
_LONG_WORD = 64
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Masks that keep the first 0 to 8 bytes of a little-endian number.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: spreads the entropy over all bits."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_words(folded: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Eight bytes of every word at a time; few words need a second or third step."""
    padded = np.concatenate([folded, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(len(folded) + 1, dtype="<u8", buffer=padded, strides=(1,))
    left = np.minimum(lengths, 8)
    out = mix((eight[begins] & _KEEP[left]) + lengths.astype(np.uint64) * _STEP)
    more = np.flatnonzero((lengths > 8) & (lengths <= _LONG_WORD))
    done = 8
    while len(more):
        left = np.minimum(lengths[more] - done, 8)
        out[more] = mix(out[more] * _STEP + (eight[begins[more] + done] & _KEEP[left]))
        done += 8
        more = more[lengths[more] > done]
    for i in np.flatnonzero(lengths > _LONG_WORD):
        word = folded[begins[i]: begins[i] + lengths[i]].tobytes()
        out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return out


class Words:
    """The words of some texts: hashes in order, and where each text's begin.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the words of text i; ``begins``
    and ``ends`` are their byte offsets from the start of the slice."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inside = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        if len(data):
            np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
            edge[0], edge[-1] = inside[0], inside[-1]
        marks = np.flatnonzero(edge)
        begins, ends = marks[0::2], marks[1::2]
        # a text that ends in a word, before one that starts with a word
        seams = np.unique(offsets[1:-1])
        seams = seams[(seams > 0) & (seams < len(data))]
        seams = seams[inside[seams] & inside[seams - 1]]
        if len(seams):
            begins, ends = np.sort(np.append(begins, seams)), np.sort(np.append(ends, seams))
        self.begins, self.ends = begins, ends
        self.bounds = np.searchsorted(begins, offsets)
        self.hashes = _hash_words(_FOLD[data], begins, ends - begins)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words, in order, and each text's
        bounds. A text with fewer words, but some, has one shingle: all of them."""
        counts = np.diff(self.bounds)
        if not len(self.hashes):
            return self.hashes, np.zeros(len(self.bounds), dtype=np.int64)
        runs = np.full(max(len(self.hashes) - size + 1, 0), size, dtype=np.uint64)
        for k in range(size):
            runs = mix(runs * _STEP + self.hashes[k: k + len(runs)])
        per = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        bounds = np.concatenate([[0], np.cumsum(per)])
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], per)
        out = runs[np.minimum(at, len(runs) - 1)] if len(runs) else np.zeros(len(at), dtype=np.uint64)
        for i in np.flatnonzero((counts > 0) & (counts < size)):
            whole = np.uint64([counts[i]])
            for word in self.hashes[self.bounds[i]: self.bounds[i + 1]]:
                whole = mix(whole * _STEP + word)
            out[bounds[i]] = whole[0]
        return out, bounds


def sliced(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) for slices of a string column; null is "".

    A slice holds ``limit`` bytes at most, or a single longer text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, len(texts))
        yield row, end, Words(data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row])
        row = end
