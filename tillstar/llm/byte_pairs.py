"""Byte-level BPE: texts to token ids and back, exactly as merging by rank gives them.

A piece of text is encoded in linear time. From each position the longest
vocabulary entry is tried first (an Aho-Corasick automaton over bytes written as
Latin-1 characters finds it). A token may follow another only when merging the
two tokens' bytes on their own gives back those two tokens; a row of tokens in which
every neighbouring pair passes is the row that merging the whole piece gives.
When no entry fits, the last token is taken back and its next shorter prefix
is tried; positions known to lead nowhere are not tried again. Which pairs fit
is remembered.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from tillstar.llm.merging import ASCII_SPLIT_PATTERN, NEVER, SPLIT_PATTERN, Memory, merge

#: Token ids that leave a task in one batch, about.
_BATCH_TOKENS = 1 << 20
_BYTES = [bytes([b]) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The entries of a rank file (base64 and rank on each line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(entry) for entry, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))) or not {bytes([b]) for b in range(256)} <= set(ranks.values()):
        raise ValueError("a rank file needs every rank once, and every single byte")
    return [ranks[i] for i in range(len(ranks))]


class PieceEncoder:
    """Encodes single pieces of text (bytes) by backtracking from longest matches.

    ``entries`` are a trained vocabulary: each longer one joins two tokens before it."""

    def __init__(self, entries: list[bytes]):
        self.entries = entries
        self.ranks = {entry: rank for rank, entry in enumerate(entries)}
        self.automaton = ahocorasick.Automaton()
        for rank, entry in enumerate(entries):
            self.automaton.add_word(entry.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.shorter = Memory(self._shorter)
        self.fits = Memory(self._fits)
        self.halves = functools.cache(self._halves)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for an entry that merging never makes."""
        def earlier(a: bytes, b: bytes) -> int:
            rank = self.ranks.get(a + b, NEVER)
            return rank if rank < token else NEVER

        parts = merge([_BYTES[b] for b in self.entries[token]], earlier)
        return tuple(self.ranks[part] for part in parts) if len(parts) == 2 else None

    def _shorter(self, entry: bytes) -> int | None:
        """The longest vocabulary entry that begins ``entry`` and is shorter."""
        return next((r for n in range(len(entry) - 1, 0, -1) if (r := self.ranks.get(entry[:n])) is not None), None)

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether merging the bytes of both tokens together leaves exactly these two.

        Goes back in time: undoes the later of the two merges beside the border until single
        bytes are left. The pair fails if the neighbours at the border would have merged before
        the merge undone last; of equal merges the left one comes first."""
        left, right = pair
        undone = NEVER
        while self.ranks.get(self.entries[left] + self.entries[right], NEVER) >= undone:
            made_left = left if len(self.entries[left]) > 1 else -1
            made_right = right if len(self.entries[right]) > 1 else -1
            if made_left == made_right == -1:
                return True
            halves = self.halves(max(made_left, made_right))
            if halves is None:
                return False
            if made_left > made_right:
                undone, left = made_left, halves[1]
            else:
                undone, right = made_right + 1, halves[0]
        return False

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        text, tokens, at = piece.decode("latin-1"), [], 0
        dead = bytearray(len(piece) + 1)
        token = self._longest(text, 0)
        while at < len(piece):
            while token is not None:
                end = at + len(self.entries[token])
                if not dead[end] and (not tokens or self.fits[tokens[-1], token]):
                    break
                token = self.shorter[self.entries[token]]
            if token is None:
                dead[at] = 1
                last = tokens.pop()
                at -= len(self.entries[last])
                token = self.shorter[self.entries[last]]
            else:
                tokens.append(token)
                at = end
                token = self._longest(text, at) if at < len(piece) else None
        return tokens

    def _longest(self, text: str, at: int) -> int:
        return next(self.automaton.iter_long(text, at))[1]


_ASCII_PIECES, _PIECES = re.compile(ASCII_SPLIT_PATTERN), regex.compile(SPLIT_PATTERN)


def split_text(text: str) -> list[str]:
    """The pieces of a text that are encoded each on its own."""
    return (_ASCII_PIECES if text.isascii() else _PIECES).findall(text)


@functools.lru_cache(maxsize=2)
def _encoder(entries: tuple[bytes, ...]) -> tuple[Callable[[str], list[str]], Memory]:
    """One encoder per Python worker: what splits a text into pieces, and ids (as
    packed numbers) by piece."""
    encoder = PieceEncoder(list(entries))
    return split_text, Memory(
        lambda piece: np.array(encoder.encode(piece.encode()), dtype="<i4").tobytes())


def _share(frame: DataFrame, entries: list[bytes]) -> Broadcast:
    return frame.sparkSession.sparkContext.broadcast(tuple(entries))


def encode(docs: DataFrame, entries: list[bytes], text_col: str = "text", out: str = "token_ids") -> DataFrame:
    """Adds ``out``, the token ids (array<int>) of every whole text.

    Each match of the split pattern is encoded on its own. Null and empty texts
    have no tokens. A column already called ``out`` is replaced. ``entries`` are
    the vocabulary's byte strings by rank; their number bounds what is sent to the
    executors."""
    shared = _share(docs, entries)
    kept = [c for c in docs.columns if c != out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = _encoder(shared.value)
        for batch in batches:
            begin, packed, size = 0, [], 0
            texts = batch[text_col]
            for row in range(batch.num_rows):
                ids = b"".join(map(known.__getitem__, split(texts[row].as_py() or "")))
                packed.append(ids)
                size += len(ids) // 4
                if size >= _BATCH_TOKENS or row == batch.num_rows - 1:
                    places = np.concatenate([[0], np.cumsum([len(x) // 4 for x in packed])]).astype(np.int32)
                    ids = pa.ListArray.from_arrays(places, np.frombuffer(b"".join(packed), dtype="<i4"))
                    part = batch.slice(begin, row + 1 - begin)
                    yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), ids], names=[*kept, out])
                    begin, packed, size = row + 1, [], 0

    frame = docs.select(*kept)
    return frame.mapInArrow(run, frame.withColumn(out, F.lit(None).cast("array<int>")).schema)


def decode(tokens: DataFrame, entries: list[bytes], ids_col: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Adds ``out``, the bytes that the token ids stand for; null ids give no bytes.

    An id outside the vocabulary is an error."""
    shared = _share(tokens, entries)
    kept = [c for c in tokens.columns if c != out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(entry, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in batch[ids_col]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.binary())],
                                             names=[*kept, out])

    frame = tokens.select(*kept)
    return frame.mapInArrow(run, frame.withColumn(out, F.lit(None).cast("binary")).schema)
