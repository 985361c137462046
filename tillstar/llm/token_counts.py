"""Token counts without encoding: most pre-tokens are one token each.

Before any text is read, every vocabulary string is merged on its own; those that
come out as a single token are known to count one wherever they stand as
a whole pre-token. Texts are split into pre-tokens and looked up in
that set; only the rest is merged.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from tillstar.llm.merging import NEVER, SPLIT_PATTERN, Memory, merge


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class TokenizerFile:
    """What counting needs of a byte-level BPE tokenizer in JSON: the merges
    in order, the strings that are one token, and the special strings."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        split, model = data["pre_tokenizer"] or {}, data["model"]
        if (split.get("type"), split.get("add_prefix_space"), split.get("use_regex"), data["normalizer"],
                model["type"]) != ("ByteLevel", False, True, None, "BPE") or model.get("ignore_merges"):
            raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in data["added_tokens"]):
            raise ValueError("special strings that depend on their surroundings are not supported")
        self.special = tuple(t["content"] for t in data["added_tokens"])
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(a, b): i for i, (a, b) in enumerate(pairs)}
        byte = {letter: b for b, letter in byte_letters().items()}
        whole = (v for v in model["vocab"] if set(v) <= set(byte) and len(merge(v, self.rank)) == 1)
        found = (bytes(byte[c] for c in v) for v in whole)
        self.whole = frozenset(t for b in found if (t := b.decode("utf-8", "ignore")).encode() == b)

    def rank(self, a: str, b: str) -> int:
        return self.merges.get((a, b), NEVER)


@functools.lru_cache(maxsize=1)
def _letters() -> str:
    return "".join(byte_letters()[b] for b in range(256))


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile, text_col: str = "text", out: str = "n_tokens") -> DataFrame:
    """Adds ``out`` (long), the number of tokens of every whole text.

    A special string inside a text is one token. Null and empty texts have none.
    A column already called ``out`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer.merges, tokenizer.whole, tokenizer.special))
    kept = [c for c in docs.columns if c != out]

    def run(batches):
        merges, whole, special = shared.value
        letters = _letters()

        def merged(piece: str) -> int:
            if piece in whole:
                return 1
            return len(merge(piece.encode().decode("latin-1").translate(letters), lambda a, b: merges.get((a, b), NEVER)))

        known, pieces = Memory(merged), regex.compile(SPLIT_PATTERN)
        cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        for batch in batches:
            counts = np.zeros(batch.num_rows, dtype=np.int64)
            for row, text in enumerate(batch[text_col]):
                parts = cut.split(text.as_py() or "") if cut else [text.as_py() or ""]
                counts[row] = len(parts) - 1 + sum(sum(map(known.__getitem__, pieces.findall(p))) for p in parts)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(counts)], names=[*kept, out])

    frame = docs.select(*kept)
    return frame.mapInArrow(run, frame.withColumn(out, F.lit(0).cast("long")).schema)
