"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log probabilities, one row per hash bucket and
one column per language, counted over all labelled texts by Spark. Its size
depends on the number of buckets and languages only, so it is broadcast. Texts are
scored a slice at a time: their n-grams pick rows of the matrix, which are
summed per text in numpy.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillstar.llm.packed import count_tables

#: What is answered for texts without any letter.
UNKNOWN = "und"
_SLICE = 1 << 18


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # float32 [buckets, languages]
    sizes: tuple[int, ...]


def _ngrams(texts: pa.Array, sizes: tuple[int, ...], buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bucket numbers, place of each text's first) for slices of texts.

    Texts are lower-cased and set off by spaces; runs of anything but letters
    count as one space."""
    row = 0
    while row < len(texts):
        parts, begin, size = [], row, 0
        while row < len(texts) and (not parts or size < _SLICE):
            parts.append(f" {(texts[row].as_py() or '').lower()} ")
            size += len(parts[-1])
            row += 1
        codes = np.frombuffer("".join(parts).encode("utf-32-le"), dtype=np.uint32)
        letter = (codes > 64) & ~((codes > 90) & (codes < 97)) & ~((codes > 122) & (codes < 192))
        codes = np.where(letter, codes, np.uint32(32))
        starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        keep[starts[:-1]] = True
        codes, owner = codes[keep], np.cumsum(keep)
        starts = np.append(owner[starts[:-1]] - 1, len(codes))
        found = []
        for n in sizes:
            grams = np.full(len(codes), n, dtype=np.uint32)
            for k in range(n):
                ahead = np.roll(codes, -k)
                for past in range(1, k + 1):  # what lies behind a text's end reads as a space
                    ahead[np.maximum(starts[1:] - past, starts[:-1])] = 32
                grams = (grams ^ ahead) * np.uint32(0x9E3779B1)
                grams ^= grams >> np.uint32(15)
            found.append(grams % np.uint32(buckets))
        # one row of n-grams per character keeps a text's n-grams together
        yield begin, row, np.stack(found, axis=1).ravel().astype(np.int64), starts[:-1] * len(sizes)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", sizes: tuple[int, ...] = (2, 3),
          buckets: int = 1 << 15, smoothing: float = 1.0) -> LanguageModel:
    """A model of all rows with a label; labels are few, as languages are."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).filter("label is not null")
    languages = sorted(r.label for r in rows.select("label").distinct().collect())
    place = {language: i for i, language in enumerate(languages)}

    def found(batch):
        labels = batch["label"].to_pylist()
        for begin, end, grams, starts in _ngrams(batch["text"], sizes, buckets):
            owner = np.repeat([place[x] for x in labels[begin:end]], np.diff(np.append(starts, len(grams))))
            yield 0, grams * len(languages) + owner

    counts = count_tables(rows, 1, buckets * max(len(languages), 1), found)[0].reshape(buckets, -1) + smoothing
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), sizes)


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Adds lang_pred and score to every row, from the whole text alone.

    score is the probability of lang_pred among the learned languages, from 0 to 1.
    A text that is null or has no letter gets ``und`` and score 0, and so does every
    text when nothing was learned. Columns of those two names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def run(batches):
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            best, scores = np.full(batch.num_rows, len(model.languages)), np.zeros(batch.num_rows)
            for begin, end, grams, starts in _ngrams(batch[text_col], model.sizes, len(model.weights)):
                if model.languages:
                    sums = np.add.reduceat(model.weights[grams], starts, axis=0, dtype=np.float64)
                    odds = np.exp(sums - sums.max(axis=1, keepdims=True))
                    best[begin:end] = sums.argmax(axis=1)
                    scores[begin:end] = 1 / odds.sum(axis=1)
            blank = [not any(map(str.isalpha, t.as_py() or "")) for t in batch[text_col]]
            best[blank], scores[blank] = len(model.languages), 0
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(names[best], pa.string()),
                                              pa.array(scores)], names=[*kept, "lang_pred", "score"])

    frame = docs.select(*kept)
    schema = frame.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return frame.mapInArrow(run, schema)
