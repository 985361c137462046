"""Packs documents into training sequences of a fixed size: as few as it can, without cutting any that fits.

Texts become token ids, and only those longer than a sequence are cut. Pieces are then packed by best fit, in rounds
over the whole table. A round sorts pieces and the gaps of all open sequences together by size. A walk over
the sorted rows, each partition on its own and then joined by one row of totals per partition, counts the pieces that wait for a gap:
every gap takes the waiting piece that fits it best, and the rank in the queue settles which of equal ones.
Gaps shrink, and the next round begins. A sequence gains one piece a round, so small pieces are
bundled when there are many for every gap; bundles that fit nowhere are undone.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from tillstar.operators.ordering import running_position
from tillstar.session import checkpoint_root

#: Pieces for every usable gap beyond which small ones are bundled.
_CROWD = 8
#: Bundles are at least this small a part of the mean gap.
_BUNDLE = 4
_ORDER = ["size", "is_gap", "id"]
#: Bytes of words that a Python process remembers the ids of, and of texts that are encoded together.
_REMEMBERED, _TOGETHER = 80 << 20, 4 << 20
_MARKS = b".,;:!?"


class _WordIds(dict):
    """The token ids of words as little-endian 32-bit numbers."""

    def __init__(self, tokenizer: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._size = 0

    def learn(self, texts: list[list[bytes]]) -> None:
        """Encodes the words not yet known, all in one text, which is faster than one by one.

        A mark behind a letter is a token of its own, so a word is encoded once, whatever mark follows it."""
        if self._size > _REMEMBERED:
            self.clear()
            self._size = 0
        unknown = [word for word in set().union(*texts) if word not in self]
        marked = [word for word in unknown if word[-1] in _MARKS and word[-2:-1].isalpha()]
        whole = set(unknown).difference(marked).union([word[:-1] for word in marked], [word[-1:] for word in marked])
        self._encode([word for word in whole if word not in self])
        self.update((word, self[word[:-1]] + self[word[-1:]]) for word in marked)

    def _encode(self, new: list[bytes]) -> None:
        self._size += sum(map(len, new)) + 100 * len(new)
        plain = [word.decode() for word in new]
        found = self._tokenizer.encode(" ".join(plain), add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4")
        begins = np.cumsum([0, *(len(word) + 1 for word in plain)])
        bounds = 4 * np.searchsorted(np.array([begin for begin, _ in found.offsets]), begins)
        packed = ids.tobytes()
        self.update((word, packed[begin:end]) for word, begin, end in zip(new, bounds.tolist(), bounds[1:].tolist()))


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> _WordIds:
    """The memory of a tokenizer (its JSON text), kept by a Python process from task to task."""
    return _WordIds(tokenizer)


def _groups(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """(first row, words of each text) for about ``_TOGETHER`` bytes of text at a time."""
    first, held, size = 0, [], 0
    for row, text in enumerate(texts):
        data = (text.as_py() or "").encode()
        held.append(data.split())
        size += len(data)
        if size >= _TOGETHER:
            yield first, held
            first, held, size = row + 1, [], 0
    if held:
        yield first, held


def cut_texts(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of every text and ``end_id`` behind them, cut into pieces of ``capacity``:
    (doc_id, piece, start, length, token_ids).

    Only the last piece of a text may be shorter. token_ids holds little-endian 32-bit numbers, start the ids before the piece.
    The tokenizer must drop white space and part letters from marks, so that words encode the same alone and in a text. Null and empty texts
    have one piece, ``end_id`` alone. Rows are handled one by one; other columns are ignored."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end, width = np.array([end_id], dtype="<u4").tobytes(), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(shared.value)
        for batch in batches:
            rows, pieces = [], []
            for first, texts in _groups(batch["text"]):
                ids_of.learn(texts)
                for row, words in enumerate(texts, first):
                    ids = b"".join(map(ids_of.__getitem__, words)) + end
                    for at in range(0, len(ids), width):
                        rows.append((row, at // width, at // 4))
                        pieces.append(ids[at: at + width])
            of, piece, start = np.array(rows, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(of)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array([len(p) // 4 for p in pieces], pa.int64()), pa.array(pieces, pa.binary())],
                names=["doc_id", "piece", "start", "length", "token_ids"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, token_ids binary")


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each sorted row how many pieces wait, as if the partition stood alone, and the least number
    so far, which is below 0 where gaps found nothing. Pieces count themselves, gaps don't."""
    depth = least = 0
    for batch in batches:
        gaps = batch["is_gap"].to_numpy(zero_copy_only=False)
        after = depth + np.cumsum(np.where(gaps, -1, 1))
        low = np.minimum(np.minimum.accumulate(after), least)
        before, low_before = np.append(depth, after[:-1]), np.append(least, low[:-1])
        if len(gaps):
            depth, least = int(after[-1]), int(low[-1])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.where(gaps, before, after)), pa.array(np.where(gaps, low_before, low))],
            names=[*batch.schema.names, "depth", "low"])


def match_round(rows: DataFrame) -> DataFrame:
    """One round over pieces and gaps (size, is_gap, id, members): adds ``sequence``, the id of the gap that took a piece, and
    makes gaps smaller by what they took.

    From the smallest gap on, each one takes the largest piece left that fits it."""
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = rows.repartitionByRange(parts, *_ORDER).sortWithinPartitions(*_ORDER)
    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    walked = (sorted_rows.mapInArrow(_walk, f"{kind}, depth long, low long")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    own = F.when(F.col("is_gap"), F.least("low", F.col("depth") - 1)).otherwise(F.col("low"))
    totals = walked.groupBy("part").agg(F.sum(F.when(F.col("is_gap"), -1).otherwise(1)).alias("change"), F.min(own).alias("low"))
    waiting, carried = 0, []
    for row in totals.orderBy("part").collect():
        carried.append((row.part, waiting))
        waiting += row.change + max(0, -(waiting + row.low))
    carried = F.broadcast(spark.createDataFrame(carried, "part int, carried long"))
    place = F.col("carried") + F.col("depth") + F.greatest(F.lit(0), -(F.col("carried") + F.col("low")))
    # in each place of the queue, pieces and the gaps that take them follow each other; gaps that nobody waits for stay apart
    queue = Window.partitionBy("place", F.when(F.col("place") == 0, F.col("id"))).orderBy(*_ORDER)
    taken = F.when(F.col("is_gap") & (F.col("place") > 0), F.lag("size").over(queue))
    return (walked.join(carried, "part").withColumn("place", place)
            .withColumns({"sequence": F.when(~F.col("is_gap"), F.lead("id").over(queue)), "taken": taken})
            .select((F.col("size") - F.coalesce("taken", F.lit(0))).alias("size"), "is_gap", "id", "members", "sequence").checkpoint())


def _bundled(pieces: DataFrame, width: int) -> DataFrame:
    """Pieces smaller than ``width`` put together, in order of size, to bundles of less than twice that."""
    small = running_position(pieces.filter(F.col("size") < width), ["size", "id"], "_start", weight="size")
    bundles = small.groupBy(F.floor(F.col("_start") / width)).agg(
        F.sum("size").alias("size"), F.min("id").alias("id"), F.flatten(F.collect_list("members")).alias("members"))
    return pieces.filter(F.col("size") >= width).unionByName(bundles.select("size", F.lit(False).alias("is_gap"), "id", "members"))


def _singles(pieces: DataFrame) -> DataFrame:
    """Every piece on its own again."""
    member = F.explode("members").alias("m")
    return pieces.select(member).select(F.col("m.size").alias("size"), F.lit(False).alias("is_gap"), F.col("m.id").alias("id"),
                                        F.array("m").alias("members"))


def best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """(id, sequence_id, offset) for pieces (id, size): numbers of sequences that hold ``capacity`` at most in all, and where
    in its sequence each piece begins, without gaps.

    ids must be different whole numbers, from 0 on. Pieces of ``capacity`` or more get a sequence of their own, those without a
    size above 0 none (null). The driver sees counts by size, ``capacity`` of them at most."""
    spark = pieces.sparkSession
    checkpoint_root(spark)
    size = F.col("size").cast("long")
    rows = pieces.select(F.col("id").cast("long").alias("id"), size.alias("size"))
    alone = rows.filter(F.col("size") >= capacity).select("id", (-1 - F.col("id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    unsized = rows.filter("size is null or size <= 0").select("id", *[F.lit(None).cast("long").alias(c) for c in ("sequence_id", "offset")])
    state = (rows.filter((F.col("size") > 0) & (F.col("size") < capacity))
             .select("size", F.lit(False).alias("is_gap"), "id", F.array(F.struct("id", "size")).alias("members")).checkpoint())
    opened, placed = 0, []
    while True:
        least = F.min(F.array_min(F.transform("members", lambda m: m["size"])))
        counts = state.groupBy("is_gap", "size").agg(F.count(F.lit(1)).alias("n"), least.alias("least"), F.max(F.size("members")).alias("most")).collect()
        waiting = [c for c in counts if not c.is_gap]
        if not waiting:
            break
        smallest, largest_bundle = min(c.least for c in waiting), max(c.most for c in waiting)
        # a gap smaller than every piece stays as it is
        gaps = {c.size: c.n for c in counts if c.is_gap and c.size >= smallest}
        state = state.filter(~F.col("is_gap") | (F.col("size") >= smallest))
        if not gaps or min(c.size for c in waiting) > max(gaps):
            if largest_bundle > 1:
                state = _singles(state.filter("not is_gap")).unionByName(state.filter("is_gap")).checkpoint()
                continue
            more = -(-sum(c.size * c.n for c in waiting) // capacity)
            new = spark.range(opened, opened + more).select(
                F.lit(capacity).cast("long").alias("size"), F.lit(True).alias("is_gap"), "id",
                F.lit(None).cast(state.schema["members"].dataType).alias("members"))
            state, opened = state.unionByName(new), opened + more
            gaps[capacity] = gaps.get(capacity, 0) + more
        width = sum(s * n for s, n in gaps.items()) // sum(gaps.values()) // _BUNDLE
        if sum(c.n for c in waiting) > _CROWD * sum(gaps.values()) and sum(c.n for c in waiting if c.size < width) > 1:
            state = _bundled(state.filter("not is_gap"), width).unionByName(state.filter("is_gap"))
        matched = match_round(state)
        placed.append(matched.filter("sequence is not null").select("sequence", F.inline("members")))
        state = matched.filter("sequence is null").drop("sequence")
    out = alone.unionByName(unsized)
    if placed:
        inside = Window.partitionBy("sequence").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.unionByName(functools.reduce(DataFrame.unionByName, placed).select(
            "id", F.col("sequence").alias("sequence_id"), (F.sum("size").over(inside) - F.col("size")).alias("offset")))
    return out


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset, see :func:`best_fit`; their column ``length`` is the size.

    Other columns are kept; any called _piece_id, sequence_id or offset is replaced."""
    checkpoint_root(pieces.sparkSession)
    kept = pieces.drop("_piece_id", "sequence_id", "offset")
    numbered = kept.withColumn("_piece_id", F.monotonically_increasing_id()).checkpoint()
    places = best_fit(numbered.select(F.col("_piece_id").alias("id"), F.col("length").alias("size")), capacity)
    return numbered.join(places.withColumnRenamed("id", "_piece_id"), "_piece_id").drop("_piece_id")
