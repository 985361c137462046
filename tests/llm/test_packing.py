"""Token pieces against the tokenizer library, and sequences that hold every piece once."""

import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstar.llm.packing import best_fit, cut_texts, match_round, pack_pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made-up texts with odd characters.
TEXTS = ["It's NOT a drill, isn't it? 12345", "", None, " \t\n", "é ́e  x y ΣΑΣ İI", "<|endoftext|> a<|startoftext|>b",
         "word " * 5000, "x" * 9000, "a\x0bb\x0cc\rd\x1ce", "同時に 🙂🙂 don'tll"]


def packed(rows, capacity=100):
    """Sequences as {id: [(offset, size)]}, checked to be gapless and small enough."""
    found = defaultdict(list)
    for sequence, offset, size in rows:
        found[sequence].append((offset, size))
    for places in found.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *[s for _, s in places[:-1]]]).tolist()
        assert sum(s for _, s in places) <= capacity
    return found


def test_pieces_hold_the_ids_of_whole_texts(spark):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id int, text string, piece string")
    got = defaultdict(list)
    for r in cut_texts(docs, VOCABULARY, capacity=64).orderBy("doc_id", "piece").collect():
        assert r.start == 64 * r.piece == len(got[r.doc_id]) and len(r.token_ids) == 4 * r.length
        got[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
    library = Tokenizer.from_file(VOCABULARY)
    assert dict(got) == {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(TEXTS)}


def test_every_gap_takes_the_largest_piece_left_that_fits(spark):
    rng = np.random.default_rng(5)
    pieces, gaps = rng.integers(1, 60, 80).tolist(), rng.integers(1, 90, 50).tolist()
    kind = "size long, is_gap boolean, id long, members array<struct<id: long, size: long>>"
    rows = spark.createDataFrame([(s, False, i, [(i, s)]) for i, s in enumerate(pieces)]
                                 + [(s, True, i, None) for i, s in enumerate(gaps)], kind)
    left, expected = sorted(pieces), []
    for gap in sorted(gaps):
        best = max((s for s in left if s <= gap), default=0)
        expected.append(gap - best)
        if best:
            left.remove(best)
    got = match_round(rows).collect()
    assert sorted(r.size for r in got if r.is_gap) == sorted(expected)
    assert sorted(r.size for r in got if not r.is_gap and r.sequence is None) == left


def test_few_sequences_for_many_small_and_some_large_pieces(spark):
    rng = np.random.default_rng(6)
    sizes = [*rng.integers(1, 8, 700).tolist(), *rng.integers(20, 100, 60).tolist(), 100, 100]
    pieces = spark.createDataFrame(list(enumerate(sizes)), "id long, size int")
    got = best_fit(pieces, 100).collect()
    assert sorted(r.id for r in got) == list(range(len(sizes)))
    assert len(packed((r.sequence_id, r.offset, sizes[r.id]) for r in got)) <= 1.03 * sum(sizes) / 100 + 1


def test_odd_rows_and_clashing_names(spark):
    rows = [(7, 60), (7, 60), (7, 60), (None, 40), (8, None), (9, 0), (9, 100)]
    pieces = spark.createDataFrame(rows, "offset long, length long").withColumn("id", F.col("offset")).withColumn("size", F.lit("kept"))
    got = pack_pieces(pieces, 100).collect()
    assert sorted(((r.id, r.length) for r in got), key=repr) == sorted(rows, key=repr) and {r.size for r in got} == {"kept"}
    assert all((r.sequence_id is None) == (not r.length) for r in got)
    assert len(packed((r.sequence_id, r.offset, r.length) for r in got if r.length)) == 4
    assert pack_pieces(pieces.limit(0)).count() == 0
