"""Benchmark items in documents, against a search of every place."""

import random

import numpy as np
import pytest

from tillstar.llm import decontamination as module
from tillstar.llm.decontamination import ItemIndex, find_items


def _words(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(1, 7))) for _ in range(n)]


@pytest.mark.parametrize("item_bytes", [1 << 20, 400])
def test_planted_items_are_found(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(module, "ITEM_BYTES", item_bytes)
    rng = random.Random(21)
    items = [(i, _words(rng, rng.choice([5, 9, 14, 30, 57]))) for i in range(30)]
    docs, planted = [], set()
    for d in range(400):
        words = _words(rng, rng.choice([0, 20, 300]))
        if d % 3 == 0:
            item, text = items[rng.randrange(30)]
            text = list(text)
            if len(text) >= 30 and d % 2:
                text[len(text) // 3] = "edited"
            at = rng.randrange(len(words) + 1)
            words[at:at] = [w.upper() if d % 5 else w for w in text]
            planted.add((d, item))
        docs.append((d, " ".join(words), "x"))
    docs += [(900, None, "x"), (None, " ".join(items[3][1]), "x"), (901, "", "x")]
    benchmark = [(i, " ".join(w)) for i, w in items] + [(0, " ".join(items[0][1])), (77, None), (78, "too short"), (79, "")]
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
                       spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted | {(None, 3)}
    assert len(found) == len(planted) + 1
    texts = {d: t for d, t, _ in docs}
    for r in found:
        if r.similarity == 1:
            assert texts[r.doc_id].lower().split()[r.start_word:r.end_word] == items[r.item_id][1]


def test_items_with_other_words_at_both_ends(spark):
    rng = random.Random(22)
    items = [(i, _words(rng, (20, 39, 59)[i % 3])) for i in range(60)]
    docs = []
    for i, words in items:
        ends = 1 if len(words) == 20 else 2
        docs.append((i, " ".join(_words(rng, 50) + ["other"] * ends + words[ends:-ends] + ["other"] * ends + _words(rng, 50))))
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i, _ in items}


def test_items_with_words_put_in(spark):
    rng = random.Random(23)
    items = [(i, _words(rng, 40)) for i in range(40)]
    docs = [(i, " ".join(_words(rng, 50) + words[:20] + _words(rng, 4 + i % 12) + words[20:] + _words(rng, 50)))
            for i, words in items]
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, round(r.similarity, 3), r.start_word, r.end_word) for r in found) == [
        (i, i, round(32 / 36, 3), 50, 94 + i % 12) for i, _ in items]


def test_same_similarity_for_any_number_of_blocks(spark, monkeypatch):
    rng = random.Random(24)
    start = _words(rng, 12)
    items = [(i, start + _words(rng, 28)) for i in range(12)]
    docs = spark.createDataFrame([(i, " ".join(w[6:])) for i, w in items], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    whole = sorted(find_items(docs, benchmark).collect())
    monkeypatch.setattr(module, "ITEM_BYTES", 500)
    assert len(whole) == 12 and sorted(find_items(docs, benchmark).collect()) == whole


def test_all_fingerprints_within_the_radius():
    rng = np.random.default_rng(5)
    index = ItemIndex([(i, " ".join(_words(random.Random(i), 40))) for i in range(50)], 5)
    length = max(index.tables)
    marks = index.tables[length][0]
    flips = np.array([np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, k).astype(np.uint64)) for k in
                      rng.integers(1, 6, 3000)])
    prints = marks[rng.integers(0, len(marks), 3000)] ^ flips
    windows, found = index.near(prints, length)
    close = np.bitwise_count(prints[:, None] ^ marks[None, :]) <= module.RADIUS
    assert set(zip(windows.tolist(), found.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(close))))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_items(docs, items.limit(0)).collect() == []
    assert find_items(docs.limit(0), items).collect() == []
    assert find_items(docs, items).count() == 1
