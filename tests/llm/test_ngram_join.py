"""The shingle join against a comparison of all pairs."""

import random
import re

import pytest

from tillstar.llm import ngram_join as module
from tillstar.llm.ngram_join import ngram_join


def _brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            ids[g] = min(ids.get(g, doc_id), doc_id)
    return sorted(((d, len(s), ids.get(g)) for (d, _), s, g in zip(rows, sets, group)), key=str)


def _rows():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(30)]
    rows, n = [], 0
    for _ in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 40, 90, 200]))]
        for _ in range(rng.choice([1, 1, 2, 6])):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                words += passage
            rows.append((n := n + 1, " ".join(words)))
    return rows + [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "É"), (906, "é"),
                   (None, "one"), (None, None), (903, "two words"), (1, rows[5][1]), (None, rows[7][1])]


@pytest.mark.parametrize("size, percent, paired, block", [(4, 85, 256, 512), (5, 80, 3, 4)])
def test_equals_all_pairs(spark, monkeypatch, size, percent, paired, block):
    monkeypatch.setattr(module, "PAIRED", paired)
    monkeypatch.setattr(module, "BLOCK", block)
    monkeypatch.setattr(module, "FREQUENCY_BUCKETS", 1 << 12)
    rows = _rows()
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, node int, label string")
    got = sorted((tuple(r) for r in ngram_join(docs, size, percent).collect()), key=str)
    assert got == _brute_force(rows, size, percent)


def test_empty_table(spark):
    assert ngram_join(spark.createDataFrame([], "doc_id long, text string")).collect() == []
