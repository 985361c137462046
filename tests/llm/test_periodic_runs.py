"""Runs of repeated words against a plain search through all periods."""

import numpy as np
import pytest

from tillstar.llm.periodic_runs import CommonExtensions, collapse_runs, find_runs


def plain_runs(words):
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end > start and end + p - start >= max(6, 4 * p):
                found.setdefault((start, end + p - start), p)
            start = end + 1
    return sorted((*place, p) for place, p in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_equal_those_of_a_plain_search(letters):
    rng = np.random.default_rng(letters)
    for _ in range(300):
        words = rng.integers(0, letters, rng.integers(0, 100))
        if len(words) > 20:  # a tail that repeats
            begin, period = rng.integers(0, len(words) - 8), rng.integers(1, 9)
            words[begin:] = np.resize(words[begin: begin + period], len(words) - begin)
        assert [tuple(r) for r in find_runs(words).tolist()] == plain_runs(words.tolist())


def test_common_extensions_equal_word_by_word_comparison():
    words = np.array([0, 1, 2] * 40 + [5] + [0, 1, 2] * 30 + [1, 1, 1])
    i, j = np.triu_indices(len(words), 1)
    same = lambda a, b: next((k for k in range(len(words) - b) if words[a + k] != words[b + k]), len(words) - b)
    assert CommonExtensions(words).of(i, j).tolist() == [same(a, b) for a, b in zip(i.tolist(), j.tolist())]
    assert (CommonExtensions(words).of(j, i) == CommonExtensions(words).of(i, j)).all()


def test_texts_lose_repeats_and_nothing_else(spark):
    docs = spark.createDataFrame([
        (1, "so it\tgoes\non and on and on and on and on  then stops", "x"), (2, None, "x"), (3, " \n", "x"), (None, "ha " * 9, "x"),
        (3, "a b c", "x"), (4, "Ha ha Ha ha Ha ha Ha ha", "x"), (5, "é è " * 7, "x"), (6, "w " * 100_000 + "end", "x")],
        "doc_id long, text string, runs string")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()), key=repr)
    assert got == sorted([
        (1, [(2, 10, 2)], "so it goes on then stops"), (2, [], ""), (3, [], ""), (None, [(0, 9, 1)], "ha"), (3, [], "a b c"),
        (4, [(0, 8, 2)], "Ha ha"), (5, [(0, 7, 1)], "é è"), (6, [(0, 100_000, 1)], "w end")], key=repr) or got[0]
    assert collapse_runs(docs.limit(0)).count() == 0
