"""Text statistics against plain Python, and rules learned from labels made up for the test."""

import random
import re

from pyspark.sql import functions as F

from tillstar.llm.quality_rules import features, fit_rules, judge, with_statistics


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_plain_python(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t", "a", "x " * 30, "é😀|<b>\n\né😀|<b>\n \n", "one two three four five six seven eight " * 2]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "d\t", "#", "E\x1c"]) for _ in range(rng.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, stats int")
    for r in with_statistics(docs).collect():
        assert tuple(r.stats)[:5] == _plain(texts[r.doc_id]), texts[r.doc_id]


def _docs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    rows, labels = [], []
    for i in range(900):
        poor = i % 5 == 0
        words = [word() + ("***" if i % 2 else "") if poor else word() for _ in range(60)]
        rows.append((i, " ".join(words).upper() if poor and not i % 2 else " ".join(words)))
        if i % 3:
            labels.append((i, 0 if poor else 1))
    return (spark.createDataFrame(rows + [(None, "a b"), (1000, None), (1001, "few words")], "doc_id long, text string"),
            spark.createDataFrame(labels + [(None, 0), (5, None), (1, 1)], "doc_id long, quality int"))


def test_learned_rules_reject_poor_documents(spark):
    docs, labels = _docs(spark)
    rules = fit_rules(docs, labels)
    assert rules and all(c.feature in features() for rule in rules for c in rule)
    got = {r.doc_id: r for r in judge(docs.withColumn("kept", F.lit("x")), rules).collect()}
    assert len(got) == 903
    assert all(got[i].kept == (i % 5 != 0) for i in range(900))
    assert got[1000].base_failed and got[1001].base_failed and not got[1001].kept


def test_without_labels_only_the_base_rules_hold(spark):
    docs, labels = _docs(spark)
    assert fit_rules(docs, labels.limit(0)) == []
    assert judge(docs, []).filter("kept").count() == 900
    assert judge(docs.limit(0), []).collect() == []
