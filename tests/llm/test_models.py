"""Language identification and importance resampling on texts made up for the test."""

import math
import random

from pyspark.sql import functions as F

from tillstar.llm.importance import kth_largest, log_ratios, resample
from tillstar.llm.language_id import predict, train

_SYLLABLES = {"xa": ["ka", "mo", "ti", "ru"], "yb": ["schl", "ein", "ung", "ü"], "zc": ["ção", "lh", "ei", "os"]}


def _prose(rng, kind, words=40):
    return " ".join("".join(rng.choice(_SYLLABLES[kind]) for _ in range(3)) for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    rows = [(i, _prose(rng, k, rng.choice([2, 40])), k) for i, k in enumerate(list(_SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows + [(900, None, "xa"), (901, "12 !?", None), (902, "", "yb"), (903, "kamo", None)],
                                 "doc_id long, text string, lang string").withColumn("score", F.lit("kept out"))
    got = {r.doc_id: r for r in predict(docs, train(docs.filter("doc_id % 7 != 1"))).collect()}
    assert len(got) == len(rows) + 4
    assert sum(got[i].lang_pred == k for i, _, k in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and got[903].lang_pred == "xa"


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "kamo", None)], "doc_id long, text string, lang string")
    assert predict(docs, train(docs)).first().lang_pred == "und"


def test_ratios_equal_plain_counts(spark):
    docs = spark.createDataFrame([("a b", True), ("c", None), (None, True)], "text string, in_target boolean")
    ratios = log_ratios(docs, buckets=1 << 16)
    size = 1 << 16
    assert math.isclose(ratios.min(), math.log(1 / (4 + size)) - math.log(3 / (6 + size)))
    assert math.isclose(ratios.max(), math.log(3 / (4 + size)) - math.log(3 / (6 + size)), rel_tol=1e-6) or \
        math.isclose(ratios.max(), math.log(2 / (4 + size)) - math.log(2 / (6 + size)), rel_tol=1e-6)


def test_weights_equal_a_plain_count_of_words_and_pairs(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randrange(1, 12))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, i < 20) for i, t in enumerate(texts)], "doc_id long, text string, in_target boolean")
    grams = [[(w, (w, *t.split()[i + 1: i + 2])) for i, w in enumerate(t.split())] for t in texts]
    # the last word of a text has no next one and counts twice
    grams = [[(w, pair if len(pair) == 2 else w) for w, pair in words] for words in grams]
    good, every = ([g for words in some for both in words for g in both] for some in (grams[:20], grams))
    size = 1_000_000
    ratio = {g: math.log((good.count(g) + 1) / (len(good) + size)) - math.log((every.count(g) + 1) / (len(every) + size)) for g in every}
    for r in resample(docs, share=0.5).collect():
        means = [(ratio[a] + ratio[b]) / 2 for a, b in grams[r.doc_id]]
        worst = min(sum(part) / len(part) for i in range(max(1, len(means) - 2)) if (part := means[i: i + 3]))
        assert math.isclose(r.log_weight, 200 * worst, rel_tol=1e-6, abs_tol=1e-6)


def test_target_like_documents_are_drawn(spark):
    rng = random.Random(4)
    rows = [(i, _prose(rng, "xa" if i % 4 else "yb")) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None), (901, " ")], "doc_id long, text string")
    got = resample(docs.withColumn("in_target", F.expr("doc_id % 4 != 0 and doc_id < 200")), share=0.6).collect()
    kept = [r.doc_id for r in got if r.kept]
    assert len(got) == 402 and len(kept) == 240
    assert sum(i % 4 == 0 for i in kept) == 0
    assert resample(docs.limit(0).withColumn("in_target", F.lit(True)), 0.6).collect() == []


def test_few_bad_words_in_long_texts(spark):
    """The insults are made up for the test."""
    rng = random.Random(8)
    rows = []
    for i in range(400):
        dull = rng.random() / 2
        words = [f"{'dull' if rng.random() < dull else 'plain'}{rng.randrange(50)}" for _ in range(250)]
        if i % 10 == 0:
            words[rng.randrange(250)] = "zounderkite"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id for r in resample(docs.withColumn("in_target", F.expr("doc_id % 10 != 0 and doc_id % 2 = 0")), share=0.9).collect() if r.kept}
    assert sum(i % 10 == 0 for i in kept) < 20  # of 40; a mean over the whole text keeps 32
    assert len(kept) >= 350


def test_kth_largest(spark):
    values = [random.Random(1).randrange(-10**12, 10**12) for _ in range(500)] + [7] * 20
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for k in (1, 250, 520):
        assert kth_largest(rows, "v", k) == sorted(values, reverse=True)[k - 1]
