"""Personal data against plain Python. All personal data here is made up for the test."""

import random
import re

from pyspark.sql import functions as F

from tillstar.llm.disclosure import KINDS, cleaned, find_disclosures

_PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _expected(text):
    out = []
    for kind, pattern in enumerate(_PLAIN):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and _luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_spans_equal_plain_python(spark):
    rng = random.Random(12)
    bits = ["ann@mail.example", "@", ".", "a", "_", "10.0.0.255", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
            "+1 (555) 010-9999", "+", " ", "7", "é😀", "a@b.c_d@e.f", "000000000000000", "\n", "1.2.3.4.5.6.7.8", "-"]
    texts = [None, ""]
    texts += ["".join(rng.choice(bits) for _ in range(rng.randrange(12))) for _ in range(800)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for r in find_disclosures(docs).collect():
        base = [s for s in r.spans if KINDS[s.kind] != "term"]
        assert [(s.start, s.kind, s.end) for s in base] == _expected(texts[r.doc_id]), texts[r.doc_id]
        assert all(s.value == texts[r.doc_id][s.start:s.end] for s in base)


def test_very_long_runs(spark):
    texts = {"x" * 200_000: [], "1" * 100_000: [], "a@" + "b." * 20_000: [(0, 0, 40_001)], "+1" + " 2" * 20_000: []}
    docs = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")
    for r in find_disclosures(docs).collect():
        assert [(s.start, s.kind, s.end) for s in r.spans] == texts[r.text]


def test_terms_that_give_an_entity_away(spark):
    rng = random.Random(3)
    filler = lambda n: " ".join(rng.choice(["river", "stone", "cloud", "meadow", "window", "garden"]) for _ in range(n))
    rows = [(i, f"{filler(4)} Quintaro {filler(2)} kim@post.example {filler(5)}") for i in range(6)]
    rows += [(i, f"{filler(12)} lee@post.example") for i in range(6, 9)]
    rows += [(i, filler(30)) for i in range(9, 300)]
    rows += [(i, "Only Copies kay@post.example here") for i in range(300, 310)] + [(None, rows[0][1]), (0, rows[0][1])]
    docs = find_disclosures(spark.createDataFrame(rows, "doc_id long, text string"))
    got = docs.withColumn("clean", cleaned(F.col("text"), F.col("spans"))).collect()
    assert len(got) == len(rows)
    terms = {(r.doc_id, s.value) for r in got for s in r.spans if KINDS[s.kind] == "term"}
    assert terms == {(i, "quintaro") for i in (*range(6), None)}
    clean = {r.doc_id: r.clean for r in got}
    assert "<NAME>" in clean[0] and "<EMAIL>" in clean[0] and "Quintaro" not in clean[0] and clean[20] == rows[20][1]
    assert clean[300] == "Only Copies <EMAIL> here"


def test_copies_do_not_make_a_term_common(spark):
    rng = random.Random(4)
    filler = lambda n: " ".join(rng.choice(["river", "stone", "cloud", "meadow", "window", "garden"]) for _ in range(n))
    rows = [(i, f"{filler(6)} Quintaro kim@post.example {filler(6)}") for i in range(4)]
    rows += [(i, rows[0][1]) for i in range(10, 100)]
    rows += [(i, filler(30)) for i in range(100, 600)]
    got = find_disclosures(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got for s in r.spans if s.value == "quintaro"} == {*range(4), *range(10, 100)}


def test_overlaps_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "call +10.20.30.40 555 now"), (2, None)], "doc_id long, text string")
    out = {r.doc_id: r.clean for r in find_disclosures(docs).withColumn(
        "clean", cleaned(F.col("text"), F.col("spans"))).collect()}
    assert out == {1: "call <PHONE> now", 2: None}
    assert find_disclosures(docs.limit(0)).collect() == []
