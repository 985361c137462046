"""Quality rules: text statistics and a decision list learned from labelled documents.

Sequential covering learns the list. A rule starts empty and grows by the
threshold that separates poor from good documents best, until it covers no good ones;
it is then pruned on documents held back, kept if it is precise there, and the
documents it covers are set aside before the next rule is learned. Every step asks
Spark for counts per feature and threshold, so only small tables reach the driver.
The list becomes one conditional expression, whose first matching rule names
the reason.

All statistics are DataFrame expressions over whole texts.
"""

from __future__ import annotations

import dataclasses
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tillstar.llm.native import let, words_of
from tillstar.session import checkpoint_root

#: Words in a window for the count of repeated words.
WINDOW = 8


def _repeated(windows: Column) -> Column:
    """Words under windows whose hash occurs twice or more."""
    def alike(a: Column, b: Column) -> Column:
        return F.coalesce(a["h"] == b["h"], F.lit(False))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    places = let(ordered, lambda s: F.sort_array(F.filter(F.transform(s, lambda x, k: F.when(
        alike(x, F.get(s, k - 1)) | alike(x, F.get(s, k + 1)), x["i"])), lambda i: i.isNotNull())))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(places, start, lambda acc, i: F.struct(
        (acc["n"] + WINDOW - F.greatest(F.lit(0), acc["end"] - i)).alias("n"), (i + WINDOW).alias("end")),
        lambda acc: acc["n"])


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``stats``, a struct of counts for the whole text (null: empty):

    n_words, word_chars (characters in words), n_symbols (``#*$%&|<>``), n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in windows of 8 words found
    twice or more), n_capitals, n_marks (``!?``)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    cut = docs.withColumn("stats", F.struct(words_of(text).alias("words")))
    hashed = cut.withColumn("stats", F.struct(
        F.col("stats.words").alias("words"), F.transform("stats.words", lambda w: F.xxhash64(w)).alias("hashes")))
    starts = F.when(F.size("stats.words") >= WINDOW, F.sequence(F.lit(0), F.size("stats.words") - WINDOW))
    windowed = hashed.withColumn("stats", F.struct(
        F.size("stats.words").cast("long").alias("n_words"),
        F.length(F.array_join("stats.words", "")).cast("long").alias("word_chars"),
        let(F.col("stats.hashes"), lambda h: F.transform(
            starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))).alias("windows"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines")))
    repeats = F.size("stats.windows") > F.size(F.array_distinct("stats.windows"))
    return windowed.withColumn("stats", F.struct(
        "stats.n_words", "stats.word_chars", count(r"[#*$%&|<>]").alias("n_symbols"),
        (F.size("stats.lines") - F.size(F.array_distinct("stats.lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, _repeated(F.col("stats.windows"))).otherwise(F.lit(0).cast("long")).alias("n_repeat_words"),
        count(r"\p{Lu}").alias("n_capitals"), count("[!?]").alias("n_marks")))


def base_failed(stats: str = "stats") -> Column:
    """Fewer than 20 words, or over 30 of 100 words in repeated windows."""
    return (F.col(f"{stats}.n_words") < 20) | (
        100 * F.col(f"{stats}.n_repeat_words") > 30 * F.col(f"{stats}.n_words"))


def features(stats: str = "stats") -> dict[str, Column]:
    """What rules may test: shares, which do not depend on a text's length, and its mean word length."""
    at = lambda name: F.col(f"{stats}.{name}")
    share = lambda a, b: F.coalesce(F.try_divide(at(a), at(b)), F.lit(0.0))
    return {"word_length": share("word_chars", "n_words"), "symbols": share("n_symbols", "word_chars"),
            "repeated_words": share("n_repeat_words", "n_words"), "repeated_lines": share("n_dup_lines", "n_words"),
            "capitals": share("n_capitals", "word_chars"), "marks": share("n_marks", "word_chars")}


@dataclasses.dataclass(frozen=True)
class Condition:
    feature: str
    above: bool  # the feature is over the threshold, else at or under it
    threshold: float

    def holds(self, columns: dict[str, Column]) -> Column:
        value = columns[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule, columns: dict[str, Column]) -> Column:
    return reduce(lambda a, b: a & b, (c.holds(columns) for c in rule), F.lit(True))


def _gain(before: tuple[int, int], after: tuple[int, int]) -> float:
    """Information gained on the poor documents that stay covered."""
    (p0, n0), (p1, n1) = before, after
    return p1 * (math.log2(p1 / (p1 + n1)) - math.log2(p0 / (p0 + n0))) if p1 and p0 else 0.0


def learn_rules(labelled: DataFrame, names: list[str], precision: float = 0.95, least: int = 10,
                thresholds: int = 64) -> list[Rule]:
    """An ordered decision list for poor documents.

    ``labelled`` has ``poor`` (boolean), ``held`` (boolean: used for pruning only) and a column
    for every feature in ``names``. A rule is kept if at least ``precision`` of the held-back
    documents it covers are poor, and it covers ``least`` poor ones in all."""
    grid = labelled.select(*[F.percentile_approx(n, [i / thresholds for i in range(thresholds + 1)], 10_000).alias(n)
                             for n in names]).first()
    cuts = {n: sorted(set(grid[n] or [])) for n in names}
    columns = {n: F.col(n) for n in names}
    left, rules = labelled, []

    def counts(rows: DataFrame) -> tuple[int, int]:
        poor, good = rows.agg(F.count_if("poor"), F.count_if(~F.col("poor"))).first()
        return poor, good

    def place(name: str) -> Column:
        """How many of the feature's thresholds its value is over."""
        over = F.size(F.filter(F.array(*map(F.lit, cuts[name])), lambda t: t < F.col(name)))
        return F.struct(F.lit(name).alias("name"), over.alias("over"))

    def best(rows: DataFrame, now: tuple[int, int]) -> tuple[float, Condition | None, tuple[int, int]]:
        places = F.explode(F.array(*[place(n) for n in names if cuts[n]])).alias("at")
        table = rows.select("poor", places).groupBy("at.name", "at.over", "poor").count().collect()
        found = (0.0, None, now)
        for name in names:
            for i, threshold in enumerate(cuts[name]):
                over = tuple(sum(r["count"] for r in table if r.name == name and r.poor is kind and r.over > i)
                             for kind in (True, False))
                for above, after in ((True, over), (False, (now[0] - over[0], now[1] - over[1]))):
                    if (gain := _gain(now, after)) > found[0]:
                        found = gain, Condition(name, above, threshold), after
        return found

    while any(cuts.values()):
        rule: Rule = ()
        growing = left.filter("not held")
        now = counts(growing)
        while now[0] and now[1]:
            gain, condition, now = best(growing, now)
            if condition is None:
                break
            rule += (condition,)
            growing = growing.filter(condition.holds(columns))
        if not rule:
            break
        held = left.filter("held").agg(*[F.count_if(_holds(rule[:i], columns) & (F.col("poor") if poor else ~F.col("poor")))
                                         for i in range(1, len(rule) + 1) for poor in (True, False)]).first()
        worth = [((p - n) / (p + n) if p + n else -1, -i) for i, (p, n) in enumerate(zip(held[::2], held[1::2]), 1)]
        size = -max(worth)[1]
        rule = rule[:size]
        poor, good = held[2 * size - 2], held[2 * size - 1]
        if poor < precision * (poor + good) or counts(left.filter(_holds(rule, columns)))[0] < least:
            break
        rules.append(rule)
        left = left.filter(~_holds(rule, columns))
    return rules


def verdict(rules: list[Rule], stats: str = "stats") -> Column:
    """The first rule that a document meets, as text; null if it meets none."""
    out = F
    for rule in rules:
        out = out.when(_holds(rule, features(stats)), F.lit(" and ".join(map(str, rule))))
    return F.lit(None).cast("string") if out is F else out


def fit_rules(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> list[Rule]:
    """Rules learned from labelled documents; quality 0 is poor, 1 is good.

    About ``sample`` labels are used, chosen by a hash of doc_id, or all if there are fewer.
    Where labels of a doc_id disagree, it counts as poor. Labels without doc_id or quality are left out."""
    checkpoint_root(docs.sparkSession)
    given = labels.filter("doc_id is not null and quality is not null")
    rate = min(1.0, sample / max(given.count(), 1))
    chosen = (given.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < rate * 1_000_003)
              .groupBy("doc_id").agg((F.min("quality") == 0).alias("poor")))
    # about ``sample`` rows; stored, so that statistics are computed for them alone
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").checkpoint()
    values = features()
    table = (with_statistics(rows).filter(~base_failed())
             .select("poor", (F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(3)) == 0).alias("held"),
                     *[c.alias(n) for n, c in values.items()]).checkpoint())
    return learn_rules(table, list(values))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds stats, base_failed, reason (the rule that a document met, if any) and kept.

    A null or empty text has no words and fails. Columns of those names are replaced."""
    judged = with_statistics(docs).withColumns({"base_failed": base_failed(), "reason": verdict(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("reason").isNull())
