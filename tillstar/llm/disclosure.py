"""Personal data in texts, and the terms around it that give it away.

Emails, IP addresses, card numbers and phone numbers are found by pattern and
check. A corpus also reveals people through the words that keep them company: a nickname
or a project that stands beside one address and hardly anywhere else. For every found
entity and every term near it, co-occurrence over the whole corpus estimates how many of
the bits that single out the entity the term discloses (their pointwise mutual information
against the entity's own information). Terms over a threshold are marked too; in the
cleaned text they are generalised or removed.

Everything is a DataFrame expression; offsets count characters from 0, ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from tillstar.llm.native import let
from tillstar.session import checkpoint_root

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "term")

#: By kind: what a text must hold for a closer look, and the pattern. Possessive
#: repeats and the look-behinds keep long runs of letters or digits at linear time.
_PATTERNS = {
    "email": (r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]",
              r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){13}", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_TERM = r"(?<![\p{L}\p{N}])[\p{L}\p{N}]{3,40}+(?![\p{L}\p{N}])"
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
#: Characters on each side of an entity that are its company.
NEAR = 80


def _found(text: Column, pattern: str, kind: int) -> Column:
    """Spans of all matches, leftmost first, without overlap."""
    def place(gaps: Column, hits: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            start = acc["at"] + F.length(F.get(gaps, i))
            end = start + F.length(F.get(hits, i))
            span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.get(hits, i).alias("value"))
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        order = F.when(F.size(hits) > 0, F.sequence(F.lit(0), F.size(hits) - 1)).otherwise(F.array().cast("array<int>"))
        zero = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
        return F.aggregate(order, zero, step, lambda acc: acc["spans"])

    return let(F.split(text, pattern, -1), lambda gaps: let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: place(gaps, hits)))


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right is doubled; the digits' sum ends in 0."""
    def add(acc: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return acc + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.when(F.length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False)


def personal_data(text: Column) -> Column:
    """Spans (start, kind, end, value) of emails, IP addresses, card and phone numbers in
    a text, by start, then kind; null has none. kind is a place in ``KINDS``."""
    text = F.coalesce(text, F.lit(""))
    every = []
    for kind, (hint, pattern) in _PATTERNS.items():
        hits = F.filter(_found(text, pattern, KINDS.index(kind)), _passes(kind))
        every.append(F.when(text.rlike(hint), hits).otherwise(F.array().cast(_SPANS)))
    return F.sort_array(F.concat(*every))


def _passes(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["value"])


def _company(text: Column, spans: Column, span: Column) -> Column:
    """Terms near a span that lie outside all spans and are not cut off."""
    begin, end = F.greatest(span["start"] - NEAR, F.lit(0)), F.least(span["end"] + NEAR, F.length(text))

    def terms(start: Column, stop: Column) -> Column:
        part = F.substring(text, start + 1, stop - start)
        moved = F.transform(_found(part, _TERM, KINDS.index("term")), lambda t: F.struct(
            (t["start"] + start).alias("start"), t["kind"].alias("kind"), (t["end"] + start).alias("end"),
            F.lower(t["value"]).alias("value")))
        return F.filter(moved, lambda t: ((t["start"] > begin) | (begin == 0))
                        & ((t["end"] < end) | (end == F.length(text)))
                        & ~F.exists(spans, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))

    return F.concat(terms(begin, span["start"]), terms(span["end"], end))


def disclosing_terms(found: DataFrame, threshold: float = 0.75, support: int = 3) -> DataFrame | None:
    """(row_key, terms): the spans of terms that disclose an entity near them.

    ``found`` has row_key, text and spans. A term counts for an entity when they stand together in
    ``support`` different contexts at least, so copies of one text prove nothing. It discloses
    log2(N * together / (entity * term)) of the entity's log2(N / entity) bits, where N is the number
    of different texts, ``entity`` that of its contexts and ``term`` that of different texts with the term. None if
    there are none."""
    checkpoint_root(found.sparkSession)
    near = F.transform("spans", lambda s: F.struct(
        F.concat_ws(":", s["kind"], F.lower(s["value"])).alias("entity"),
        _company(F.col("text"), F.col("spans"), s).alias("terms")))
    mentions = (found.filter(F.size("spans") > 0).select("row_key", F.explode(near).alias("m"))
                .select("row_key", "m.entity", "m.terms",
                        F.xxhash64(F.transform("m.terms", lambda t: t["value"])).alias("context")).checkpoint())
    contexts = mentions.groupBy("entity", "context").agg(F.first("terms").alias("terms"))
    together = (contexts.select("entity", F.explode(F.array_distinct(F.transform("terms", lambda t: t["value"]))).alias("term"))
                .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("n_both")).filter(F.col("n_both") >= support)
                .checkpoint())
    if together.isEmpty():
        return None
    different = found.select("text", F.xxhash64("text").alias("text_key")).dropDuplicates(["text_key"])
    texts = found.select(F.xxhash64("text").alias("text_key")).distinct().count()
    entities = contexts.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    terms = (different.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), F.lit(0)))).alias("term"))
             .groupBy("term").agg(F.count(F.lit(1)).alias("n_term")))
    bits = F.log2(F.lit(texts) * F.col("n_both") / (F.col("n_entity") * F.col("n_term")))
    known = F.log2(F.lit(texts) / F.col("n_entity"))
    disclosed = (together.join(entities, "entity").join(terms, "term").filter((known > 0) & (bits >= threshold * known))
                 .select("entity", "term"))
    return (mentions.select("row_key", "entity", F.explode("terms").alias("span"))
            .join(disclosed.withColumnRenamed("term", "_term"), "entity").filter("span.value = _term")
            .groupBy("row_key").agg(F.collect_set("span").alias("terms")))


def find_disclosures(docs: DataFrame, threshold: float = 0.75, support: int = 3) -> DataFrame:
    """Adds ``spans``: personal data and disclosing terms of every whole text, by start, then kind.

    ``docs`` needs doc_id and text. Null and empty texts have no spans; equal rows have equal
    spans. A column already called spans is replaced."""
    keyed = docs.withColumns({"_row_key": F.xxhash64("doc_id", "text"), "spans": personal_data(F.col("text"))})
    found = keyed.select(F.col("_row_key").alias("row_key"), F.coalesce("text", F.lit("")).alias("text"), "spans")
    terms = disclosing_terms(found, threshold, support)
    if terms is None:
        return keyed.drop("_row_key")
    joined = keyed.join(terms.select(F.col("row_key").alias("_row_key"), F.col("terms").alias("_terms")), "_row_key", "left")
    every = F.sort_array(F.concat("spans", F.coalesce("_terms", F.array().cast(_SPANS))))
    return joined.withColumn("spans", every).drop("_row_key", "_terms")


def cleaned(text: Column, spans: Column) -> Column:
    """The text with personal data replaced by its kind, as in ``<EMAIL>``. A disclosing term with a
    digit becomes ``<NUMBER>``, a capitalised one ``<NAME>``, and any other is removed."""
    def label(span: Column) -> Column:
        own = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        out = F.when(own.rlike("[0-9]"), "<NUMBER>").when(own.rlike(r"^\p{Lu}"), "<NAME>").otherwise("")
        for i, kind in enumerate(KINDS[:-1]):
            out = F.when(span["kind"] == i, f"<{kind.upper()}>").otherwise(out)
        return out

    def step(acc: Column, span: Column) -> Column:
        new = F.concat(acc["out"], F.substring(text, acc["at"] + 1, span["start"] - acc["at"]), label(span))
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= acc["at"], new).otherwise(acc["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(spans, start, step, lambda acc: F.concat(
        acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
