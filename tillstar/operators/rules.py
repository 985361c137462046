"""Cleaning rules for any table.

A rule has an error name, the number of errors a row earns by it, and perhaps columns that
it rewrites first. Rules run in order, each on the rows that earlier rules kept, so a row's
log holds the errors of one rule."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

from tillstar.functions import strip_space

# Copies of a repeated row are written out in portions of this many rows, so that one
# very frequent row is spread over many tasks.
COPIES_PER_PORTION = 4096


@dataclass(frozen=True)
class Rule:
    """``broken`` counts a row's errors (0 or null: none); without it, the rule rejects
    repeated rows. ``rewrite`` gives new values to columns of the rows that reach the rule."""

    error: str
    broken: Column | None = None
    rewrite: dict[str, Column] = field(default_factory=dict)


def repeated(error: str) -> Rule:
    """All columns equal another row's, null equal to null; one copy stays."""
    return Rule(error)


def missing(error: str, *columns: str) -> Rule:
    """One error for each of the columns that is null."""
    return Rule(error, sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0)))


def pattern(error: str, column: str, regex: str) -> Rule:
    """The text, trimmed of Unicode white space, is null or holds no match."""
    trimmed = strip_space(column)
    return Rule(error, unless(trimmed.rlike(regex)), {column: trimmed})


def positive(error: str, column: str) -> Rule:
    """The number is null, NaN or not above zero."""
    return Rule(error, unless((F.col(column) > 0) & ~F.isnan(column)))


def unless(good: Column) -> Column:
    """One error where ``good`` is false or null."""
    return F.when(good, 0).otherwise(1)


def first_errors(rules: list[Rule]) -> Column:
    """The errors of the first rule that a row breaks, or an empty array."""
    errors = F.array().cast("array<string>")
    for rule in reversed(rules):
        errors = F.when(rule.broken > 0, F.array_repeat(F.lit(rule.error), rule.broken)).otherwise(errors)
    return errors


def clean_with_rules(table: DataFrame, rules: list[Rule], log: str = "errors") -> DataFrame:
    """Every row of ``table`` with its error names in ``log``, empty for a kept row.

    ``log`` must not be a column of the table. A table with a ``repeated`` rule can't have
    map columns, which Spark does not compare."""
    if log in table.columns:
        raise ValueError(f"the table has a column {log} already; name another one for the log")
    judged = table.withColumn(log, F.array().cast("array<string>"))
    kept = F.size(log) == 0
    for rule in rules:
        if rule.broken is None:
            judged = _log_copies(judged, rule.error, log)
            continue
        errors = F.when(kept, first_errors([rule])).otherwise(F.col(log))
        judged = judged.withColumns({log: errors} | {
            c: F.when(kept, new).otherwise(F.col(c)) for c, new in rule.rewrite.items()})
    return judged


def _log_copies(judged: DataFrame, error: str, log: str) -> DataFrame:
    """Gives all copies of a kept row but one the error.

    Partial aggregation collapses copies before the shuffle. Both parts below read the same
    shuffled counts; only rows that do repeat are dealt out again."""
    counted = judged.groupBy(*judged.columns).agg(F.count(F.lit(1)).alias("_copies"))
    more = F.col("_copies") - 1
    portions = F.sequence(F.lit(0).cast("long"), more - 1, F.lit(COPIES_PER_PORTION).cast("long"))
    copies = (counted.filter("_copies > 1").withColumn("_from", F.explode(portions))
              .withColumn("_size", F.least(more - F.col("_from"), F.lit(COPIES_PER_PORTION)).cast("int"))
              .hint("rebalance")
              .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_size")))))
    logged = F.when(F.size(log) == 0, F.array(F.lit(error))).otherwise(F.col(log))
    return counted.select(*judged.columns).unionByName(copies.withColumn(log, logged).select(*judged.columns))
