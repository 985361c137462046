"""Row rules for raw sales feeds and the cleaning chain that composes them.

Every rule is a column expression over one feed row, except duplicate
detection, which needs the other rows of the same file. The chain evaluates
all rules in one projection and keeps, per row, the errors of the first rule
that rejects it, which equals running the rules one after another on the
rows each earlier rule kept: every rule but the first is row-local, and the
first sees every row.

Rule order: duplicate, missing values, invoice / price / quantity numbers,
phone repair, date, time, email, phone, person names, positive amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillstar.functions import (
    int_in_range, is_missing, missing_to_null, normalize_phone, parse_number, parse_sale_date, parse_sale_time, strip_space,
)
from tillstar.operators.rules import Rule, first_errors, unless
from tillstar.schemas import (
    EMAIL_PATTERN, FEED_COLUMNS, PHONE_PATTERN, STAGING_COLUMNS,
)
from tillstar.session import checkpoint_root

# Columns compared by parsed numeric value when judging duplicates.
NUMERIC_DEDUP_COLUMNS = ["invoice_id", "unit_price", "quantity", "phone_number"]
NAME_COLUMNS = ["first_name", "last_name", "salesman_firstname", "salesman_lastname"]
FILE_KEY = ["source_file", "row_idx"]
#: More partitions than any feed has, so that none are merged.
_ALL_PARTITIONS = 1 << 24
#: Rows of a number or two, that are held in the memory of every executor.
MOST_BROADCAST = 2_000_000


def na_token_nulls(feed: DataFrame, columns=FEED_COLUMNS) -> DataFrame:
    """The feed with missing-value tokens turned into nulls; other text unchanged."""
    return feed.select(*[missing_to_null(c).alias(c) if c in columns else F.col(c)
                         for c in feed.columns])


def dedup_rows(feed: DataFrame) -> DataFrame:
    """One row per repeated copy: source_file, row_idx, error='duplicate'."""
    return (flag_duplicates(_nulled(feed, "source_file"))
            .filter("_dup").select(*FILE_KEY, F.lit("duplicate").alias("error")))


def missing_count(columns=FEED_COLUMNS) -> Column:
    """How many of the columns hold a missing value."""
    return sum((is_missing(c).cast("int") for c in columns), F.lit(0))


def require_not_null(feed: DataFrame) -> DataFrame:
    """Rows with at least one missing cell, logging one entry per missing cell."""
    return (feed.select(*FILE_KEY, missing_count().alias("missing"))
            .filter("missing > 0")
            .withColumn("errors", F.array_repeat(F.lit("missing_value"), F.col("missing"))))


def number_checks(invoice="invoice_id", price="unit_price", quantity="quantity") -> dict:
    """Parsed numbers and their validity, as column expressions."""
    inv = parse_number(invoice)
    prc = parse_number(price)
    qty = parse_number(quantity)
    return {
        "invoice": inv, "invoice_ok": inv.isNotNull() & int_in_range(inv),
        "price": prc, "price_ok": prc.isNotNull(),
        "quantity": qty, "quantity_ok": qty.isNotNull() & int_in_range(qty),
    }


def cast_checked(feed: DataFrame) -> DataFrame:
    """Typed invoice, price and quantity, with the first failing number's error."""
    k = number_checks()
    error = (F.when(~k["invoice_ok"], "invalid_invoice_id")
             .when(~k["price_ok"], "invalid_price")
             .when(~k["quantity_ok"], "invalid_quantity"))
    present = ~is_missing("invoice_id") & ~is_missing("unit_price") & ~is_missing("quantity")
    return feed.filter(present).select(
        *FILE_KEY,
        F.when(k["invoice_ok"], k["invoice"].try_cast("int")).alias("invoice_id"),
        k["price"].alias("price"),
        F.when(k["quantity_ok"], k["quantity"].try_cast("int")).alias("quantity"),
        error.alias("error"))


def normalize_phones(feed: DataFrame) -> DataFrame:
    """Repaired phone of every row with a phone."""
    return (feed.filter(~is_missing("phone_number"))
            .select(*FILE_KEY, normalize_phone("phone_number").alias("phone")))


def parse_dates(feed: DataFrame) -> DataFrame:
    d = parse_sale_date("sale_date")
    return (feed.filter(~is_missing("sale_date"))
            .select(*FILE_KEY, d.alias("order_date"),
                    F.when(d.isNull(), "invalid_date").alias("error")))


def parse_times(feed: DataFrame) -> DataFrame:
    t = parse_sale_time("sale_time")
    return (feed.filter(~is_missing("sale_time"))
            .select(*FILE_KEY, t.alias("order_time"),
                    F.when(t.isNull(), "invalid_time").alias("error")))


def email_ok(email: Column) -> Column:
    return F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False))


def phone_ok(phone: Column) -> Column:
    return F.coalesce(phone.rlike("(?U)" + PHONE_PATTERN), F.lit(False))


def name_ok(name: Column) -> Column:
    """Whether the text starts with an ASCII letter; comparing it takes a fraction of a pattern's time."""
    starts = lambda first, behind: (name >= first) & (name < behind)
    return F.coalesce(starts("A", "[") | starts("a", "{"), F.lit(False))


def validate_email(feed: DataFrame) -> DataFrame:
    e = strip_space("email")
    return (feed.filter(~is_missing("email"))
            .select(*FILE_KEY, e.alias("email"), email_ok(e).alias("valid")))


def validate_phone(feed: DataFrame) -> DataFrame:
    p = strip_space(normalize_phone("phone_number"))
    return (feed.filter(~is_missing("phone_number"))
            .select(*FILE_KEY, p.alias("phone"), phone_ok(p).alias("valid")))


def validate_person_names(feed: DataFrame) -> DataFrame:
    present = F.lit(True)
    for c in NAME_COLUMNS:
        present = present & ~is_missing(c)
    trimmed = [strip_space(c).alias(c) for c in NAME_COLUMNS]
    valid = F.lit(True)
    for c in NAME_COLUMNS:
        valid = valid & name_ok(strip_space(c))
    return feed.filter(present).select(*FILE_KEY, *trimmed, valid.alias("valid"))


def positive_ok(price: Column, quantity: Column) -> Column:
    """Price and truncated quantity both above zero (NaN fails)."""
    return (price > 0) & ~F.isnan(price) & (quantity.try_cast("int") > 0)


def require_positive(feed: DataFrame) -> DataFrame:
    """Rows whose parsed price or truncated quantity is not above zero."""
    k = number_checks()
    considered = k["price"].isNotNull() & k["quantity"].isNotNull() & k["quantity_ok"]
    ok = positive_ok(k["price"], k["quantity"])
    return (feed.filter(considered & ~ok)
            .select(*FILE_KEY, F.lit("negative_value").alias("error")))


def _nulled(feed: DataFrame, file_col: str) -> DataFrame:
    """The feed with missing-value tokens as nulls."""
    return feed.select(F.col(file_col).alias("source_file"), F.col("row_idx"),
                       *[missing_to_null(c).alias(c) for c in FEED_COLUMNS])


def _text_hash() -> Column:
    """A hash of the row's file and of the columns that copies share letter by letter. Nulls have a
    value of their own, so they don't shift their neighbours."""
    return F.xxhash64(*[F.coalesce(F.col(c), F.lit("\0")) for c in ["source_file", *FEED_COLUMNS] if c not in NUMERIC_DEDUP_COLUMNS])


def _row_hash() -> Column:
    """A hash of the row's file and of all its columns as they are written."""
    return F.xxhash64(*[F.coalesce(F.col(c), F.lit("\0")) for c in ["source_file", *FEED_COLUMNS]])


def _content_hash(seed: int) -> Column:
    """A hash of the row's content as the duplicate check compares it.

    Numeric columns count by value, as decimals where a double would merge neighbours,
    and by text where they do not parse, so 10 and 10.0 are equal but 'abc' and 'abd'
    are not."""
    parts = [F.coalesce(F.col(c), F.lit("\0")) for c in ["source_file", *FEED_COLUMNS] if c not in NUMERIC_DEDUP_COLUMNS]
    for c in NUMERIC_DEDUP_COLUMNS:
        number = F.col("_n_" + c)
        large = F.abs(number) >= F.lit(float(1 << 53))
        exact = F.coalesce(strip_space(c).try_cast("decimal(38,6)").cast("string"), F.col(c))
        parts += [F.coalesce(number + 0.0, F.lit(-0.5)),
                  F.coalesce(F.when(number.isNull(), F.col(c)).when(large, exact), F.lit("\0"))]
    return F.xxhash64(F.lit(seed), *parts)


def _apart(rows: DataFrame) -> DataFrame:
    """The same rows in the same partitions, computed by generated code of their own. The JVM
    never compiles a method of over 8,000 bytes, which the whole chain in one would exceed."""
    return rows.coalesce(_ALL_PARTITIONS)


def _kept_in_place(value: Column) -> Column:
    """The same value, which filters are not moved before. A filter on a computed column else runs at the start of the
    plan with a copy of everything the column is made of; for the errors of a row, that is the whole chain."""
    return F.when(F.spark_partition_id() >= 0, value)


def _small(rows: DataFrame) -> DataFrame:
    """Stored rows, sent to all tasks that join them if there are up to ``MOST_BROADCAST``."""
    return F.broadcast(rows) if rows.count() <= MOST_BROADCAST else rows


def _copies(nulled: DataFrame) -> DataFrame:
    """(_row, row_idx) of every row that repeats a lower row_idx of the same file; _row is its :func:`_row_hash`.

    Numbers are costly to parse, so rows are compared by their other columns first. Only those that agree in them are
    compared by 128 bits of their whole content. Grouped minimums collapse copies before the shuffle, so
    neither a large file nor a hot group of copies lands in one task."""
    hashed = nulled.filter("source_file is not null").withColumn("_text", _text_hash())
    alike = hashed.groupBy("_text").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_text").checkpoint()
    parsed = (_apart(hashed.join(_small(alike), "_text", "left_semi"))
              .withColumns({"_n_" + c: parse_number(c) for c in NUMERIC_DEDUP_COLUMNS}))
    content = ["_h1", "_h2"]
    suspects = _apart(parsed).select(_content_hash(1).alias("_h1"), _content_hash(2).alias("_h2"), _row_hash().alias("_row"), "row_idx").checkpoint()
    firsts = (suspects.groupBy(*content).agg(F.min("row_idx").alias("_first"), F.max("row_idx").alias("_last"))
              .filter("_last > _first").select(*content, "_first"))
    return suspects.join(firsts, content).filter("row_idx > _first").select("_row", "row_idx").distinct().checkpoint()


def flag_duplicates(nulled: DataFrame) -> DataFrame:
    """Adds ``_dup``: the row repeats a lower row_idx of the same file.

    The copies are found at once and counted: up to ``MOST_BROADCAST`` of them are sent to all tasks, so that the feed
    is not shuffled. If there are more, its rows are."""
    checkpoint_root(nulled.sparkSession)
    copies = _small(_copies(nulled)).withColumn("_copy", F.lit(True))
    return (nulled.withColumn("_row", _row_hash()).join(copies, ["_row", "row_idx"], "left")
            .withColumn("_dup", F.col("source_file").isNotNull() & F.col("_copy").isNotNull()).drop("_row", "_copy"))


def parse_rest(flagged: DataFrame) -> DataFrame:
    """Parses the remaining cells once: repaired and trimmed text, dates,
    times and the missing-cell count."""
    return flagged.select(
        "*",
        strip_space(normalize_phone(F.col("phone_number"))).alias("_phone"),
        strip_space(F.col("email")).alias("_email"),
        *[strip_space(F.col(c)).alias("_" + c) for c in NAME_COLUMNS],
        parse_sale_date(F.col("sale_date")).alias("_date"),
        parse_sale_time(F.col("sale_time")).alias("_time"),
        sum((F.col(c).isNull().cast("int") for c in FEED_COLUMNS), F.lit(0)).alias("_missing"))


def sales_rules() -> list[Rule]:
    """The rules of a sales feed, in order, over the parsed cells of a row."""
    inv, price, qty = F.col("_inv"), F.col("_price"), F.col("_qty")
    names_ok = F.lit(True)
    for c in NAME_COLUMNS:
        names_ok = names_ok & name_ok(F.col("_" + c))
    return [
        Rule("duplicate", F.col("_dup").cast("int")),
        Rule("missing_value", F.col("_missing")),
        Rule("invalid_invoice_id", unless(inv.isNotNull() & int_in_range(inv))),
        Rule("invalid_price", unless(price.isNotNull())),
        Rule("invalid_quantity", unless(qty.isNotNull() & int_in_range(qty))),
        Rule("invalid_date", unless(F.col("_date").isNotNull())),
        Rule("invalid_time", unless(F.col("_time").isNotNull())),
        Rule("invalid_email", unless(email_ok(F.col("_email")))),
        Rule("invalid_phone", unless(phone_ok(F.col("_phone")))),
        Rule("invalid_person_name", unless(names_ok)),
        Rule("negative_value", unless(positive_ok(price, qty))),
    ]


def judge_rows(feed: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Every feed row with its staging values and its ``errors`` array.

    ``errors`` is empty for a kept row; otherwise it holds the errors of the
    first rule that rejects the row (``missing_value`` once per missing
    cell).
    """
    numbers = {"_inv": parse_number("invoice_id"), "_price": parse_number("unit_price"), "_qty": parse_number("quantity")}
    parsed = _apart(parse_rest(_apart(flag_duplicates(_nulled(feed, file_col)).withColumns(numbers))))
    inv, price, qty = F.col("_inv"), F.col("_price"), F.col("_qty")
    staged = {
        "invoice_id": inv.try_cast("int"),
        "branch_name": F.col("branch"),
        "city": F.col("city"),
        "client_fname": F.col("_first_name"),
        "client_lname": F.col("_last_name"),
        "salesman_fname": F.col("_salesman_firstname"),
        "salesman_lname": F.col("_salesman_lastname"),
        "client_email": F.col("_email"),
        "client_phone": F.col("_phone"),
        "product_name": F.col("product"),
        "product_line": F.col("product_line"),
        "product_price": price.try_cast("float"),
        "amount": qty.try_cast("int"),
        "order_date": F.col("_date"),
        "order_time": F.col("_time"),
        "payment_method": F.col("payment"),
    }
    # each rule is computed once, as a column, and not again for its number of errors
    rules = {f"_broken_{rule.error}": rule for rule in sales_rules()}
    checked = parsed.withColumns({name: rule.broken for name, rule in rules.items()})
    errors = first_errors([Rule(rule.error, F.col(name)) for name, rule in rules.items()])
    judged = checked.withColumn("errors", _kept_in_place(errors))
    kept = F.size("errors") == 0
    return judged.select(
        "source_file", "row_idx",
        *[F.when(kept, expr).alias(name) for name, expr in staged.items()],
        "errors")


def kept_rows(judged: DataFrame) -> DataFrame:
    """Rows no rule rejected, with the staging columns."""
    return judged.filter(F.size("errors") == 0).select("source_file", "row_idx", *STAGING_COLUMNS)


def rejected_rows(judged: DataFrame) -> DataFrame:
    """Rows some rule rejected, with their errors."""
    return judged.filter(F.size("errors") > 0).select("source_file", "row_idx", "errors")
