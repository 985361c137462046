"""Parsing numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tillstar.functions.text import strip_space

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Words such as "inf" or "nan" and
# decimal commas do not parse.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PLAIN = r"^[0-9]++(?:\.[0-9]++)?\z"

_INT_MIN = -2147483648
_INT_MAX = 2147483647


def parse_number(c) -> Column:
    """The text as a double, ignoring surrounding white space; null if it is
    not a decimal number."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = strip_space(c)
    # nearly all numbers are written plainly and need no trimming
    return F.when(c.rlike(_PLAIN), c.try_cast("double")).when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))


def int_in_range(number: Column) -> Column:
    """True when the number truncated toward zero fits a 32-bit integer."""
    return (number > F.lit(_INT_MIN - 1)) & (number < F.lit(_INT_MAX + 1))
