"""Column expressions: text, number, phone, date and time rules as JVM-side
built-in functions, so they stay inside whole-stage code generation."""

from tillstar.functions.text import full_name, is_missing, missing_to_null, strip_space
from tillstar.functions.numbers import int_in_range, parse_number
from tillstar.functions.phones import normalize_phone
from tillstar.functions.datetimes import parse_sale_date, parse_sale_time

__all__ = [
    "full_name", "is_missing", "missing_to_null", "strip_space",
    "int_in_range", "parse_number", "normalize_phone",
    "parse_sale_date", "parse_sale_time",
]
