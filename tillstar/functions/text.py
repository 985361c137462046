"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tillstar.schemas import NA_TOKENS

# The Unicode White_Space characters: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
                 + "".join(chr(c) for c in range(0x2000, 0x200B))
                 + "\u2028\u2029\u202f\u205f\u3000")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when the cell is null or one of the reader's missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(NA_TOKENS)


def missing_to_null(c) -> Column:
    """The cell's text, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(NA_TOKENS), c)


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space (plain trim() only
    removes the ASCII space). Text that begins and ends with visible ASCII, as most does, is only looked at."""
    c = _col(c)
    last = F.substring(c, -1, 1)
    plain = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(plain, c).otherwise(F.trim(c, F.lit(UNICODE_SPACE)))


def full_name(first, last) -> Column:
    """First and last name joined by one space; null if either is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))
