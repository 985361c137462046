"""Phone repair."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def normalize_phone(c) -> Column:
    """Repair a phone that a spreadsheet wrote as a float.

    Removes one trailing ``.0``, then a leading ``+`` and any zeros after it
    when a digit follows them, then puts back one leading ``+``:
    ``15550001.0`` gives ``+15550001`` and ``0155`` gives ``+155``.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("+"), F.regexp_replace(c, r"(?U)^\+?0*(?=\d)|\.0\z", ""))
