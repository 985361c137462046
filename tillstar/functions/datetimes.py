"""Sale date and time parsing."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_PADDED_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_TIME_SHAPE = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def parse_sale_date(c) -> Column:
    """year-month-day with one- or two-digit month and day; null unless the
    date exists (2024-02-30 is null, 31/12/2023 is null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_DATE_SHAPE), c.try_cast("date"))


def parse_sale_time(c) -> Column:
    """hour:minute:second with one- or two-digit parts, as zero-padded
    ``HH:mm:ss``; null for impossible times such as 25:00:00 or 12:00."""
    c = F.col(c) if isinstance(c, str) else c
    h = F.regexp_extract(c, _TIME_SHAPE, 1)
    m = F.regexp_extract(c, _TIME_SHAPE, 2)
    s = F.regexp_extract(c, _TIME_SHAPE, 3)
    ok = (c.rlike(_TIME_SHAPE) & (h.try_cast("int") <= 23) & (m.try_cast("int") <= 59)
          & (s.try_cast("int") <= 59))
    # nearly all times are padded already and need no taking apart
    return F.when(c.rlike(_PADDED_TIME), c).when(ok, F.concat_ws(":", F.lpad(h, 2, "0"), F.lpad(m, 2, "0"), F.lpad(s, 2, "0")))
