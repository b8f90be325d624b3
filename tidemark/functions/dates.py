"""Parsing dates typed by hand in mixed layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import strip_ws

# Layouts tried in order; the first that matches the whole text and forms a
# real calendar date wins.  Day-first is tried before month-first, so
# 03/04/2023 reads as 3 April while 04/25/2023 can only be 25 April.
DATE_LAYOUTS: tuple[str, ...] = (
    "yyyy/M/d",
    "yyyy-M-d",
    "d/M/yyyy",
    "d-M-yyyy",
    "M/d/yyyy",
    "yyyy-M-d H:m:s",
    "d.M.yyyy",
)


def parse_mixed_date(col, layouts: tuple[str, ...] = DATE_LAYOUTS) -> Column:
    """First layout that parses the stripped text, as ``timestamp_ntz``; else NULL."""
    text = strip_ws(col if isinstance(col, Column) else F.col(col))
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)).cast("timestamp_ntz") for f in layouts])


def floor_days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later``, floored (-10 hours is -1)."""
    secs = F.unix_micros(F.to_timestamp(later)) - F.unix_micros(F.to_timestamp(earlier))
    return F.floor(secs / F.lit(86400 * 1_000_000)).cast("long")
