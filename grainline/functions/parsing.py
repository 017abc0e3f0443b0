"""Typing of raw text fields without failing the job on bad values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, then month and day of one or two digits, separated by slashes.
SLASH_DATE_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def slash_date(col: Column | str) -> Column:
    """Text ``yyyy/M/d`` (month and day with one or two digits) to a date.

    Anything else gives NULL: ISO dashes, empty or junk text, impossible dates
    such as 2020/02/30 and trailing characters. The regular expression guards
    the shape; ``try_to_date`` rejects impossible calendar dates.
    """
    c = _col(col)
    return F.when(c.rlike(SLASH_DATE_PATTERN), F.try_to_date(c, "yyyy/M/d"))


def count_to_long(col: Column | str) -> Column:
    """Text holding a decimal number to its integer part as ``bigint``.

    '12' and '12.0' both give 12. Empty text, 'n/a', other text and NULL give
    NULL. The fraction is cut off as text, so that no number of nines rounds up.
    """
    whole = F.regexp_replace(_col(col), r"^(\s*[+-]?[0-9]+)\.[0-9]*\s*$", "$1")
    return whole.try_cast("decimal(38,10)").try_cast("bigint")
