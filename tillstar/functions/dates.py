"""Date expressions.

Spark's datetime patterns differ from SQL ``to_char`` patterns: ``YYYY`` is a
week-based year and ``mm`` means minutes, so only ``yyyy``, ``MM`` and ``dd``
are used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(d: Column | str) -> Column:
    """Calendar month of a date or timestamp as 'yyyy-MM'."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "yyyy-MM")


def iso_date(d: Column | str) -> Column:
    """Calendar day as 'yyyy-MM-dd'; any time of day is dropped, never rounded."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c.cast("date"), "yyyy-MM-dd")


def date_key(d: Column | str) -> Column:
    """Integer day key yyyymmdd, computed arithmetically (no string formatting)."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def week_day_name(d: Column | str) -> Column:
    """Lower-case English three-letter weekday: 'mon' to 'sun'."""
    c = F.col(d) if isinstance(d, str) else d
    return F.lower(F.date_format(c, "EEE"))
