"""Text expressions for sheet headers and length-limited columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_header(h: Column | str) -> Column:
    """Sheet header to column name: lower-case, spaces to '_', hyphens deleted.

    Nothing else changes, so 'Sub-Category' gives 'subcategory' and a trailing
    space survives as a trailing '_'.
    """
    c = F.col(h) if isinstance(h, str) else h
    return F.replace(F.replace(F.lower(c), F.lit(" "), F.lit("_")), F.lit("-"), F.lit(""))


def exceeds_length(c: Column, max_chars: int | Column) -> Column:
    """True when text is longer than ``max_chars`` and the excess is not only spaces.

    A ``varchar(n)`` column accepts a longer value whose extra characters are
    all spaces (they are cut), so the test is on the length without trailing
    spaces.  Length counts characters, not bytes.
    """
    n = max_chars if isinstance(max_chars, Column) else F.lit(max_chars)
    return F.length(F.rtrim(c)) > n


def cut_trailing_excess(c: Column, max_chars: int | Column) -> Column:
    """Cut a value longer than ``max_chars`` to that length; shorter values stay exact."""
    n = max_chars if isinstance(max_chars, Column) else F.lit(max_chars)
    return F.when(F.length(c) > n, F.substring(c, F.lit(1), n)).otherwise(c)
