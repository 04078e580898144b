"""JSON text for the audit log.

The log stores JSON written with ``': '`` and ``', '`` separators, string
escapes for quotes, backslashes and control characters, and non-ASCII text
left as is.  Spark's ``to_json`` escapes strings the same way but writes no
spaces, so objects are assembled here from escaped parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string(c: Column) -> Column:
    """A string as a quoted, escaped JSON string literal; null gives JSON null."""
    quoted = F.to_json(F.array(c))  # '["..."]' with the value escaped
    inner = F.substring(quoted, F.lit(2), F.length(quoted) - F.lit(2))
    return F.when(c.isNull(), F.lit("null")).otherwise(inner)


def json_object(entries: Column) -> Column:
    """Array of ``struct(key string, value string-or-null)`` to a JSON object text.

    Keys and values are written as JSON strings in array order.
    """
    pairs = F.transform(
        entries,
        lambda e: F.concat(json_string(e["key"]), F.lit(": "), json_string(e["value"])),
    )
    return F.concat(F.lit("{"), F.array_join(pairs, ", "), F.lit("}"))


def hhmmss(seconds: Column) -> Column:
    """Seconds as 'HH:MM:SS': truncated to whole seconds and wrapped at 24 hours; null stays null."""
    whole = F.floor(seconds).cast("long")
    day = F.pmod(whole, F.lit(86400))
    text = F.format_string(
        "%02d:%02d:%02d",
        (day / 3600).cast("int"),
        ((day % 3600) / 60).cast("int"),
        (day % 60).cast("int"),
    )
    return F.when(seconds.isNotNull(), text)
