"""Cleaning sheet rows: imputation, ISO dates, type conformance, length cuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions import cut_trailing_excess, iso_date
from tillstar.sources.catalog import DeclaredColumn


def impute_value(
    df: DataFrame, target: str, value, when: Column
) -> DataFrame:
    """Set ``target`` to ``value`` where ``when`` holds and ``target`` is null."""
    c = F.col(target)
    return df.withColumn(
        target, F.when(when & c.isNull(), F.lit(value).cast(df.schema[target].dataType)).otherwise(c)
    )


def impute_postal_code(df: DataFrame, city: str = "Burlington", code: float = 5401) -> DataFrame:
    """Missing postal code of lines whose city is exactly ``city`` becomes ``code``.

    Case and spaces matter ('Burlington ' does not match); state is not checked.
    """
    return impute_value(df, "postal_code", code, F.col("city") == F.lit(city))


def dates_to_iso(df: DataFrame) -> DataFrame:
    """Every date, timestamp and timestamp_ntz column as 'yyyy-MM-dd' text (time dropped)."""
    kinds = (T.DateType, T.TimestampType, T.TimestampNTZType)
    cols = {f.name: iso_date(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, kinds)}
    return df.withColumns(cols) if cols else df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by name and cast to ``schema``; columns the input lacks are null.

    Numbers round half away from zero to the target scale; timestamps become
    their calendar day.  A value that cannot be represented becomes null, so
    range checks belong before this step.  Input columns the schema does not
    name are an error.
    """
    have = set(df.columns)
    unknown = [c for c in df.columns if c not in schema.names]
    if unknown:
        raise ValueError(f"columns {unknown} are not declared in the target table")
    exprs = []
    for f in schema.fields:
        if f.name in have:
            src = df.schema[f.name].dataType
            c = F.col(f.name)
            if isinstance(f.dataType, T.DateType) and not isinstance(src, T.DateType):
                c = c.cast("date")
            elif isinstance(f.dataType, T.LongType) and isinstance(src, (T.DoubleType, T.FloatType)):
                c = F.round(c, 0).try_cast("long")
            elif src != f.dataType:
                c = c.try_cast(f.dataType)
            exprs.append(c.alias(f.name))
        else:
            exprs.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*exprs)


def cut_text(df: DataFrame, columns: list[DeclaredColumn]) -> DataFrame:
    """Cut length-limited text whose excess is only spaces (as ``varchar(n)`` stores it)."""
    cols = {
        c.name: cut_trailing_excess(F.col(c.name), c.char_max)
        for c in columns
        if c.data_type == "varchar" and c.char_max is not None and c.name in df.columns
    }
    return df.withColumns(cols) if cols else df
