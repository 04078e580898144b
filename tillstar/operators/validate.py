"""Header and cell checks against declared constraints.

A sheet file is loaded whole or not at all.  Violations are computed as one
row per bad header or bad cell, so the same rows serve the quarantine report
and the per-file verdicts.  Only violating cells are emitted: each row builds
a small array of its violations and ``explode`` drops rows with none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import exceeds_length, normalize_header
from tillstar.sources.catalog import DeclaredColumn

VIOLATION_COLUMNS = ["source_file", "sheet_row", "column_name", "rule"]


def header_names(headers: DataFrame, columns: list[DeclaredColumn]) -> DataFrame:
    """Each header with its normalised column name and whether it is usable.

    A header is valid when its name is a declared column and no other header
    of the same file normalises to the same name.
    """
    declared = [c.name for c in columns]
    named = headers.dropDuplicates(["source_file", "col_pos"]).withColumn(
        "column_name", normalize_header("header")
    )
    clashes = named.groupBy("source_file", "column_name").agg(F.count(F.lit(1)).alias("_uses"))
    return named.join(clashes, ["source_file", "column_name"]).select(
        "source_file",
        "col_pos",
        "header",
        "column_name",
        (F.col("column_name").isin(declared) & (F.col("_uses") == 1)).alias("valid"),
        F.col("column_name").isin(declared).alias("known"),
        (F.col("_uses") > 1).alias("repeated"),
    )


def header_violations(headers: DataFrame, columns: list[DeclaredColumn]) -> DataFrame:
    """'unknown_header' and 'repeated_header' rows (sheet_row is null).

    One row per file, normalised name and rule: two headers that collide give
    one 'repeated_header' row for their shared name.
    """
    named = header_names(headers, columns)
    rules = F.array_compact(
        F.array(
            F.when(~F.col("known"), F.lit("unknown_header")),
            F.when(F.col("repeated"), F.lit("repeated_header")),
        )
    )
    return named.select(
        "source_file",
        F.lit(None).cast("long").alias("sheet_row"),
        "column_name",
        F.explode(rules).alias("rule"),
    ).distinct()


def cell_violations(rows: DataFrame, columns: list[DeclaredColumn]) -> DataFrame:
    """'not_null', 'too_long' and 'out_of_range' cells of the given sheet rows."""
    checks = []
    for c in columns:
        if c.name not in rows.columns:
            continue
        v = F.col(c.name)
        name = F.lit(c.name)
        if c.not_null:
            checks.append(F.when(v.isNull(), F.struct(name.alias("c"), F.lit("not_null").alias("r"))))
        if c.data_type == "varchar" and c.char_max is not None:
            checks.append(
                F.when(exceeds_length(v, c.char_max), F.struct(name.alias("c"), F.lit("too_long").alias("r")))
            )
        limit = c.magnitude_limit
        if limit is not None and dict(rows.dtypes)[c.name] in ("double", "float", "bigint", "int"):
            checks.append(
                F.when(F.abs(v) >= F.lit(limit), F.struct(name.alias("c"), F.lit("out_of_range").alias("r")))
            )
    if not checks:
        return rows.sparkSession.createDataFrame([], "source_file string, sheet_row bigint, column_name string, rule string")
    found = F.explode(F.array_compact(F.array(*checks))).alias("v")
    return rows.select("source_file", "sheet_row", found).select(
        "source_file", "sheet_row", F.col("v.c").alias("column_name"), F.col("v.r").alias("rule")
    )


def _rule_checks(rows: DataFrame, columns: list[DeclaredColumn]) -> dict[str, list]:
    """Boolean check per rule and column present in ``rows``."""
    types = dict(rows.dtypes)
    checks: dict[str, list] = {"not_null": [], "too_long": [], "out_of_range": []}
    for c in columns:
        if c.name not in rows.columns:
            continue
        v = F.col(c.name)
        if c.not_null:
            checks["not_null"].append(v.isNull())
        if c.data_type == "varchar" and c.char_max is not None:
            checks["too_long"].append(F.coalesce(exceeds_length(v, c.char_max), F.lit(False)))
        limit = c.magnitude_limit
        if limit is not None and types[c.name] in ("double", "float", "bigint", "int"):
            checks["out_of_range"].append(F.coalesce(F.abs(v) >= F.lit(limit), F.lit(False)))
    return checks


def _count_true(conds: list):
    if not conds:
        return F.lit(0)
    total = conds[0].cast("int")
    for c in conds[1:]:
        total = total + c.cast("int")
    return total


def file_verdicts(
    rows: DataFrame,
    columns: list[DeclaredColumn],
    headers: DataFrame | None = None,
) -> DataFrame:
    """Per source file: header_ok, null/long/range cell counts and acceptance.

    ``rows`` must already hold one row per (source_file, sheet_row).  The
    counts are one grouped pass: each row contributes how many of its cells
    break each rule, summed map-side before the shuffle.
    """
    checks = _rule_checks(rows, columns)
    out = rows.groupBy("source_file").agg(
        F.sum(_count_true(checks["not_null"])).cast("long").alias("null_cells"),
        F.sum(_count_true(checks["too_long"])).cast("long").alias("long_cells"),
        F.sum(_count_true(checks["out_of_range"])).cast("long").alias("range_cells"),
    )
    if headers is not None:
        bad = (
            header_names(headers, columns)
            .groupBy("source_file")
            .agg(F.bool_and("valid").alias("header_ok"))
        )
        out = out.join(bad, "source_file", "left")
        header_ok = F.coalesce(F.col("header_ok"), F.lit(True))
    else:
        header_ok = F.lit(True)
    out = out.select("source_file", header_ok.alias("header_ok"), "null_cells", "long_cells", "range_cells")
    return out.withColumn(
        "accepted",
        F.col("header_ok")
        & (F.col("null_cells") == 0)
        & (F.col("long_cells") == 0)
        & (F.col("range_cells") == 0),
    )
