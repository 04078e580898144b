"""Declared target tables: types, constraints and key markers.

The declared columns of every target table arrive as a small metadata table
(``target_columns``: schema, table, column, ordinal, type, length, precision,
scale, NOT NULL, comment).  It does not grow with the data, so it is read to
the driver to build schemas and per-column checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.schemas import KEY_MARKER


@dataclass(frozen=True)
class DeclaredColumn:
    name: str
    ordinal: int
    data_type: str
    char_max: int | None
    precision: int | None
    scale: int | None
    not_null: bool
    comment: str | None

    @property
    def is_text(self) -> bool:
        return self.data_type in ("varchar", "text")

    @property
    def is_number(self) -> bool:
        return self.data_type in ("numeric", "integer", "int4")

    @property
    def spark_type(self) -> str:
        return spark_type_name(self.data_type, self.precision, self.scale)

    @property
    def magnitude_limit(self) -> float | None:
        """Smallest magnitude a numeric(p,s) value may not reach: 10^(p-s)."""
        if self.data_type == "numeric" and self.precision is not None:
            return 10.0 ** (self.precision - (self.scale or 0))
        if self.data_type in ("integer", "int4"):
            return 2.0**31
        return None


def spark_type_name(data_type: str, precision: int | None, scale: int | None) -> str:
    """Declared SQL type to a Spark type name."""
    if data_type == "numeric":
        return f"decimal({precision if precision is not None else 38},{scale or 0})"
    if data_type in ("varchar", "text"):
        return "string"
    if data_type == "date":
        return "date"
    if data_type in ("integer", "int4"):
        return "int"
    raise ValueError(f"unsupported declared type {data_type!r}")


def declared_columns(target_columns: DataFrame, schema: str, table: str) -> list[DeclaredColumn]:
    """The declared columns of one table, in ordinal order (one row per column)."""
    rows = (
        target_columns.where((F.col("table_schema") == schema) & (F.col("table_name") == table))
        .dropDuplicates(["column_name"])
        .orderBy("ordinal")
        .collect()
    )
    if not rows:
        raise LookupError(f"no declared columns for {schema}.{table}")
    return [
        DeclaredColumn(
            r["column_name"], r["ordinal"], r["data_type"], r["char_max"],
            r["num_precision"], r["num_scale"], bool(r["not_null"]), r["comment"],
        )
        for r in rows
    ]


def declared_key(
    target_columns: DataFrame, schema: str, table: str, marker: str = KEY_MARKER
) -> list[str]:
    """Key columns of a table: those whose comment equals ``marker``, in ordinal order.

    Several marked columns form a composite key; none is an error naming the table.
    """
    return key_of(declared_columns(target_columns, schema, table), f"{schema}.{table}", marker)


def key_of(columns: list[DeclaredColumn], table: str, marker: str = KEY_MARKER) -> list[str]:
    """Key columns among already-read declared columns (see ``declared_key``)."""
    keys = [c.name for c in columns if c.comment == marker]
    if not keys:
        raise LookupError(f"table {table} has no column commented {marker!r}; cannot load it by key")
    return keys


def declared_keys(target_columns: DataFrame, marker: str = KEY_MARKER) -> DataFrame:
    """One row per table with at least one marked column: its key columns in ordinal order."""
    marked = target_columns.where(F.col("comment") == marker).dropDuplicates(
        ["table_schema", "table_name", "column_name"]
    )
    return marked.groupBy("table_schema", "table_name").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("ordinal", "column_name"))),
            lambda s: s["column_name"],
        ).alias("key_columns")
    )


def declared_schema(columns: list[DeclaredColumn]) -> T.StructType:
    """Spark schema with nullability and the column comment kept as metadata."""
    fields = []
    for c in columns:
        meta = {"comment": c.comment} if c.comment is not None else {}
        fields.append(
            T.StructField(c.name, T.DataType.fromDDL(c.spark_type), not c.not_null, meta)
        )
    return T.StructType(fields)


def declared_schema_rows(target_columns: DataFrame) -> DataFrame:
    """Every declared column with its Spark type name and nullability."""
    dt = F.col("data_type")
    spark_type = (
        F.when(
            dt == "numeric",
            F.format_string(
                "decimal(%d,%d)",
                F.coalesce(F.col("num_precision"), F.lit(38)),
                F.coalesce(F.col("num_scale"), F.lit(0)),
            ),
        )
        .when(dt.isin("varchar", "text"), F.lit("string"))
        .when(dt == "date", F.lit("date"))
        .when(dt.isin("integer", "int4"), F.lit("int"))
    )
    return target_columns.dropDuplicates(["table_schema", "table_name", "column_name"]).select(
        "table_schema",
        "table_name",
        "column_name",
        "ordinal",
        spark_type.alias("data_type"),
        (~F.col("not_null")).alias("nullable"),
        "comment",
    )


def declared_tables(target_columns: DataFrame) -> list[tuple[str, str]]:
    """(schema, table) pairs declared in the metadata table (a short list)."""
    rows = target_columns.select("table_schema", "table_name").distinct().collect()
    return sorted((r["table_schema"], r["table_name"]) for r in rows)


def create_declared_tables(target_columns: DataFrame, warehouse) -> list[str]:
    """Create every declared table that does not exist yet; existing ones are untouched.

    Types and key comments are stored in the table files' schema, so they
    survive without a metastore.
    """
    created = []
    for schema, table in declared_tables(target_columns):
        cols = declared_columns(target_columns, schema, table)
        name = f"{schema}.{table}"
        warehouse.declare(name, declared_schema(cols))
        created.append(name)
    return created


def created_columns(spark, target_columns: DataFrame, warehouse) -> DataFrame:
    """Columns as stored in each created table, with the comment read back from the files."""
    rows = []
    for schema, table in declared_tables(target_columns):
        stored = spark.read.parquet(f"{warehouse.location(schema + '.' + table)}/data").schema
        for f in stored.fields:
            rows.append((schema, table, f.name, f.dataType.simpleString(), f.metadata.get("comment")))
    return spark.createDataFrame(
        rows, "table_schema string, table_name string, column_name string, stored_type string, stored_comment string"
    )
