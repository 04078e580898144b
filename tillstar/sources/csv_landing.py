"""CSV landing files for staging rows.

Writing: one header line per file with the column names, dates as
yyyy-MM-dd, decimals with their scale, null as an empty unquoted field, an
empty string as ``""``, text quoted only when it holds the delimiter, a quote
or a line break, with quotes doubled, and spaces kept.

Reading binds fields **by each file's own header**, so files whose columns
come in different orders load correctly: every file is read positionally as
text, its header line is recognised as the line whose values are exactly the
expected column names, and a small per-file header table maps positions to names.
A file without such a line stops the read with an error that names it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values may hold line breaks, so a file is read by one task.
ROWS_PER_FILE = 500_000

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_landing(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV files with a header line each, replacing the folder by default."""
    df.write.mode(mode).options(**_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_landing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read landed CSV files into ``schema``, binding fields by each file's header."""
    names = schema.names
    width = len(names)
    raw_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    raw = (
        spark.read.schema(raw_schema)
        .options(
            header="false",
            multiLine="true",
            quote='"',
            escape='"',
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            mode="FAILFAST",
            encoding="UTF-8",
            # an unquoted empty field is null, a quoted one ("") the empty string
            nullValue="\u0000",
            emptyValue="",
        )
        .csv(path)
        .select(F.input_file_name().alias("_file"), F.array(*[f"_c{i}" for i in range(width)]).alias("_v"))
    )
    expected = F.array_sort(F.array(*[F.lit(n) for n in names]))
    is_header = F.array_sort(F.col("_v")) == expected
    headers = raw.where(is_header).select("_file", F.col("_v").alias("_h")).dropDuplicates(["_file"])
    data = raw.where(~is_header | F.exists("_v", lambda v: v.isNull()))
    unknown = F.concat(F.lit("no header line with the expected columns in "), F.col("_file"))
    header = F.when(F.col("_h").isNull(), F.raise_error(unknown)).otherwise(F.col("_h"))
    bound = data.join(F.broadcast(headers), "_file", "left").withColumn("_h", header)
    cols = []
    for f in schema.fields:
        text = F.element_at("_v", F.array_position("_h", F.lit(f.name)).cast("int"))
        cols.append(_parse(text, f.dataType).alias(f.name))
    return bound.select(*cols)


def _parse(text, data_type: T.DataType):
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.DateType):
        return F.to_date(text, "yyyy-MM-dd")
    return text.cast(data_type)
