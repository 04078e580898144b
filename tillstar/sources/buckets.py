"""Append tables whose rows are kept in buckets by key.

A keyed load must find out which of its keys are stored.  When a table is kept in buckets,
only those that the batch's keys fall into are read.  The bucket follows from the key alone,
so all rows of a key are in one bucket, whichever load brought them.

Every append has a folder per bucket.  Each task writes its own rows of every bucket, so rows
are not shuffled; an append has up to tasks times ``buckets`` files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.tables import Warehouse

BUCKETS = 64
ROWS_PER_FILE = 5_000_000


class BucketedWarehouse(Warehouse):
    """A warehouse that keeps the append tables in ``keys`` in buckets by their key column."""

    def __init__(self, spark: SparkSession, root: str, keys: dict[str, str], buckets: int = BUCKETS):
        super().__init__(spark, root)
        self.keys, self.buckets = keys, buckets

    def bucket_of(self, table: str) -> Column:
        """The number of the bucket that holds a row.  Keys are compared as whole numbers."""
        return F.pmod(F.xxhash64(F.col(self.keys[table]).cast("long")), F.lit(self.buckets)).cast("int")

    def _write(self, table: str, rows: DataFrame, path: str) -> None:
        if table not in self.keys:
            return super()._write(table, rows, path)
        placed = rows.withColumn("bucket", self.bucket_of(table))
        placed.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("bucket").parquet(path)

    def read_among(self, table: str, keys: DataFrame) -> DataFrame:
        """Rows of the buckets that ``keys`` fall into; other buckets are not read."""
        if table not in self.keys:
            return super().read_among(table, keys)
        touched = [row[0] for row in keys.select(self.bucket_of(table)).distinct().collect()]  # at most ``buckets`` rows
        schema = self._schemas[table]
        if touched:
            folders = ",".join(map(str, sorted(touched)))
            reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
            try:
                return reader.parquet(f"{self.location(table)}/data/*/bucket={{{folders}}}")
            except AnalysisException as error:  # none of these buckets has rows yet
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
        return self.spark.createDataFrame([], schema)

    def with_bucket(self, table: str) -> DataFrame:
        """The whole table with the number of each row's bucket."""
        return self.read_appended(table).withColumn("bucket", self.bucket_of(table))
