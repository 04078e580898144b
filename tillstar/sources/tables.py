"""Reading input tables and keeping warehouse tables as Parquet folders.

Two kinds of warehouse table exist:

* **Append tables** (staging, people, returns, audit history) only ever
  gain rows.  Each load writes new Parquet files next to the old ones with
  ``mode("append")``; Spark's commit protocol makes every write all or
  nothing, and stored files are never rewritten.  A table may also name
  read-only *base* folders that hold its earlier contents, so a warehouse can
  start from an existing staging snapshot without copying it.
* **Snapshot tables** (dimensions, fact, summaries) are replaced whole.  A
  refresh writes a complete new version to a fresh folder and only then
  appends a *publish mark* to the warehouse's publish log; readers resolve
  the newest published version.  Several tables (a whole star) are
  published by one append, so readers switch to all of them together, and
  a failed refresh leaves the previous versions readable.  A version may also
  add files to the one before it, so several tables can grow in one step.

One writer per table at a time is assumed; concurrent loads into one table
need an external lock.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_input(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet input table ``<folder>/<name>.parquet``, with a declared ``schema`` if given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_scratch(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and lineage cuts.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  It
    must be visible to every executor, so no machine-local default is used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
    except Exception:
        pass
    return path.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path for a new folder beneath the checkpoint folder that all executors share."""
    return f"{shared_scratch(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    Unlike a checkpoint the copy is compressed and columnar, so later reads fetch only
    the columns they use.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version() -> str:
    """A version name that sorts by creation time and never repeats."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


MARK_SCHEMA = "versions map<string, string>"


class Warehouse:
    """Tables named ``schema.table`` stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._bases: dict[str, list[str]] = {}
        self._schemas: dict[str, T.StructType] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A new, empty warehouse in the shared scratch folder (one per job run)."""
        return cls(spark, f"{shared_scratch(spark)}/tillstar/{label}-{new_version()}")

    def location(self, table: str) -> str:
        schema, name = table.split(".", 1)
        return f"{self.root}/{schema}/{name}"

    # ---------------------------------------------------------------- append
    def declare(self, table: str, schema: T.StructType, bases: list[str] | None = None) -> None:
        """Create an append table if absent; ``bases`` are read-only earlier contents."""
        self._schemas[table] = schema
        self._bases[table] = list(bases or [])
        empty = self.spark.createDataFrame([], schema)
        empty.write.mode("ignore").parquet(f"{self.location(table)}/data")

    def append(self, table: str, rows: DataFrame, name: str | None = None) -> None:
        """Append rows; files already stored are never touched.

        The new files are written aside and moved in as one folder, so readers see all of
        the rows or none, also after a stop half way.  A new ``name`` for the folder lets
        ``read_append`` find these rows again.
        """
        schema = self._schemas.get(table)
        if schema is not None:
            rows = rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        version = name or new_version()
        incoming = f"{self.location(table)}/_incoming/{new_version()}"
        self._write(table, rows, incoming)
        context = self.spark.sparkContext
        source, folder = (
            context._jvm.org.apache.hadoop.fs.Path(path) for path in (incoming, f"{self.location(table)}/data")
        )
        files = source.getFileSystem(context._jsc.hadoopConfiguration())
        files.mkdirs(folder)
        if not files.rename(source, context._jvm.org.apache.hadoop.fs.Path(folder, version)):
            raise OSError(f"could not move {incoming} into {folder}")

    def _write(self, table: str, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def read_append(self, table: str, name: str) -> DataFrame:
        """The rows of the appends whose names begin with ``name``, without reading others."""
        reader = self.spark.read.schema(self._schemas[table]).option("recursiveFileLookup", "true")
        return reader.parquet(f"{self.location(table)}/data/{name}*")

    def read_among(self, table: str, keys: DataFrame) -> DataFrame:
        """Rows of an append table that may share a key with ``keys``: here all of them."""
        return self.read_appended(table)

    def read_appended(self, table: str) -> DataFrame:
        """Current contents of an append table: its bases plus appended files."""
        schema = self._schemas.get(table)
        paths = self._bases.get(table, []) + [f"{self.location(table)}/data"]
        reader = self.spark.read.option("recursiveFileLookup", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    # -------------------------------------------------------------- snapshot
    def write_version(self, table: str, contents: DataFrame, partition_by: str | None = None) -> tuple[str, int]:
        """Write a complete, not yet published version; returns (version, row count).

        The count reads only the written files' footers (Parquet row counts),
        not the data.
        """
        version = new_version()
        path = self.version_path(table, version)
        contents.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
        return version, self.spark.read.parquet(path).count()

    def write_addition(self, table: str, rows: DataFrame) -> str:
        """Write rows that a new, not yet published version adds to the current one."""
        added, _ = self.write_version(table, rows)
        current = self.current_version(table)
        return f"{current}+{added}" if current else added

    def version_path(self, table: str, version: str) -> str:
        return f"{self.location(table)}/versions/{version}"

    def read_version(self, table: str, version: str) -> DataFrame:
        """A version, published or not, with all that it adds to earlier ones."""
        return self.spark.read.parquet(*[self.version_path(table, part) for part in version.split("+")])

    def publish(self, versions: dict[str, str]) -> None:
        """Make written versions current, all tables in one atomic append to the publish log.

        One row in one file holds all versions, so a stop never leaves some published.
        """
        mark = self.spark.createDataFrame([(versions,)], MARK_SCHEMA)
        mark.coalesce(1).write.mode("append").json(f"{self.root}/_published")

    def replace(self, table: str, contents: DataFrame) -> str:
        """Write a complete new version, then publish it; returns the version."""
        version, _ = self.write_version(table, contents)
        self.publish({table: version})
        return version

    def current_version(self, table: str) -> str | None:
        """Newest published version, or None when the table was never published."""
        try:
            marks = self.spark.read.schema(MARK_SCHEMA).json(f"{self.root}/_published")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return marks.agg(F.max(F.col("versions")[table])).first()[0]

    def read(self, table: str) -> DataFrame:
        """Current contents of a snapshot table (or of an append table)."""
        if table in self._schemas:
            return self.read_appended(table)
        version = self.current_version(table)
        if version is None:
            raise LookupError(f"table {table} has no published version under {self.root}")
        return self.read_version(table, version)
