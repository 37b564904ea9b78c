"""The target table: a Parquet folder with the 21-column schema, optionally registered
in the catalog.  It is insert-only: rows are appended, never updated or deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linegate.operators.audit import collect_mark
from linegate.schema import TARGET_SCHEMA


class SchemaMismatch(ValueError):
    """Rows to append do not have the target's columns."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def bind_by_name(df: DataFrame, schema: T.StructType = TARGET_SCHEMA) -> DataFrame:
    """Select the schema's columns by name, cast to their types; missing or extra
    columns raise ``SchemaMismatch`` (values are never bound by position)."""
    names = set(df.columns)
    missing = [n for n in schema.names if n not in names]
    extra = [n for n in df.columns if n not in set(schema.names)]
    if missing or extra:
        raise SchemaMismatch(f"missing columns {missing}, extra columns {extra}")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


class TargetTable:
    """A Parquet target at ``path``.  With ``table_name`` (``db.table``) it is also
    registered in the session catalog over the same location."""

    def __init__(self, spark: SparkSession, path: str, table_name: str | None = None, schema: T.StructType = TARGET_SCHEMA, key: str = "row_id"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table_name = table_name
        self.schema = schema
        self.key = key

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def ensure(self) -> bool:
        """Create the table empty if absent (namespace and catalog entry included);
        never drop or change existing data.  Returns True when it was created."""
        created = False
        if not self.exists():
            self.spark.createDataFrame([], self.schema).write.mode("errorifexists").parquet(self.path)
            created = True
        if self.table_name:
            if "." in self.table_name:
                db = self.table_name.split(".")[0]
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table_name} ({cols}) USING parquet LOCATION '{self.path}'"
            )
        return created

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def mark(self) -> int:
        """Highest key, 0 when empty (one scalar to the driver)."""
        return collect_mark(self.read(), self.key, 0)

    def mark_and_count(self) -> tuple[int, int]:
        """(highest key or 0, row count) in one pass."""
        row = self.read().agg(F.coalesce(F.max(self.key), F.lit(0)).alias("m"), F.count(F.lit(1)).alias("n")).first()
        return int(row["m"]), int(row["n"])

    def count(self) -> int:
        return self.read().count()

    def append(self, rows: DataFrame) -> None:
        """Append rows in one job commit, matching columns by name.  Rows are sorted by key
        within each task so Parquet row-group statistics serve later mark lookups and
        key filters.  Readers by table name see the new rows at once."""
        bind_by_name(rows, self.schema).sortWithinPartitions(self.key).write.mode("append").parquet(self.path)
        if self.table_name and self.spark.catalog.tableExists(self.table_name):
            self.spark.catalog.refreshTable(self.table_name)
