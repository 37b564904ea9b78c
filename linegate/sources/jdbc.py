"""Appending processed rows to a table in an external relational database.

Spark's JDBC writer commits per task, so a failing task would leave other tasks' rows
committed.  To keep the load all-or-nothing, rows go first to a staging table (written in
parallel, ``batchsize`` rows per insert page) and are then published with one
``INSERT ... SELECT`` in a single transaction, which either commits every row or none.
Nulls are sent as SQL NULL (Spark never sends NaN for a null value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linegate.sources.target_table import bind_by_name


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k not in ("driver",):
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    staging_table: str | None = None,
    num_partitions: int = 8,
) -> int:
    """Append ``df`` (bound by name to the target schema) to ``table``, all or nothing.

    Returns the number of rows published.  ``num_partitions`` caps concurrent
    connections to the database."""
    properties = dict(properties or {})
    spark = df.sparkSession
    rows = bind_by_name(df)
    staging = staging_table or f"{table}_staging"
    (
        rows.coalesce(num_partitions)
        .write.mode("overwrite")
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, staging, properties=properties)
    )
    cols = ", ".join(rows.columns)
    conn = _connection(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        n = stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        conn.commit()
        return int(n)
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table back (for checks after a load)."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
