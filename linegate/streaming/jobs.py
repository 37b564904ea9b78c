"""Streaming jobs over arriving staged batches and export files.

Patterns used:

* ``foreachBatch`` with a per-unit log (loads): re-running an epoch after a failure finds
  its units already logged and changes nothing.
* ``foreachBatch`` with dynamic partition overwrite keyed by unit or epoch (reports): a
  re-run epoch rewrites exactly the partitions it wrote before.
* Spark's streaming deduplication (running distinct counts): the state store keeps the
  keys seen so far, and the Parquet file sink commits each epoch exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linegate.jobs import loads
from linegate.operators import audit, keys, quality
from linegate.plans import transform as tr
from linegate.schema import TARGET_SCHEMA
from linegate.sources.processed_csv import read_processed_csv
from linegate.sources.target_table import TargetTable, list_dirs, path_exists


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _keyed_state(spark: SparkSession) -> Iterator[None]:
    """Settings for streams that keep many keys, taken over by a query when it starts.

    Every epoch opens and commits each partition of the state, however few rows it has, so
    there is one partition per core. RocksDB keeps the keys on disk, not in the executors' heap.
    A query that resumes from a checkpoint keeps the settings that it began with."""
    settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _run(writer, checkpoint: str, available_now: bool = True, keyed_state: SparkSession | None = None) -> StreamingQuery:
    """Start the query, with the settings for many keys in the given session if there is one."""
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    with _keyed_state(keyed_state) if keyed_state else nullcontext():
        q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def _overwrite_partitions(df: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .format(fmt)
        .save(path)
    )


def _read_epochs(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """What all epochs wrote under ``path``; no rows if none wrote any."""
    schema = f"{columns}, epoch long"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def stream_incremental_load(
    stream: DataFrame, target: TargetTable, state_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Gate and load each arriving staged batch into ``target`` against the target as
    earlier batches left it.  The replay log makes every epoch idempotent."""
    spark = stream.sparkSession

    def load_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            loads.replay_staged_batches(spark, batch, target, state_dir)
        finally:
            batch.unpersist()

    return _run(stream.writeStream.foreachBatch(load_epoch), checkpoint, available_now)


def stream_quality_gate(stream: DataFrame, report_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Gate each arriving staged batch alone and write its report once, in a folder per epoch
    (a re-run epoch overwrites its own).

    Spark reads every column of the stream for ``foreachBatch``, so those that the rules don't
    need are dropped before it."""
    lines = stream.select("batch_id", "order_date", "ship_date", "discount")

    def gate_epoch(batch: DataFrame, epoch_id: int) -> None:
        report = quality.gate_report(batch, quality.staged_rules(), ["batch_id"])
        _overwrite_partitions(report.withColumn("epoch", F.lit(epoch_id).cast("long")), report_dir, ["epoch"])

    return _run(lines.writeStream.foreachBatch(gate_epoch), checkpoint, available_now)


def read_gate_report(spark: SparkSession, report_dir: str) -> DataFrame:
    columns = "batch_id long, rule_no int, message string, violating_rows long, failed boolean, batch_passed boolean"
    return _read_epochs(spark, report_dir, columns).drop("epoch")


def stream_distinct_orders(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep every distinct non-null order_id seen so far (streaming deduplication state),
    appending first sightings to a Parquet folder exactly once."""
    firsts = stream.where(F.col("order_id").isNotNull()).select("order_id").dropDuplicates(["order_id"])
    writer = firsts.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _run(writer, checkpoint, available_now, keyed_state=stream.sparkSession)


def stream_row_totals(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the running count of staged rows (streaming global aggregate), rewriting a
    one-row table after each epoch."""
    totals = stream.groupBy().agg(F.count(F.lit(1)).alias("total_rows"))

    def write_total(batch: DataFrame, epoch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(out_dir)

    return _run(totals.writeStream.outputMode("complete").foreachBatch(write_total), checkpoint, available_now)


def order_line_totals(spark: SparkSession, totals_dir: str, distinct_dir: str) -> DataFrame:
    """One row: total_rows and distinct_orders from the two running states."""
    total = spark.read.parquet(totals_dir) if path_exists(spark, totals_dir) else None
    distinct = spark.read.parquet(distinct_dir).count() if path_exists(spark, distinct_dir) else 0
    if total is None:
        return spark.createDataFrame([(0, distinct)], "total_rows long, distinct_orders long")
    return total.select(F.col("total_rows").cast("long"), F.lit(distinct).cast("long").alias("distinct_orders"))


def stream_late_rows(
    stream: DataFrame, target_max: int, out_dir: str, state_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Flag, per arriving batch, rows with 0 < row_id <= the highest positive row_id seen
    before it (target and earlier batches).

    The running maximum is one number per epoch, kept in a small table partitioned by
    epoch; flagged rows are written partitioned by epoch too, so a re-run epoch rewrites
    exactly what it wrote before. Columns that aren't needed are dropped before
    ``foreachBatch``, which would read them all."""
    spark = stream.sparkSession
    lines = stream.select("batch_id", "row_id", "received_at")

    def flag_epoch(batch: DataFrame, epoch_id: int) -> None:
        earlier = _read_epochs(spark, state_dir, "max_key long").where(F.col("epoch") < epoch_id)
        prior = max(target_max, earlier.agg(F.max("max_key")).first()[0] or target_max)
        flagged = keys.rows_below_prior(batch, prior).withColumn("epoch", F.lit(epoch_id).cast("long"))
        _overwrite_partitions(flagged, out_dir, ["epoch"])
        top = batch.where(F.col("row_id") > 0).agg(F.max("row_id").alias("max_key"))
        _overwrite_partitions(top.withColumn("epoch", F.lit(epoch_id).cast("long")), state_dir, ["epoch"])

    return _run(lines.writeStream.foreachBatch(flag_epoch), checkpoint, available_now)


def read_late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_epochs(spark, out_dir, "batch_id long, row_id long, prior_max long").drop("epoch")


def stream_transform_export_files(
    stream: DataFrame, landing_dir: str, processed_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Land and transform each arriving export file alone; landed text and processed CSV
    are written one folder per file_id, the CSV in a folder per epoch, so a re-run epoch
    replaces its own folders and reads back no others."""

    def transform_epoch(batch: DataFrame, epoch_id: int) -> None:
        tr.transform_export_files(batch, processed_dir=f"{processed_dir}/epoch={epoch_id}", landing_dir=landing_dir)

    return _run(stream.writeStream.foreachBatch(transform_epoch), checkpoint, available_now)


def read_transformed(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Typed lines written by the file transform, with file_id; none if no file was accepted."""
    if not any(list_dirs(spark, f"{processed_dir}/{epoch}") for epoch in list_dirs(spark, processed_dir)):
        return spark.createDataFrame([], T.StructType([*TARGET_SCHEMA.fields, T.StructField("file_id", T.LongType())]))
    return read_processed_csv(spark, processed_dir, partition_columns=["file_id", "epoch"]).drop("epoch")


def stream_sales_etl(
    stream: DataFrame,
    target: TargetTable,
    state_dir: str,
    landing_dir: str,
    processed_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Land, transform and load each arriving export file into ``target``, in arrival
    order; the load log makes a re-run epoch change nothing."""
    spark = stream.sparkSession

    def etl_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            loads.sales_etl(spark, batch, target, state_dir, landing_dir, f"{processed_dir}/epoch={epoch_id}")
        finally:
            batch.unpersist()

    return _run(stream.writeStream.foreachBatch(etl_epoch), checkpoint, available_now)


def stream_top_orders(stream: DataFrame, top_dir: str, checkpoint: str, k: int = 10, available_now: bool = True) -> StreamingQuery:
    """Maintain, epoch by epoch, the k orders with the most distinct lines (cnt > 1, ties
    by order_id ascending).

    Lines are deduplicated on (order_id, row_id) and counted per order in Spark's state
    store; each epoch emits only the orders whose count changed.  Counts never decrease,
    so the new top k lies within the previous top k plus the changed orders: each epoch
    merges just those, and the work per epoch follows its changes, not the whole stream.
    The top k of each epoch is written to its own partition, so a re-run epoch rewrites
    only itself."""
    spark = stream.sparkSession
    lines = stream.where(F.col("order_id").isNotNull() & F.col("row_id").isNotNull()).select("order_id", "row_id")
    counts = lines.dropDuplicates(["order_id", "row_id"]).groupBy("order_id").agg(F.count(F.lit(1)).alias("cnt"))

    def merge_epoch(changed: DataFrame, epoch_id: int) -> None:
        candidates = changed.select("order_id", "cnt")
        earlier = _read_epochs(spark, top_dir, "order_id long, cnt long").where(F.col("epoch") < epoch_id)
        last = earlier.agg(F.max("epoch")).first()[0]
        if last is not None:
            candidates = candidates.unionByName(earlier.where(F.col("epoch") == last).select("order_id", "cnt"))
        best = candidates.groupBy("order_id").agg(F.max("cnt").alias("cnt"))
        top = audit.top_duplicate_keys_from_counts(best, ["order_id"], k)
        _overwrite_partitions(top.withColumn("epoch", F.lit(epoch_id).cast("long")), top_dir, ["epoch"])

    writer = counts.writeStream.outputMode("update").foreachBatch(merge_epoch)
    return _run(writer, checkpoint, available_now, keyed_state=spark)


def read_top_orders(spark: SparkSession, top_dir: str) -> DataFrame:
    """The latest maintained top k."""
    df = _read_epochs(spark, top_dir, "order_id long, cnt long")
    last = df.agg(F.max("epoch")).first()[0]
    return df.where(F.col("epoch") == last).select("order_id", "cnt").orderBy(F.desc("cnt"), F.asc_nulls_last("order_id"))
