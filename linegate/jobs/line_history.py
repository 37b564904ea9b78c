"""History of order lines: corrections that the mark-based load ignores are kept as versions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegate.jobs.loads import staged_units
from linegate.operators.conform import conform_to_schema
from linegate.operators.history import conflicting_rows, line_versions
from linegate.operators.quality import rows_of
from linegate.schema import TARGET_COLUMNS
from linegate.session import checkpoint_root, fresh_dir
from linegate.sources.tables import staged_lines, target
from linegate.sources.target_table import list_dirs

KEYS_PER_RANGE = 10_000_000

log = logging.getLogger(__name__)


def _read(like: DataFrame, folder: str) -> DataFrame:
    """The Parquet rows under ``folder``, with the columns of ``like``; none before the first write."""
    spark = like.sparkSession
    if not list_dirs(spark, folder):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(folder)


def _replace_ranges(rows: DataFrame, folder: str) -> None:
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("key_range").parquet(folder)
    )


def write_line_history(
    loaded: DataFrame, staged: DataFrame, folder: str, keys_per_range: int = KEYS_PER_RANGE
) -> DataFrame:
    """Bring the history of all lines under ``folder`` up to date and return it.

    ``versions`` holds every version of each line, from the loaded lines and the staged batches
    that pass the gate, in one folder per range of row_ids. Both inputs only grow, so a range
    whose number of input rows is that of its last write is up to date. Only the other ranges
    are read whole, shuffled and replaced; a run that was interrupted is completed by the next.
    Use a new folder after values of old rows were changed, or for other ranges.

    ``conflicts`` lists the row_ids for which one batch holds differing lines; that batch adds
    no version of them."""
    checkpoint_root(staged.sparkSession)
    passing = staged_units(staged).where("passed").select("batch_id").checkpoint()
    key_range = F.coalesce(F.expr(f"row_id div {int(keys_per_range)}"), F.lit(-1)).alias("key_range")
    lines = rows_of(conform_to_schema(staged, keep=["batch_id", "received_at"]).where("row_id > 0"), passing, "batch_id")
    loaded = loaded.select(*TARGET_COLUMNS)
    versions = line_versions(loaded, lines).select("*", F.lit(0).cast("long").alias("n_inputs"), key_range)

    inputs = loaded.select(key_range).unionAll(lines.select(key_range)).groupBy("key_range").agg(F.count("*").alias("n_inputs"))
    held = _read(versions, f"{folder}/versions").select("key_range", "n_inputs").distinct()
    stale = inputs.join(held, ["key_range", "n_inputs"], "left_anti").collect()  # at most one row per range
    if stale:
        ranges = [r["key_range"] for r in stale]
        touched = key_range.isin(ranges)
        if min(ranges) > 0:  # a bound on the plain column reaches the Parquet scan
            touched &= F.col("row_id") >= min(ranges) * keys_per_range
        lines = lines.where(touched)
        conflicts = conflicting_rows(lines, TARGET_COLUMNS).select("*", key_range)
        _replace_ranges(conflicts.hint("rebalance", "key_range"), f"{folder}/conflicts")
        found = _read(conflicts, f"{folder}/conflicts").where(F.col("key_range").isin(ranges)).count()
        if found:
            log.warning("%d row_ids have differing lines in one batch; see %s/conflicts", found, folder)
        counts = F.broadcast(staged.sparkSession.createDataFrame(stale, inputs.schema))
        fresh = line_versions(loaded.where(touched), lines).select("*", key_range).join(counts, "key_range")
        _replace_ranges(fresh, f"{folder}/versions")  # its partitions are ranges of row_ids already
    return _read(versions, f"{folder}/versions").drop("key_range", "n_inputs")


def order_line_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each order line, from the target and all accepted batches, with the
    time in which it was current. The history is written under a new folder."""
    return write_line_history(target(spark, tables_dir), staged_lines(spark, tables_dir), fresh_dir(spark, "line-history"))
