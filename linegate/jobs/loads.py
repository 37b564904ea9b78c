"""Load jobs: the target table, one high-water-mark load, the batch-by-batch replay,
the end-to-end file pipeline, processed CSV round trips and recovery of late rows.

Jobs that write take the target (and a state folder for the replay log) as arguments;
they never create or remove anything else."""

from __future__ import annotations

import logging
import math
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linegate.jobs.sql_snippets import conformed_lines_sql, gate_counts_sql
from linegate.operators import quality
from linegate.operators.conform import conform_to_schema
from linegate.operators.keys import within_keys_of
from linegate.plans import load, monthly_sales, replay
from linegate.plans import transform as tr
from linegate.schema import TARGET_COLUMNS, TARGET_SCHEMA
from linegate.session import fresh_dir
from linegate.sources.processed_csv import read_processed_csv, write_processed_csv
from linegate.sources.tables import staged_lines
from linegate.sources.target_table import TargetTable

log = logging.getLogger(__name__)

RUN_LOG_COLUMNS = [
    "batch_id", "received_at", "status", "mark_before", "source_rows", "new_rows", "inserted_rows", "total_rows_after",
]


def staged_units(staged: DataFrame) -> DataFrame:
    """One row per staged batch: received_at and whether it passes the gate (one
    aggregation)."""
    return quality.batch_verdicts(
        staged, quality.staged_rules(), ["batch_id"], extra=[F.min("received_at").alias("received_at")]
    )


def replay_staged_batches(spark: SparkSession, staged: DataFrame, target: TargetTable, state_dir: str) -> DataFrame:
    """Replay every staged batch, in arrival order, through the gate and the mark-based
    load into ``target``; return this run's log (one row per batch).

    All lines are typed, so the log counts every batch's rows; only rows of batches that
    pass the gate are ever considered for loading.  Batches already in the log are left
    out before the gate is evaluated."""
    done = replay.LoadLog(spark, state_dir).done_units().withColumnRenamed("unit", "batch_id")
    staged = staged.join(done, on="batch_id", how="left_anti")
    rows = conform_to_schema(staged, keep=["batch_id"])
    entries = replay.replay(spark, rows, staged_units(staged), target, state_dir, "batch_id")
    return entries.orderBy("seq").select(F.col("unit").alias("batch_id"), *RUN_LOG_COLUMNS[1:])


FEWEST_BATCHES = 12  # of a load, unless its size is given
MOST_LOADS = 4  # of one run, unless their size is given


def replay_with_summary(
    spark: SparkSession, staged: DataFrame, target: TargetTable, state_dir: str, summary_dir: str,
    batches_per_load: int | None = None,
) -> DataFrame:
    """Replay the staged batches in several loads, keep the monthly sales summary in step after
    every load, and return the summary.

    Every load reads the staged lines and the target. So a long backlog takes larger loads, not
    more than ``MOST_LOADS`` of them, unless ``batches_per_load`` is given. A load rewrites only
    the months of the rows that it appended. Months that an interrupted run left behind are
    found and rewritten before the first load."""
    monthly_sales.refresh_monthly_sales(target, summary_dir)
    arrivals = staged.groupBy("batch_id").agg(F.min("received_at").alias("at"))
    if batches_per_load is None:
        batches_per_load = max(FEWEST_BATCHES, math.ceil(arrivals.count() / MOST_LOADS))
    arrived = arrivals.orderBy("at", "batch_id").toLocalIterator()
    while batches := [r["batch_id"] for r in islice(arrived, batches_per_load)]:
        mark = target.mark()
        replay_staged_batches(spark, staged.where(F.col("batch_id").isin(batches)), target, state_dir)
        monthly_sales.refresh_monthly_sales(target, summary_dir, above=mark)
    return monthly_sales.read_monthly_sales(spark, summary_dir)


LOAD_RESULT_SCHEMA = (
    "batch_id long, mark long, source_rows long, new_rows long, inserted_rows long, total_rows long, status string"
)


def load_one_batch(staged: DataFrame, batch_id: int | None, target: TargetTable) -> DataFrame:
    """Load the processed rows of one batch (it must pass the gate) and report the run;
    no batch (None) gives no row."""
    if batch_id is None:
        return staged.sparkSession.createDataFrame([], LOAD_RESULT_SCHEMA)
    batch = staged.where(F.col("batch_id") == F.lit(batch_id))
    rows = tr.transform_staged_batches(batch).lines.drop("batch_id")
    result = load.incremental_load(rows, target)
    return staged.sparkSession.createDataFrame(
        [(batch_id, result.mark, result.source_rows, result.new_rows, result.inserted_rows, result.total_rows, result.status)],
        LOAD_RESULT_SCHEMA,
    )


def first_passing_batch(staged: DataFrame) -> int | None:
    """The earliest batch (by arrival, then id) that passes the gate."""
    units = staged_units(staged).where("passed").orderBy("received_at", "batch_id").limit(1).collect()
    return units[0]["batch_id"] if units else None


def sales_etl(
    spark: SparkSession, files: DataFrame, target: TargetTable, state_dir: str, landing_dir: str, processed_dir: str
) -> DataFrame:
    """Land, transform and load export files in arrival order; return this run's log.

    Files already in the log (loaded, skipped or rejected by an earlier run) are left out
    before landing, so a rerun repeats no parsing.  Landed text and processed CSV are
    written one folder per file.  The load reads this run's processed CSV back, so each
    file is parsed once and the loaded values are exactly what was written.  A second
    delivery of the same bytes adds nothing: its keys are at or below the mark by then.

    Every rejected file is added with its reasons to the Parquet table ``rejected`` in
    ``state_dir``; a run that follows an interrupted one may add a file again."""
    done = replay.LoadLog(spark, state_dir).done_units().withColumnRenamed("unit", "file_id")
    todo = files.join(done, on="file_id", how="left_anti")
    result = tr.transform_export_files(todo, processed_dir=processed_dir, landing_dir=landing_dir)
    tr.report_rejections(result.report, f"{state_dir.rstrip('/')}/rejected")
    units = todo.select("file_id", "received_at").join(
        result.report.select("file_id", F.col("accepted").alias("passed"), F.col("records").alias("source_rows")),
        on="file_id",
        how="inner",
    )
    entries = replay.replay(spark, result.lines, units, target, state_dir, "file_id")
    return entries.orderBy("seq").select(F.col("unit").alias("file_id"), *RUN_LOG_COLUMNS[1:])


def transform_staged_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines of every passing staged batch, plus batch_id.  Passing batches are
    written as processed CSV under a new folder, one per batch; failing batches write
    nothing and are logged with their failed rule messages, in rule order."""
    staged = staged_lines(spark, tables_dir)
    result = tr.transform_staged_batches(staged, processed_dir=fresh_dir(spark, "processed"))
    try:
        quality.raise_on_failures(result.report, ["batch_id"])
    except quality.DataQualityError as e:
        log.warning("%s", e)
    return result.lines


def write_processed_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the processed lines of passing batches as CSV under a new folder and return
    the folder read back with the same names and types."""
    lines = tr.transform_staged_batches(staged_lines(spark, tables_dir)).lines
    path = fresh_dir(spark, "processed-csv")
    write_processed_csv(lines, path)
    schema = T.StructType(TARGET_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    return read_processed_csv(spark, path, schema=schema)


def append_first_new_batch(staged: DataFrame, target: TargetTable) -> int | None:
    """Append, by column name, the new rows of the earliest batch that passes the gate,
    has at least one row above the mark and no repeated new key.  Returns its id."""
    mark = target.mark()
    units = staged_units(staged).where("passed")
    typed = conform_to_schema(staged, keep=["batch_id"])
    new = typed.where(F.col("row_id") > F.lit(mark))
    stats = new.groupBy("batch_id", "row_id").agg(F.count(F.lit(1)).alias("n")).groupBy("batch_id").agg(
        F.max("n").alias("rep")
    )
    ok = units.join(stats.where(F.col("rep") == 1), on="batch_id", how="inner")
    first = ok.orderBy("received_at", "batch_id").limit(1).collect()
    if not first:
        return None
    batch_id = first[0]["batch_id"]
    target.append(new.where(F.col("batch_id") == F.lit(batch_id)).drop("batch_id"))
    return batch_id


def recover_late_rows(staged: DataFrame, target: TargetTable) -> DataFrame:
    """Insert staged rows of passing batches whose positive row_id is absent from the
    target, whatever the mark; return the target afterwards.

    Missing keys are taken in arrival order: among copies of one key the earliest row
    (by arrival, then batch) is kept, so a key is inserted once."""
    typed = conform_to_schema(staged, keep=["batch_id", "received_at"])
    passing = staged_units(staged).where("passed").select("batch_id")
    rows = typed.join(passing, on="batch_id", how="left_semi").where(F.col("row_id") > 0)
    missing = rows.join(within_keys_of(target.read().select("row_id"), rows), on="row_id", how="left_anti")
    first = missing.groupBy("row_id").agg(
        F.min(F.struct("received_at", "batch_id", *[c for c in TARGET_COLUMNS if c != "row_id"])).alias("r")
    )
    chosen = first.select("row_id", *[F.col(f"r.{c}").alias(c) for c in TARGET_COLUMNS if c != "row_id"])
    result = load.incremental_load_rows(chosen, target)
    log.info("recovered %s late rows", result)
    return target_rows(target)


def target_rows(target: TargetTable) -> DataFrame:
    return target.read().select(*TARGET_COLUMNS)


TRANSFORM_STAGED_BATCHES_SQL = f"""
SELECT * FROM ({conformed_lines_sql()}) WHERE batch_id IN (SELECT batch_id FROM ({gate_counts_sql()}) WHERE passed)
"""

TARGET_ROWS_SQL = "SELECT * FROM sales_target"
