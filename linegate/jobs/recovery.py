"""Recovery of batches that a replay skipped whole, from their accepted raw files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegate.operators.keys import row_digest, within_keys_of
from linegate.plans import transform as tr
from linegate.plans.load import DUPLICATE_KEY, GATE_FAILED
from linegate.schema import TARGET_COLUMNS
from linegate.sources.target_table import TargetTable

log = logging.getLogger(__name__)


def recover_skipped_batches(files: DataFrame, run_log: DataFrame, target: TargetTable, folder: str) -> DataFrame:
    """Add the lines of skipped batches whose row_id the target lacks, whatever its mark, and
    return them with their ``batch_id`` and ``file_id``.

    ``files`` are raw files with the ``batch_id`` they belong to; ``run_log`` is the log of the
    replay. Of each batch that failed the gate or repeated a key, the latest accepted file is
    used. Batches are taken in replay order, so the first to hold a row_id adds it. Equal lines
    of a file are added once; a row_id with differing lines is not added from that file. A
    second run adds nothing.

    ``folder`` must be new. Besides the ``processed`` files it gets three tables: ``added`` lines,
    row_ids left out for ``differing`` lines, and skipped batches ``without_file``."""
    spark = files.sparkSession
    skipped = run_log.where(F.col("status").isin(GATE_FAILED, DUPLICATE_KEY)).select(
        "batch_id", "status", F.col("received_at").alias("replayed_at")
    )
    candidates = files.join(skipped, on="batch_id", how="left_semi")
    parsed = tr.transform_export_files(candidates, processed_dir=f"{folder}/processed")
    used = (
        parsed.report.where("accepted").select("file_id")
        .join(files.select("file_id", "batch_id", "received_at"), on="file_id")
        .groupBy("batch_id").agg(F.max_by("file_id", F.struct("received_at", "file_id")).alias("file_id"))
    )
    without_file = skipped.join(used, on="batch_id", how="left_anti").drop("replayed_at")
    _report(without_file, f"{folder}/without_file", "skipped batches have no accepted file")

    digest = row_digest(TARGET_COLUMNS)
    lines = parsed.lines.where("row_id > 0").join(used.join(skipped, on="batch_id"), on="file_id")
    per_file = lines.groupBy("row_id", "replayed_at", "batch_id", "file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        (F.min(digest) == F.max(digest)).alias("agree"),
        F.first(F.struct(*[c for c in TARGET_COLUMNS if c != "row_id"])).alias("line"),
    ).checkpoint()
    place = F.struct("replayed_at", "batch_id")
    first = F.min(F.when(F.col("agree"), place)).over(Window.partitionBy("row_id"))
    missing = (
        per_file.join(within_keys_of(target.read().select("row_id"), per_file), on="row_id", how="left_anti")
        .withColumns({"place": place, "first": first})
    )
    differing = missing.where("not agree and (first is null or place < first)")
    _report(
        differing.select("row_id", "batch_id", "file_id", "n_lines"), f"{folder}/differing",
        "row_ids were left out because their lines differ",
    )
    # Written before the target changes, since what is missing depends on it.
    missing.where("agree and place = first").select("row_id", "line.*", "batch_id", "file_id").select(
        *TARGET_COLUMNS, "batch_id", "file_id"
    ).write.parquet(f"{folder}/added")
    added = spark.read.parquet(f"{folder}/added")
    if not added.isEmpty():
        target.append(added.select(*TARGET_COLUMNS))
    return added


def _report(rows: DataFrame, table: str, what: str) -> None:
    """Write the rows as a table and log how many there are."""
    rows.write.parquet(table)
    if n := rows.sparkSession.read.parquet(table).count():
        log.warning("%d %s; see %s", n, what, table)
