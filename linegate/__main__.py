"""Command line: run one named job, or one of the two load pipelines, over a folder of tables.

    python -m linegate JOB TABLES_DIR [--out PATH] [--rows N]
    python -m linegate load-batches TABLES_DIR --target PATH --state PATH [--table DB.NAME]
    python -m linegate etl-files TABLES_DIR --target PATH --state PATH --work PATH [--table DB.NAME]

JOB is a function name from ``linegate.jobs`` (for example ``quality_gate_report`` or
``top_multi_line_orders``); ``--out`` writes the result as Parquet instead of showing it.
``load-batches`` replays the staged batches into the target; ``etl-files`` lands,
transforms and loads the export files (landed text and processed CSV go under --work).
Both print the run's log; rerunning them adds nothing.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import uuid

from pyspark.sql import SparkSession

import linegate.jobs
from linegate.session import apply_recommended_conf

PIPELINES = ("load-batches", "etl-files")


def find_job(name: str):
    for mod in pkgutil.iter_modules(linegate.jobs.__path__):
        module = importlib.import_module(f"linegate.jobs.{mod.name}")
        f = getattr(module, name, None)
        if callable(f) and getattr(f, "__module__", "") == module.__name__:
            return f
    raise SystemExit(f"no job named {name!r}")


def run_pipeline(spark: SparkSession, args: argparse.Namespace):
    from linegate.jobs import loads
    from linegate.sources.tables import export_files, staged_lines
    from linegate.sources.target_table import TargetTable

    if not args.target or not args.state:
        raise SystemExit(f"{args.job} needs --target and --state")
    target = TargetTable(spark, args.target, table_name=args.table)
    if args.job == "load-batches":
        return loads.replay_staged_batches(spark, staged_lines(spark, args.tables_dir), target, args.state)
    if not args.work:
        raise SystemExit("etl-files needs --work for landed text and processed CSV")
    work = args.work.rstrip("/")
    return loads.sales_etl(
        spark, export_files(spark, args.tables_dir), target, args.state, f"{work}/landing",
        f"{work}/processed/run={uuid.uuid4().hex}",  # so a run reads back its own files only
    )


def main() -> None:
    p = argparse.ArgumentParser(prog="linegate", description="Run one linegate job over a folder of tables.")
    p.add_argument("job", help="a job name, or load-batches / etl-files")
    p.add_argument("tables_dir")
    p.add_argument("--out", help="write the result as Parquet to this path")
    p.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    p.add_argument("--target", help="target table folder (pipelines)")
    p.add_argument("--state", help="folder of the load log (pipelines)")
    p.add_argument("--work", help="folder for landed text and processed CSV (etl-files)")
    p.add_argument("--table", help="catalog name for the target, as db.table (pipelines)")
    args = p.parse_args()
    spark = SparkSession.builder.appName(f"linegate-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    df = run_pipeline(spark, args) if args.job in PIPELINES else find_job(args.job)(spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
