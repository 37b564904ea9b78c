"""Named jobs over a folder of the pipeline's tables.

Each job is a function ``(spark, tables_dir) -> DataFrame``.  Jobs whose result can be
stated in SQL keep that SQL beside them as a module constant; tests run it in DuckDB over
the same Parquet tables and compare.
"""
