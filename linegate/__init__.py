"""linegate: clean, validate and incrementally load sales order lines with Spark.

The library is a set of DataFrame operators and jobs:

* ``functions``  - column expressions (date parsing, UTF-8 repair, header names, decimals)
* ``sources``    - readers and writers (raw export files, processed CSV, Parquet targets, JDBC)
* ``operators``  - audits, quality rules, key checks and sketches over DataFrames
* ``plans``      - composite flows: transform, gate, high-water-mark load, batch replay
* ``streaming``  - the same flows driven by Structured Streaming with checkpoints
* ``jobs``       - one function per named job, taking ``(spark, tables_dir)``
"""

__all__ = ["schema"]
