"""The target table: created only when absent, registered in the catalog, append-only."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from linegate.jobs.target_audits import declare_primary_key
from linegate.operators.audit import PrimaryKeyViolation
from linegate.schema import TARGET_COLUMNS, TARGET_SCHEMA
from linegate.sources.target_table import SchemaMismatch, TargetTable


def _rows(spark, keys):
    base = {c: None for c in TARGET_COLUMNS}
    return spark.createDataFrame([{**base, "row_id": k} for k in keys], TARGET_SCHEMA)


def test_ensure_creates_once_and_registers(spark):
    name = f"sales_{uuid.uuid4().hex[:8]}.orders"
    t = TargetTable(spark, os.path.join(tempfile.mkdtemp(prefix="target-"), "t"), table_name=name)
    assert t.ensure() is True
    assert spark.table(name).count() == 0
    assert [f.name for f in spark.table(name).schema.fields] == TARGET_COLUMNS
    t.append(_rows(spark, [1, 2]))
    assert t.ensure() is False
    assert sorted(r.row_id for r in spark.table(name).collect()) == [1, 2]


def test_append_binds_by_name_and_rejects_other_columns(spark):
    t = TargetTable(spark, os.path.join(tempfile.mkdtemp(prefix="target-"), "t"))
    t.ensure()
    reordered = _rows(spark, [5]).select(*reversed(TARGET_COLUMNS))
    t.append(reordered)
    assert t.read().first().row_id == 5
    with pytest.raises(SchemaMismatch):
        t.append(_rows(spark, [6]).withColumn("extra", F.lit(1)))
    with pytest.raises(SchemaMismatch):
        t.append(_rows(spark, [7]).drop("ship_date"))
    assert t.mark_and_count() == (5, 1)


def test_readers_by_name_see_appended_rows(spark):
    name = f"sales_{uuid.uuid4().hex[:8]}.orders"
    t = TargetTable(spark, os.path.join(tempfile.mkdtemp(prefix="target-"), "t"), table_name=name)
    t.ensure()
    t.append(_rows(spark, [1]))
    assert spark.table(name).count() == 1
    t.append(_rows(spark, [2, 3]))
    assert spark.table(name).count() == 3


def test_key_is_declared_only_without_violations(spark):
    name = f"keys_{uuid.uuid4().hex[:8]}.orders"
    t = TargetTable(spark, os.path.join(tempfile.mkdtemp(prefix="target-"), "t"), table_name=name)
    t.ensure()
    t.append(_rows(spark, [1, 2]))
    assert declare_primary_key(t).isEmpty()
    key = f"SHOW TBLPROPERTIES {name} ('primary_key')"
    assert spark.sql(key).first().value == "row_id"
    t.append(_rows(spark, [2, None]))
    with pytest.raises(PrimaryKeyViolation):
        declare_primary_key(t)
