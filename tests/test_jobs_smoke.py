"""Every job over a folder of tables runs on the smallest and the odd tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import linegate.jobs


def _jobs():
    found = []
    for mod in sorted(pkgutil.iter_modules(linegate.jobs.__path__), key=lambda m: m.name):
        module = importlib.import_module(f"linegate.jobs.{mod.name}")
        for name, f in inspect.getmembers(module, inspect.isfunction):
            if f.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]:
                    found.append(f)
    return found


JOBS = _jobs()


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j in JOBS])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_runs(spark, data_root, job, folder):
    df = job(spark, f"{data_root}/{folder}")
    rows = df.collect()
    assert len(df.columns) > 0 and len(rows) >= 0
