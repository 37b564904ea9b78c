"""Session helpers: the work-folder root and spreading of few large rows."""

from __future__ import annotations

from linegate.session import checkpoint_root, fresh_dir


def test_checkpoint_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root + "/x-") and b.startswith(root + "/x-")
