"""Shared folders come from the session's configuration."""

from __future__ import annotations

from ratecast.session import checkpoint_dir, run_folder


def test_shared_folder_follows_the_configuration(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    folder = checkpoint_dir(spark)
    if configured:
        assert folder == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir()


def test_run_folders_are_fresh(spark):
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(checkpoint_dir(spark))
