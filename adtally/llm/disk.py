"""Disk use of jobs that go through many shuffles."""

from __future__ import annotations

from pyspark.sql import SparkSession

from adtally.session import checkpoint_root

RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint folder, and let Spark delete the shuffle files of every action that has ended.

    The operators write each result that they need again to the checkpoint
    folder, so old shuffle files only fill the executors' disks.  Spark repeats a stage
    whose files are gone, so results never depend on them.  A session that
    sets the option itself keeps its own value.
    """
    checkpoint_root(spark)
    if spark.conf.get(RELEASE, None) is None:
        spark.conf.set(RELEASE, "true")
