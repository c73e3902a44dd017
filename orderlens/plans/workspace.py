"""Where runs write: a fresh folder under the cluster's shared checkpoint directory, and how long their shuffle files stay."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every executor can read and write it, unlike a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; runs need a shared folder to write to")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run has used, for one run's outputs."""
    return f"{shared_root(spark)}/orderlens/{label}-{uuid.uuid4().hex[:12]}"


FREES_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def frees_shuffles(step: Callable) -> Callable:
    """``step(spark, ...)`` with the shuffle files of each of its jobs deleted as soon as the job ends.

    Spark otherwise keeps them until the driver happens to collect its garbage, so that a
    run of many steps holds the shuffles of all of them on disk. For steps that write what
    later ones read; a frame whose rows are read twice would be shuffled twice.
    """
    @wraps(step)
    def run(spark: SparkSession, *args, **kwargs):
        before = spark.conf.get(FREES_SHUFFLES, "false")
        spark.conf.set(FREES_SHUFFLES, "true")
        try:
            return step(spark, *args, **kwargs)
        finally:
            spark.conf.set(FREES_SHUFFLES, before)

    return run
