"""Manage the shared directory used for checkpoints and as the default location for job output."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    If none is configured, a local session falls back to a temporary directory that is removed on process exit.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="curvewatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared directory."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/curvewatch-{uuid.uuid4().hex}"
    )


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of ``name`` under the root given by ``resolve_output_root``."""
    return f"{resolve_output_root(spark, output_dir)}/{name}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


def checkpoint_with_metric(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, object]:
    """Checkpoint ``df`` and return it with the value of ``aggregate``, observed during the write."""
    observation = Observation()
    return (
        checkpoint(df.observe(observation, aggregate.alias("value"))),
        observation.get["value"],
    )
