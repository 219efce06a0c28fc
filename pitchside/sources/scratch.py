"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are written there as Parquet, so they survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pitchside.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temp folder."""
    context = spark.sparkContext
    configured_folder = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    folder = files.ManagedFolder(spark, f"file://{tempfile.gettempdir()}", "pitchside")
    folder.remove_at_exit()
    context.setCheckpointDir(folder.path)
    return context.getCheckpointDir()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Delete the temporary folders created inside the block when it exits."""
    folder = files.ManagedFolder(spark, get_checkpoint_folder(spark), "workspace")
    token = _workspace.set(folder.path)
    try:
        yield
    finally:
        _workspace.reset(token)
        folder.remove()


def create_temp_folder(spark: SparkSession) -> str:
    """Return a new shared folder, deleted when the enclosing `workspace` or application exits."""
    workspace_path = _workspace.get()
    if workspace_path:
        return files.join(workspace_path, uuid.uuid4().hex)
    folder = files.ManagedFolder(spark, get_checkpoint_folder(spark), "temporary")
    folder.remove_at_exit()
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to temporary Parquet files and read it back, truncating its lineage."""
    spark = df.sparkSession
    folder = create_temp_folder(spark)
    df.write.parquet(folder, mode="append")
    return spark.read.schema(df.schema).parquet(folder)
