"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from starkeep.errors import StarkeepError
from starkeep.sources.files import Folder

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_TEMPORARY_FOLDER: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint folder."""
    return f"{_TEMPORARY_FOLDER.get() or _application_scratch_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint. Using Parquet also provides accurate size
    statistics and enables column pruning downstream.
    """
    folder = new_folder(df.sparkSession, prefix)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place scratch folders created in this context under a temporary folder, deleted on exit.

    Use for work that persists all results to tables first, such as a scheduled job or micro-batch.
    """
    with Folder(
        spark, _application_scratch_folder(spark)
    ).temporary_subfolder() as folder:
        token = _TEMPORARY_FOLDER.set(folder)
        try:
            yield
        finally:
            _TEMPORARY_FOLDER.reset(token)


def _application_scratch_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_folder = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not shared_folder:
        if sc.master.partition("[")[0] != "local":
            raise StarkeepError(
                f"Set {_SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        # In local mode, fall back to the session's temp folder, which Spark deletes on shutdown.
        shared_folder = SparkFiles.getRootDirectory()
    return f"{shared_folder.rstrip('/')}/starkeep-{sc.applicationId}"
