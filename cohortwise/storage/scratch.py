"""Scratch storage in the cluster's shared folder, so intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cohortwise.storage.paths import make_temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder that is valid for the lifetime of the application."""
    cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if cache_key not in _application_folders:
        _application_folders[cache_key] = make_temporary_folder(
            spark, get_shared_folder(spark)
        )
    return f"{_application_folders[cache_key]}/{prefix}-{uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage. Best for narrow rows that are re-read in full."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a scratch Parquet table and read it back.

    Unlike a checkpoint, this supports column pruning and gives the optimizer accurate size statistics.
    """
    folder = allocate_scratch_folder(rows.sparkSession, "staged")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the block completes.

    Otherwise they remain until JVM garbage collection, and a multi-step job needs disk space for all of them.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@cache
def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="cohortwise-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
