"""Materialize intermediate results in the cluster's shared storage.

A result that is reused, or that must stay stable across task retries, is written as Parquet under
``spark.checkpoint.dir``. It then survives executor loss, supports column pruning in later steps,
and has a known size for broadcast join planning.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorhouse.session import is_local
from sensorhouse.sources.folders import TemporaryFolder
from sensorhouse.sources.tables import create_writer

# For jobs that materialize every step: delete each step's shuffle files as soon as it completes.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorhouse-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/{job_name}-{uuid4().hex}"


def create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder that is deleted when the enclosing :func:`short_lived_stages` context or the application exits."""
    folder = TemporaryFolder(spark, f"{get_shared_folder(spark)}/stage-{uuid4().hex}")
    folder.create()
    tracked_folders = _scoped_folders.get()
    if tracked_folders is None:
        folder.remove_at_exit()
    else:
        tracked_folders.append(folder)
    return folder


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """Delete data staged within the context on exit, so long-running processes do not accumulate temporary files."""
    tracked_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def stage(
    df: DataFrame, partition_by: str | None = None, rows_per_file: int | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder and read it back."""
    spark = df.sparkSession
    path = create_temporary_folder(spark).path
    create_writer(df, rows_per_file).parquet(
        path, mode="append", partitionBy=partition_by
    )
    return spark.read.schema(df.schema).parquet(path)


def stage_with_cleanup(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    partition_by: str | None = None,
) -> DataFrame:
    """Stage the DataFrame returned by ``compute`` and delete any intermediate results it staged."""
    path = create_temporary_folder(spark).path
    with short_lived_stages():
        df = compute()
        df.write.parquet(path, mode="append", partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`stage`, but also return the values of ``aggregates``, observed during the write."""
    observation = Observation()
    staged_df = stage(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return staged_df, observation.get


def stage_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`stage`, but also return the row count."""
    staged_df, metrics = stage_with_metrics(df, count=F.count("*"))
    return staged_df, metrics["count"]
