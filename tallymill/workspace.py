"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`.

Nothing is stored on an executor's own disk, so losing an executor loses no result.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallymill.parallelism import is_local_mode
from tallymill.storage import qualify, resolve

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(f"file://{tempfile.mkdtemp(prefix='tallymill-')}")
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder URI under the shared folder, without creating the folder."""
    return qualify(
        spark,
        f"{shared_folder(spark).rstrip('/')}/tallymill/{purpose}-{uuid.uuid4().hex}",
    )


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new work folder and delete it on success. On failure it is kept for recovery."""
    folder = work_folder(spark, purpose)
    yield folder
    filesystem, path = resolve(folder)
    with suppress(FileNotFoundError):
        filesystem.delete_dir(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Best for results that are read back in full."""
    sc = df.sparkSession.sparkContext
    folder = shared_folder(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, object]:
    """Checkpoint a DataFrame and compute an aggregate metric, such as its row count, in the same pass."""
    observation = Observation()
    return (
        checkpoint(df.observe(observation, metric.alias("value"))),
        observation.get["value"],
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet. Best when downstream reads benefit from column pruning."""
    return store(df, work_folder(df.sparkSession, purpose))


def store(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
