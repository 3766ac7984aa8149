"""Scratch space in the cluster's shared folder, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallywatch.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallywatch-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_folder = (
        f"{get_shared_folder(spark)}/tallywatch-{spark.sparkContext.applicationId}"
    )
    return f"{app_folder}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch space and read them back.

    This computes them once, truncates their lineage, and gives the planner accurate size
    statistics to compare against the broadcast threshold.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def materialized(
    rows: DataFrame, compression: str | None = None
) -> Iterator[DataFrame]:
    """Context manager version of :func:`materialize` that deletes its scratch folder on exit."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "table")
    try:
        yield _write_and_read(rows, folder, compression)
    finally:
        files.delete_owned_path(spark, folder)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint rows in the shared folder, preserving partitioning and order within partitions."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def _write_and_read(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
