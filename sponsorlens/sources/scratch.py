"""Materialization of intermediate results in shared storage, so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sponsorlens.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="sponsorlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once into a scratch table that is deleted on application exit.

    Unlike a cache or a checkpoint, the table has a known size on disk, so Spark can decide whether
    to broadcast it, and downstream reads benefit from column pruning.
    """
    return _write(
        rows, TemporaryFolder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on block exit so that loops and streams don't accumulate tables."""
    folder = TemporaryFolder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    try:
        yield _write(rows, folder)
    finally:
        folder.discard()


def _write(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    rows.write.mode("append").parquet(folder.location)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.location)
