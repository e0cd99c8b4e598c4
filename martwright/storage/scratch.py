"""Temporary storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martwright.storage.files import FileSystem
from martwright.storage.segment import DEFAULT_LAYOUT, Segment

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, one is created in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return context.getCheckpointDir()


class ScratchDir:
    """A unique subdirectory of the shared checkpoint directory.

    When used as a context manager, it is deleted on exit. Otherwise it is retained, because
    DataFrames returned to the caller still read from it.
    """

    def __init__(self, spark: SparkSession, codec: str | None = None):
        self._spark = spark
        self._codec = codec
        self._folder = (
            f"{get_shared_checkpoint_dir(spark).rstrip('/')}/martwright-{uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, so that it is computed only once.

        This truncates the lineage and gives Spark accurate size statistics, so it broadcasts the
        result in joins only if it is small.
        """
        segment = Segment.write(
            df, self.path(uuid4().hex), DEFAULT_LAYOUT, False, self._codec
        )
        return segment.read(self._spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        FileSystem(self._spark, self._folder).remove_folder(self._folder)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` in a scratch directory that is not cleaned up."""
    return ScratchDir(df.sparkSession).materialize(df)
