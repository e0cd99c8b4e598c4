"""Immutable Parquet directories and their partitioning and clustering layouts."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.storage.files import escape_glob


@dataclass(frozen=True)
class Layout:
    """A file layout partitioned by `partition_by` and sorted by `cluster_by` within partitions.

    Filters on `partition_by` prune partitions, and filters on `cluster_by` skip row groups.
    """

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    def arrange(self, df: DataFrame, shuffle: bool = True) -> DataFrame:
        """Apply this layout to `df`. Disable `shuffle` to only sort data that mostly follows it."""
        sort_columns = [*self.partition_by, *self.cluster_by]
        if not sort_columns:
            return df
        if not shuffle:
            return df.sortWithinPartitions(*sort_columns)
        if not self.cluster_by:
            return df.hint("rebalance", *self.partition_by)
        # Use the input partition ID as the last range key to spread skew across adjacent tasks.
        return (
            df.withColumn("_origin", F.spark_partition_id())
            .repartitionByRange(*sort_columns, "_origin")
            .drop("_origin")
            .sortWithinPartitions(*sort_columns)
        )


DEFAULT_LAYOUT = Layout()


@dataclass(frozen=True)
class Segment:
    """A fully written directory of Parquet files."""

    folder: str
    schema: StructType

    @classmethod
    def write(
        cls,
        df: DataFrame,
        path: str,
        layout: Layout = DEFAULT_LAYOUT,
        shuffle: bool = True,
        codec: str | None = None,
    ) -> Self:
        """Write `df` to `path`, which must not exist. `codec` defaults to the session's codec."""
        writer = layout.arrange(df, shuffle).write.partitionBy(*layout.partition_by)
        writer.parquet(path, compression=codec)
        return cls(path, df.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(escape_glob(self.folder))
