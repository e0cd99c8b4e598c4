"""Table partitioning by hash bucket or by day, so that jobs read only the partitions they need."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import MICROS_PER_DAY

# Target bucket size. Smaller directories are candidates for compaction.
TARGET_PARTITION_BYTES = 256 * 2**20
PARTITION_BYTES_SETTING = "spark.martwright.folderBytes"
# Once this limit is reached, buckets grow beyond the target size.
MAX_BUCKETS = 4_096


@dataclass(frozen=True)
class PartitionSpec:
    """Partitioning of `column` by hash if `buckets` is set, else by UTC day of its epoch micros."""

    column: str
    buckets: int | None = None

    def part_of(self, value: Column) -> Column:
        if self.buckets:
            return F.pmod(F.xxhash64(value), F.lit(self.buckets))
        return F.call_function(
            "div", value - F.pmod(value, MICROS_PER_DAY), F.lit(MICROS_PER_DAY)
        )


def folder_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(PARTITION_BYTES_SETTING, str(TARGET_PARTITION_BYTES)))


def choose_bucketing(
    spark: SparkSession,
    column: str,
    size_bytes: int,
    current_spec: PartitionSpec | None,
) -> PartitionSpec | None:
    """Return a spec that buckets a table by `column`, or None if one directory is enough.

    To limit rewrites, `current_spec` is reused until the table needs four times as many buckets.
    """
    num_buckets = min(math.ceil(size_bytes / folder_bytes(spark)), MAX_BUCKETS)
    if (
        current_spec
        and current_spec.column == column
        and num_buckets < 4 * (current_spec.buckets or 0)
    ):
        return current_spec
    return PartitionSpec(column, num_buckets) if num_buckets > 1 else None
