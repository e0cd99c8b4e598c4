"""Helpers for creating and combining DataFrames and estimating their size."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Inputs above this size are treated as large. The Spark config key below overrides the default.
SMALL_TABLE_BYTES = 10 * 2**20
SMALL_TABLE_BYTES_CONF = "spark.martwright.smallBytes"
# The size Spark reports for an input without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    union_df, *other_dfs = dfs
    for df in other_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df


def with_missing_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add any columns in `column_types` that are missing from `df` as typed nulls."""
    missing = {
        name: dtype for name, dtype in column_types.items() if name not in df.columns
    }
    return df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing.items()}
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame that can be evaluated without Python workers."""
    struct = StructType.fromDDL(schema)
    payload = json.dumps(
        [dict(zip(struct.names, row, strict=True)) for row in rows], default=str
    )
    records = F.from_json(F.lit(payload), ArrayType(struct), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(records))


def get_small_table_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_TABLE_BYTES_CONF, str(SMALL_TABLE_BYTES)))


def is_small(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast or process in a single task.

    Uses Spark's own estimate, based on input file sizes, and does not trigger a job.
    """
    threshold = get_small_table_threshold(df.sparkSession)
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of `df` without triggering a job, ignoring unknown sizes."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)
