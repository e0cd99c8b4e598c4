"""Helpers for joins that avoid shuffling the corpus where possible, and for storing large rows."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.frames import is_small
from martwright.operators.skew import JoinSide
from martwright.storage.segment import Segment

# By default Parquet checks the row group size every 100 rows, too rarely for large rows.
_LARGE_ROW_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table if its files are small. Otherwise joins with it shuffle."""
    return F.broadcast(df) if is_small(df) else df


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, on: str
) -> DataFrame:
    """Left join a materialized lookup table, matching `join_key` to its unique `on` column.

    The other lookup columns replace columns of the same name and are null for unmatched rows. A
    small lookup table is broadcast; with a large one, the hot keys of `df` are salted.
    """
    lookup_cols = [name for name in lookup_df.columns if name != on]
    keyed = df.withColumn(uuid4().hex, join_key).drop(*lookup_cols)
    input_cols = keyed.columns[:-1]
    temp_cols = [f"_column_{i}" for i in range(len(input_cols))]
    keyed = keyed.toDF(*temp_cols, on)
    if is_small(lookup_df):
        joined = keyed.join(F.broadcast(lookup_df), on, "left")
    else:
        joined = JoinSide.probed(keyed, on).left_join(lookup_df, on).rows
    return joined.select(*temp_cols, *lookup_cols).toDF(*input_cols, *lookup_cols)


def store_large_rows(df: DataFrame, path: str) -> DataFrame:
    """Write rows of up to a few megabytes each to a new directory, and read them back."""
    df.write.options(**_LARGE_ROW_OPTIONS).parquet(path)
    return Segment(path, df.schema).read(df.sparkSession)


def uniform_draw(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
