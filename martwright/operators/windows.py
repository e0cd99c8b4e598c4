"""Lookback sums, running totals and quantiles that avoid sorting all rows in a single task."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.functions.arithmetic import exact_difference, exact_sum
from martwright.storage.scratch import materialize

# Minimum number of consecutive periods processed together in one task.
PERIODS_PER_BLOCK = 366
# Number of logarithmic value bands per factor of e, which makes each band 0.5% wide.
BANDS_PER_E = 200


class Lookback(NamedTuple):
    """A sum of `column` from `nearest` to `farthest` periods back; 0 is the current period."""

    column: str
    nearest: int
    farthest: int


def unpartitioned_window() -> WindowSpec:
    """Return a window over all rows, which Spark evaluates in a single task.

    Use only for aggregates that do not grow with the number of orders, such as those with one row
    per calendar day or per state. Otherwise use `with_running_total`.
    """
    return Window.partitionBy()


def fill_missing_dates(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Add missing dates to a series with one row per date, with nulls in the other columns."""
    next_date = F.lead(date_col).over(unpartitioned_window().orderBy(date_col))
    values = [
        F.expr(f"if(_offset = 0, {c}, NULL) AS {c}")
        for c in daily_df.columns
        if c != date_col
    ]
    return (
        daily_df.withColumn(
            "_gap", F.coalesce(F.datediff(next_date, date_col), F.lit(1))
        )
        .withColumn("_offset", F.expr("explode(sequence(0, _gap - 1))"))
        .select(F.date_add(date_col, "_offset").alias(date_col), *values)
    )


def with_lookbacks(df: DataFrame, period: Column, **lookbacks: Lookback) -> DataFrame:
    """Add lookback sums to a time series indexed by the integer expression `period`.

    Window frames are range-based, so missing periods contribute nothing and do not pull in older
    rows. The series is partitioned into blocks, each with a copy of the rows it needs from the
    previous block.
    """
    max_lookback = max(lookback.farthest for lookback in lookbacks.values())
    block_size = max(max_lookback, PERIODS_PER_BLOCK)
    block_expr = f"explode(sequence(floor(_period / {block_size}), floor((_period + {max_lookback}) / {block_size})))"
    block_window = Window.partitionBy("_block").orderBy("_period")
    sums = {
        name: F.sum(column).over(block_window.rangeBetween(-farthest, -nearest))
        for name, (column, nearest, farthest) in lookbacks.items()
    }
    return (
        df.withColumn("_period", period)
        .withColumn("_block", F.expr(block_expr))
        .withColumns(sums)
        .filter(f"_block = floor(_period / {block_size})")
        .drop("_period", "_block")
    )


def with_running_total(
    df: DataFrame, amount_col: str, order: Sequence[Column]
) -> DataFrame:
    """Add `position`, `running_total` and `grand_total` for a non-null monetary column.

    Rows are range-partitioned by `order`. Each partition's running total is computed independently
    and offset by the totals of the preceding ranges. There is one range per shuffle partition.
    """
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    partitioned_df = df.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    ranges = materialize(partitioned_df)
    offset_window = unpartitioned_window().orderBy("_range")
    offsets = (
        ranges.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.sum(amount_col).alias("_amount"))
        .select(
            "_range",
            (F.sum("_rows").over(offset_window) - F.col("_rows")).alias("_rows_before"),
            exact_difference(F.sum("_amount").over(offset_window), "_amount").alias(
                "_amount_before"
            ),
            F.sum("_amount").over(unpartitioned_window()).alias("grand_total"),
        )
    )
    range_window = Window.partitionBy("_range").orderBy(*order)
    running_sum = F.sum(amount_col).over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ranges.join(F.broadcast(offsets), "_range").select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(range_window)).alias("position"),
        exact_sum("_amount_before", running_sum).alias("running_total"),
        "grand_total",
    )


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the `count`, `mean` and named quantiles of a non-null column for each group.

    Quantile q is the value at position q * (count - 1), with linear interpolation. Rows are counted
    per distinct value, and each value's rank is its rank within a narrow value band plus the row
    count of all lower bands, so no task sorts or holds an entire group.
    """
    band = F.expr(
        f"floor(signum({value_col}) * log1p(abs({value_col})) * {BANDS_PER_E})"
    )
    counts = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_n"))
        .withColumn("_band", band)
    )
    group_window = Window.partitionBy(*keys)
    band_offsets = (
        counts.groupBy(*keys, "_band")
        .agg(F.sum("_n").alias("_n"))
        .select(
            F.struct(*keys, "_band").alias("_slot"),
            (F.sum("_n").over(group_window.orderBy("_band")) - F.col("_n")).alias(
                "_below"
            ),
            F.sum("_n").over(group_window).alias("_total"),
        )
    )
    band_window = Window.partitionBy("_slot").orderBy(value_col)
    ranked_df = (
        counts.withColumn("_slot", F.struct(*keys, "_band"))
        .join(band_offsets, "_slot")
        .withColumn("_end", F.col("_below") + F.sum("_n").over(band_window))
    )

    def build_quantile_expr(probability: float) -> Column:
        position = f"{probability!r}D * (_total - 1)"
        low, high = (
            f"double(max(if({rank} >= _end - _n AND {rank} < _end, {value_col}, NULL)))"
            for rank in (f"floor({position})", f"ceil({position})")
        )
        return F.expr(f"{low} + ({high} - {low}) * max({position} - floor({position}))")

    return ranked_df.groupBy(*keys).agg(
        F.sum("_n").alias("count"),
        F.expr(f"sum(double({value_col}) * _n) / sum(_n)").alias("mean"),
        *(
            build_quantile_expr(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )
