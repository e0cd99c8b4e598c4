"""String column profiling: null counts, lengths and approximate distinct counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.conversions import quoted
from martwright.operators.frames import union_by_name


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column. The distinct count has a standard error of 0.8%."""
    return measure_columns(
        tables,
        row_count="count(*)",
        null_count="count_if({value} IS NULL)",
        empty_count="count_if({value} = '')",
        min_length="bigint(min(length({value})))",
        max_length="bigint(max(length({value})))",
        # Hash first so that empty strings are counted; the HLL sketch would otherwise skip them.
        approx_distinct=(
            "hll_sketch_estimate(hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), 14))"
        ),
    )


def measure_columns(tables: Mapping[str, DataFrame], **aggregates: str) -> DataFrame:
    """Apply SQL aggregates to every column, substituted for `{value}`, in one pass per table."""
    agg_template = ", ".join(
        f"{aggregate} AS {name}" for name, aggregate in aggregates.items()
    )

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_exprs = [
            f"struct({agg_template.format(value=quoted(column))})"
            for column in df.columns
        ]
        return (
            df.selectExpr(f"array({', '.join(column_exprs)}) AS columns")
            .selectExpr("posexplode(columns) AS (index, measures)")
            .select(
                F.lit(table_name).alias("table_name"),
                F.get(F.lit(df.columns), "index").alias("column_name"),
                "measures.*",
            )
        )

    return union_by_name(profile_table(name, df) for name, df in tables.items())
