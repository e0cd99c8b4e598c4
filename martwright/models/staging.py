"""Staging models: one typed row per raw row, with no filtering or business logic."""

from collections.abc import Callable, Collection
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from martwright import schema
from martwright.functions.conversions import lenient_sql, strict_sql
from martwright.schema import RawTable
from martwright.storage.warehouse import Warehouse

# Flags leniently staged rows in which a strict column failed to cast.
CAST_FAILED_COLUMN = "_refused"


def build_select_exprs(table: RawTable) -> list[str]:
    """Build the SQL select expressions for the staging model of `table`."""
    expressions = []
    for column, logical_type in table.columns.items():
        cast_sql = strict_sql if column in table.strict_columns else lenient_sql
        expressions.append(
            f"{cast_sql(column, logical_type)} AS {table.renames.get(column, column)}"
        )
    return expressions


def stage(raw_df: DataFrame, table: RawTable, *extra_exprs: str) -> DataFrame:
    """Cast the string columns of `raw_df` to their staging types and append `extra_exprs`."""
    return raw_df.selectExpr(*build_select_exprs(table), *extra_exprs)


def stage_leniently(
    raw_df: DataFrame, table: RawTable, columns: Collection[str]
) -> DataFrame:
    """Stage only `columns`, returning null for values that fail to cast.

    If any of the columns are strict, add `CAST_FAILED_COLUMN` to flag their cast failures.
    """
    expressions, failure_conditions = [], []
    for column, logical_type in table.columns.items():
        if (name := table.renames.get(column, column)) in columns:
            expressions.append(f"{lenient_sql(column, logical_type)} AS {name}")
            if column in table.strict_columns:
                failure_conditions.append(
                    f"({column} IS NOT NULL AND {lenient_sql(column, logical_type)} IS NULL)"
                )
    if failure_conditions:
        expressions.append(f"{' OR '.join(failure_conditions)} AS {CAST_FAILED_COLUMN}")
    return raw_df.selectExpr(*expressions)


def read_staged(warehouse: Warehouse, table: RawTable) -> DataFrame:
    """Read and stage the current version of a raw table."""
    return stage(warehouse.raw(table.name).read(), table)


class Staging(NamedTuple):
    """The eight staging models from which the enriched table is built."""

    orders: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame
    customers: DataFrame
    products: DataFrame
    sellers: DataFrame
    categories: DataFrame

    @classmethod
    def of(cls, stage_table: Callable[[RawTable], DataFrame]) -> Self:
        """Build the staging models by calling `stage_table` on each raw table."""
        return cls(
            orders=stage_table(schema.ORDERS),
            items=stage_table(schema.ITEMS),
            payments=stage_table(schema.PAYMENTS),
            reviews=stage_table(schema.REVIEWS),
            customers=stage_table(schema.CUSTOMERS),
            products=stage_table(schema.PRODUCTS),
            sellers=stage_table(schema.SELLERS),
            categories=stage_table(schema.CATEGORIES),
        )
