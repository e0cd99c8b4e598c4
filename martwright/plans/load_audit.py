"""Load audit metrics for the raw layer, computed from the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.conversions import quoted
from martwright.operators.frames import create_literal_df, union_by_name
from martwright.plans.ingest import LAST_DROP_KEY
from martwright.quality.profile import measure_columns
from martwright.storage.warehouse import Layer, Warehouse

_TABLE_AUDIT_SCHEMA = "table_name string, last_drop string, row_count bigint, column_names string, null_values bigint"


def audit_columns(warehouse: Warehouse) -> DataFrame:
    """Return row, null and character counts per raw column, for reconciliation with the source."""
    dfs_by_table = {
        name: table.read() for name, table in warehouse.contents(Layer.RAW).items()
    }
    if not dfs_by_table:
        raise FileNotFoundError(f"nothing has been loaded into {warehouse.base}")
    return measure_columns(
        dfs_by_table,
        row_count="count(*)",
        null_count="count_if({value} IS NULL)",
        total_chars="coalesce(sum(length({value})), 0)",
    )


def audit_tables(warehouse: Warehouse) -> DataFrame:
    """Return each raw table's last loaded drop, column names, row count and null count."""
    audit_dfs = [create_literal_df(warehouse.spark, [], _TABLE_AUDIT_SCHEMA)]
    for name, table in warehouse.contents(Layer.RAW).items():
        df = table.read()
        null_count_expr = " + ".join(
            f"count_if({quoted(column)} IS NULL)" for column in df.columns
        )
        audit_dfs.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.lit(table.note(LAST_DROP_KEY)).alias("last_drop"),
                F.count("*").alias("row_count"),
                F.lit(",".join(sorted(df.columns))).alias("column_names"),
                F.expr(null_count_expr).alias("null_values"),
            )
        )
    return union_by_name(audit_dfs)
