"""Lay out the enriched table and marts by purchase date, so date-range queries scan less data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import utc_date
from martwright.storage.segment import DEFAULT_LAYOUT, Layout
from martwright.storage.table import CommitMetadata, Table

# Layout for an enriched table that is mostly queried by date range or by seller.
BY_MONTH_AND_SELLER = Layout(partition_by=("order_month",), cluster_by=("seller_id",))


def publish(
    table: Table,
    df: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    metadata: CommitMetadata | None = None,
) -> DataFrame:
    """Overwrite `table` with `df` using `layout`, and read it back."""
    table.replace(with_layout_columns(df, layout), layout=layout, notes=metadata)
    return table.read()


def with_layout_columns(df: DataFrame, layout: Layout) -> DataFrame:
    """Add `order_date` and `order_month` if `layout` uses them and they are missing from `df`."""
    missing_columns = {*layout.partition_by, *layout.cluster_by}.difference(df.columns)
    purchase_date = _purchase_date(df)
    date_columns = {
        "order_date": purchase_date,
        "order_month": F.trunc(purchase_date, "month"),
    }
    return df.withColumns(
        {name: expr for name, expr in date_columns.items() if name in missing_columns}
    )


def filter_by_date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter orders, order lines or daily totals to purchase dates in [`start_date`, `end_date`].

    Partition pruning applies if the table is partitioned by date or month.
    """
    if "order_month" in df.columns:
        df = df.filter(
            F.col("order_month").between(start_date.replace(day=1), end_date)
        )
    return df.filter(_purchase_date(df).between(start_date, end_date))


def _purchase_date(df: DataFrame) -> Column:
    has_order_date = "order_date" in df.columns
    return (
        F.col("order_date") if has_order_date else utc_date("order_purchase_timestamp")
    )
