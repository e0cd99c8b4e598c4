"""Backfill a date range of the daily mart from corrected raw tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.conversions import LogicalType, cast_or_null
from martwright.models.enriched import enrich_columns
from martwright.models.layouts import filter_by_date_range, with_layout_columns
from martwright.models.marts import DAILY_SALES
from martwright.models.snapshot import Snapshot
from martwright.operators.frames import union_by_name, with_missing_columns
from martwright.operators.keyed import KeySet
from martwright.plans.incremental import prune_staging
from martwright.plans.mart_totals import ENRICHED_VERSION_KEY
from martwright.schema import ORDERS
from martwright.storage.table import DELETED_COLUMN
from martwright.storage.warehouse import Warehouse

# Hidden column that flags mart rows written by a backfill.
_BACKFILLED_COLUMN = "__backfilled"


def backfill(warehouse: Warehouse, first_date: date, last_date: date) -> None:
    """Replace the stored daily mart's rows from `first_date` through `last_date`.

    Only orders purchased in that range are enriched. Dates in the range that no longer have orders
    are deleted. All other rows and the stored enriched table are left unchanged. A cast failure
    fails the job only if the value is needed to enrich those orders.
    """
    if first_date > last_date:
        raise ValueError(f"the range from {first_date} to {last_date} is empty")

    def filter_to_range(df: DataFrame) -> DataFrame:
        return filter_by_date_range(df, first_date, last_date)

    mart = warehouse.mart(DAILY_SALES.name)
    tombstones = filter_to_range(mart.read()).select(
        "order_date", F.lit(True).alias(DELETED_COLUMN)
    )
    snapshot = Snapshot.latest(warehouse)
    purchase_col = "order_purchase_timestamp"
    orders = snapshot.raw(ORDERS).withColumn(
        purchase_col, cast_or_null(purchase_col, LogicalType.TIMESTAMP)
    )
    with warehouse.scratch() as scratch:
        order_ids = KeySet(filter_to_range(orders), ["order_id"], scratch).prepared()
        staging = prune_staging(snapshot, order_ids, scratch, exact_orders=False)
        staging = staging._replace(orders=filter_to_range(staging.orders))
        enriched_df = enrich_columns(staging, DAILY_SALES.inputs, scratch)
        rebuilt_df = DAILY_SALES.build(enriched_df).withColumn(
            _BACKFILLED_COLUMN, F.lit(True)
        )
        updates = with_layout_columns(
            union_by_name([rebuilt_df, tombstones]), mart.version().layout
        )
        mart.upsert(updates, DAILY_SALES.keys, notes={ENRICHED_VERSION_KEY: None})
    warehouse.repoint_shared_marts()


def read_backfilled(warehouse: Warehouse) -> DataFrame:
    """Read the stored daily mart, with a `backfilled` flag marking rows written by a backfill."""
    df = warehouse.mart(DAILY_SALES.name).read(hidden=True)
    return with_missing_columns(df, {_BACKFILLED_COLUMN: "boolean"}).selectExpr(
        *DAILY_SALES.columns, f"{_BACKFILLED_COLUMN} IS TRUE AS backfilled"
    )
