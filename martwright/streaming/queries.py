"""Queries that run each streaming job on the change feed stored in a Parquet data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.models.marts import DAILY_SALES
from martwright.schema import CORE_TABLES, ORDERS
from martwright.sources.export import read_feed, create_scratch_warehouse
from martwright.storage.warehouse import Warehouse
from martwright.streaming import ingestion, monitors
from martwright.streaming.runner import replay_feed


def stream_feed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each change exactly once to an empty raw layer and return an audit of all messages."""
    warehouse = Warehouse.in_scratch(spark)
    replay_feed(warehouse, read_feed(spark, data_dir), ingestion.append_feed)
    return ingestion.append_audit(warehouse)


def stream_merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed and return the current orders with their last change times."""
    warehouse = create_scratch_warehouse(spark, data_dir, [ORDERS])
    replay_feed(
        warehouse,
        read_feed(spark, data_dir),
        partial(ingestion.merge_feed, tables=[ORDERS]),
    )
    return ingestion.current_orders(warehouse)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sales mart, updated from the change feed with exact order counts."""
    warehouse = create_scratch_warehouse(spark, data_dir, CORE_TABLES)
    job = partial(ingestion.maintain_marts, marts=[DAILY_SALES])
    replay_feed(warehouse, read_feed(spark, data_dir), job)
    return warehouse.mart(DAILY_SALES.name).read()


def stream_hourly_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count distinct orders by hour and status from the change feed."""
    warehouse = Warehouse.in_scratch(spark)
    replay_feed(warehouse, read_feed(spark, data_dir), monitors.count_hourly_orders)
    return warehouse.mart(monitors.HOURLY_VOLUME).read()


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new orders and whether each received a payment within 24 hours."""
    warehouse = Warehouse.in_scratch(spark)
    replay_feed(warehouse, read_feed(spark, data_dir), monitors.match_payments)
    return warehouse.mart(monitors.PAYMENT_MATCHES).read()


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open orders that are past their estimated delivery date."""
    warehouse = create_scratch_warehouse(spark, data_dir, [ORDERS])
    replay_feed(warehouse, read_feed(spark, data_dir), monitors.list_overdue_orders)
    return warehouse.mart(monitors.OVERDUE_ORDERS).read()
