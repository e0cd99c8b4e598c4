"""Warehouse jobs, each run on a new warehouse initialized from a directory of Parquet tables."""

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martwright.concurrency import run_concurrently
from martwright.models.enriched import ORDER_ENRICHED
from martwright.models.layers import Layers
from martwright.models.marts import DAILY_SALES, SELLER_PERFORMANCE, STATE_SALES, Mart
from martwright.models.snapshot import Snapshot
from martwright.plans import history
from martwright.plans.backfill import backfill, read_backfilled
from martwright.plans.build import build_enriched, build_models
from martwright.plans.incremental import apply_changes, replay_feed, update
from martwright.plans.merge import merge_feed, merge_messages, read_merged
from martwright.reports.trends import find_restatements
from martwright.schema import CORE_TABLES, FEED_TABLES, ITEMS, ORDERS, RAW_TABLES
from martwright.session import get_small_split_session
from martwright.sources.export import (
    register_raw_tables,
    read_feed,
    read_raw,
    create_scratch_warehouse,
)
from martwright.sources.feed import split_by_arrival, filter_messages_by_table
from martwright.storage.scratch import ScratchDir
from martwright.storage.table import Table
from martwright.storage.warehouse import Warehouse

FEED_BATCHES = 2
EXPORTED_AT = datetime(2024, 7, 1)


def build_and_test_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models, gated by their tests, and return the status of each model and test."""
    return build_models(create_scratch_warehouse(spark, data_dir, CORE_TABLES)).frame(
        spark
    )


def merge_feed_into_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the seven keyed raw tables, and audit each merge."""
    return merge_feed(
        create_scratch_warehouse(spark, data_dir, FEED_TABLES),
        read_feed(spark, data_dir),
    )


def merge_order_items(
    spark: SparkSession, data_dir: str, num_batches: int = FEED_BATCHES
) -> DataFrame:
    """Merge order item changes in batches; return typed rows with the message applied to each."""
    warehouse = create_scratch_warehouse(spark, data_dir, [ITEMS])
    for batch_df in split_by_arrival(
        filter_messages_by_table(read_feed(spark, data_dir), [ITEMS]), num_batches
    ):
        merge_messages(warehouse, batch_df, [ITEMS])
    return read_merged(warehouse.raw(ITEMS.name), ITEMS).drop("event_time")


def incremental_order_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched table after replaying the feed, rebuilding only affected orders."""
    return (
        _build_replayed_warehouse(spark, data_dir).intermediate(ORDER_ENRICHED).read()
    )


def incremental_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart after replaying the feed, updating only affected dates."""
    return (
        _build_replayed_warehouse(spark, data_dir, DAILY_SALES)
        .mart(DAILY_SALES.name)
        .read()
    )


def incremental_seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller mart after replaying the feed, updating only affected sellers."""
    return (
        _build_replayed_warehouse(spark, data_dir, SELLER_PERFORMANCE)
        .mart(SELLER_PERFORMANCE.name)
        .read()
    )


def incremental_state_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state mart after replaying the feed, without re-aggregating state history."""
    return (
        _build_replayed_warehouse(spark, data_dir, STATE_SALES)
        .mart(STATE_SALES.name)
        .read()
    )


def incremental_located_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched table with zip locations as an extra source, after applying the feed."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW_TABLES)
    build_enriched(Snapshot.latest(warehouse, ["zip_locations"]))
    apply_changes(warehouse, read_feed(spark, data_dir), marts=[])
    return warehouse.intermediate(ORDER_ENRICHED).read()


def dashboard_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily mart as a catalog view, apply the feed, then read through the view."""
    warehouse = Warehouse(spark, ScratchDir(spark).path(f"shop_{uuid4().hex}"))
    register_raw_tables(warehouse, data_dir, CORE_TABLES)
    update(warehouse, [DAILY_SALES])
    warehouse.share_marts()
    apply_changes(warehouse, read_feed(spark, data_dir), [DAILY_SALES])
    return spark.table(f"{warehouse.shared_database}.{DAILY_SALES.name}")


def daily_sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published dates whose orders or merchandise value were restated by the feed."""
    warehouse = create_scratch_warehouse(spark, data_dir, CORE_TABLES)
    replay_feed(warehouse, read_feed(spark, data_dir), batches=1, marts=[DAILY_SALES])
    mart = warehouse.mart(DAILY_SALES.name)
    return find_restatements(mart.read(version=1), mart.read())


def backfill_daily_sales(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2023, 5, 1),
    end_date: date = date(2023, 12, 31),
) -> DataFrame:
    """Build the daily mart from the export, merge the feed, then backfill one date range."""
    warehouse = create_scratch_warehouse(spark, data_dir, CORE_TABLES)
    mart = warehouse.mart(DAILY_SALES.name)
    export_layers = Layers(
        get_small_split_session(spark, Snapshot.latest(warehouse).order_bytes), data_dir
    )
    run_concurrently(
        spark,
        lambda: mart.replace(export_layers.mart(DAILY_SALES)),
        lambda: merge_messages(warehouse, read_feed(spark, data_dir)),
    )
    backfill(warehouse, start_date, end_date)
    return read_backfilled(warehouse)


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order with its validity interval (SCD Type 2)."""
    return _build_order_history(spark, data_dir, EXPORTED_AT).read()


def orders_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 7, 15),
    exported_at: datetime = EXPORTED_AT,
) -> DataFrame:
    """Return all orders as of a point in time since the export, using their version history."""
    return history.get_orders_as_of(
        _build_order_history(spark, data_dir, exported_at), as_of
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions and their durations."""
    return history.summarize_status_transitions(order_version_history(spark, data_dir))


def _build_order_history(
    spark: SparkSession, data_dir: str, exported_at: datetime
) -> Table:
    export_df = read_raw(spark, data_dir, ORDERS)
    feed_df = read_feed(spark, data_dir)
    return history.publish_order_history(
        Warehouse.in_scratch(spark), export_df, feed_df, exported_at
    )


def _build_replayed_warehouse(
    spark: SparkSession, data_dir: str, *marts: Mart
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir, CORE_TABLES)
    replay_feed(warehouse, read_feed(spark, data_dir), FEED_BATCHES, marts)
    return warehouse
