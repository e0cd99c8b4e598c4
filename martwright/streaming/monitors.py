"""Streaming order monitors: hourly volume, unpaid orders and overdue deliveries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.concurrency import run_concurrently
from martwright.functions.dates import (
    MICROS_PER_DAY,
    elapsed_micros,
    to_micros,
    utc_date,
)
from martwright.models.enriched import is_open_order
from martwright.models.staging import read_staged, stage
from martwright.operators.frames import union_by_name
from martwright.operators.keyed import KeySet
from martwright.operators.skew import JoinSide
from martwright.plans.merge import ValidatedBatch, validate_batch, merge_changes
from martwright.schema import ORDERS, PAYMENTS
from martwright.sources.feed import parse_table_changes, filter_messages_by_table
from martwright.storage.scratch import ScratchDir
from martwright.storage.table import DELETED_COLUMN, Table
from martwright.storage.warehouse import Warehouse
from martwright.streaming.runner import BatchMarker, start

HOURLY_VOLUME = "hourly_order_volume"
PAYMENT_MATCHES = "order_payment_matches"
OVERDUE_ORDERS = "overdue_orders"

# Metadata key for the as-of date of the overdue orders table, in days since the Unix epoch.
_CLOCK_DAY_KEY = "clock_day"


def count_hourly_orders(
    warehouse: Warehouse,
    messages: DataFrame,
    interval: str | None = None,
    max_delay: timedelta = timedelta(hours=48),
) -> StreamingQuery:
    """Maintain exact distinct order counts by event-time hour (UTC) and status.

    Spark does not support distinct aggregations on streams. Instead, the state store holds one
    row per hour, status and order until the watermark evicts it, and each micro-batch adds its
    new state rows to the totals. Messages must be delivered in arrival order.
    """
    volume_table = warehouse.mart(HOURLY_VOLUME)
    volume_table.create_if_absent(
        "window_start timestamp_ltz, order_status string, total_orders bigint, "
        "last_event_time timestamp_ltz"
    )
    hourly_orders_df = (
        parse_table_changes(messages.filter(_arrived_within(max_delay)), ORDERS)
        .withColumn("batch_time", F.current_timestamp())
        .withWatermark("event_time", f"{max_delay.total_seconds()} seconds")
        .groupBy(F.window("event_time", "1 hour"), "order_status", "order_id")
        .agg(
            # The current timestamp is fixed per batch, so this is 1 in an order's first batch only.
            (F.min("batch_time") == F.max("batch_time"))
            .cast("bigint")
            .alias("total_orders"),
            F.max("event_time").alias("last_event_time"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window, order_id)")
    )

    def process_batch(updates_df: DataFrame, marker: BatchMarker) -> None:
        if marker.is_in(volume_table):
            # Already committed, but the batch must still run so that Spark checkpoints its state.
            updates_df.write.format("noop").mode("append").save()
            return
        grouped = union_by_name([volume_table.read(), updates_df]).groupBy(
            "window_start", "order_status"
        )
        totals_df = grouped.agg(
            F.sum("total_orders").alias("total_orders"),
            F.max("last_event_time").alias("last_event_time"),
        )
        volume_table.replace(totals_df, notes=marker.notes)

    return start(warehouse, HOURLY_VOLUME, hourly_orders_df, process_batch, interval)


def match_payments(
    warehouse: Warehouse,
    messages: DataFrame,
    interval: str | None = None,
    deadline: timedelta = timedelta(hours=24),
    max_delay: timedelta = timedelta(days=7),
) -> StreamingQuery:
    """Match each newly created order to the payments made within `deadline` of its creation.

    Either side may arrive first, and a late message may move an order's creation time earlier. A
    stream-stream join could neither update its output for that nor emit an unpaid order before
    the watermark passes, so each micro-batch recomputes and upserts the affected orders.
    """
    matches_table = warehouse.mart(PAYMENT_MATCHES)
    matches_table.create_if_absent(
        "order_id string, placed_at timestamp_ltz, first_paid_at timestamp_ltz, payments bigint, "
        "paid boolean"
    )
    payment_log = warehouse.intermediate("payment_events")
    payment_log.create_if_absent(
        "order_id string, payment_sequential bigint, paid_micros bigint"
    )

    def process_batch(batch_df: DataFrame, _: BatchMarker) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            batch = validate_batch(batch_df, scratch, [ORDERS, PAYMENTS])
            if not batch.tables:
                return
            # This batch cannot affect orders placed before the cutoff.
            cutoff_micros = batch.first_event_micros - to_micros(deadline)
            orders_df, _ = run_concurrently(
                warehouse.spark,
                lambda: scratch.materialize(
                    _get_affected_orders(batch, matches_table, cutoff_micros, scratch)
                ),
                lambda: payment_log.append(
                    _extract_payment_events(batch), by_day="paid_micros"
                ),
            )
            payments_df = payment_log.read_since("paid_micros", cutoff_micros)
            payments_df = KeySet(orders_df, ["order_id"], scratch).select(payments_df)
            matches_table.upsert(
                _match_payments_to_orders(orders_df, payments_df, deadline),
                ["order_id"],
            )

    on_time_df = filter_messages_by_table(messages, [ORDERS, PAYMENTS]).filter(
        _arrived_within(max_delay)
    )
    return start(warehouse, PAYMENT_MATCHES, on_time_df, process_batch, interval)


def list_overdue_orders(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of open orders whose estimated delivery date is before the as-of date.

    The as-of date is the UTC date of the latest change to any order. The job bootstraps the open
    orders from the raw table once, then updates them incrementally from the change feed, so the
    cost of a refresh does not grow with the number of closed orders.
    """
    latest_changes_table = warehouse.intermediate("latest_order_changes")
    open_orders_table = warehouse.intermediate("awaited_orders")
    overdue_table = warehouse.mart(OVERDUE_ORDERS)
    if not open_orders_table.exists():
        snapshot_df = read_staged(warehouse, ORDERS).filter(
            F.isnotnull("order_id") & is_open_order()
        )
        open_orders_table.replace(_select_delivery_estimates(snapshot_df).distinct())
    overdue_table.create_if_absent(
        "order_id string, order_status string, estimated_date date, days_overdue int"
    )

    def process_batch(batch_df: DataFrame, _: BatchMarker) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            batch = validate_batch(batch_df, scratch, [ORDERS])
            if not batch.tables:
                return
            merge_changes(latest_changes_table, ORDERS, batch.changes(ORDERS))
            changed_keys = KeySet(batch.changes(ORDERS), ORDERS.key, scratch)
            changed_df = stage(latest_changes_table.read(keys=changed_keys), ORDERS)
            open_orders_table.upsert(
                _select_delivery_estimates(
                    changed_df, (~is_open_order()).alias(DELETED_COLUMN)
                ),
                ORDERS.key,
            )
        as_of_day = batch.last_event_micros // MICROS_PER_DAY
        as_of_day = max(as_of_day, overdue_table.note(_CLOCK_DAY_KEY, as_of_day))
        open_orders_df = open_orders_table.read().withColumn(
            "days_overdue", as_of_day - F.unix_date("estimated_date")
        )
        overdue_table.replace(
            open_orders_df.filter("days_overdue > 0"), notes={_CLOCK_DAY_KEY: as_of_day}
        )

    return start(
        warehouse,
        OVERDUE_ORDERS,
        filter_messages_by_table(messages, [ORDERS]),
        process_batch,
        interval,
    )


def _arrived_within(max_delay: timedelta) -> Column:
    return elapsed_micros("event_time", "arrived_at").between(0, to_micros(max_delay))


def _select_delivery_estimates(
    orders_df: DataFrame, *extra_columns: Column
) -> DataFrame:
    estimated_date = utc_date("order_estimated_delivery_date").alias("estimated_date")
    return orders_df.select("order_id", "order_status", estimated_date, *extra_columns)


def _extract_payment_events(batch: ValidatedBatch) -> DataFrame:
    payments_df = stage(
        batch.changes(PAYMENTS), PAYMENTS, "unix_micros(event_time) AS paid_micros"
    )
    return payments_df.select(
        "order_id", "payment_sequential", "paid_micros"
    ).distinct()


def _get_affected_orders(
    batch: ValidatedBatch, matches_table: Table, cutoff_micros: int, scratch: ScratchDir
) -> DataFrame:
    """Return (order_id, placed_at) for orders placed since the cutoff that `batch` creates or pays."""
    created_df = batch.changes(ORDERS).filter("order_status = 'created'")
    batch_orders_df = union_by_name(
        [
            created_df.selectExpr("order_id", "event_time AS placed_at"),
            batch.changes(PAYMENTS).select("order_id"),
        ]
    )
    existing_df = matches_table.read(
        keys=KeySet(batch_orders_df, ["order_id"], scratch)
    )
    orders_df = (
        union_by_name([batch_orders_df, existing_df])
        .groupBy("order_id")
        .agg(F.min("placed_at").alias("placed_at"))
    )
    return orders_df.filter(F.unix_micros("placed_at") >= cutoff_micros)


def _match_payments_to_orders(
    orders_df: DataFrame, payments_df: DataFrame, deadline: timedelta
) -> DataFrame:
    within_deadline = (F.col("paid_micros") - F.unix_micros("placed_at")).between(
        0, to_micros(deadline)
    )
    joined_df = (
        JoinSide.probed(payments_df, "order_id").left_join(orders_df, "order_id").rows
    )
    return (
        union_by_name([orders_df, joined_df.filter(within_deadline)])
        .groupBy("order_id", "placed_at")
        .agg(
            F.timestamp_micros(F.min("paid_micros")).alias("first_paid_at"),
            F.countDistinct("payment_sequential").alias("payments"),
        )
        .withColumn("paid", F.col("payments") > 0)
    )
