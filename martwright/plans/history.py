"""Immutable version history (SCD Type 2) of a raw table, for point-in-time queries."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import elapsed_hours, to_micros
from martwright.models.staging import stage
from martwright.operators.keyed import get_latest_per_key
from martwright.operators.skew import JoinSide
from martwright.schema import ORDERS
from martwright.sources.feed import parse_table_changes
from martwright.storage.scratch import ScratchDir
from martwright.storage.table import Table
from martwright.storage.warehouse import Warehouse

ORDER_HISTORY = "order_history"

# Commit metadata key for the export time in epoch microseconds. No history exists before it.
_EXPORTED_MICROS_KEY = "exported_micros"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def publish_order_history(
    warehouse: Warehouse,
    export_df: DataFrame,
    feed: DataFrame,
    exported_at: datetime | None = None,
) -> Table:
    """Write one typed row per order version, with `valid_from`, `valid_to` and `is_current`.

    Exported rows have a null `valid_from`. The feed adds one version per order and event time,
    deduplicated by keeping the highest message id. `exported_at` defaults to the latest purchase
    timestamp in the export.
    """
    if exported_at:
        exported_micros = _to_epoch_micros(exported_at)
    else:
        orders_df = stage(export_df, ORDERS)
        exported_micros = orders_df.agg(
            F.max(F.unix_micros("order_purchase_timestamp"))
        ).first()[0]
    changes_df = get_latest_per_key(
        parse_table_changes(feed, ORDERS), ["order_id", "event_time"], ["message_id"]
    )
    table = warehouse.intermediate(ORDER_HISTORY)
    with ScratchDir(warehouse.spark) as scratch:
        versions_df = scratch.materialize(
            stage(changes_df, ORDERS, "event_time AS valid_from")
        )
        first_change_df = versions_df.groupBy("order_id").agg(
            F.min("valid_from").alias("valid_to")
        )
        export_side = JoinSide.probed(stage(export_df, ORDERS), "order_id")
        initial_df = export_side.left_join(first_change_df, "order_id").rows
        history_df = _with_valid_to(versions_df).unionByName(
            initial_df, allowMissingColumns=True
        )
        validity_exprs = "valid_from", "valid_to", "valid_to IS NULL AS is_current"
        table.replace(
            history_df.selectExpr(*ORDERS.columns, *validity_exprs),
            notes={_EXPORTED_MICROS_KEY: exported_micros},
        )
    return table


def get_orders_as_of(history: Table, as_of: datetime) -> DataFrame:
    """Return the state of all orders at `as_of`. A naive datetime is treated as UTC.

    Raises `ValueError` if `as_of` precedes the export, since earlier order states are unknown.
    """
    as_of_micros = _to_epoch_micros(as_of)
    exported_micros = history.note(_EXPORTED_MICROS_KEY)
    if exported_micros is not None and as_of_micros < exported_micros:
        exported_at = _EPOCH + timedelta(microseconds=exported_micros)
        raise ValueError(
            f"the history starts with the export of {exported_at}, after {as_of}"
        )
    as_of_ts = F.timestamp_micros(F.lit(as_of_micros))
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of_ts)
    not_ended = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
    return history.read().filter(has_started & not_ended).select(*ORDERS.columns)


def summarize_status_transitions(history_df: DataFrame) -> DataFrame:
    """Return the count of each status transition and the average hours in the prior status.

    An update that keeps the same status does not reset the duration. The duration is unknown for
    the status that an order had in the export.
    """
    from_df = history_df.selectExpr(
        "order_id", "valid_to AS changed_at", "order_status AS from_status"
    )
    to_df = history_df.selectExpr(
        "order_id", "valid_from AS changed_at", "order_status AS to_status"
    )
    transitions_df = from_df.distinct().join(to_df, ["order_id", "changed_at"])
    transitions_df = transitions_df.filter("from_status IS DISTINCT FROM to_status")
    first_seen = F.expr(
        "if(bool_and(valid_from IS NOT NULL), min(valid_from), NULL) AS valid_from"
    )
    new_orders_df = (
        history_df.groupBy("order_id").agg(first_seen).filter("valid_from IS NOT NULL")
    )
    intervals_df = _with_valid_to(
        new_orders_df.union(transitions_df.select("order_id", "changed_at")).distinct()
    )
    hours = elapsed_hours("valid_from", "valid_to").alias("hours")
    intervals_df = intervals_df.select(
        "order_id", F.col("valid_to").alias("changed_at"), hours
    )
    return (
        transitions_df.join(intervals_df, ["order_id", "changed_at"], "left")
        .groupBy("from_status", "to_status")
        .agg(F.count("*").alias("changes"), F.avg("hours").alias("avg_hours"))
    )


def _to_epoch_micros(timestamp: datetime) -> int:
    return to_micros(
        (timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)) - _EPOCH
    )


def _with_valid_to(versions_df: DataFrame) -> DataFrame:
    """Set each version's `valid_to` to the `valid_from` of the order's next version.

    Versions are windowed by order and hour, then linked across hours. This limits skew: an order
    that a faulty producer resends indefinitely is still spread over many tasks.
    """
    hourly_df = versions_df.withColumn(
        "hour", F.expr("unix_seconds(valid_from) div 3600")
    )
    order_window = Window.partitionBy("order_id").orderBy("hour")
    next_hour_df = (
        hourly_df.groupBy("order_id", "hour")
        .agg(F.min("valid_from").alias("begins"))
        .select(
            "order_id",
            "hour",
            F.lead("begins").over(order_window).alias("next_hour_begins"),
        )
    )
    hour_window = Window.partitionBy("order_id", "hour").orderBy("valid_from")
    return hourly_df.join(next_hour_df, ["order_id", "hour"]).withColumn(
        "valid_to",
        F.coalesce(F.lead("valid_from").over(hour_window), "next_hour_begins"),
    )
