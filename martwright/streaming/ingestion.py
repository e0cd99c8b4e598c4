"""Streaming ingestion of the change feed into the raw layer, by append or by merge."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.concurrency import run_concurrently
from martwright.functions.arithmetic import count_or_zero
from martwright.models.marts import MARTS, Mart
from martwright.operators.frames import create_literal_df, union_by_name
from martwright.operators.keyed import KeySet
from martwright.plans.incremental import apply_changes, update
from martwright.plans.merge import (
    ValidatedBatch,
    validate_batch,
    merge_messages,
    quarantine,
    read_merged,
)
from martwright.schema import FEED_TABLES, ORDERS, RawTable
from martwright.sources.feed import FEED_QUARANTINE, filter_messages_by_table
from martwright.storage.scratch import ScratchDir
from martwright.storage.table import Table
from martwright.storage.warehouse import Warehouse
from martwright.streaming.runner import BatchMarker, start

# Hidden columns that form the deduplication key for redelivered changes.
_EVENT_MICROS = "__event_micros"
_PAYLOAD_DIGEST = "__payload_digest"
# Commit metadata key for a table's count of valid messages, including redeliveries.
_VALID_MESSAGES_KEY = "usable_messages"


def append_feed(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each change to its raw table exactly once, and quarantine invalid messages.

    Changes are deduplicated against the target table, so redeliveries are detected however late
    they arrive, without unbounded streaming state.
    """

    def process_batch(batch_df: DataFrame, mark: BatchMarker) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            digest = F.unhex(F.sha2("payload", 256))
            batch = validate_batch(
                batch_df.withColumn(_PAYLOAD_DIGEST, digest), scratch
            )
            append_tasks = [
                partial(
                    _append_new_changes,
                    warehouse.raw(table.name),
                    table,
                    batch,
                    mark,
                    scratch,
                )
                for table in batch.tables
            ]
            run_concurrently(
                warehouse.spark, partial(quarantine, warehouse, batch), *append_tasks
            )

    return start(warehouse, "append_feed", messages, process_batch, interval)


def append_audit(warehouse: Warehouse) -> DataFrame:
    """Count the messages that `append_feed` received, by target table and outcome."""
    schema = "target string, rejected bigint, usable bigint, appended bigint"
    count_dfs = [create_literal_df(warehouse.spark, [], schema)]
    for table in (warehouse.raw(raw.name) for raw in FEED_TABLES):
        if valid_count := table.note(_VALID_MESSAGES_KEY):
            count_dfs.append(
                table.read(hidden=True).selectExpr(
                    f"'{table.name}' AS target",
                    f"{valid_count}L AS usable",
                    f"count({_EVENT_MICROS}) AS appended",
                )
            )
    if (quarantine_table := warehouse.audit(FEED_QUARANTINE)).exists():
        is_known_table = F.col("source_table").isin(
            [table.name for table in FEED_TABLES]
        )
        target = F.when(is_known_table, F.col("source_table")).otherwise("unknown")
        count_dfs.append(
            quarantine_table.read().select(
                target.alias("target"), F.lit(1).alias("rejected")
            )
        )
    sum_exprs = [
        count_or_zero(F.sum(name)).alias(name)
        for name in ("rejected", "usable", "appended")
    ]
    totals_df = union_by_name(count_dfs).groupBy("target").agg(*sum_exprs)
    return totals_df.selectExpr(
        "target",
        "rejected + usable AS received",
        "rejected",
        "usable - appended AS redelivered",
        "appended",
    )


def merge_feed(
    warehouse: Warehouse,
    messages: DataFrame,
    interval: str | None = None,
    tables: Sequence[RawTable] = FEED_TABLES,
) -> StreamingQuery:
    """Merge the feed into raw tables. Late changes are accepted but never overwrite newer ones."""

    def process_batch(batch_df: DataFrame, _: BatchMarker) -> None:
        merge_messages(warehouse, batch_df, tables)

    return start(
        warehouse,
        "merge_feed",
        filter_messages_by_table(messages, tables),
        process_batch,
        interval,
    )


def current_orders(warehouse: Warehouse) -> DataFrame:
    """Return the merged, typed orders, with each order's latest change time as `updated_at`."""
    orders_df = read_merged(warehouse.raw(ORDERS.name), ORDERS)
    return orders_df.drop("message_id").withColumnRenamed("event_time", "updated_at")


def maintain_marts(
    warehouse: Warehouse,
    messages: DataFrame,
    interval: str | None = None,
    marts: Sequence[Mart] = MARTS,
) -> StreamingQuery:
    """Update the raw tables, the enriched table and `marts`, committing after each micro-batch."""
    update(warehouse, marts)

    def process_batch(batch_df: DataFrame, _: BatchMarker) -> None:
        apply_changes(warehouse, batch_df, marts)

    return start(warehouse, "maintain_marts", messages, process_batch, interval)


def _append_new_changes(
    stored: Table,
    table: RawTable,
    batch: ValidatedBatch,
    mark: BatchMarker,
    scratch: ScratchDir,
) -> None:
    if mark.is_in(stored):
        return
    dedup_key = [_EVENT_MICROS, _PAYLOAD_DIGEST]
    changes_df = (
        batch.changes(table)
        .withColumn(_EVENT_MICROS, F.unix_micros("event_time"))
        .select(*table.columns, *dedup_key)
        .distinct()
    )
    if _EVENT_MICROS in stored.version().schema.names:
        existing_df = stored.read_since(_EVENT_MICROS, batch.first_event_micros)
        existing_df = KeySet(changes_df, dedup_key, scratch).select(
            existing_df.select(*dedup_key)
        )
        changes_df = changes_df.join(existing_df, dedup_key, "anti")
    valid_count = stored.note(_VALID_MESSAGES_KEY, 0) + batch.usable[table]
    stored.append(
        changes_df,
        by_day=_EVENT_MICROS,
        notes={**mark.notes, _VALID_MESSAGES_KEY: valid_count},
    )
