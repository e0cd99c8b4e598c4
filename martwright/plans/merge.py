"""Merge the change feed into the raw tables.

For each key, the message with the latest event time is kept, with ties broken by the highest id.
Each merged row stores both in hidden columns, so the merge is idempotent and its result does not
depend on batch boundaries or batch order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martwright.concurrency import run_concurrently, run_each
from martwright.models.staging import stage
from martwright.operators.frames import create_literal_df, union_by_name
from martwright.operators.keyed import (
    KeySet,
    KeyBloomFilter,
    alias_key_columns,
    get_latest_per_key,
)
from martwright.schema import FEED_TABLES, RawTable
from martwright.sources.feed import (
    FEED_QUARANTINE,
    validate_messages,
    get_rejected_messages,
    extract_valid_changes,
)
from martwright.storage.scratch import ScratchDir
from martwright.storage.table import Table
from martwright.storage.warehouse import Warehouse

EVENT_TIME = "__event_time"
MESSAGE_ID = "__message_id"

AUDIT_SCHEMA = (
    "table_name string, rows_before bigint, keys_inserted bigint, keys_updated bigint, "
    "rows_replaced bigint, rows_after bigint"
)


@dataclass(frozen=True)
class ValidatedBatch:
    """Messages that were parsed and validated once, with metrics collected in the same pass.

    The first and last event times cover valid messages only.
    """

    messages: DataFrame
    usable: Mapping[RawTable, int]
    rejected: int
    first_event_micros: int | None
    last_event_micros: int | None

    @property
    def tables(self) -> list[RawTable]:
        """The tables that have valid messages."""
        return [table for table, count in self.usable.items() if count]

    def changes(self, table: RawTable) -> DataFrame:
        return extract_valid_changes(self.messages, table)


def validate_batch(
    feed: DataFrame, scratch: ScratchDir, tables: Sequence[RawTable] = FEED_TABLES
) -> ValidatedBatch:
    """Validate the messages in `feed` against `tables` and materialize the result in `scratch`."""
    observation = Observation()
    valid_event_expr = "if(reason IS NULL, unix_micros(event_time), NULL)"
    metric_exprs = [
        "count(reason) AS rejected",
        f"min({valid_event_expr}) AS first_event",
        f"max({valid_event_expr}) AS last_event",
        *(
            f"count_if(reason IS NULL AND source_table = '{t.name}') AS {t.name}"
            for t in tables
        ),
    ]
    validated_df = (
        validate_messages(feed, tables)
        .withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
        .observe(observation, *map(F.expr, metric_exprs))
    )
    messages_df = scratch.materialize(validated_df)
    metrics = observation.get
    valid_counts = {table: metrics[table.name] for table in tables}
    return ValidatedBatch(
        messages_df,
        valid_counts,
        metrics["rejected"],
        metrics["first_event"],
        metrics["last_event"],
    )


def quarantine(warehouse: Warehouse, batch: ValidatedBatch) -> None:
    """Upsert the batch's rejected messages into the audit layer, keyed by message id."""
    if batch.rejected:
        warehouse.audit(FEED_QUARANTINE).upsert(
            get_rejected_messages(batch.messages), ["message_id"]
        )


def merge_changes(target: Table, table: RawTable, changes_df: DataFrame) -> None:
    """Upsert the valid changes that are newer than the existing rows in `target`."""
    key = table.typed_key
    version_columns = [EVENT_TIME, MESSAGE_ID]
    if not key:
        raise ValueError(f"cannot merge into {table.name}: no key is declared")
    candidates_df = changes_df.selectExpr(
        *table.columns,
        f"event_time AS {EVENT_TIME}",
        f"message_id AS {MESSAGE_ID}",
        "false AS is_stored",
    )
    with ScratchDir(target.spark) as scratch:
        if MESSAGE_ID in target.version().schema.names:
            # Bloom filter false positives match no incoming change, so `NOT is_stored` drops them.
            existing_df = target.read(
                hidden=True, keys=KeyBloomFilter.of(changes_df, key, scratch)
            )
            existing_df = existing_df.select(*table.key, *version_columns).filter(
                f"{MESSAGE_ID} IS NOT NULL"
            )
            candidates_df = union_by_name(
                [candidates_df, existing_df.withColumn("is_stored", F.lit(True))]
            )
        latest_df = get_latest_per_key(
            candidates_df, key, [*version_columns, "is_stored"]
        ).filter("NOT is_stored")
        target.upsert(latest_df.drop("is_stored"), key, bucket_by=table.bucket_column)


def read_merged(stored_table: Table, table: RawTable) -> DataFrame:
    """Read typed rows with their last applied `event_time` and `message_id`, or null if none."""
    has_version_columns = MESSAGE_ID in stored_table.version().schema.names
    time_expr, id_expr = (
        (EVENT_TIME, MESSAGE_ID) if has_version_columns else ("NULL", "NULL")
    )
    version_exprs = [
        f"CAST({time_expr} AS timestamp_ltz) AS event_time",
        f"bigint({id_expr}) AS message_id",
    ]
    return stage(stored_table.read(hidden=True), table, *version_exprs)


def merge_batch(warehouse: Warehouse, batch: ValidatedBatch) -> None:
    """Quarantine the batch's rejected messages and merge the valid ones into their raw tables."""

    def merge(table: RawTable) -> None:
        merge_changes(warehouse.raw(table.name), table, batch.changes(table))

    merge_tasks = [partial(merge, table) for table in batch.tables]
    run_concurrently(
        warehouse.spark, partial(quarantine, warehouse, batch), *merge_tasks
    )


def merge_messages(
    warehouse: Warehouse, feed: DataFrame, tables: Sequence[RawTable] = FEED_TABLES
) -> None:
    """Validate the messages in `feed` against `tables` and merge them as one batch."""
    with warehouse.scratch() as scratch:
        merge_batch(warehouse, validate_batch(feed, scratch, tables))


def merge_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Merge all of `feed` and return row and key metrics for each table."""

    def merge(table: RawTable) -> tuple:
        target = warehouse.raw(table.name)
        changes_df = batch.changes(table)
        target.create_if_absent(table.text_schema)
        before_df = target.read()
        matched_df = target.read(keys=KeySet(changes_df, table.typed_key, scratch))
        merge_changes(target, table, changes_df)
        metrics_df = _compute_merge_metrics(
            table.typed_key, changes_df, matched_df, before_df, target.read()
        )
        return table.name, *metrics_df.first()

    with ScratchDir(warehouse.spark) as scratch:
        batch = validate_batch(feed, scratch)
        quarantine(warehouse, batch)
        audit_rows = run_each(warehouse.spark, merge, FEED_TABLES)
    return create_literal_df(warehouse.spark, audit_rows, AUDIT_SCHEMA)


def _compute_merge_metrics(
    key: Sequence[str],
    changes_df: DataFrame,
    matched_df: DataFrame,
    before_df: DataFrame,
    after_df: DataFrame,
) -> DataFrame:
    """Compute metrics for one merge. `matched_df` must include all replaced rows of `before_df`."""
    key_counts_df = (
        union_by_name([changes_df, matched_df.withColumn("is_stored", F.lit(True))])
        .groupBy(*alias_key_columns(key))
        .agg(
            F.count("is_stored").alias("displaced"),
            F.count("message_id").alias("messages"),
        )
        .filter("messages > 0")
    )
    return union_by_name(
        [
            key_counts_df,
            before_df.selectExpr("true AS is_before"),
            after_df.selectExpr("true AS is_after"),
        ]
    ).selectExpr(
        "count(is_before) AS rows_before",
        "count_if(displaced = 0) AS keys_inserted",
        "count_if(displaced > 0) AS keys_updated",
        "coalesce(sum(displaced), 0) AS rows_replaced",
        "count(is_after) AS rows_after",
    )
